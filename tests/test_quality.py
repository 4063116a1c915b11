from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import Observation

from tallyhouse.operators.joins import union_by_name
from tallyhouse.quality.assertions import DataCheckError, find_interval_violations
from tallyhouse.quality.columns import diff_columns, conform_columns, require_columns
from tallyhouse.quality.constraints import order_constraint_violations
from tallyhouse.quality.coverage import feed_capability_report
from tallyhouse.quality.reconciliation import (
    revenue_closure_check,
    source_count_reconciliation,
)
from tallyhouse.quality.snapshots import changed_columns, fingerprints, snapshot_diff
from tallyhouse.quality.stock import stock_ledger_reconciliation

from .shop import at, entity, line, order, tuples


def test_detects_schema_drift_and_enforces_declared_schema(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('x', '7', true), ('y', 'n/a', true), (NULL, NULL, true) AS t(b, a, extra)"
    )
    schema = "a INT, b STRING, c DATE"
    expected_diff = {
        "missing": ["c"],
        "extra": ["extra"],
        "moved": ["a", "b"],
        "retyped": ["a"],
    }
    assert diff_columns(df, schema) == expected_diff
    with pytest.raises(DataCheckError):
        require_columns(df, schema, "t")
    observation = Observation()
    conformed_df = conform_columns(df, schema, observation)
    require_columns(conformed_df, schema, "t")
    assert tuples(conformed_df) == [
        (7, "x", None),
        (None, "y", None),
        (None, None, None),
    ]
    assert observation.get == {"filled": [2, 2, 3], "lost": [1, 0, 0]}


def test_detects_interval_violations(spark):
    intervals = spark.sql(
        "SELECT 'k' AS k, * FROM VALUES (1, 2), (2, 4), (3, 5), (6, NULL), (7, NULL) AS t(valid_from, valid_to)"
    )
    assert tuples(
        find_interval_violations(intervals, ["k"], "valid_from"),
        "valid_from",
        "problem",
    ) == [
        (2, "overlap"),
        (3, "gap"),
        (6, "not_last"),
    ]


@pytest.mark.parametrize(
    ("other", "changed"),
    [
        ("(NULL, 0.2D), (1, 0.1000000001D)", []),
        ("(1, 0.2D), (NULL, 0.1D)", ["*"]),
        ("(1, 0.1D), (NULL, 0.3D)", ["*", "b"]),
    ],
)
def test_fingerprints_ignore_row_order_and_float_noise(spark, other, changed):
    dfs = (
        spark.sql(f"SELECT * FROM VALUES {rows} AS t(a, b)")
        for rows in ("(1, 0.1D), (NULL, 0.2D)", other)
    )
    assert [
        column
        for column, in tuples(changed_columns(union_by_name(*map(fingerprints, dfs))))
    ] == changed


def test_snapshot_diff_reports_changed_columns(shop):
    old_version = order(
        1, line_items=[line("A"), line("A")], loaded_at=at("2026-05-31 23:59")
    )
    shop.deliver(
        "order_versions",
        old_version,
        order(1, line_items=[line("B"), line("A")], loaded_at=at("2026-06-01 00:00")),
    )
    assert tuples(shop.run(snapshot_diff), "sku", "old_count", "new_count") == [
        ("A", 2, 1),
        ("B", 0, 1),
    ]
    assert shop.stored("changed_columns") == [("*",), ("sku",)]


def test_violation_counts_include_passing_checks(shop):
    shop.deliver(
        "order_versions",
        order(1, customer_id=None, payment_status="paid"),
        order(2, order_code="SO1"),
    )
    shop.run(order_constraint_violations)
    counts = dict(shop.stored("order_check_counts"))
    assert len(counts) == 14
    assert {name: n for name, n in counts.items() if n} == {
        "duplicate_code": 2,
        "unknown_customer": 1,
        "completed_unpaid": 1,
    }


def test_reconciliation_failures_are_logged_and_raise_in_strict_mode(shop):
    shop.deliver("order_versions", order(1))
    shop.deliver(
        "entity_log", entity("source_count", "shop", day="2026-06-01", orders=2)
    )
    shop.run(revenue_closure_check, strict=True)
    with pytest.raises(DataCheckError, match="2026-06-01"):
        shop.run(source_count_reconciliation, strict=True)
    assert shop.stored("health_log", "check", "verdict") == [
        ("order_counts", "fail"),
        ("revenue_closure", "ok"),
    ]


def test_capability_report_compares_declared_and_available_feeds(shop):
    shop.deliver("order_versions", order(1), order(2))
    shop.deliver("stock_moves", {})
    report = {
        feed: rest
        for feed, *rest in tuples(
            shop.run(feed_capability_report, declared=["order_versions", "payout_rows"])
        )
    }
    assert report["order_versions"] == [2, date(2026, 6, 16), "OK"]
    assert report["payout_rows"] == [0, None, "DECLARED_NO_DATA"]
    assert (report["stock_moves"][2], report["crm_records"][2]) == (
        "DATA_NOT_DECLARED",
        "NOT_NEEDED",
    )


def test_stock_reconciliation_uses_latest_nonzero_movement_as_of_snapshot(shop, caplog):
    def make_snapshot(observed_at: str, **on_hand: int | None) -> dict:
        variants = [
            {"sku": sku, "stock": [{"branch_code": "B", "on_hand": units}]}
            for sku, units in on_hand.items()
        ]
        return {
            "product_id": 1,
            "ingest_method": "daily_capture",
            "observed_at": at(observed_at),
            "variants": variants,
        }

    def make_move(
        move_hash: str, issued_at: str, onhand: float | None, units: float = 1.0
    ) -> dict:
        stock_key = {"sku": "A", "branch_code": "B"}
        return {
            "move_hash": move_hash,
            "issued_at": at(issued_at),
            "onhand": onhand,
            "import_quantity": units,
            **stock_key,
        }

    shop.deliver(
        "product_versions",
        make_snapshot("2026-06-02 03:00", A=5, C=1),
        make_snapshot("2026-06-03 03:00", A=5),
    )
    moves_at_snapshot = make_move("a", "2026-06-02 03:00", 4.0), make_move(
        "b", "2026-06-02 03:00", 5.0
    )
    later_moves = (
        make_move("c", "2026-06-02 03:01", 7.0),
        make_move("d", "2026-06-02", 5.0, 0.0),
        make_move("e", "2026-06-03 04:00", 5.0),
    )
    shop.deliver("stock_moves", *moves_at_snapshot, *later_moves)
    result_df = shop.run(stock_ledger_reconciliation)
    assert tuples(
        result_df, "sku", "day(business_day)", "move_hash", "difference", "recon_status"
    ) == [
        ("A", 1, "b", 0.0, "match"),
        ("A", 2, "c", -2.0, "mismatch"),
        ("C", 1, None, None, "no_ledger_history"),
    ]
    assert (
        shop.stored("stock_mismatches", "sku") == [("A",)]
        and "1 stock positions" in caplog.text
    )
