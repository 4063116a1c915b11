"""Test schema drift detection for sheets and feed files. All drift in the test data is synthetic."""

from __future__ import annotations

import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.quality.drift import feed_schema_drift, record_schema_changes
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.schemas import FEED_SCHEMAS
from tallyhouse.sources.snapshots import SnapshotStore
from tallyhouse.workbooks.drift import schema_drift_report

from .shop import line, order, sheet, tuples

DRIFT_COLUMNS = (
    "column_name",
    "expected_position",
    "actual_position",
    "filled",
    "lost_values",
    "drift",
)


def test_sheet_drift_is_reported_without_dropping_rows(shop, caplog):
    rows = [
        "title",
        " Voucher fee |Order code||Note|Order code",
        "1.200|A||x|B",
        "-|-",
        "soon|C|y",
    ]
    adjustments = sheet(
        "settlement/1", "adjustments", "Order code|Date", "A|2026-01-01"
    )
    ledger = sheet(
        "sales_ledger/1",
        "s",
        "",
        "",
        "",
        "Posting date|Cost",
        "2026-02-30|5",
        "Grand total|5",
    )
    shop.deliver(
        "sheet_rows",
        *sheet("settlement/1", "service_fees", *rows),
        *adjustments,
        *ledger,
    )
    shop.deliver(
        "sheet_rows",
        *sheet("budget/1", "b", "Line"),
        *sheet("settlement/1", "notes", "Anything"),
    )
    report = shop.run(schema_drift_report)
    assert tuples(report.filter("sheet = 'service_fees'"), *DRIFT_COLUMNS) == [
        ("Infra fee", 2, None, 0, 0, "missing"),
        ("Note", None, 4, 1, 0, "extra"),
        ("Order code", 1, 2, 2, 0, "moved"),
        ("Voucher fee", 3, 1, 2, 1, "retyped"),
    ]
    ledger_drift = [
        ("Cost", 10, 2, 1, 0, "moved"),
        ("Posting date", 1, 1, 1, 1, "retyped"),
    ]
    assert (
        tuples(
            report.filter("sheet <> 'service_fees' AND drift <> 'missing'"),
            *DRIFT_COLUMNS,
        )
        == ledger_drift
    )
    assert report.count() == 4 + 4 + 10 and "2 columns are retyped" in caplog.text
    fees_df = shop.warehouse.read("conformed_settlement_service_fees").drop(
        "source_file", "sheet"
    )
    assert (
        fees_df.schema.toDDL()
        == "row_no INT,order_code STRING,infra_fee BIGINT,voucher_fee BIGINT"
    )
    assert tuples(fees_df) == [
        (3, "A", None, 1200),
        (4, None, None, None),
        (5, "C", None, None),
    ]


def test_layouts_load_from_file_and_type_change_is_reported(shop, tmp_path, caplog):
    shop.deliver(
        "sheet_rows", *sheet("visits/1", "v", "", "Day|Guests", "2026-06-01|12")
    )
    for headers in ("Day:date, Guests", "Day:date, Guests:number"):
        layouts = {"visits": {"folder": "visits", "headers": headers, "header_row": 2}}
        (tmp_path / "layouts.json").write_text(json.dumps(layouts))
        assert (
            tuples(
                shop.run(schema_drift_report, layouts=str(tmp_path / "layouts.json")),
                "drift",
            )
            == [("ok",)] * 2
        )
    assert shop.stored("conformed_visits", "day", "guests") == [(date(2026, 6, 1), 12)]
    assert shop.stored("table_changes") == [
        ("conformed_visits", "guests", "bigint", "string", "retyped")
    ]
    assert "1 columns of stored tables have changed their type" in caplog.text


def test_new_tables_and_columns_are_reported_once(spark, warehouse):
    def record_changes() -> list[tuple]:
        return tuples(
            record_schema_changes(warehouse), "table_name", "column_name", "change"
        )

    warehouse.publish("t", spark.sql("SELECT 1 AS a, 2 AS b"))
    assert record_changes() == [("t", "a", "new_table"), ("t", "b", "new_table")]
    warehouse.publish("t", spark.sql("SELECT 1 AS a, 2 AS c"))
    warehouse.export_csv("sheet", spark.range(1))
    SnapshotStore(warehouse, "star").tables.publish("u", spark.range(1))
    assert record_changes() == [
        ("star/u", "id", "new_table"),
        ("t", "b", "dropped"),
        ("t", "c", "added"),
    ]
    assert record_changes() == []


def test_each_feed_file_is_read_with_its_own_schema_and_conformed(shop):
    shop.deliver("order_versions", order(1, line_items=[line("A", quantity=4)]))
    lines = [
        [
            {"quantity": "2", "sku": "B", "colour": "red"},
            {"quantity": "two", "sku": "C"},
            None,
        ],
        None,
    ]
    drifted = {
        "order_id": [2.0, 2.5],
        "record_id": [7, 8],
        "total": ["12.50", "n/a"],
        "gift": [True, None],
    }
    drifted = pa.table(drifted | {"line_items": lines, "tags": ["vip", None]})
    for name in ("z 1.parquet", "z 2.parquet"):
        pq.write_table(drifted, shop.data_dir / "order_versions.parquet" / name)
    report = shop.run(feed_schema_drift)
    assert set(
        tuples(report.filter("first_file NOT LIKE 'z%'"), "lost_values", "drift")
    ) == {(0, "ok")}
    assert tuples(
        report.filter(
            "first_file = 'z 1.parquet' AND files = 2 AND drift <> 'missing'"
        ),
        *DRIFT_COLUMNS,
    ) == [
        ("gift", None, 4, 2, 0, "extra"),
        ("line_items", 28, 5, 2, 2, "retyped"),
        ("order_id", 2, 1, 4, 2, "retyped"),
        ("record_id", 1, 2, 4, 0, "moved"),
        ("tags", 24, 6, 2, 2, "retyped"),
        ("total", 20, 3, 4, 2, "retyped"),
    ]
    conformed_df = (
        Feeds(shop.spark, shop.warehouse.latest_export("conformed_feeds"))
        .read("order_versions")
        .distinct()
    )
    assert tuples(
        conformed_df,
        "order_id",
        "total",
        "line_items.sku",
        "line_items.quantity",
        "status",
    ) == [
        (1, 100, ["A"], [4], "completed"),
        (2, 12.5, ["B", "C", None], [2, None, None], None),
        (None, None, None, None, None),
    ]


def test_sample_feeds_have_no_drift_and_non_null_counts_match(spark, sample_dir):
    tables = {
        feed: pq.read_table(f"{sample_dir}/{feed}.parquet") for feed in FEED_SCHEMAS
    }
    expected = [
        (feed, name, len(table) - table[name].null_count, 0, "ok")
        for feed, table in tables.items()
        for name in table.column_names
    ]
    actual = tuples(
        feed_schema_drift(spark, sample_dir),
        "feed",
        "column_name",
        "filled",
        "lost_values",
        "drift",
    )
    assert actual == sorted(expected)
