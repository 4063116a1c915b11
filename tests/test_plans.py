from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.finance.overhead import overhead_shares
from tallyhouse.jobs import discover_jobs
from tallyhouse.plans.crm_refresh import crm_refresh
from tallyhouse.plans.marts import MARTS, nightly_marts_build
from tallyhouse.plans.nightly import STAR, nightly_warehouse_build
from tallyhouse.quality.assertions import DataCheckError
from tallyhouse.quality.marts import find_key_violations
from tallyhouse.sources.snapshots import SnapshotStore
from tallyhouse.star import dimensions

from .compare import assert_same_rows, run_reference_sql
from .messy import MessyFeeds
from .shop import (
    at,
    campaign,
    customer,
    line,
    order,
    sheet,
    stopped_before_commit,
    tuples,
)


def test_nightly_build_is_incremental_validated_and_published_atomically(
    shop, monkeypatch, caplog
):
    snapshots = SnapshotStore(shop.warehouse, "star")
    shop.deliver("order_versions", order(1, total=10, line_items=[line("A")]))
    shop.run(nightly_warehouse_build)
    assert "customer_versions is declared but has no data" in caplog.text

    late_order = order(
        2, "1999-01-01", 5, seller_email="a@shop.example", loaded_at=at("2026-01-01")
    )
    shop.deliver("order_versions", order(1, total=20), late_order)
    with monkeypatch.context() as patch:
        staff_dimension = dimensions.staff_dimension
        patch.setattr(
            dimensions,
            "staff_dimension",
            lambda orders: staff_dimension(orders.limit(0)),
        )
        for _ in range(2):
            with pytest.raises(DataCheckError, match="dim_staff"):
                shop.run(nightly_warehouse_build)
    assert tuples(snapshots.read("fact_orders"), "total") == [(10,)]

    incremental_result = tuples(shop.run(nightly_warehouse_build))
    assert {("fact_orders", 2, 25), ("fact_order_lines", 0, 0)} <= set(
        incremental_result
    )
    assert (
        tuples(shop.run(nightly_warehouse_build, full_refresh=True))
        == incremental_result
    )
    assert tuples(snapshots.read("fact_orders", builds_ago=2), "total") == [(10,)]
    snapshots.publish(date(2026, 6, 18), STAR)
    with pytest.raises(LookupError):
        snapshots.read("fact_orders", builds_ago=3)


def test_rewrites_only_changed_partitions_and_assigns_channel_and_team_keys(shop):
    snapshots = SnapshotStore(shop.warehouse, "star")
    shop.deliver(
        "config_rows",
        {
            "order_source": {
                "source_code": "mall",
                "source_name": "Mall",
                "mapping_tag": "m:",
            }
        },
    )
    shop.deliver(
        "order_versions",
        order(1, "2026-01-05", tags=["m:1"]),
        order(2, "2026-02-05"),
        order(3, "2026-03-05", seller_email="A@shop.example"),
        order(4, "2026-04-05", customer_id=4),
    )
    shop.run(nightly_warehouse_build)
    files_before = set(snapshots.read("fact_orders").inputFiles())
    shop.deliver("order_versions", order(2, "2026-05-05", source_code="gone"))
    shop.deliver(
        "sheet_rows",
        *sheet(
            "team_members/1",
            "m",
            "Staff|Team|From|To",
            "a@shop.example|red|2026-03-05|",
        ),
    )
    shop.deliver("customer_versions", customer(4, group_code="WHOLESALE"))
    shop.run(nightly_warehouse_build)
    facts, channels, teams = map(
        snapshots.read, ("fact_orders", "dim_channels", "dim_teams")
    )
    assert [path.split("/")[-2] for path in files_before & set(facts.inputFiles())] == [
        "month_key=202601"
    ]
    joined_df = facts.join(channels, "channel_key").join(teams, "team_key")
    assert tuples(joined_df, "month_key", "channel_name", "team", "scope_b2b") == [
        (202601, "Mall", "Unknown", False),
        (202603, None, "RED", False),
        (202604, None, "Unknown", True),
        (202605, "Unknown", "Unknown", False),
    ]


def test_dimensions_update_incrementally_without_scanning_source_orders(
    shop, monkeypatch
):
    def make_order(order_id: int, day: str, name: str) -> dict:
        fields = {
            "seller_email": name,
            "coupon_code": "SALE",
            "ship_to": {"province": name},
            "line_items": [line(name)],
        }
        return order(order_id, day, **fields)

    shop.deliver(
        "order_versions",
        make_order(1, "2026-01-05", "a"),
        make_order(2, "2026-02-05", "b"),
    )
    shop.run(nightly_warehouse_build)
    shop.deliver("order_versions", make_order(2, "2026-02-06", "c"))
    shop.deliver("config_rows", campaign("unrelated", {}))
    input_files_by_table = {}
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        input_files_by_table[path.split("/")[-2]] = "".join(writer._df.inputFiles())
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    shop.run(nightly_warehouse_build)
    assert {
        mart[:4] for mart in STAR if "/source_orders/" in input_files_by_table[mart]
    } == {"fact"}
    snapshots = SnapshotStore(shop.warehouse, "star")
    assert (
        len(
            set(snapshots.read("fact_orders").inputFiles())
            & set(snapshots.read("fact_orders", 1).inputFiles())
        )
        == 1
    )
    assert tuples(snapshots.read("dim_products"), "sku") == [("a",), ("c",), (None,)]
    assert tuples(snapshots.read("dim_staff"), "staff_email") == [
        ("Unknown",),
        ("a",),
        ("c",),
    ]
    assert tuples(snapshots.read("dim_geography"), "province", "uses") == [
        ("Unknown", 0),
        ("a", 1),
        ("c", 1),
    ]
    assert tuples(
        snapshots.read("dim_promotions").dropna(), "day(first_used)", "day(last_used)"
    ) == [(5, 6)]


def test_nightly_marts_match_reference_sql(shop):
    MessyFeeds(seed=8).fill(shop)
    shop.run(nightly_marts_build)
    snapshots = SnapshotStore(shop.warehouse, "marts")
    assert set(snapshots.kept()[0]["versions"]) == {*STAR, *MARTS}
    for mart in MARTS:
        expected = run_reference_sql(
            {"deadstock_target_queue": "ranked_clearance_targets"}.get(mart, mart),
            shop.data_dir,
        )
        assert_same_rows(snapshots.read(mart).select(*expected.column_names), expected)


def test_marts_reuse_shared_metrics_and_match_reference_sql_on_messy_feeds(
    shop, monkeypatch
):
    MessyFeeds(seed=3).fill(shop)
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().analyzed().toString())
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    shop.run(nightly_marts_build)
    expected_counts = {"is_high": 1, "platform_fees": 2, "purchase_days": 2}
    assert {
        metric: sum(f" AS {metric}#" in plan for plan in plans)
        for metric in expected_counts
    } == expected_counts
    snapshots = SnapshotStore(shop.warehouse, "marts")
    for mart in (
        "customer_metrics_refresh",
        "customer_benchmarks",
        "customer_action_queue",
        "sku_economics_monthly",
        "product_health_classes",
        "product_action_queue",
        "cogs_reconciliation",
        "overhead_allocation",
        "order_cost_ledger",
        "order_economics",
        "customer_economics",
    ):
        expected = run_reference_sql(mart, shop.data_dir)
        assert_same_rows(snapshots.read(mart).select(*expected.column_names), expected)


def test_unallocated_overhead_blocks_publishing_marts(shop, monkeypatch):
    overhead_config = {
        "account": "642",
        "treatment": "keep_admin",
        "pool": "admin",
        "base_metric": "order_count",
    }
    shop.deliver("config_rows", {"overhead_class": overhead_config})
    shop.deliver("journal_lines", {"account": "6421", "debit": 900})
    shop.deliver("order_versions", order(1, "2026-05-02"), order(2, "2026-05-03"))
    monkeypatch.setattr(
        "tallyhouse.plans.marts.overhead_shares",
        lambda *args: overhead_shares(*args).limit(1),
    )
    with pytest.raises(DataCheckError, match="add up to their pools"):
        shop.run(nightly_marts_build)
    assert SnapshotStore(shop.warehouse, "marts").kept() == []


@pytest.mark.parametrize(
    "job",
    [
        "report_metric_extracts",
        "profit_metric_extracts",
        "marketing_roi",
        "order_360",
        "cohort_retention",
    ],
)
def test_job_deduplicates_order_versions_only_once(shop, monkeypatch, job):
    output_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        output_dfs.append(writer._df)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    output_dfs.append(shop.run(discover_jobs()[job]))
    plans = "".join(
        df._jdf.queryExecution().optimizedPlan().toString() for df in output_dfs
    )
    assert (
        len(re.findall(r"windowspecdefinition\(order_id#\w+, modified_on", plans)) == 1
    )


def test_detects_duplicate_primary_keys_and_orphaned_foreign_keys(spark):
    marts = {
        "fact_orders": spark.sql(
            "SELECT * FROM VALUES (1, 'a'), (1, 'b'), (2, NULL) AS t(order_id, staff_key)"
        ),
        "dim_staff": spark.sql("SELECT 'a' AS staff_key"),
    }
    assert tuples(find_key_violations(marts, STAR)) == [
        ("dim_staff", "b", "missing"),
        ("fact_orders", "1", "repeated"),
    ]


class UnmergedFeeds(MessyFeeds):
    def crm_record(self) -> dict:
        return super().crm_record() | {"into_customer_id": None}


@pytest.mark.parametrize("with_merges", [False, True])
def test_crm_refresh_resumes_exports_full_audience_and_excludes_merged_customers(
    shop, with_merges
):
    (MessyFeeds if with_merges else UnmergedFeeds)(seed=6).fill(shop)
    with stopped_before_commit("optin_links"):
        shop.run(crm_refresh)
    rerun_steps = shop.run(crm_refresh).filter("NOT resumed")
    assert tuples(rerun_steps, "run_no", "step") == [
        (1, "issue_and_redeem_vouchers"),
        (1, "resolve_identities"),
    ]
    assert shop.stored("audience_sent", "customer_id") == shop.stored(
        "customer_tiers", "customer_id"
    )
    outbox_df = shop.spark.read.parquet(shop.warehouse.latest_export("audience_outbox"))
    assert tuples(outbox_df, "customer_id") == shop.stored(
        "audience_sent", "customer_id"
    )
    merged_ids = set(shop.stored("merge_log", "customer_id"))
    assert bool(merged_ids) == with_merges and not merged_ids & set(
        shop.stored("identities", "owner_id")
    )
    for table in (
        "parties",
        "customer_actions",
        "customer_search_tokens",
        "segment_members",
        "vouchers",
        "party_tags",
    ):
        assert not merged_ids & set(shop.stored(table, "customer_id"))
    reference_queries = {
        "customer_tiers": "customer_segments",
        "customer_actions": "customer_action_queue",
        "customer_supply": "supply_reorder_queue",
        "customer_search_tokens": "customer_search_tokens",
        "optin_links": "optin_identity_resolution",
    }
    if not with_merges:
        for table, query_name in reference_queries.items():
            expected = run_reference_sql(query_name, shop.data_dir)
            assert_same_rows(
                shop.warehouse.read(table).select(*expected.column_names), expected
            )
        assert (
            shop.warehouse.read("vouchers").count()
            == run_reference_sql("voucher_attribution", shop.data_dir).num_rows
        )

    second_run = shop.run(crm_refresh)
    assert set(tuples(second_run, "run_no", "resumed")) == {(2, False)}
    assert tuples(second_run.filter("step = 'push_audiences'"), "row_count") == [(0,)]
