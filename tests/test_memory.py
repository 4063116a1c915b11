"""Driver memory tests: tables that grow with data volume must stay on the executors, even when small on disk."""

from __future__ import annotations

from datetime import date
from hashlib import sha512

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tallyhouse.functions.expressions import cols
from tallyhouse.model.lake import Lake
from tallyhouse.plans.marts import MARTS, MAX_CONCURRENT_MARTS, nightly_marts_build
from tallyhouse.plans.nightly import nightly_warehouse_build
from tallyhouse.reports.targets import METRICS, TARGET_SCOPES, compute_actuals
from tallyhouse.session import release_freed_memory, build_concurrent_session
from tallyhouse.sources.scratch import stage_all
from tallyhouse.sources.tables import Warehouse
from tallyhouse.star.teams import get_valid_memberships, with_team

from .shop import customer, order, sheet, tuples


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def crowded_shop(shop):
    """Return a shop with a few megabytes of synthetic customers, which Spark would broadcast by default."""
    shop.deliver(
        "customer_versions",
        *(customer(n, full_name=sha512(b"%d" % n).hexdigest()) for n in range(40_000)),
    )
    shop.deliver("order_versions", order(1))
    return shop


@pytest.fixture
def write_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each DataFrame written to Parquet, keyed by table name."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        plans[path.split("/")[-2]] = get_executed_plan(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def test_seller_team_lookup_does_not_broadcast(shop):
    # The seller is synthetic test data.
    shop.deliver("order_versions", order(1, seller_email="a@shop.example"), order(2))
    shop.deliver(
        "sheet_rows",
        *sheet(
            "team_members/1",
            "m",
            "Staff|Team|From|To",
            "a@shop.example|red|2026-01-01|",
        ),
    )
    lake = Lake(shop.spark, str(shop.data_dir))
    attributed_df = with_team(lake.orders, get_valid_memberships(lake))
    assert "Broadcast" not in get_executed_plan(attributed_df)
    assert tuples(attributed_df, "order_id", "team") == [(1, "RED"), (2, "Unknown")]


def test_actuals_cover_exact_target_date_ranges_without_broadcast(spark):
    scopes = dict.fromkeys(TARGET_SCOPES, "string(NULL)")
    days_df = spark.range(100).select(
        *cols(order_date="date_add(DATE'2026-01-01', int(id))", **scopes)
    )
    cycles_df, daily_metrics_df = stage_all(
        days_df.select(
            *cols(*TARGET_SCOPES, cycle_start="order_date", cycle_end="order_date + 39")
        ),
        days_df.select(*cols("*", **dict.fromkeys(METRICS, "1"))),
    )
    actuals_df = compute_actuals(
        cycles_df.filter("month(cycle_start) <= 3"),
        daily_metrics_df,
        today=date(2026, 3, 31),
    )
    assert "Broadcast" not in get_executed_plan(actuals_df)
    assert tuples(actuals_df, "dayofyear(cycle_start)", "orders") == [
        (day, min(40, 91 - day)) for day in range(1, 91)
    ]


def test_star_schema_build_does_not_broadcast_customers_or_modify_session(
    spark, crowded_shop, write_plans
):
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    summary_df = crowded_shop.run(nightly_warehouse_build)
    assert "Broadcast" not in write_plans["fact_orders"]
    customer_plans = [
        plan
        for plan in write_plans.values()
        if "is_known" in plan and "customer_type" in plan
    ]
    assert customer_plans and not any("Broadcast" in plan for plan in customer_plans)
    assert {("dim_customers", 40_001), ("fact_orders", 1)} <= set(
        tuples(summary_df, "mart", "row_count")
    )
    assert summary_df.sparkSession is spark
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold


def test_driver_can_release_freed_memory(spark):
    assert release_freed_memory(spark)


def test_concurrent_session_keeps_auto_broadcast_disabled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        build_concurrent_session(spark).conf.get("spark.sql.autoBroadcastJoinThreshold")
        == "-1"
    )


def test_marts_build_limits_concurrency_and_does_not_broadcast_customers(
    crowded_shop, write_plans, monkeypatch
):
    active_writes = set()
    concurrency_samples = []
    original_publish = Warehouse.publish

    def count_and_publish(warehouse, name, *args):
        active_writes.add(name)
        concurrency_samples.append(len(active_writes & set(MARTS)))
        result = original_publish(warehouse, name, *args)
        active_writes.remove(name)
        return result

    monkeypatch.setattr(Warehouse, "publish", count_and_publish)
    row_counts = dict(
        tuples(crowded_shop.run(nightly_marts_build), "mart", "row_count")
    )
    assert max(concurrency_samples) <= MAX_CONCURRENT_MARTS
    assert "Broadcast" not in write_plans["fact_orders"]
    assert (
        row_counts.keys() == MARTS.keys() and row_counts["customer_segments"] == 40_000
    )
