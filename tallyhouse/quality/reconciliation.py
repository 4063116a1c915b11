"""Daily reconciliation of the lake against independent totals. Results are appended to a health log for alerting."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import money_total, ratio, compare_ratio
from tallyhouse.functions.dates import local_date
from tallyhouse.functions.expressions import cols, first_label, literal
from tallyhouse.functions.reading import read_date, read_whole
from tallyhouse.model.entities import get_current_entities
from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.picking import first_per_key
from tallyhouse.periods import DEFAULT_TODAY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse

from .assertions import DataCheckError

logger = logging.getLogger(__name__)


class ReconciliationCheck(NamedTuple):
    """Two daily metric columns to compare, with warning and failure thresholds for their relative difference."""

    name: str
    expected: str
    found: str
    warn_above: float
    fail_above: float


ORDER_COUNT_CHECK = ReconciliationCheck(
    "order_counts", "source_orders", "lake_orders", warn_above=0.01, fail_above=0.05
)
REVENUE_CHECK = ReconciliationCheck(
    "revenue_closure",
    "raw_revenue",
    "warehouse_revenue",
    warn_above=0.001,
    fail_above=0.005,
)


def with_verdict(daily: DataFrame, check: ReconciliationCheck) -> DataFrame:
    """Add each day's relative difference (`drift`) and check result (`verdict`)."""
    abs_diff = f"abs({check.found} - {check.expected})"
    baseline = f"abs({check.expected})"
    verdicts = {
        "unknown": f"{check.expected} = 0",
        "fail": compare_ratio(abs_diff, baseline, ">", check.fail_above),
        "warn": compare_ratio(abs_diff, baseline, ">", check.warn_above),
    }
    drift = ratio(f"{check.found} - {check.expected}", check.expected)
    return daily.select(*cols("*", drift=drift, verdict=first_label(verdicts, "ok")))


def _log_and_alert(
    daily: DataFrame,
    check: ReconciliationCheck,
    warehouse: Warehouse,
    today: date,
    strict: bool,
) -> DataFrame:
    results = stage(with_verdict(daily, check))
    entries = results.select(
        *cols(
            "order_date",
            "drift",
            "verdict",
            check=literal(check.name),
            run_date=literal(today),
        )
    )
    failures = results.filter("verdict = 'fail'").selectExpr(
        "count(*)", "max(order_date)"
    )
    _, (failed_days, latest_date) = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("health_log").append(entries),
        failures.first,
    )
    if failed_days:
        message = (
            f"{check.name} fails on {failed_days} days, most recently on {latest_date}"
        )
        if strict:
            raise DataCheckError(message)
        logger.warning(message)
    return results


def source_count_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    strict: bool = False,
) -> DataFrame:
    """Reconcile the lake's daily order counts with those the source systems report; `strict` raises if a day fails."""
    lake = Lake(spark, data_dir)
    source_counts = get_current_entities(
        lake.raw("entity_log"), "source_count", ["day", "orders"]
    )
    source_counts = source_counts.select(
        *cols(
            order_date=read_date("day"), claimed=f"coalesce({read_whole('orders')}, 0)"
        )
    )
    daily = union_by_name(
        source_counts, lake.orders.select("order_date", "order_id")
    ).groupBy("order_date")
    daily = daily.agg(
        *cols(source_orders="sum(claimed)", lake_orders="count(order_id)")
    ).dropna()
    return _log_and_alert(
        daily, ORDER_COUNT_CHECK, Warehouse(spark, out_dir), today, strict
    )


def revenue_closure_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    strict: bool = False,
) -> DataFrame:
    """Reconcile daily revenue with an independent calculation from the raw log; `strict` raises if a day fails.

    The raw side deduplicates by event time instead of modification time, so a bug in selecting the current order
    version shows up as drift.
    """
    lake = Lake(spark, data_dir)
    latest_by_event = first_per_key(
        lake.raw("order_versions"), ["order_id"], ["event_at DESC", "record_id DESC"]
    )
    combined = union_by_name(
        latest_by_event.selectExpr("created_on", "status", "total AS raw"),
        lake.orders.selectExpr("created_on", "status", "total AS current"),
    )
    active_orders = combined.filter(
        "created_on IS NOT NULL AND coalesce(lower(status), '') NOT IN ('cancelled', 'voided')"
    )
    daily = active_orders.groupBy(*cols(order_date=local_date("created_on")))
    daily = daily.agg(
        *cols(raw_revenue=money_total("raw"), warehouse_revenue=money_total("current"))
    )
    return _log_and_alert(
        daily, REVENUE_CHECK, Warehouse(spark, out_dir), today, strict
    )
