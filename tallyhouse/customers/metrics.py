"""Recency, frequency, monetary (RFM) and cadence metrics. A purchase is an active, dated order with a customer ID."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import divide_rounded, money_total, ratio, total
from tallyhouse.functions.expressions import cols, first_label, literal
from tallyhouse.model.orders import with_measures
from tallyhouse.model.versions import LATEST_VERSION_ORDER, VERSION_COLUMNS
from tallyhouse.operators.joins import semi_join, union_by_name
from tallyhouse.operators.picking import first_per_key
from tallyhouse.periods import DEFAULT_TODAY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.scratch import staged
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.progress import (
    get_catch_up_cutoffs,
    consume_feed,
    staged_increments,
)

PURCHASE_DATE = "IF(is_purchase, order_date, NULL)"
HISTORY_AGGREGATES = {
    "first_date": f"min({PURCHASE_DATE})",
    "last_date": f"max({PURCHASE_DATE})",
    "purchase_days": f"count(DISTINCT {PURCHASE_DATE})",
    "order_count": "count_if(is_purchase)",
    "lifetime_value": money_total("total", "is_purchase"),
    "discounted_orders": "count_if(is_purchase AND total_discount > 0)",
    "cancelled_orders": "count_if(status = 'cancelled')",
    "placed_orders": "count_if(status IS DISTINCT FROM 'draft')",
}
# History metrics that are additive across days, so they can be retracted when an order changes.
_SUM_AGGREGATES = {
    "order_count": total("order_count"),
    "lifetime_value": money_total("lifetime_value"),
    **{
        name: total(name)
        for name in ("discounted_orders", "cancelled_orders", "placed_orders")
    },
}
_CUSTOMER_DAY_KEY = ("customer_id", "order_date")
_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "created_on",
    "status",
    "total",
    "total_discount",
    "total_tax",
)
# Each signal applies once the days since the last purchase reach this multiple of the customer's mean purchase gap.
SIGNAL_GAP_THRESHOLDS = {"OVERDUE": 1.5, "DUE_SOON": 0.8}


def build_purchase_history(orders: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Return one row per buyer with metrics that do not depend on the current date, plus any `extra_aggregates`."""
    per_customer = orders.filter("customer_id IS NOT NULL").groupBy("customer_id")
    return per_customer.agg(*cols(**HISTORY_AGGREGATES, **extra_aggregates)).filter(
        "order_count > 0"
    )


def purchase_signal(idle_days: str) -> str:
    """Return a SQL expression that classifies days since the last purchase against `gap_days`; null if either is null."""
    conditions = {
        name: f"{idle_days} >= {multiplier} * gap_days"
        for name, multiplier in SIGNAL_GAP_THRESHOLDS.items()
    }
    return first_label(
        {**conditions, "ON_TRACK": f"{idle_days} + gap_days IS NOT NULL"}
    )


def with_purchase_cadence(history: DataFrame, today: str) -> DataFrame:
    """Add recency, discount share, cancellation rate and purchase cadence as of the SQL date expression `today`.

    Gaps between consecutive purchase days sum to the span from first to last, so computing their mean needs no sort.
    """
    return history.select(
        *cols(
            "*",
            recency_days=f"datediff({today}, last_date)",
            discount_share=ratio("discounted_orders", "order_count"),
            cancel_rate=ratio("cancelled_orders", "placed_orders"),
            gap_days=f"int({divide_rounded('datediff(last_date, first_date)', 'purchase_days - 1')})",
            next_date="date_add(last_date, gap_days)",
            purchase_signal=purchase_signal("recency_days"),
        )
    )


def customer_metrics(history: DataFrame, today: date) -> DataFrame:
    """Derive the user-facing metrics from a purchase history."""
    return with_purchase_cadence(history, literal(today)).select(
        "customer_id",
        "first_date",
        "last_date",
        "recency_days",
        "order_count",
        "lifetime_value",
        "discount_share",
        "cancel_rate",
        "gap_days",
        "next_date",
        "purchase_signal",
    )


def customer_days(orders: DataFrame) -> DataFrame:
    """Aggregate orders per customer and day. Undated orders are grouped under a null date."""
    per_day = orders.filter("customer_id IS NOT NULL").groupBy(*_CUSTOMER_DAY_KEY)
    return per_day.agg(
        *cols(**{name: HISTORY_AGGREGATES[name] for name in _SUM_AGGREGATES})
    )


def compute_daily_deltas(old_orders: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Return the deltas to add to `customer_days` when `new_orders` replace `old_orders`."""
    retractions = customer_days(old_orders).select(
        *cols(*_CUSTOMER_DAY_KEY, **{name: f"-{name}" for name in _SUM_AGGREGATES})
    )
    return union_by_name(retractions, customer_days(new_orders))


def build_history_from_days(daily_totals: DataFrame) -> DataFrame:
    """Roll up `customer_days` totals into the result `build_purchase_history` gives for the underlying orders."""
    purchase_date = "IF(order_count > 0, order_date, NULL)"
    date_aggs = cols(
        first_date=f"min({purchase_date})",
        last_date=f"max({purchase_date})",
        purchase_days=f"count({purchase_date})",
    )
    return (
        daily_totals.groupBy("customer_id")
        .agg(*date_aggs, *cols(**_SUM_AGGREGATES))
        .filter("order_count > 0")
    )


def _filter_newer_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest incoming version of each order, unless the existing version is at least as recent."""
    combined = union_by_name(
        existing.select(*cols("*", is_new="false")),
        incoming.select(*cols("*", is_new="true")),
    )
    return (
        first_per_key(combined, ["order_id"], [*LATEST_VERSION_ORDER, "is_new"])
        .filter("is_new")
        .drop("is_new")
    )


def apply_order_changes(versions: DataFrame, warehouse: Warehouse) -> None:
    """Upsert order versions and recompute the full history of each changed order's current and previous customer.

    Histories are recomputed from stored daily totals, so even the walk-in customer, who appears in every batch, costs
    one row per calendar day rather than one per order. Duplicate and stale versions are ignored.

    The orders table is committed last and records the matching versions of the two derived tables. Each increment
    builds on those versions, so partial writes from an interrupted run are rolled back even if the retry batches the
    rows differently.
    """
    orders_table = warehouse.table("customer_metric_orders", keys=["order_id"])
    days_table, history_table = (
        warehouse.table(name, ["customer_id"])
        for name in ("customer_days", "customer_metrics")
    )
    days_version, history_version = (
        orders_table.state["reflected_in"] if orders_table.exists else (0, 0)
    )
    stored_columns = (
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "is_purchase",
        "total",
        "total_discount",
    )
    incoming = with_measures(versions).select(*VERSION_COLUMNS, *stored_columns)
    # Look up existing rows once and stage them. The initial load has none, so its deltas are already the totals.
    is_initial_load = not days_version
    matched = orders_table.read_keys_of(incoming)
    with (
        nullcontext(matched) if is_initial_load else staged(matched)
    ) as existing, staged(_filter_newer_versions(incoming, existing)) as changed:
        with staged(
            compute_daily_deltas(semi_join(existing, changed, "order_id"), changed)
        ) as deltas:
            totals = (
                union_by_name(days_table.read_keys_of(deltas, days_version), deltas)
                .groupBy(*_CUSTOMER_DAY_KEY)
                .agg(*cols(**_SUM_AGGREGATES))
            )
            with (
                nullcontext(deltas) if is_initial_load else staged(totals)
            ) as daily_totals:
                run_concurrently(
                    versions.sparkSession,
                    lambda: days_table.upsert(
                        daily_totals.filter("placed_orders > 0"),
                        deltas,
                        onto=days_version,
                    ),
                    lambda: history_table.upsert(
                        build_history_from_days(daily_totals),
                        deltas,
                        onto=history_version,
                    ),
                )
        orders_table.upsert(
            changed, reflected_in=[days_table.version, history_table.version]
        )


def customer_metrics_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    cutoffs: Sequence[datetime] | None = None,
) -> DataFrame:
    """Incrementally refresh customer metrics, recomputing only the customers whose orders changed.

    New versions are applied in increments ending at `cutoffs`, which default to `get_catch_up_cutoffs(today)`. Recency
    is derived at read time, so it stays correct for unchanged customers.
    """
    warehouse = Warehouse(spark, out_dir)

    def apply_batch(versions: DataFrame, _batch_id: int) -> None:
        projected = versions.select(*VERSION_COLUMNS, *_ORDER_COLUMNS)
        with staged_increments(
            projected,
            "loaded_at",
            get_catch_up_cutoffs(today) if cutoffs is None else cutoffs,
        ) as increments:
            for increment in increments:
                apply_order_changes(increment, warehouse)

    consume_feed(
        Feeds(spark, data_dir),
        "order_versions",
        apply_batch,
        warehouse.progress_folder("customer_metrics"),
    )
    return customer_metrics(warehouse.read("customer_metrics"), today)
