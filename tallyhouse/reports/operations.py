"""Operational reports: receivables aging, fulfillment SLAs and time to cancellation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import money_total, ratio
from tallyhouse.functions.dates import (
    hours_between,
    local_date,
    month_start_of,
    seconds_between,
)
from tallyhouse.functions.expressions import cols, first_label, is_true, literal, is_in
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.model.lake import Lake
from tallyhouse.operators.picking import first_per_key
from tallyhouse.periods import DEFAULT_TODAY, end_of_day
from tallyhouse.star.facts import FIRST_SHIPPED_AT
from tallyhouse.star.transitions import (
    IS_SNAPSHOT,
    SNAPSHOT_ORDER,
    extract_status_transitions,
)

NON_RECEIVABLE_STATUSES = ("paid", "refunded", "pending")
AGING_BUCKET_MAX_DAYS = {"0-7": 7, "8-14": 14, "15-30": 30}
CLOSED_STATUSES = ("completed", "archived")
SHIPPING_TARGET_HOURS = (4, 12, 24)
OVERDUE_HOURS = (24, 48)
CANCELLATION_BUCKET_HOURS = (1, 24, 72)


def receivables_aging(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Aggregate unpaid B2B orders by debtor and aging bucket. Partially paid orders count in full until settled."""
    is_receivable = f"NOT {is_true(is_in('payment_status', NON_RECEIVABLE_STATUSES))}"
    orders = Lake(spark, data_dir).scoped_orders
    receivables = orders.filter(
        f"scope_b2b AND is_active AND order_date IS NOT NULL AND {is_receivable}"
    )
    age_days = f"datediff({literal(today)}, order_date)"
    bucket = first_label(
        {name: f"{age_days} <= {days}" for name, days in AGING_BUCKET_MAX_DAYS.items()},
        "31+",
    )
    return receivables.groupBy(
        *cols(debtor=f"IF(is_known, string(customer_id), '{UNKNOWN}')", age_band=bucket)
    ).agg(
        *cols(
            order_count="count(*)",
            outstanding=money_total("net"),
            oldest_days=f"max({age_days})",
        )
    )


def fulfillment_sla(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Compute time to ship, delivery rate and overdue open orders by month and carrier of the first shipment.

    The exact median is cheap because it is computed from counts per whole hour, which have low cardinality.
    """
    first_carrier = "get(shipments.carrier, int(array_position(shipments.shipped_on, shipped_at)) - 1)"
    is_open = f"NOT {is_true(is_in('status', CLOSED_STATUSES))}"
    orders = Lake(spark, data_dir).orders.filter("is_active AND order_date IS NOT NULL")
    order_durations = orders.select(
        *cols(
            "*",
            shipped_at=FIRST_SHIPPED_AT,
            carrier=f"IF(shipped_at IS NULL, 'unshipped', coalesce({first_carrier}, 'unknown'))",
            ship_hours=hours_between("created_on", "shipped_at"),
            open_hours=f"IF({is_open}, {hours_between('created_on', literal(end_of_day(today)))}, NULL)",
        )
    )
    return order_durations.groupBy("order_month", "carrier").agg(
        *cols(
            order_count="count(*)",
            **{
                f"under_{hours}h": f"count_if(ship_hours < {hours})"
                for hours in SHIPPING_TARGET_HOURS
            },
            median_ship_hours="median(ship_hours)",
            same_day_rate=ratio(
                f"count_if({local_date('shipped_at')} = order_date)", "count(*)"
            ),
            delivered_rate=ratio(
                "count_if(array_contains(shipments.status, 'received'))", "count(*)"
            ),
            mean_complete_hours=f"avg({hours_between('created_on', 'completed_on')})",
            **{
                f"open_{hours}h": f"count_if(open_hours > {hours})"
                for hours in OVERDUE_HOURS
            },
        )
    )


def cancellation_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time from an order's first snapshot to its cancellation, by month.

    Late cancellations waste packing and shipping costs.
    """
    snapshots = Lake(spark, data_dir).raw("order_versions").filter(IS_SNAPSHOT)
    events = extract_status_transitions(
        first_per_key(snapshots, ["order_id", "event_id"], SNAPSHOT_ORDER)
    )
    cancellations = events.groupBy("order_id").agg(
        *cols(
            cancelled_at="min(event_at) FILTER (WHERE transition = 'cancelled')",
            hours=f"{seconds_between('min(event_at)', 'cancelled_at')} / 3600",
        )
    )
    by_month = cancellations.dropna().groupBy(
        *cols(cancel_month=month_start_of(local_date("cancelled_at")))
    )
    bucket_counts = {
        f"within_{hours}h": f"count_if(hours <= {hours})"
        for hours in CANCELLATION_BUCKET_HOURS
    }
    return by_month.agg(
        *cols(cancelled_orders="count(*)", **bucket_counts, mean_hours="avg(hours)")
    )
