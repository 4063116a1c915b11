"""Customer growth, retention and churn over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import money_total, total
from tallyhouse.functions.dates import local_date, month_start_of, in_period
from tallyhouse.functions.expressions import cols, first_label, literal, over
from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import union_by_name
from tallyhouse.periods import (
    DEFAULT_TODAY,
    Period,
    closed_months,
    month_start,
    reporting_years,
)
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse

from .metrics import build_purchase_history, purchase_signal, with_purchase_cadence
from .segments import ACTIVE_DAYS, CHURN_DAYS, VALUE_GROUP

STATUS_BY_IDLE_DAYS = first_label(
    {
        "ACTIVE": f"coalesce(idle_days, 0) <= {ACTIVE_DAYS}",
        "AT_RISK": f"idle_days <= {CHURN_DAYS}",
    },
    "CHURNED",
)
REACTIVATION_GAP_DAYS = 30
GAP_BAND_UPPER_BOUNDS = {"1-7": 7, "8-14": 14, "15-30": 30, "31-60": 60, "61-90": 90}
ROLLING_DAYS = 30
# HyperLogLog sketches with 2^13 buckets have a standard error of about 1.1%.
HLL_PRECISION_BITS = 13


def _month_ends(start_date: str, end_date: str, period: Period) -> str:
    """Return a SQL array of month-end dates for the months from `start_date` to `end_date`, clipped to `period`."""
    start = f"greatest({month_start_of(start_date)}, {literal(period.first)})"
    stop = f"least({end_date}, {literal(period.last)})"
    return f"transform(IF({start} <= {stop}, sequence({start}, {stop}, INTERVAL 1 MONTH), NULL), m -> last_day(m))"


def count_month_end_statuses(lake: Lake, today: date) -> DataFrame:
    """Count retail customers by closed month, month-end status and value group.

    A month's last purchase determines a customer's status until their next month with a purchase. Customers with the
    same validity interval are pre-aggregated before the intervals are exploded into months.
    """
    monthly = lake.orders.filter("is_purchase").groupBy("customer_id", "order_month")
    monthly = monthly.agg(
        *cols(
            last_date="max(order_date)", orders="count(*)", spent=money_total("total")
        )
    )
    intervals = monthly.join(lake.retail_customer_ids, "customer_id").select(
        *cols(
            "last_date",
            holds_until=f"lead(order_month) {over(['customer_id'], ['order_month'])} - 1",
            order_count=f"sum(orders) {over(['customer_id'])}",
            lifetime_value=f"sum(spent) {over(['customer_id'])}",
        )
    )
    status_counts = (
        intervals.groupBy(*cols("last_date", "holds_until", value_group=VALUE_GROUP))
        .count()
        .selectExpr(
            "*",
            f"explode({_month_ends('last_date', 'holds_until', closed_months(today))}) AS month_end",
        )
        .selectExpr("*", "datediff(month_end, last_date) AS idle_days")
        .groupBy(*cols("month_end", status=STATUS_BY_IDLE_DAYS), "value_group")
        .agg(*cols(customer_count="sum(count)"))
    )
    return status_counts.select(
        *cols("*", base_count=f"sum(customer_count) {over(['month_end'])}")
    )


def retention_waterfall(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Count active, at-risk and churned retail customers as of the end of each closed month."""
    return count_month_end_statuses(Lake(spark, data_dir), today)


def status_timeline(buyers: DataFrame, today: date) -> DataFrame:
    """Return a status per buyer and closed month since their first purchase, based on their last purchase as of today."""
    month_ends = _month_ends("first_date", literal(today), closed_months(today))
    return buyers.selectExpr("*", f"explode({month_ends}) AS month_end").select(
        *cols(
            "customer_id",
            "month_end",
            idle_days="IF(last_date <= month_end, datediff(month_end, last_date), NULL)",
            status=STATUS_BY_IDLE_DAYS,
            is_new="last_day(first_date) = month_end",
            purchase_signal=purchase_signal("idle_days"),
        )
    )


def customer_status_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Build the customer-by-month table for dashboards. For point-in-time statuses, see `retention_waterfall`."""
    lake = Lake(spark, data_dir)
    buyers = with_purchase_cadence(
        build_purchase_history(lake.orders), literal(today)
    ).join(lake.customers, "customer_id", "left_semi")
    return Warehouse(spark, out_dir).publish(
        "customer_status_snapshots", status_timeline(buyers, today)
    )


def customer_days(channel_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per known customer and order date, with the days since their previous sales order.

    Only a day's first sales order can follow a long gap, so orders are aggregated to daily grain, which leaves few rows
    per customer.
    """
    first_sale = (
        "min(IF(scope_sales, struct(created_on, order_id, is_active, net), NULL))"
    )
    daily = channel_orders.filter("order_date IS NOT NULL").groupBy(
        "customer_id", "order_date"
    )
    daily = daily.agg(
        *cols(
            purchases="count_if(is_purchase)",
            on_consumer_channel="bool_or(scope_sales AND channel_format <> 'B2B')",
            first_sale=first_sale,
        )
    )
    sale_date = "IF(first_sale IS NULL, NULL, order_date)"
    window = over(["customer_id"], ["order_date"])
    return daily.join(
        customers.select("customer_id", "customer_type"), "customer_id"
    ).select(
        *cols(
            "customer_id",
            "order_date",
            "first_sale.is_active",
            "first_sale.net",
            is_retail="on_consumer_channel AND customer_type = 'RETAIL'",
            gap_days=f"datediff({sale_date}, lag({sale_date}) IGNORE NULLS {window})",
            order_count=f"sum(purchases) {over(['customer_id'])}",
            last_date=f"max(IF(purchases > 0, order_date, NULL)) {over(['customer_id'])}",
        )
    )


def build_gap_histogram(daily_activity: DataFrame) -> DataFrame:
    """Build a histogram of the days between each customer's consecutive sales order dates."""
    band = first_label(
        {
            name: f"gap_days <= {upper_bound}"
            for name, upper_bound in GAP_BAND_UPPER_BOUNDS.items()
        },
        "91+",
    )
    return (
        daily_activity.filter("gap_days IS NOT NULL")
        .groupBy(*cols(gap_band=band))
        .agg(
            *cols(
                gaps="count(*)",
                customers="count(DISTINCT customer_id)",
                mean_days="avg(gap_days)",
            )
        )
    )


def purchase_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the gaps between customers' consecutive order dates by length, to help schedule reorder reminders."""
    lake = Lake(spark, data_dir)
    return build_gap_histogram(customer_days(lake.channel_orders, lake.customers))


def compute_monthly_growth(
    daily_activity: DataFrame, customers: DataFrame, today: date
) -> DataFrame:
    """Return growth metrics for each month of the reporting years, including months with no activity."""
    is_reactivated = f"is_active AND gap_days > {REACTIVATION_GAP_DAYS}"
    monthly_activity = daily_activity.groupBy(
        *cols("customer_id", period_month=month_start_of("order_date"))
    ).agg(
        *cols(
            buyers="bool_or(is_retail)",
            repeat_buyers="bool_or(is_retail AND order_count >= 2)",
            reactivated=f"bool_or({is_reactivated})",
            reactivated_revenue=total("net", is_reactivated),
        )
    )
    churned = daily_activity.filter(
        f"order_date = last_date AND datediff({literal(today)}, last_date) > {CHURN_DAYS}"
    )
    period = Period(reporting_years(today).first, month_start(today))
    month_spine = f"explode(sequence({literal(period.first)}, {literal(period.last)}, INTERVAL 1 MONTH))"
    events = union_by_name(
        monthly_activity,
        churned.select(
            *cols(
                period_month=month_start_of(f"date_add(last_date, {CHURN_DAYS})"),
                churned="true",
            )
        ),
        customers.select(
            *cols(
                period_month=month_start_of(local_date("created_on")), acquired="true"
            )
        ),
        daily_activity.sparkSession.sql(f"SELECT {month_spine} AS period_month"),
    )
    counts = {
        name: f"count_if({name})"
        for name in ("acquired", "buyers", "repeat_buyers", "reactivated")
    }
    return (
        events.filter(in_period("period_month", period))
        .groupBy("period_month")
        .agg(
            *cols(
                **counts,
                reactivated_revenue=money_total("reactivated_revenue"),
                churned="count_if(churned)",
            )
        )
        .selectExpr("*", "acquired - churned AS net_growth")
    )


def customer_growth_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Count acquired, active, repeat, reactivated and churned customers per month, and write the order gap histogram."""
    lake = Lake(spark, data_dir)
    daily_activity = stage(customer_days(lake.channel_orders, lake.customers))
    Warehouse(spark, out_dir).publish(
        "order_gap_histogram", build_gap_histogram(daily_activity)
    )
    return compute_monthly_growth(daily_activity, lake.customers, today)


def active_customers_approx(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Estimate distinct buyers over a trailing 30-day window for each day, per channel format and across all formats.

    Each order is added to a daily HyperLogLog sketch once; the rolling windows only merge those sketches.
    """
    period = reporting_years(today)
    purchases = Lake(spark, data_dir).sales_orders.filter("is_purchase")
    daily = purchases.groupBy("order_date", "channel_format").agg(
        *cols(
            orders="count(*)",
            sketch=f"hll_sketch_agg(customer_id, {HLL_PRECISION_BITS})",
        )
    )
    # Explode each day forward over the window length, so that days without orders also get a row.
    gap_filled = (
        daily.selectExpr(
            "order_date",
            "orders",
            "sketch",
            "explode(array(channel_format, 'ALL')) AS channel_format",
        )
        .selectExpr("*", f"explode(sequence(0, {ROLLING_DAYS - 1})) AS days_later")
        .groupBy(
            *cols(report_date="date_add(order_date, days_later)"), "channel_format"
        )
        .agg(
            *cols(
                orders=total("orders", "days_later = 0"),
                sketch="hll_union_agg(IF(days_later = 0, sketch, NULL))",
            )
        )
    )
    window = over(
        ["channel_format"],
        ["unix_date(report_date)"],
        f"RANGE {ROLLING_DAYS - 1} PRECEDING",
    )
    rolling_metrics = cols(
        order_count=f"sum(orders) {window}",
        buyers=f"hll_sketch_estimate(hll_union_agg(IF(orders > 0, sketch, NULL)) {window})",
    )
    return gap_filled.select("report_date", "channel_format", *rolling_metrics).filter(
        in_period("report_date", period)
    )
