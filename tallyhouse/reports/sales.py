"""Sales overview reports: health score, intraday sales, and order volume by weekday and hour."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.customers.metrics import PURCHASE_DATE
from tallyhouse.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    money_total,
    ratio,
    compare_ratio,
    total,
)
from tallyhouse.functions.dates import local_hour, in_period
from tallyhouse.functions.expressions import (
    FRAME_TO_CURRENT_ROW,
    cols,
    first_label,
    literal,
    over,
)
from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import union_by_name
from tallyhouse.periods import DEFAULT_TODAY, trailing_days

# Each maps a score to the minimum growth rate or returning-customer share required for it.
GROWTH_POINTS = {25: 0.05, 20: 0, 15: -0.10, 8: -0.25}
LOYALTY_POINTS = {25: 0.50, 20: 0.35, 12: 0.20}


def _growth_predicate(current: str, previous: str, comparison: str, rate: float) -> str:
    return compare_ratio(f"{current} - {previous}", previous, comparison, rate)


def _growth_points(current: str, previous: str, thresholds: Mapping[int, float]) -> str:
    return first_label(
        {
            score: _growth_predicate(current, previous, ">=", rate)
            for score, rate in thresholds.items()
        },
        0,
    )


def _order_value_points() -> str:
    """Score the change in average order value. Stable scores highest, as a spike usually means fewer small orders."""
    current = "net_now * orders_before"
    previous = "net_before * greatest(orders_now, 1)"
    score_conditions = {
        12: "net_before = 0",
        20: _growth_predicate(current, previous, ">", 0.15),
        25: _growth_predicate(current, previous, ">=", -0.05),
        15: _growth_predicate(current, previous, ">=", -0.15),
    }
    return first_label(score_conditions, 5)


def sales_health_score(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Score the last seven days of retail sales from 0 to 100 on revenue, orders, loyalty and order value."""
    lake = Lake(spark, data_dir)
    week = trailing_days(today, 7)
    is_eligible = "is_active AND scope_sales AND channel_format <> 'B2B'"
    week_filters = {
        "now": in_period("order_date", week),
        "before": in_period("order_date", week.previous()),
    }
    per_customer = lake.channel_orders.groupBy("customer_id").agg(
        *cols(
            first_date=f"min({PURCHASE_DATE})",
            **{
                f"net_{name}": total("net", f"{is_eligible} AND {in_week}")
                for name, in_week in week_filters.items()
            },
            **{
                f"orders_{name}": f"count_if({is_eligible} AND {in_week})"
                for name, in_week in week_filters.items()
            },
        )
    )
    retail_customers = per_customer.join(
        lake.customers.filter("customer_type <> 'RETAIL'"), "customer_id", "left_anti"
    )
    is_buyer = "orders_now > 0 AND customer_id IS NOT NULL"
    totals = retail_customers.agg(
        *cols(
            **{f"net_{name}": money_total(f"net_{name}") for name in week_filters},
            **{f"orders_{name}": total(f"orders_{name}") for name in week_filters},
            returning_share=ratio(
                f"count_if({is_buyer} AND first_date < {literal(week.first)})",
                f"count_if({is_buyer})",
            ),
        )
    )
    return totals.select(
        *cols(
            revenue_score=_growth_points("net_now", "net_before", GROWTH_POINTS),
            orders_score=_growth_points("orders_now", "orders_before", GROWTH_POINTS),
            returning_share="returning_share",
            loyalty_score=first_label(
                {
                    score: f"returning_share >= {threshold}"
                    for score, threshold in LOYALTY_POINTS.items()
                },
                5,
            ),
            aov_score=_order_value_points(),
            health_score="revenue_score + orders_score + loyalty_score + aov_score",
        )
    )


def intraday_sales(hourly_sales: DataFrame) -> DataFrame:
    """Return all 24 hours of each day with sales, with cumulative revenue for that day and the previous day."""
    hour_spine = (
        hourly_sales.select("sale_date")
        .distinct()
        .selectExpr("sale_date", "explode(sequence(0, 23)) AS sale_hour")
    )
    gap_filled = (
        union_by_name(hourly_sales, hour_spine)
        .groupBy("sale_date", "sale_hour")
        .agg(
            *cols(
                order_count=total("order_count"), net_revenue=money_total("net_revenue")
            )
        )
    )
    running_total = f"CAST(sum(net_revenue) {over(['sale_date'], ['sale_hour'], FRAME_TO_CURRENT_ROW)} AS {MONEY_TOTAL_TYPE})"
    prior_day_window = over(
        ["sale_hour"],
        ["unix_date(sale_date)"],
        "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING",
    )
    return gap_filled.select(*cols("*", running_revenue=running_total)).select(
        *cols(
            "*",
            prior_day_running=f"coalesce(max(running_revenue) {prior_day_window}, 0)",
        )
    )


def orders_by_weekday_and_hour(hourly_sales: DataFrame) -> DataFrame:
    """Aggregate order count and net revenue by weekday and hour. Monday is day 1."""
    grouped = hourly_sales.groupBy(
        *cols("weekday(sale_date) + 1 AS weekday", "sale_hour")
    )
    return grouped.agg(
        *cols(order_count=total("order_count"), net_revenue=money_total("net_revenue"))
    )


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active sales orders by weekday and local hour, for shift planning and post scheduling."""
    sales = Lake(spark, data_dir).sales_orders.filter(
        "is_active AND order_date IS NOT NULL"
    )
    hourly_cols = cols(
        sale_date="order_date",
        sale_hour=local_hour("created_on"),
        order_count="1",
        net_revenue="net",
    )
    return orders_by_weekday_and_hour(sales.select(*hourly_cols))
