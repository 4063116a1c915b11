"""Product returns. The shop system records refunds at order level, so they are allocated across the order's SKUs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import (
    MONEY_TYPE,
    divide_rounded,
    array_sum,
    money_total,
    ratio,
    total,
)
from tallyhouse.functions.dates import month_start_of
from tallyhouse.functions.expressions import cols, non_null_elements, first_label
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import (
    NOT_CANCELLED,
    SOLD_LINE_FIELDS,
    deduplicate_by_order_code,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse

RETURN_RATE_THRESHOLDS = {"review_supplier": 0.10, "investigate": 0.05}


def join_returns_to_orders(
    returns: DataFrame, orders: DataFrame, *extra_columns: str
) -> DataFrame:
    """Inner-join non-cancelled returns to orders, adding the order's ID, month, `paid_lines` and `extra_columns`."""
    paid_lines = "filter(line_items, l -> l.amount > 0 AND l.sku IS NOT NULL)"
    order_lookup = orders.select(
        *cols(
            "order_code",
            "order_id",
            "order_month",
            *extra_columns,
            paid_lines=paid_lines,
        )
    )
    return lookup_join(
        returns.filter(NOT_CANCELLED),
        deduplicate_by_order_code(order_lookup),
        "order_code",
        "inner",
    )


def allocate_refunds(matched_returns: DataFrame) -> DataFrame:
    """Allocate refunds pro rata, rounded to the cent, producing one row per return and paid SKU."""
    lines = matched_returns.select(
        *cols("*", paid=array_sum("paid_lines.amount"))
    ).selectExpr("*", "inline(paid_lines)")
    per_sku = lines.groupBy(
        "return_id", "sku", "order_id", "return_date", "reason", "total_amount", "paid"
    )
    refund_cents = divide_rounded(
        "100 * coalesce(total_amount, 0) * sum(amount)", "paid"
    )
    refunds = per_sku.agg(
        *cols(
            sold_quantity=total("quantity"),
            refund=f"CAST({refund_cents} * 0.01 AS {MONEY_TYPE})",
        )
    )
    return refunds.drop("total_amount", "paid")


def return_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each refund across its order's SKUs in proportion to the amount paid. Free gifts are excluded."""
    lake = Lake(spark, data_dir, line_items=SOLD_LINE_FIELDS)
    return allocate_refunds(join_returns_to_orders(lake.returns, lake.orders)).drop(
        "reason"
    )


def monthly_return_rates(
    matched_returns: DataFrame, sales_orders: DataFrame
) -> DataFrame:
    """Compute the share of each month's sales orders that were returned, by return month."""
    order_counts = sales_orders.groupBy("order_month").agg(
        *cols(order_count="count(*)")
    )
    cohort_returns = matched_returns.filter("scope_sales").groupBy(
        *cols("order_month", return_month=month_start_of("return_date"))
    )
    cohort_returns = cohort_returns.agg(
        *cols(
            returned_orders="count(DISTINCT order_id)",
            refund=money_total("total_amount"),
        )
    )
    return cohort_returns.join(order_counts, "order_month").select(
        *cols("*", return_rate=ratio("returned_orders", "order_count"))
    )


def return_cohort_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report return rates for each monthly cohort of sales orders, by return month."""
    lake = Lake(spark, data_dir)
    matched_returns = join_returns_to_orders(
        lake.returns, lake.channel_orders, "scope_sales"
    )
    return monthly_return_rates(matched_returns, lake.sales_orders)


def sku_return_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_orders: int = 3,
) -> DataFrame:
    """Compute each SKU's return rate and top return reason, and publish return rates by order and return month."""
    lake = Lake(spark, data_dir, line_items=SOLD_LINE_FIELDS)
    matched_returns = stage(
        join_returns_to_orders(lake.returns, lake.channel_orders, "scope_sales")
    )
    Warehouse(spark, out_dir).publish(
        "monthly_return_rates", monthly_return_rates(matched_returns, lake.sales_orders)
    )

    sku_orders = lake.sales_orders.selectExpr(
        f"explode(array_distinct({non_null_elements('line_items.sku')})) AS sku"
    )
    sku_orders = (
        sku_orders.groupBy("sku")
        .agg(*cols(sold_orders="count(*)"))
        .filter(f"sold_orders >= {int(min_orders)}")
    )
    sku_returns = (
        allocate_refunds(matched_returns)
        .groupBy(*cols("sku", reason="coalesce(reason, 'unknown')"))
        .agg(*cols(returns="count(*)", refund="sum(refund)"))
        .groupBy("sku")
        .agg(
            *cols(
                return_count="sum(returns)",
                refund=money_total("refund"),
                top_reason="min_by(reason, struct(-returns, reason))",
            )
        )
    )
    return sku_orders.join(sku_returns, "sku").select(
        *cols(
            "sku",
            "sold_orders",
            "return_count",
            "refund",
            return_rate=ratio("return_count", "sold_orders"),
            top_reason="top_reason",
            advice=first_label(
                {
                    name: f"return_rate > {rate}"
                    for name, rate in RETURN_RATE_THRESHOLDS.items()
                },
                "monitor",
            ),
        )
    )
