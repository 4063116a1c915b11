"""Channel profitability, marketplace take rate and marketing ROI reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.finance.orders import (
    CHANNEL_PROFIT,
    GROSS_PROFIT,
    cogs_by_code,
    with_subset_amounts,
    fees_by_code,
    with_order_amounts,
)
from tallyhouse.functions.arithmetic import (
    money_total,
    ratio,
    round_money_for_comparison,
    total,
)
from tallyhouse.functions.dates import in_period
from tallyhouse.functions.expressions import cols, first_label
from tallyhouse.ingest.entities import advertising_ratios
from tallyhouse.model.lake import Lake
from tallyhouse.periods import DEFAULT_TODAY, Period, trailing_days
from tallyhouse.workbooks.marketing_spend import parse_spend_rows

IS_DATED_SALE = "scope_sales AND is_active AND order_date IS NOT NULL"
BRIDGE_STEPS = {
    "gross": "total + coalesce(total_discount, 0)",
    "discount": "-total_discount",
    "tax": "-total_tax",
    "cogs": "-cogs",
    "fees": "fees",
    "profit": CHANNEL_PROFIT,
}


def channel_profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a signed bridge from gross revenue to channel profit per channel and month, for orders with known costs."""
    lake = Lake(spark, data_dir).with_orders_at_hand()
    orders = with_order_amounts(
        lake.channel_orders, cogs_by_code(lake), fees_by_code(lake)
    )
    monthly = orders.filter(
        f"{IS_DATED_SALE} AND {CHANNEL_PROFIT} IS NOT NULL"
    ).groupBy("source_code", "order_month")
    monthly = monthly.agg(
        *cols(
            **{
                step: f"double({total(amount)})"
                for step, amount in BRIDGE_STEPS.items()
            }
        )
    )
    stack_args = ", ".join(
        f"{step_no}, '{step}', {step}" for step_no, step in enumerate(BRIDGE_STEPS, 1)
    )
    return monthly.selectExpr(
        "source_code",
        "order_month",
        f"stack({len(BRIDGE_STEPS)}, {stack_args}) AS (step_no, step, amount)",
        f"{round_money_for_comparison('profit')} < 0 AS is_loss",
    )


def marketplace_take_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fees and payouts as a share of settled orders' gross revenue, per channel and month."""
    lake = Lake(spark, data_dir).with_orders_at_hand()
    settled = with_order_amounts(lake.channel_orders, fees_by_code(lake)).filter(
        f"{IS_DATED_SALE} AND fees IS NOT NULL"
    )
    return settled.groupBy("source_code", "order_month").agg(
        *cols(
            settled_orders="count(*)",
            gross_revenue=money_total("gross"),
            charged=f"-{total('fees')}",
            paid_out=total("settlement"),
            fee_rate=ratio("charged", "gross_revenue"),
            payout_rate=ratio("paid_out", "gross_revenue"),
        )
    )


def marketing_roi(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY, days: int = 30
) -> DataFrame:
    """Compare marketing spend with revenue and gross profit per channel, for the trailing `days` and the prior period."""
    lake = Lake(spark, data_dir).with_orders_at_hand()
    recent = trailing_days(today, days)

    def aggregate_by_period(
        df: DataFrame, date_col: str, **aggregates: str
    ) -> DataFrame:
        period = first_label(
            {
                "recent": in_period(date_col, recent),
                "prior": in_period(date_col, recent.previous()),
            }
        )
        labelled = df.select(*cols("*", period_name=period)).filter(
            "period_name IS NOT NULL AND source_code IS NOT NULL"
        )
        return labelled.groupBy("source_code", "period_name").agg(*cols(**aggregates))

    spend = aggregate_by_period(
        parse_spend_rows(lake.raw("sheet_rows"), lake.settings, today),
        "spend_date",
        spend="sum(amount)",
        click_count="sum(click_count)",
        impressions="sum(impressions)",
    )
    active_orders = lake.placed_in(
        Period(recent.previous().first, recent.last)
    ).sales_orders.filter("is_active")
    orders = with_subset_amounts(active_orders, lake, cogs_by_code)
    revenue = aggregate_by_period(
        orders,
        "order_date",
        net=money_total("net"),
        gross_profit=f"sum({GROSS_PROFIT})",
    )
    return spend.join(revenue, ["source_code", "period_name"], "left").select(
        *cols(
            "source_code",
            "period_name",
            "spend",
            "coalesce(net, 0) AS revenue",
            "gross_profit",
        ),
        *cols(
            roas=ratio("revenue", "spend"),
            profit_per_spend=ratio("gross_profit", "spend"),
            **advertising_ratios(),
        ),
    )
