"""Metric definitions and their source models. Rates and shares are fractions; `_pct` metrics are percentages."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.finance.orders import (
    CHANNEL_PROFIT,
    GROSS_PROFIT,
    cogs_by_code,
    with_subset_amounts,
    fees_by_code,
)
from tallyhouse.functions.arithmetic import money_total, ratio
from tallyhouse.functions.expressions import cols, literal
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import ORDER_SORT_COLUMNS, deduplicate_by_order_code
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.picking import first_per_key
from tallyhouse.periods import Period
from tallyhouse.workbooks.targets import validate_targets, expand_target_cycles


class Model(NamedTuple):
    """A source table for measures, defined by a loader and a date column. The loader need only cover the given period."""

    rows: Callable[[Lake, Period], DataFrame]
    day: str
    needs_all_orders: bool = True


class Measure(NamedTuple):
    """An aggregate over a model's rows in a reporting window. It may use `window_start` and defaults to `when_empty`."""

    model: str
    aggregate: str
    when_empty: str = "0"


class Formula(NamedTuple):
    """A metric derived from other metrics after aggregation, so that ratios are never summed."""

    inputs: tuple[str, ...]
    expression: str


def _load_sales_orders(lake: Lake, period: Period) -> DataFrame:
    return lake.placed_in(period).sales_orders


def _load_first_purchases(lake: Lake, _period: Period) -> DataFrame:
    first_purchases = first_per_key(
        lake.channel_orders.filter("is_purchase"), ["customer_id"], ORDER_SORT_COLUMNS
    )
    return first_purchases.join(lake.customers, "customer_id", "left_semi")


def _load_customer_orders(lake: Lake, period: Period) -> DataFrame:
    first_purchase_dates = _load_first_purchases(lake, period).selectExpr(
        "customer_id", "order_date AS first_date"
    )
    return lookup_join(
        _load_sales_orders(lake, period), first_purchase_dates, "customer_id", "inner"
    )


def _load_costed_orders(lake: Lake, period: Period) -> DataFrame:
    active_orders = _load_sales_orders(lake, period).filter("is_active")
    return with_subset_amounts(active_orders, lake, cogs_by_code, fees_by_code).filter(
        "cogs IS NOT NULL"
    )


def _load_sales_returns(lake: Lake, _period: Period) -> DataFrame:
    sales_orders = deduplicate_by_order_code(lake.channel_orders).filter("scope_sales")
    sales_orders = sales_orders.select(
        "order_code", "source_code", "channel_format", "branch_code"
    )
    return lookup_join(
        lake.returns.filter("status = 'returned'"), sales_orders, "order_code", "inner"
    )


def _load_revenue_targets(lake: Lake, period: Period) -> DataFrame:
    cycles = expand_target_cycles(validate_targets(lake.raw("sheet_rows")))
    gmv_targets = cycles.filter(
        "cycle_type = 'monthly' AND metric = 'gmv' AND staff = 'ALL' AND sku = 'ALL'"
    )
    overlapping = gmv_targets.filter(
        f"cycle_end >= {literal(period.first)} AND cycle_start <= {literal(period.last)}"
    )
    return overlapping.select(
        *cols(
            "target_value",
            branch_code="branch",
            day="explode(sequence(cycle_start, cycle_end))",
        )
    )


MODELS = {
    "orders": Model(_load_sales_orders, "order_date", needs_all_orders=False),
    "customer_orders": Model(_load_customer_orders, "order_date"),
    "first_purchases": Model(_load_first_purchases, "order_date"),
    "costed_orders": Model(_load_costed_orders, "order_date"),
    "returns": Model(_load_sales_returns, "return_date"),
    "targets": Model(_load_revenue_targets, "day", needs_all_orders=False),
}

_IS_RETURNING = "is_active AND first_date < window_start"
_MONTH_ELAPSED_FRACTION = "day(window_end) / day(last_day(window_end))"
_DAYS_LEFT = "greatest(datediff(last_day(window_end), window_end), 1)"

METRICS: dict[str, Measure | Formula] = {
    # Sales
    "net_sales": Measure("orders", money_total("net", "is_active")),
    "gross_revenue": Measure("orders", money_total("gross", "is_active")),
    "discount_amount": Measure("orders", money_total("total_discount", "is_active")),
    "orders_count": Measure("orders", "count(*)"),
    "active_orders_count": Measure("orders", "count_if(is_active)"),
    "cancelled_orders": Measure("orders", "count_if(NOT is_active)"),
    "return_count": Measure("returns", "count(*)"),
    "aov": Formula(
        ("net_sales", "active_orders_count"),
        f"coalesce({ratio('net_sales', 'active_orders_count')}, 0)",
    ),
    "discount_rate": Formula(
        ("discount_amount", "gross_revenue"), ratio("discount_amount", "gross_revenue")
    ),
    # Month-to-date pacing against the target in effect on the window's last day
    "gmv_target": Measure(
        "targets",
        "sum(target_value) FILTER (WHERE day = window_end)",
        when_empty="NULL",
    ),
    "gmv_month_end_forecast": Formula(
        ("gross_revenue",), ratio("gross_revenue", _MONTH_ELAPSED_FRACTION)
    ),
    "gmv_pace_index": Formula(
        ("gmv_month_end_forecast", "gmv_target"),
        ratio("gmv_month_end_forecast", "gmv_target"),
    ),
    "gmv_required_daily_run_rate": Formula(
        ("gross_revenue", "gmv_target"),
        ratio("gmv_target - least(gross_revenue, gmv_target)", _DAYS_LEFT),
    ),
    # Customers
    "new_customers": Measure("first_purchases", "count(*)"),
    "returning_customers": Measure(
        "customer_orders", f"count(DISTINCT IF({_IS_RETURNING}, customer_id, NULL))"
    ),
    "net_sales_returning_customers": Measure(
        "customer_orders", money_total("net", _IS_RETURNING)
    ),
    "new_customer_orders": Measure(
        "customer_orders", "count_if(first_date = order_date)"
    ),
    "returning_customer_orders": Measure(
        "customer_orders", "count_if(first_date <> order_date)"
    ),
    "returning_share": Formula(
        ("net_sales_returning_customers", "net_sales"),
        ratio("net_sales_returning_customers", "net_sales"),
    ),
    # Finance, limited to orders with known COGS
    "gross_profit": Measure("costed_orders", f"sum({GROSS_PROFIT})", when_empty="NULL"),
    "channel_net_profit": Measure(
        "costed_orders", f"sum({CHANNEL_PROFIT})", when_empty="NULL"
    ),
    "net_sales_with_cogs": Measure("costed_orders", money_total("net")),
    "orders_with_cogs": Measure("costed_orders", "count(*)"),
    "gross_margin_pct": Formula(
        ("gross_profit", "net_sales_with_cogs"),
        f"100 * {ratio('gross_profit', 'net_sales_with_cogs')}",
    ),
    "cogs_coverage_pct": Formula(
        ("orders_with_cogs", "active_orders_count"),
        f"100 * {ratio('orders_with_cogs', 'active_orders_count')}",
    ),
    # Freshness
    "last_order_at": Measure("orders", "max(created_on)", when_empty="NULL"),
}
