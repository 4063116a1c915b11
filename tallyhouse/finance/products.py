"""Cost and margin per product."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import (
    money_total,
    ratio,
    ratio_of_sums,
    round_for_comparison,
    round_money_for_comparison,
    total,
)
from tallyhouse.functions.dates import local_date, month_start_of
from tallyhouse.functions.expressions import cols, first_label, is_true, literal, over
from tallyhouse.model.catalogue import PACK_FIELDS
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import SOLD_LINE_FIELDS
from tallyhouse.operators.joins import lookup_join
from tallyhouse.periods import DEFAULT_TODAY, add_months
from tallyhouse.products.returns import allocate_refunds, join_returns_to_orders
from tallyhouse.products.sales import aggregate_monthly_sku_sales
from tallyhouse.sources.settings import Settings
from tallyhouse.star.products import with_aliases

from .cogs import COGS_ACCOUNT, OPERATING_EXPENSE_ACCOUNT, IS_SALE_MOVE

OUTLIER_MARGIN_THRESHOLD = 0.1
ECONOMICS_COLUMNS = (
    "sku",
    "sale_month",
    "cogs",
    "cost_source",
    "margin",
    "cost_index",
    "is_outlier",
)


def compute_sku_economics(
    monthly_sales: DataFrame,
    catalogue: DataFrame,
    invoice_lines: DataFrame,
    moves: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Add cost, margin and `cost_index` (unit cost relative to its trailing average) to monthly SKU sales.

    At product level the ledger cost is preferred, since it has been through the month-end close. `revenue_base` is
    the revenue from the same source as the cost.
    """
    ledger_rates = invoice_lines.filter("NOT is_promo AND NOT is_service")
    ledger_rates = ledger_rates.groupBy(
        *cols(ledger_code="product_code", sale_month=month_start_of("posting_date"))
    )
    quantity = "greatest(sum(quantity), 0)"
    revenue = f"{total('revenue_gross')} - {total('discount_amount')}"
    ledger_rates = ledger_rates.agg(
        *cols(
            unit_cost=ratio(total("cogs_amount"), quantity),
            unit_revenue=ratio(revenue, quantity),
        )
    )
    stock_costs = moves.filter(IS_SALE_MOVE).groupBy(
        *cols("sku", sale_month=month_start_of(local_date("issued_at")))
    )
    stock_costs = stock_costs.agg(*cols(stock_cost="sum(cost_amount)"))

    sales = monthly_sales.join(stock_costs, ["sku", "sale_month"], "left")
    sales = lookup_join(sales, catalogue.select(*PACK_FIELDS), "sku")
    sales = with_aliases(sales, invoice_lines, settings, units="pack_units")
    with_costs = lookup_join(sales, ledger_rates, ["ledger_code", "sale_month"])
    with_costs = with_costs.select(
        *cols(
            "*",
            base_units="units * pack_units",
            cogs="coalesce(base_units * unit_cost, stock_cost)",
            cost_source=first_label(
                {"ledger": "unit_cost IS NOT NULL", "stock": "stock_cost IS NOT NULL"}
            ),
        )
    )
    trailing_window = over(["sku", "cost_source"], ["sale_month"], "ROWS 2 PRECEDING")
    avg_unit_cost = ratio(
        f"sum(cogs) {trailing_window}", f"sum(base_units) {trailing_window}"
    )
    margin = f"1 - {ratio_of_sums('cogs', 'net_revenue')}"
    return with_costs.select(
        *cols(
            *monthly_sales.columns,
            "cogs",
            "cost_source",
            revenue_base="IF(cogs IS NULL, NULL, coalesce(base_units * unit_revenue, net_revenue))",
            margin=margin,
            cost_index=ratio("unit_cost", avg_unit_cost),
            is_outlier=is_true(
                f"{round_for_comparison(margin)} < {OUTLIER_MARGIN_THRESHOLD}"
            ),
        )
    )


def sku_economics_monthly(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Compute monthly cost, margin and cost drift per product."""
    lake = Lake(spark, data_dir, line_items=SOLD_LINE_FIELDS, variants=PACK_FIELDS)
    sales = aggregate_monthly_sku_sales(lake.sales_orders, today)
    economics = compute_sku_economics(
        sales, lake.catalogue, lake.invoice_lines, lake.moves, lake.settings
    )
    return economics.select(*ECONOMICS_COLUMNS)


def sku_return_adjusted_margins(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Compute monthly return rate and return-adjusted profit and margin per product.

    Refunds are attributed to the month of the return, regardless of the sale date. The full refund is deducted,
    since returned goods are not assumed to be resold.
    """
    lake = Lake(
        spark, data_dir, line_items=SOLD_LINE_FIELDS, variants=PACK_FIELDS
    ).with_orders_at_hand("line_items")
    sales = aggregate_monthly_sku_sales(lake.sales_orders, today)
    economics = compute_sku_economics(
        sales, lake.catalogue, lake.invoice_lines, lake.moves, lake.settings
    )
    refunds = allocate_refunds(join_returns_to_orders(lake.returns, lake.orders))
    monthly_returns = refunds.groupBy(
        *cols("sku", sale_month=month_start_of("return_date"))
    ).agg(
        *cols(
            returns="count(*)",
            returned="sum(sold_quantity)",
            refunded=money_total("refund"),
        )
    )
    return economics.join(monthly_returns, ["sku", "sale_month"], "left").select(
        *cols(
            "sku",
            "sale_month",
            return_count="coalesce(returns, 0)",
            return_quantity="coalesce(returned, 0)",
            refund="coalesce(refunded, 0)",
            return_rate=ratio("return_count", "order_count"),
        ),
        *cols(
            "cogs",
            "cost_source",
            "revenue_base",
            adjusted_profit="revenue_base - cogs - double(refund)",
            adjusted_margin=f"IF({round_money_for_comparison('revenue_base')} > 0, adjusted_profit / revenue_base, NULL)",
        ),
    )


def ledger_product_margins(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Report trailing 12-month ledger revenue, cost and margin, plus activity status, per product and service."""
    year_ago, quarter_ago = (literal(add_months(today, -months)) for months in (12, 3))
    in_year = f"posting_date >= {year_ago}"
    activity_conditions = {
        "ACTIVE": f"last_posted >= {quarter_ago}",
        "LOW_ACTIVITY": f"last_posted >= {year_ago}",
    }
    lines = Lake(spark, data_dir).invoice_lines.filter(
        "product_code IS NOT NULL AND posting_date IS NOT NULL"
    )
    return lines.groupBy("product_code", "is_service").agg(
        *cols(
            last_posted="max(posting_date)",
            activity=first_label(activity_conditions, "DISCONTINUED"),
            net_revenue=f"{total('revenue_gross', in_year)} - {total('discount_amount', in_year)}",
            goods_cost=total(
                "cogs_amount",
                f"{in_year} AND startswith(cogs_account, '{COGS_ACCOUNT}')",
            ),
            promo_cost=total(
                "cogs_amount",
                f"{in_year} AND startswith(cogs_account, '{OPERATING_EXPENSE_ACCOUNT}')",
            ),
            other_cost=f"{total('cogs_amount', in_year)} - goods_cost - promo_cost",
            profit="net_revenue - goods_cost - promo_cost - other_cost",
            margin=ratio("profit", "net_revenue"),
        )
    )
