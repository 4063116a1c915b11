"""Merchandising reports: velocity/margin classification, recommended actions and clearance campaign targets."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.customers.segments import build_customer_profile
from tallyhouse.finance.products import compute_sku_economics
from tallyhouse.functions.arithmetic import (
    money_total,
    ratio,
    round_for_comparison,
    ntile_from_rank,
    total,
)
from tallyhouse.functions.expressions import (
    case_when,
    cols,
    first_label,
    is_true,
    map_lookup,
    is_in,
)
from tallyhouse.functions.text import hash_fraction
from tallyhouse.model.catalogue import PACK_FIELDS
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import SOLD_LINE_FIELDS, explode_order_lines
from tallyhouse.operators.joins import lookup_join, with_scalar_aggregates
from tallyhouse.operators.ranking import with_rank
from tallyhouse.periods import DEFAULT_TODAY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import stage, stage_all
from tallyhouse.sources.tables import Warehouse

from .sales import (
    aggregate_monthly_sku_sales,
    compute_product_trends,
    compute_sku_momentum,
)
from .stock import compute_stock_health

HEALTH_FIELDS = {"line_items": SOLD_LINE_FIELDS, "variants": (*PACK_FIELDS, "stock")}
HEALTH_CLASSES = {
    "STAR": "velocity_score >= 4 AND margin_score >= 4",
    "WORKHORSE": "velocity_score >= 4 AND margin_score <= 2",
    "QUESTION": "velocity_score <= 2 AND margin_score >= 4",
    "DOG": "velocity_score <= 2 AND margin_score <= 2",
    "BALANCED": "velocity_score IS NOT NULL",
}
SHORT_SUPPLY_DAYS = 14
HEALTH_COLUMNS = (
    "sku",
    "velocity_score",
    "margin_score",
    "health_class",
    "stock_value",
    "is_dead",
    "stockout_risk",
)

EXCLUDED_TIERS = ("NONBUYER", "GRAVEYARD")
EXCLUDED_CUSTOMER_TYPES = ("WHOLESALE", "CROSSBORDER")
SIGNAL_URGENCY = {"OVERDUE": 1, "DUE_SOON": 2, "ON_TRACK": 3}
VOUCHER_DISCOUNT_SHARE_THRESHOLD = 0.3
HOLDOUT_SHARE = 0.2


class ProductAction(NamedTuple):
    """SQL expressions for an action's trigger condition and its monetary value at stake."""

    applies: str
    value_at_stake: str


# Listed in priority order; the first matching action is selected.
PRODUCT_ACTIONS = {
    "RESTOCK_NOW": ProductAction(
        "stockout_risk", f"7 * mean_velocity * {ratio('net_revenue', 'units')}"
    ),
    "CLEAR_DEADSTOCK": ProductAction(
        "is_dead AND stock_value > 0 AND category <> 'Packaging'", "stock_value"
    ),
    "REVIEW_MARGIN": ProductAction(
        f"is_outlier OR {round_for_comparison('cost_index')} > 1.2 OR (momentum = 'DECELERATING' AND health_class = 'WORKHORSE')",
        "stock_value",
    ),
    "PROMOTE": ProductAction("health_class = 'QUESTION'", "2 * net_revenue"),
}


def with_quintile_scores(sku_metrics: DataFrame) -> DataFrame:
    """Add `velocity_score` and `margin_score` quintiles (1 to 5) for SKUs with a non-null margin."""
    velocity, margin = (
        f"round({round_for_comparison(metric)}, 4)"
        for metric in ("mean_velocity", "margin")
    )
    unpivot_expr = (
        f"stack(2, 'velocity', {velocity}, 'margin', {margin}) AS (scale, figure)"
    )
    ranked = with_rank(
        sku_metrics.filter("margin IS NOT NULL").selectExpr("sku", unpivot_expr),
        ["figure", "sku"],
        ["scale"],
    )
    score_expr = f"max({ntile_from_rank('rank', 'size', 5)})"
    score_exprs = {
        f"{metric}_score": f"{score_expr} FILTER (WHERE scale = '{metric}')"
        for metric in ("velocity", "margin")
    }
    return sku_metrics.join(
        ranked.groupBy("sku").agg(*cols(**score_exprs)), "sku", "left"
    )


def compute_product_health(lake: Lake, today: date) -> DataFrame:
    """Return the health class and supporting metrics for each SKU that sold in the latest month or is in stock."""
    sales = aggregate_monthly_sku_sales(lake.sales_orders, today).select(
        "sku", "sale_month", "units", "net_revenue", "velocity"
    )
    products = lake.catalogue.select(*PACK_FIELDS, "category", "stock")
    monthly_sales, catalogue = stage_all(sales, products)

    economics = compute_sku_economics(
        monthly_sales, catalogue, lake.invoice_lines, lake.moves, lake.settings
    )
    economics = with_scalar_aggregates(
        economics, monthly_sales, latest_month="max(sale_month)"
    ).filter("sale_month = latest_month")
    scored, trends = run_concurrently(
        lake.spark,
        lambda: with_quintile_scores(
            stage(economics.join(compute_sku_momentum(monthly_sales), "sku"))
        ),
        lambda: compute_product_trends(monthly_sales),
    )
    stock = compute_stock_health(catalogue, monthly_sales).groupBy("sku")
    stock = stock.agg(
        *cols(
            on_hand="sum(on_hand)",
            stocked_value=money_total("stock_value"),
            any_dead="bool_or(is_dead)",
            runs_short=f"bool_or(is_out OR is_low OR {round_for_comparison('days_of_supply')} < {SHORT_SUPPLY_DAYS})",
        )
    )
    return (
        scored.drop("revenue", "mean_velocity", "momentum")
        .join(stock, "sku", "full")
        .filter("sale_month IS NOT NULL OR on_hand > 0")
        .join(trends, "sku", "left")
        .join(catalogue.select("sku", "category"), "sku", "left")
        .select(
            *cols(
                "*",
                health_class=first_label(HEALTH_CLASSES),
                stock_value="coalesce(stocked_value, 0)",
                is_dead=is_true("any_dead"),
                stockout_risk=is_true(
                    "runs_short AND (velocity_score >= 3 OR abc_class = 'A')"
                ),
            )
        )
    )


def product_health_classes(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Classify products by velocity and margin, and flag stockout risk for those with high velocity or revenue."""
    return compute_product_health(Lake(spark, data_dir, **HEALTH_FIELDS), today).select(
        *HEALTH_COLUMNS
    )


def recommend_product_actions(health: DataFrame) -> DataFrame:
    """Return the first matching action for each SKU from `compute_product_health`, dropping SKUs with no match."""
    actions = PRODUCT_ACTIONS.items()
    value_expr = case_when(
        (f"action_type = '{name}'", f"double({action.value_at_stake})")
        for name, action in actions
    )
    queue = health.select(
        *cols(
            "sku",
            action_type=first_label({name: action.applies for name, action in actions}),
            priority=map_lookup(
                "action_type",
                {name: priority for priority, name in enumerate(PRODUCT_ACTIONS, 1)},
                "INT",
            ),
            value_at_stake=f"coalesce({value_expr}, 0)",
        )
    )
    return queue.filter("action_type IS NOT NULL")


def product_action_queue(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Recommend at most one merchandising action per product, with its priority and value at stake."""
    return recommend_product_actions(
        compute_product_health(Lake(spark, data_dir, **HEALTH_FIELDS), today)
    )


def clearance_targets(
    health: DataFrame, orders: DataFrame, profile: DataFrame
) -> DataFrame:
    """Return one row per slow-moving SKU and eligible past buyer, ranked within each SKU."""
    slow_skus = health.filter(
        "stock_value > 0 AND (is_dead OR health_class IN ('DOG', 'QUESTION'))"
    ).select("sku")
    purchases = explode_order_lines(orders.filter("status = 'completed'")).groupBy(
        "sku", "customer_id"
    )
    purchases = lookup_join(
        purchases.agg(*cols(quantity=total("quantity"))), slow_skus, "sku", "left_semi"
    )
    is_excluded = f"{is_in('tier', EXCLUDED_TIERS)} OR {is_in('customer_type', EXCLUDED_CUSTOMER_TYPES)}"
    eligible_customers = profile.filter(f"NOT ({is_excluded})")
    eligible_customers = eligible_customers.select(
        *cols(
            "customer_id",
            "lifetime_value",
            "recency_days",
            urgency=map_lookup("purchase_signal", SIGNAL_URGENCY, "INT"),
            route="IF(is_masked, 'marketplace', 'direct')",
            voucher_eligible=f"discount_share > {VOUCHER_DISCOUNT_SHARE_THRESHOLD}",
        )
    )
    order_by = ["urgency", "lifetime_value DESC", "recency_days", "customer_id"]
    return with_rank(
        lookup_join(purchases, eligible_customers, "customer_id", "inner"),
        order_by,
        ["sku"],
    ).select(
        *cols(
            "sku",
            "customer_id",
            "quantity",
            "route",
            "voucher_eligible",
            target_rank="int(rank)",
            is_holdout=f"{hash_fraction('sku', 'customer_id')} < {HOLDOUT_SHARE}",
        )
    )


def deadstock_target_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Rank past buyers of slow-moving stock for a clearance campaign and export marketplace targets as a ranked CSV.

    About 20% of rows are deterministically assigned to a holdout group to measure the campaign's effect. Customers
    who usually pay full price are not eligible for a voucher.
    """
    lake = Lake(spark, data_dir, **HEALTH_FIELDS).with_orders_at_hand("line_items")
    warehouse = Warehouse(spark, out_dir)
    profile = build_customer_profile(lake.customers, lake.orders, today)
    queue = warehouse.publish(
        "clearance_targets",
        clearance_targets(compute_product_health(lake, today), lake.orders, profile),
    )
    marketplace_targets = queue.filter("route = 'marketplace' AND NOT is_holdout").drop(
        "route", "is_holdout"
    )
    warehouse.export_csv(
        "clearance_marketplace_list", marketplace_targets.orderBy("sku", "target_rank")
    )
    return queue
