"""Product sales metrics: monthly aggregates, rankings and trends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import (
    ratio,
    ratio_of_sums,
    round_for_comparison,
    round_money_for_comparison,
    total,
)
from tallyhouse.functions.dates import in_period
from tallyhouse.functions.expressions import (
    cols,
    non_null_elements,
    first_label,
    is_true,
    literal,
)
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import (
    IS_PAID_LINE,
    NOT_CANCELLED,
    SOLD_LINE_FIELDS,
    explode_order_lines,
)
from tallyhouse.operators.joins import (
    lookup_join,
    union_by_name,
    with_scalar_aggregates,
)
from tallyhouse.operators.picking import top_k_per_key
from tallyhouse.operators.ranking import with_running_totals
from tallyhouse.periods import DEFAULT_TODAY, Period, closed_months, trailing_days
from tallyhouse.sources.scratch import stage

SLOW_MOVER_IDLE_DAYS = 14
SLOW_MOVER_EXEMPT_TOP_N = 200
ABC_SHARE_THRESHOLDS = {"A": 0.80, "B": 0.95}
ACCELERATING_ABOVE = 1.15
DECELERATING_BELOW = 0.85
NEW_PRODUCT_DAYS = 90
DORMANT_IDLE_DAYS = 90
PROMO_DEPENDENCY_THRESHOLDS = {"PROMO_HEAVY": 0.4, "PROMO_LIGHT": 0.1}


def _round_to_cents(amount: str) -> str:
    return f"round({round_money_for_comparison(amount)}, 2)"


def aggregate_monthly_sku_sales(sales_orders: DataFrame, today: date) -> DataFrame:
    """Aggregate paid order lines by SKU and closed month. Velocity is units sold per day with at least one sale.

    Sale days are stored as a bitmask, which can be merged across sources without a second distinct count.
    """
    orders = sales_orders.filter(
        f"{NOT_CANCELLED} AND {in_period('order_date', closed_months(today))}"
    )
    paid_lines = explode_order_lines(orders).filter(IS_PAID_LINE)
    per_source = paid_lines.groupBy(
        *cols("sku", "order_month AS sale_month", "source_code")
    )
    per_source = per_source.agg(
        *cols(
            units=total("quantity"),
            net_revenue="sum(line_net)",
            amount="sum(amount)",
            order_count="count(DISTINCT order_id)",
            sale_days="bit_or(shiftleft(1L, day(order_date)))",
            last_sale="max(order_date)",
        )
    )
    return per_source.groupBy("sku", "sale_month").agg(
        *cols(
            units="sum(units)",
            net_revenue="sum(net_revenue)",
            order_count="sum(order_count)",
            velocity=ratio("sum(units)", "bit_count(bit_or(sale_days))"),
            top_source="min_by(source_code, struct(-amount, source_code))",
            idle_days="datediff(last_day(sale_month), max(last_sale))",
        )
    )


def with_monthly_share_metrics(monthly_sales: DataFrame) -> DataFrame:
    """Add each SKU's share of monthly revenue and a slow-mover flag."""
    top_sellers = top_k_per_key(
        monthly_sales, ["sale_month"], ["net_revenue DESC"], SLOW_MOVER_EXEMPT_TOP_N
    )
    revenue_cutoffs = top_sellers.filter(
        f"rank = {SLOW_MOVER_EXEMPT_TOP_N}"
    ).selectExpr("sale_month", "net_revenue AS top_from")
    month_stats = union_by_name(monthly_sales, revenue_cutoffs).groupBy("sale_month")
    month_stats = month_stats.agg(
        *cols(
            month_revenue="sum(net_revenue)", top_from=_round_to_cents("max(top_from)")
        )
    )
    return lookup_join(monthly_sales, month_stats, "sale_month").select(
        *cols(
            "sku",
            "sale_month",
            "units",
            "net_revenue",
            "order_count",
            "velocity",
            revenue_share=ratio_of_sums("net_revenue", "month_revenue"),
            top_source="top_source",
            idle_days="idle_days",
            is_slow=is_true(
                f"idle_days > {SLOW_MOVER_IDLE_DAYS} AND {_round_to_cents('net_revenue')} < top_from"
            ),
        )
    )


def sku_sales_monthly(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Build monthly sales per SKU. Slow movers have no recent sales at month end and are not top sellers."""
    orders = Lake(spark, data_dir, line_items=SOLD_LINE_FIELDS).sales_orders
    return with_monthly_share_metrics(stage(aggregate_monthly_sku_sales(orders, today)))


def compute_sku_momentum(monthly_sales: DataFrame) -> DataFrame:
    """Compute each SKU's total revenue and momentum, comparing its latest velocity with the three-month average."""
    is_recent = "sale_month >= add_months(latest_month, -2)"
    latest_velocity = "max(velocity) FILTER (WHERE sale_month = latest_month)"
    momentum_rules = {
        None: f"count_if({is_recent}) < 3",
        "ACCELERATING": f"{round_for_comparison(f'{latest_velocity} - {ACCELERATING_ABOVE} * mean_velocity')} > 0",
        "DECELERATING": f"{round_for_comparison(f'{latest_velocity} - {DECELERATING_BELOW} * mean_velocity')} < 0",
    }
    per_sku = with_scalar_aggregates(
        monthly_sales, monthly_sales, latest_month="max(sale_month)"
    ).groupBy("sku")
    return per_sku.agg(
        *cols(
            revenue="sum(net_revenue)",
            mean_velocity=f"avg(velocity) FILTER (WHERE {is_recent})",
            momentum=first_label(momentum_rules, "STABLE"),
        )
    )


def compute_product_trends(monthly_sales: DataFrame) -> DataFrame:
    """Extend `compute_sku_momentum` with an ABC class based on cumulative revenue share, highest revenue first."""
    per_sku = compute_sku_momentum(monthly_sales).select(
        *cols("*", revenue_in_cents=_round_to_cents("revenue"))
    )
    ranked = with_running_totals(
        per_sku,
        ["revenue_in_cents DESC", "sku"],
        {"so_far": "revenue"},
        {"overall": "revenue"},
    )
    abc_rules = {
        name: f"{round_for_comparison('cumulative_share', 12)} <= {share}"
        for name, share in ABC_SHARE_THRESHOLDS.items()
    }
    abc_columns = cols(
        cumulative_share=ratio_of_sums("so_far", "overall"),
        abc_class=first_label(abc_rules, "C"),
    )
    return ranked.select("sku", "revenue", *abc_columns, "mean_velocity", "momentum")


def product_abc_momentum(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Classify products by cumulative revenue share (ABC analysis) and sales momentum."""
    monthly_sales = aggregate_monthly_sku_sales(
        Lake(spark, data_dir, line_items=SOLD_LINE_FIELDS).sales_orders, today
    )
    return compute_product_trends(
        stage(monthly_sales.select("sku", "sale_month", "net_revenue", "velocity"))
    )


def product_lifecycle(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Classify every product with sales history as new, growing, mature, declining or dormant as of `today`."""
    orders = Lake(spark, data_dir, line_items=SOLD_LINE_FIELDS).sales_orders
    paid_lines = explode_order_lines(
        orders.filter(f"{NOT_CANCELLED} AND order_date IS NOT NULL")
    ).filter(IS_PAID_LINE)
    sale_date_ranges = paid_lines.groupBy("sku").agg(
        *cols(first_sold="min(order_date)", last_sold="max(order_date)")
    )
    momentum = compute_sku_momentum(
        stage(aggregate_monthly_sku_sales(orders, today))
    ).select("sku", "momentum")
    lifecycle_rules = {
        "NEW": f"datediff({literal(today)}, first_sold) < {NEW_PRODUCT_DAYS}",
        "DORMANT": f"idle_days > {DORMANT_IDLE_DAYS}",
        "DECLINING": "momentum = 'DECELERATING'",
        "GROWING": "momentum = 'ACCELERATING'",
    }
    return sale_date_ranges.join(momentum, "sku", "left").select(
        *cols(
            "*",
            idle_days=f"datediff({literal(today)}, last_sold)",
            lifecycle_stage=first_label(lifecycle_rules, "MATURE"),
        )
    )


def sku_promo_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's discounts as a share of list value, and how often it is given as a free gift."""
    lake = Lake(spark, data_dir, line_items=["sku", "discount", "amount"])
    orders = lake.orders.select(
        *cols("*", in_basket=f"size({non_null_elements('line_items')}) > 1")
    )
    total_discount = f"double({total('discount', 'amount IS NOT NULL')})"
    per_sku = explode_order_lines(orders).filter("sku IS NOT NULL").groupBy("sku")
    per_sku = per_sku.agg(
        *cols(
            discount_share=ratio_of_sums(
                total_discount, f"{total('line_net')} + {total_discount}"
            ),
            line_count="count_if(is_active)",
            gift_rate="avg(double(amount <=> 0)) FILTER (WHERE is_active)",
            basket_gift_rate="avg(double(amount <=> 0)) FILTER (WHERE is_active AND in_basket)",
        )
    )
    dependency_rules = {
        name: f"{round_for_comparison('discount_share')} > {share}"
        for name, share in PROMO_DEPENDENCY_THRESHOLDS.items()
    }
    dependency = first_label(
        {**dependency_rules, "FULL_PRICE": "discount_share IS NOT NULL"}
    )
    return per_sku.select(
        *cols("sku", "discount_share", dependency=dependency),
        "line_count",
        "gift_rate",
        "basket_gift_rate",
    )


def product_movers(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY, top: int = 10
) -> DataFrame:
    """List the top risers and fallers by revenue growth, comparing the last 30 days with the previous 30."""
    recent_period = trailing_days(today, 30)
    combined_period = Period(recent_period.previous().first, recent_period.last)
    orders = (
        Lake(spark, data_dir, line_items=["sku", "amount"])
        .placed_in(combined_period)
        .orders.filter(NOT_CANCELLED)
    )
    is_recent = in_period("order_date", recent_period)
    per_sku = explode_order_lines(orders).filter("sku IS NOT NULL").groupBy("sku")
    per_sku = per_sku.agg(
        *cols(
            still_sells=f"bool_or({is_recent})",
            recent_revenue=total("line_net", is_recent),
            prior_revenue=total("line_net", f"NOT {is_recent}"),
        )
    )
    growth = f"round({round_for_comparison(ratio('recent_revenue', 'prior_revenue') + ' - 1')}, 6)"
    movers = (
        per_sku.filter(
            f"still_sells AND {round_money_for_comparison('prior_revenue')} > 0"
        )
        .select(
            *cols(
                "*",
                growth=growth,
                direction=first_label({"riser": "growth > 0", "faller": "growth < 0"}),
            )
        )
        .filter("direction IS NOT NULL")
    )
    top_movers = top_k_per_key(
        movers, ["direction"], ["abs(growth) DESC", "sku"], top, "mover_rank"
    )
    return top_movers.select(
        "direction", "mover_rank", "sku", "recent_revenue", "prior_revenue", "growth"
    )
