"""Promotion effectiveness and discount abuse reports. All cover the last 30 days of retail sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import money_total, ratio, compare_ratio, total
from tallyhouse.functions.dates import in_period
from tallyhouse.functions.expressions import cols, first_label, literal, named_struct
from tallyhouse.functions.text import normal_email
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import explode_order_lines
from tallyhouse.operators.joins import lookup_join
from tallyhouse.periods import DEFAULT_TODAY, Period, trailing_days
from tallyhouse.sources.scratch import stage

LOOKBACK_DAYS = 30
DEEP_DISCOUNT_THRESHOLD = 0.3
DISCOUNT_BAND_UPPER_BOUNDS = {"0-10%": 0.1, "10-20%": 0.2, "20-30%": 0.3}
IS_DISCOUNTED = "total_discount > 0"


def _recent_retail_orders(lake: Lake, today: date) -> DataFrame:
    return lake.placed_in(trailing_days(today, LOOKBACK_DAYS)).scoped_orders.filter(
        "is_active AND scope_retail"
    )


def _discount_rate_predicate(
    comparison: str,
    threshold: float,
    discount_col: str = "total_discount",
    gross_col: str = "gross",
) -> str:
    return f"({gross_col} > 0 AND {compare_ratio(discount_col, gross_col, comparison, threshold)})"


def promotion_roi(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Estimate each promotion code's ROI against the average undiscounted order value on the same channels."""
    orders = _recent_retail_orders(Lake(spark, data_dir), today).filter(
        "total_discount >= 0"
    )
    groups = orders.groupBy(
        *cols(
            "source_code",
            promoted=IS_DISCOUNTED,
            promotion="coalesce(coupon_code, '(none)')",
        )
    )
    agg_exprs = cols(
        orders="count(*)",
        discount=total("total_discount"),
        revenue=total("net"),
        deep_orders=f"count_if({_discount_rate_predicate('>=', DEEP_DISCOUNT_THRESHOLD)})",
    )
    groups = stage(groups.agg(*agg_exprs))
    baselines = groups.filter("NOT promoted").groupBy("source_code")
    baselines = baselines.agg(*cols(baseline=ratio("sum(revenue)", "sum(orders)")))
    promoted = lookup_join(groups.filter("promoted"), baselines, "source_code")
    return promoted.groupBy("promotion").agg(
        *cols(
            order_count="sum(orders)",
            discount=money_total("discount"),
            revenue=money_total("revenue"),
            baseline_revenue=total("orders * baseline"),
            roi=ratio("sum(revenue - discount) - baseline_revenue", "sum(discount)"),
            deep_orders="sum(deep_orders)",
        )
    )


def discount_depth_bands(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Aggregate discounted orders by discount rate band, to show whether deeper discounts yield larger orders."""
    band_conditions = {
        band: _discount_rate_predicate("<", upper_bound)
        for band, upper_bound in DISCOUNT_BAND_UPPER_BOUNDS.items()
    }
    discounted = _recent_retail_orders(Lake(spark, data_dir), today).filter(
        f"{IS_DISCOUNTED} AND gross > 0"
    )
    return discounted.groupBy(
        *cols(depth_band=first_label(band_conditions, "30%+"))
    ).agg(
        *cols(
            order_count="count(*)",
            discount=money_total("total_discount"),
            revenue=money_total("net"),
            aov=ratio("revenue", "order_count"),
        )
    )


def _grouping_expr(
    dimension: str, key_expr: str, condition: str, variety: str = "NULL"
) -> str:
    """Build a struct of the dimension, its grouping key (null unless `condition` holds) and a value to count distinct."""
    return named_struct(
        angle=literal(dimension),
        subject=f"IF({condition}, string({key_expr}), NULL)",
        variety=f"string({variety})",
    )


def discount_abuse_flags(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Flag customers, coupon codes, sellers and seller-customer pairs with suspicious discount activity."""
    seller = normal_email("seller_email")
    grouping_exprs = (
        _grouping_expr("customer", "customer_id", IS_DISCOUNTED, variety="coupon_code"),
        _grouping_expr("code", "coupon_code", IS_DISCOUNTED, variety="customer_id"),
        _grouping_expr(
            "seller", seller, _discount_rate_predicate(">", DEEP_DISCOUNT_THRESHOLD)
        ),
        _grouping_expr("pair", f"concat({seller}, '|', customer_id)", "true"),
    )
    flag_conditions = {
        "customer": "angle = 'customer' AND (discount > 5000000 OR variety > 5)",
        "code": "angle = 'code' AND order_count > 10 AND variety < 0.3 * order_count",
        "seller_high": "angle = 'seller' AND order_count > 10",
        "seller_review": "angle = 'seller' AND order_count > 5",
        "pair": f"angle = 'pair' AND order_count >= 3 AND {_discount_rate_predicate('>', 0.2, 'discount')}",
    }
    agg_exprs = cols(
        order_count="count(*)",
        discount=money_total("total_discount"),
        gross=money_total("gross"),
        variety="count(DISTINCT variety)",
    )
    return (
        _recent_retail_orders(Lake(spark, data_dir), today)
        .selectExpr(
            "total_discount", "gross", f"inline(array({', '.join(grouping_exprs)}))"
        )
        .filter("subject IS NOT NULL")
        .groupBy("angle", "subject")
        .agg(*agg_exprs)
        .select(
            *cols(flag=first_label(flag_conditions)),
            "subject",
            "order_count",
            "discount",
        )
        .filter("flag IS NOT NULL")
    )


def promotion_category_lift(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Compare each category's units sold with the prior 30 days, to show whether promoted ones cannibalize others."""
    lake = Lake(spark, data_dir, variants=["sku"])
    recent_period = trailing_days(today, LOOKBACK_DAYS)
    orders = lake.placed_in(
        Period(recent_period.previous().first, recent_period.last)
    ).scoped_orders
    lines = explode_order_lines(orders.filter("is_active AND scope_retail"))
    is_recent = in_period("order_date", recent_period)
    categorized = lookup_join(
        lines, lake.catalogue.select("sku", "category").dropna(), "sku", "inner"
    )
    return categorized.groupBy("category").agg(
        *cols(
            prior_units=total("quantity", f"NOT {is_recent}"),
            recent_units=total("quantity", is_recent),
            promoted_share=ratio(
                total("quantity", f"{is_recent} AND discount > 0"), "recent_units"
            ),
            unit_change=ratio("recent_units - prior_units", "prior_units"),
        )
    )
