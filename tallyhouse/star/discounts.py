"""Order discounts, classified by the free-text reason entered by the seller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import array_sum
from tallyhouse.functions.expressions import cols, first_label
from tallyhouse.functions.text import first_pattern_value
from tallyhouse.model.lake import Lake
from tallyhouse.operators.matching import MAX_INLINE_RULES, pattern_join
from tallyhouse.sources.settings import Settings

# Discounts that match no pattern count as negotiated. Values are each type's exclusive upper rate bound, in percent.
NEGOTIATED_DISCOUNT_UPPER_BOUNDS = {"negotiated_micro": 20, "negotiated_standard": 40}


def _with_configured_discount_type(
    orders: DataFrame, reason_expr: str, settings: Settings
) -> DataFrame:
    patterns = settings.mapping("discount_type")
    if len(patterns) <= MAX_INLINE_RULES:
        return orders.select(
            *cols("*", _listed=first_pattern_value(reason_expr, patterns))
        )
    rules = settings.mapping_table("discount_type", "pattern", "_listed")
    return pattern_join(orders, rules, reason_expr, ["rule_no"]).drop("rule_no")


def with_discount_summary(orders: DataFrame, settings: Settings) -> DataFrame:
    """Add `discount_count`, `discount_amount`, `max_rate` and `primary_type` (the type of the largest discount).

    A 100% discount without a reason is excluded, because that is how the point of sale records a free item.
    """
    is_valid_discount = (
        "d -> d.amount > 0 AND NOT (coalesce(d.reason, '') = '' AND d.rate <=> 100)"
    )
    with_valid_discounts = orders.select(
        *cols("*", _kept=f"coalesce(filter(discounts, {is_valid_discount}), array())")
    )
    largest_discount = (
        "get(_kept, int(array_position(_kept.amount, array_max(_kept.amount))) - 1)"
    )
    rate_conditions = {
        name: f"_largest.rate < {rate}"
        for name, rate in NEGOTIATED_DISCOUNT_UPPER_BOUNDS.items()
    }
    negotiated_type = first_label(rate_conditions, "negotiated_deep")
    return _with_configured_discount_type(
        with_valid_discounts.select(*cols("*", _largest=largest_discount)),
        "lower(_largest.reason)",
        settings,
    ).select(
        *cols(
            "* EXCEPT (_kept, _largest, _listed)",
            discount_count="bigint(size(_kept))",
            discount_amount=array_sum("_kept.amount"),
            max_rate="array_max(_kept.rate)",
            primary_type=f"IF(_largest IS NULL, NULL, coalesce(_listed, {negotiated_type}))",
        )
    )


def order_discount_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the discounts on each discounted order and classify the order by its largest discount."""
    lake = Lake(spark, data_dir)
    discounted_orders = with_discount_summary(lake.orders, lake.settings).filter(
        "discount_count > 0"
    )
    return discounted_orders.select(
        "order_id", "discount_count", "discount_amount", "max_rate", "primary_type"
    )
