"""Market basket analysis of products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.expressions import cols
from tallyhouse.model.lake import Lake
from tallyhouse.operators.cooccurrence import count_repeated_pairs
from tallyhouse.operators.joins import lookup_join, with_scalar_aggregates
from tallyhouse.sources.scratch import stage


def compute_association_rules(orders: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for each pair of SKUs that co-occur as paid items in at least two orders."""
    paid_skus = "sort_array(array_distinct(filter(line_items, l -> l.amount > 0 AND l.sku IS NOT NULL).sku))"
    baskets = stage(
        orders.select(*cols(set_id="order_id", items=paid_skus)).filter(
            "size(items) > 0"
        )
    )
    support = baskets.selectExpr("explode(items) AS item").groupBy("item").count()
    pairs = with_scalar_aggregates(
        count_repeated_pairs(baskets), baskets, all_baskets="count(*)"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            support.withColumnRenamed("count", f"with_{side}"),
            {f"item_{side}": "item"},
        )
    return pairs.select(
        *cols(
            sku_a="item_a",
            sku_b="item_b",
            baskets="sets",
            confidence_ab=ratio("sets", "with_a"),
            confidence_ba=ratio("sets", "with_b"),
            lift=ratio("double(sets) * all_baskets", "double(with_a) * with_b"),
        )
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that retail customers buy together, as candidates for bundles and cross-selling."""
    lake = Lake(spark, data_dir, line_items=["sku", "amount"])
    return compute_association_rules(
        lake.scoped_orders.filter("is_active AND scope_retail")
    )
