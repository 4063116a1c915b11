"""Categorise free-text order tags by pattern matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import cols, non_null_elements
from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.matching import pattern_join
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.settings import Settings
from tallyhouse.sources.tables import Warehouse

UNCATEGORIZED = "uncategorized"


def explode_order_tags(orders: DataFrame) -> DataFrame:
    """Return one row per order and distinct tag, with double quotes removed and spaces trimmed."""
    cleaned_tags = f"""transform({non_null_elements("tags")}, tag -> trim(replace(tag, '"', '')))"""
    return orders.selectExpr(
        "order_id", f"explode(array_distinct({cleaned_tags})) AS tag"
    )


def categorize_tags(tags: DataFrame, settings: Settings) -> DataFrame:
    """Categorise each distinct tag. Aggregating first evaluates the patterns once per tag instead of once per order."""
    tag_counts = stage(tags.groupBy("tag").agg(*cols(tag_orders="count(*)")))
    matched = pattern_join(
        tag_counts,
        settings.mapping_table("tag_category", "pattern", "listed"),
        "tag",
        ["rule_no"],
    )
    return matched.select(
        *cols("tag", category=f"coalesce(listed, '{UNCATEGORIZED}')"), "tag_orders"
    )


def order_tag_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Categorise every order tag, and publish order counts for the tags that match no pattern."""
    lake = Lake(spark, data_dir)
    tags = stage(explode_order_tags(lake.orders))
    categories = categorize_tags(tags, lake.settings)
    Warehouse(spark, out_dir).publish(
        "uncategorized_tags", categories.filter(f"category = '{UNCATEGORIZED}'")
    )
    return lookup_join(tags, categories, "tag")
