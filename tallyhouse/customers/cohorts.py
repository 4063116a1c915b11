"""First-purchase attributes of retail customers and retention of the cohorts they define."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import money_total, ratio
from tallyhouse.functions.dates import month_label, month_diff
from tallyhouse.functions.expressions import (
    cols,
    non_null_elements,
    first_label,
    literal,
    over,
    named_struct,
)
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import ORDER_SORT_COLUMNS
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.picking import first_per_key
from tallyhouse.sources.tables import Warehouse

ENTRY_FIELDS = {"line_items": ("sku", "amount"), "variants": ("sku",)}
VALUE_BAND_UPPER_BOUNDS = {"LOW": 300_000, "MID": 1_000_000, "HIGH": 3_000_000}
MIN_COHORT_SIZE = 10
MAX_RELATIVE_MONTH = 24
COHORT_DIMENSIONS = {
    "entry_month": month_label("entry_month"),
    "entry_source": "entry_source",
    "entry_sku": "entry_sku",
    "entry_category": "entry_category",
    "basket": "basket",
    "value_band": "value_band",
    "sku_source": "concat(entry_sku, '|', entry_source)",
    "basket_band": "concat(basket, '|', value_band)",
}


def build_entry_attributes(
    sales_orders: DataFrame, retail_customer_ids: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return one row per retail customer with the attributes of their first purchase on a sales channel."""
    first_purchases = first_per_key(
        sales_orders.filter("is_purchase"), ["customer_id"], ORDER_SORT_COLUMNS
    )
    line_sort_key = named_struct(
        unpriced="l.amount IS NULL", smaller="-l.amount", sku="l.sku"
    )
    largest_line = f"array_min(transform(filter(line_items, l -> l.sku IS NOT NULL), l -> {line_sort_key}))"
    attributes = first_purchases.join(retail_customer_ids, "customer_id").select(
        *cols(
            "customer_id",
            entry_month="order_month",
            entry_source="source_code",
            sku=f"{largest_line}.sku",
            basket=f"IF(size(array_distinct({non_null_elements('line_items.sku')})) >= 2, '2+', '1')",
            value_band=first_label(
                {
                    band: f"total < {limit}"
                    for band, limit in VALUE_BAND_UPPER_BOUNDS.items()
                },
                "PREMIUM",
            ),
        )
    )
    return lookup_join(attributes, catalogue.select("sku", "category"), "sku").select(
        *cols("customer_id", "entry_month", "entry_source"),
        *cols(
            entry_sku=f"coalesce(sku, '{UNKNOWN}')",
            entry_category=f"coalesce(category, '{UNKNOWN}')",
        ),
        "basket",
        "value_band",
    )


def customer_entry_attributes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each retail customer's first-purchase attributes. The table is insert-only to keep cohorts stable."""
    lake = Lake(spark, data_dir, **ENTRY_FIELDS)
    table = Warehouse(spark, out_dir).table("customer_entries", keys=["customer_id"])
    return table.insert_new(
        build_entry_attributes(
            lake.sales_orders, lake.retail_customer_ids, lake.catalogue
        )
    )


def compute_cohort_retention(entries: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Compute buyers, revenue and retention per cohort and period, for all dimensions in one aggregation.

    Every member buys in their own month 0, so that row also gives the cohort's size and its number of repeat buyers.
    """
    monthly_spend = (
        sales_orders.filter("is_purchase")
        .groupBy("customer_id", "order_month")
        .agg(*cols(spent="sum(total)"))
    )
    activity = monthly_spend.selectExpr(
        "*", f"count(*) {over(['customer_id'])} > 1 AS repeats"
    ).join(entries, "customer_id")

    cohort_pairs = ", ".join(
        f"{literal(dimension)}, {expr}" for dimension, expr in COHORT_DIMENSIONS.items()
    )
    months_since_entry = month_diff("entry_month", "order_month")
    relative_label = f"IF({months_since_entry} <= {MAX_RELATIVE_MONTH}, string({months_since_entry}), NULL)"
    period_pairs = (
        f"'relative', {relative_label}, 'calendar', {month_label('order_month')}"
    )
    cohort_metrics = (
        activity.selectExpr(
            "*", f"stack(2, {period_pairs}) AS (period_kind, period_label)"
        )
        .filter("period_label IS NOT NULL")
        .selectExpr(
            "*", f"stack({len(COHORT_DIMENSIONS)}, {cohort_pairs}) AS (axis, cohort)"
        )
        .groupBy("axis", "cohort", "period_kind", "period_label")
        .agg(
            *cols(
                buyers="count(*)",
                revenue=money_total("spent"),
                repeaters="count_if(repeats)",
            )
        )
    )
    baseline = f"max(IF(period_label = '0', struct(buyers, revenue, repeaters), NULL)) {over(['axis', 'cohort'])}"
    return (
        cohort_metrics.select(*cols("*", at_entry=baseline))
        .filter(f"at_entry.buyers >= {MIN_COHORT_SIZE}")
        .select(
            *cols(
                "axis",
                "cohort",
                "period_kind",
                "period_label",
                cohort_size="at_entry.buyers",
                buyers="buyers",
                retention=ratio("buyers", "at_entry.buyers"),
                revenue="revenue",
                revenue_retention=ratio("revenue", "at_entry.revenue"),
                repeat_rate=ratio("at_entry.repeaters", "at_entry.buyers"),
            )
        )
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention and revenue across eight first-purchase dimensions, by relative and calendar month."""
    lake = Lake(spark, data_dir, **ENTRY_FIELDS).with_orders_at_hand("line_items")
    entries = build_entry_attributes(
        lake.sales_orders, lake.retail_customer_ids, lake.catalogue
    )
    return compute_cohort_retention(entries, lake.sales_orders)
