"""Customer preferences for channels, brands, payment methods, products and discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import (
    ratio,
    round_for_comparison,
    round_money_for_comparison,
    total,
)
from tallyhouse.functions.expressions import (
    array_of,
    cols,
    non_null_elements,
    literal,
    map_lookup,
    named_struct,
)
from tallyhouse.functions.text import trim_to_null
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import (
    IS_PAID_LINE,
    NON_SALES_FORMATS,
    ORDER_SORT_KEY,
    SOLD_LINE_FIELDS,
    explode_order_lines,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.picking import top_k_per_key
from tallyhouse.sources.settings import Settings
from tallyhouse.star.discounts import with_discount_summary
from tallyhouse.star.facts import line_discount_rate

DOMINANT_BRAND_SHARE = 0.6
CASH_ON_DELIVERY_SHARE = 0.7
FIRST_SOURCE = f"min_by(source_code, IF(is_purchase, {ORDER_SORT_KEY}, NULL))"

# Maps each discount type to its family. Unlisted types default to "negotiated".
DISCOUNT_FAMILIES = {
    "voucher": "voucher",
    "bundle": "campaign",
    "campaign": "campaign",
    "sampling": "campaign",
}


def find_dominant_brands(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return `top_brand` for customers who spend more than `DOMINANT_BRAND_SHARE` of their branded total on one brand."""
    brands = catalogue.select(
        *cols("sku", brand=f"lower({trim_to_null('brand')})")
    ).dropna()
    lines = explode_order_lines(orders.filter("customer_id IS NOT NULL")).select(
        "customer_id", "sku", "line_net"
    )
    brand_spend = (
        lookup_join(lines, brands, "sku", "inner")
        .groupBy("customer_id", "brand")
        .agg(*cols(spent=total("line_net")))
    )
    top_brands = brand_spend.groupBy("customer_id").agg(
        *cols(
            top_brand="min_by(brand, struct(-spent, brand))",
            most="max(spent)",
            spent="sum(spent)",
        )
    )
    is_dominant = f"{round_money_for_comparison('spent')} > 0 AND {round_for_comparison(ratio('most', 'spent'))} > {DOMINANT_BRAND_SHARE}"
    return top_brands.filter(is_dominant).select("customer_id", "top_brand")


def compute_buying_preferences(
    channel_orders: DataFrame, catalogue: DataFrame, settings: Settings
) -> DataFrame:
    """Return preferences per buyer. Channel formats are a small configured set, so one aggregation counts them all."""
    formats = sorted(
        set(settings.channel_formats.values()) - {None, *NON_SALES_FORMATS}
    )
    flagged_orders = channel_orders.filter("customer_id IS NOT NULL").select(
        *cols(
            "*",
            has_line=f"size({non_null_elements('line_items')}) > 0",
            has_payment=f"size({non_null_elements('payments')}) > 0",
            is_cod="array_contains(payments.pay_method, 'cod')",
        )
    )
    format_counts = (
        f"count_if(has_line AND channel_format = {literal(name)})" for name in formats
    )
    customer_stats = flagged_orders.groupBy("customer_id").agg(
        *cols(
            is_buyer="bool_or(is_purchase)",
            first_source=FIRST_SOURCE,
            format_orders=array_of(format_counts, "BIGINT"),
            cod_share=ratio("count_if(is_cod)", "count_if(has_payment)"),
        )
    )
    top_format_index = (
        "int(array_position(format_orders, nullif(array_max(format_orders), 0))) - 1"
    )
    return (
        customer_stats.filter("is_buyer")
        .join(find_dominant_brands(channel_orders, catalogue), "customer_id", "left")
        .select(
            *cols(
                "customer_id",
                "first_source",
                top_format=f"coalesce(get({array_of(map(literal, formats), 'STRING')}, {top_format_index}), 'Other')",
                top_brand="coalesce(top_brand, 'multi')",
                pay_habit=f"IF(cod_share > {CASH_ON_DELIVERY_SHARE}, 'COD', 'PREPAID')",
            )
        )
    )


def customer_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each buyer's first purchase source, most used channel format, dominant brand and payment preference."""
    lake = Lake(
        spark,
        data_dir,
        line_items=["sku", "amount"],
        payments=["pay_method"],
        variants=["sku"],
    )
    return compute_buying_preferences(
        lake.channel_orders, lake.catalogue, lake.settings
    )


def compute_sku_affinity(orders: DataFrame) -> DataFrame:
    """Return one row per customer with a paid line. SKU rows are duplicated to rank by affinity and recency in one pass."""
    sku_stats = (
        explode_order_lines(orders.filter("is_purchase"))
        .filter(IS_PAID_LINE)
        .groupBy("customer_id", "sku")
        .agg(
            *cols(
                liking=named_struct(
                    orders="count(DISTINCT order_id)",
                    quantity=total("quantity"),
                    last_at="max(created_on)",
                    amount="sum(amount)",
                ),
                last_line="max(struct(created_on, quantity, amount))",
            )
        )
    )
    candidates = sku_stats.selectExpr("*", "explode(array(true, false)) AS by_liking")
    order_by = [
        "IF(by_liking, liking, NULL) DESC",
        "IF(by_liking, NULL, last_line) DESC",
        "sku",
    ]
    return (
        top_k_per_key(candidates, ["customer_id", "by_liking"], order_by, 2)
        .groupBy("customer_id")
        .agg(
            *cols(
                top_sku="max(sku) FILTER (WHERE by_liking AND rank = 1)",
                top_orders="max(liking.orders) FILTER (WHERE by_liking AND rank = 1)",
                second_sku="max(sku) FILTER (WHERE by_liking AND rank = 2)",
                last_sku="max(sku) FILTER (WHERE NOT by_liking AND rank = 1)",
            )
        )
    )


def customer_sku_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's top two SKUs and last purchased SKU. Gifts are excluded as they do not indicate preference."""
    return compute_sku_affinity(
        Lake(spark, data_dir, line_items=SOLD_LINE_FIELDS).orders
    )


def customer_discount_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and maximum discount rate per customer and family (line, voucher, campaign or negotiated).

    Sales reps check this before making an offer to avoid exceeding the customer's usual discount.
    """
    lake = Lake(spark, data_dir, line_items=["quantity", "price", "discount"])
    line_discount = named_struct(
        family="'line'",
        rate=f"double(array_max(transform(line_items, l -> {line_discount_rate('l')})))",
    )
    family = f"coalesce({map_lookup('primary_type', DISCOUNT_FAMILIES)}, 'negotiated')"
    order_discount = named_struct(family=family, rate="max_rate / 100")
    purchases = with_discount_summary(lake.orders.filter("is_purchase"), lake.settings)
    discount_rates = purchases.selectExpr(
        "*", f"inline(array({line_discount}, {order_discount}))"
    ).filter("rate IS NOT NULL")
    return discount_rates.groupBy("customer_id", "family").agg(
        *cols(
            order_count="count(*)",
            deepest_rate="max(rate)",
            last_rate=f"max_by(rate, {ORDER_SORT_KEY})",
        )
    )
