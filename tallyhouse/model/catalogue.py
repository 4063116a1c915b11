"""Product variants with their prices and stock. Arrays are deduplicated by key, keeping the first entry."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.nested import unnest_distinct_by_key
from tallyhouse.operators.picking import first_per_key

from .versions import LATEST_VERSION_ORDER

IS_DAILY_CAPTURE = "ingest_method = 'daily_capture'"
PACK_FIELDS = ("sku", "pack_root_sku", "pack_quantity")


def explode_variants(products: DataFrame) -> DataFrame:
    """Explode each product into one row per SKU."""
    return unnest_distinct_by_key(products, "variants", "sku", "entry").selectExpr(
        "* EXCEPT (variants, entry)", "entry.*"
    )


def explode_prices(variants: DataFrame) -> DataFrame:
    """Explode each variant into one row per price list."""
    return unnest_distinct_by_key(variants, "prices", "price_list", "entry").selectExpr(
        "* EXCEPT (prices, entry)", "entry.*"
    )


def explode_stock(variants: DataFrame) -> DataFrame:
    """Explode each variant into one row per branch."""
    return unnest_distinct_by_key(variants, "stock", "branch_code", "entry").selectExpr(
        "* EXCEPT (stock, entry)", "entry.*"
    )


def get_current_catalogue(product_versions: DataFrame) -> DataFrame:
    """Return one row per SKU from the latest product versions. If products share a SKU, keep the highest `record_id`."""
    latest_products = first_per_key(
        product_versions, ["product_id"], LATEST_VERSION_ORDER
    )
    return first_per_key(explode_variants(latest_products), ["sku"], ["record_id DESC"])
