"""Product dimension and the mapping of packs and relisted SKUs to base products and ledger codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import cols, first_label, map_lookup
from tallyhouse.functions.text import UNKNOWN, trim_to_null
from tallyhouse.model.catalogue import PACK_FIELDS
from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.settings import Settings
from tallyhouse.sources.tables import Warehouse

# A relisted product gets a new SKU prefix in the shop, but the ledger still records it under the old one.
RELISTED_PREFIX, LEDGER_PREFIX = "RL-", "SK-"
ALIAS_COLUMNS = ("alias_source", "base_sku", "units", "ledger_code")


def _to_ledger_sku(sku: str) -> str:
    return f"regexp_replace({sku}, '^{RELISTED_PREFIX}', '{LEDGER_PREFIX}')"


def with_base_units(
    df: DataFrame, settings: Settings, units: str = "units"
) -> DataFrame:
    """Add `base_sku`, the base `units` per item and `is_manual` to rows with a SKU and its catalogue pack fields.

    Manual aliases take precedence over the catalogue.
    """
    aliases = settings.lookup_table("sku_alias", "sku").selectExpr(
        "sku", "struct(base_sku, units) AS manual"
    )
    return lookup_join(df, aliases, "sku").select(
        *cols(
            "* EXCEPT (manual)",
            is_manual="manual IS NOT NULL",
            base_sku="IF(is_manual, manual.base_sku, coalesce(pack_root_sku, sku))",
            **{
                units: "coalesce(IF(is_manual, manual.units, IF(pack_root_sku IS NULL, 1, pack_quantity)), 1)"
            },
        )
    )


def with_aliases(
    products: DataFrame,
    invoice_lines: DataFrame,
    settings: Settings,
    units: str = "units",
) -> DataFrame:
    """Add the alias columns to rows with a SKU and its pack fields. `units` names the base-units-per-item column.

    A SKU is treated as relisted only if its ledger code appears on a non-promotional invoice line.
    """
    ledger_codes = invoice_lines.filter(
        f"NOT is_promo AND startswith(product_code, '{LEDGER_PREFIX}')"
    )
    ledger_codes = ledger_codes.selectExpr(
        "product_code", "product_code AS booked_as"
    ).distinct()
    join_key = (
        f"IF(startswith(sku, '{RELISTED_PREFIX}'), {_to_ledger_sku('sku')}, NULL)"
    )
    source_rules = {
        "manual": "is_manual",
        "pack": "pack_root_sku IS NOT NULL",
        "relisted": "booked_as IS NOT NULL",
    }
    return lookup_join(
        with_base_units(products, settings, units),
        ledger_codes,
        {join_key: "product_code"},
    ).select(
        *cols(*products.columns, alias_source=first_label(source_rules, "none")),
        *cols(base_sku="IF(alias_source = 'relisted', booked_as, base_sku)"),
        *cols(
            units,
            ledger_code=f"IF(alias_source IN ('pack', 'relisted'), {_to_ledger_sku('base_sku')}, base_sku)",
        ),
    )


def build_product_master(
    catalogue: DataFrame, order_lines: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per SKU in the catalogue or on an order line, so that deleted products are included."""
    ordered_skus = order_lines.select("sku").dropna().distinct()
    mapped_brand = map_lookup("lower(brand)", settings.mapping("brand"))
    return catalogue.join(ordered_skus, "sku", "full").select(
        *cols(
            "sku", "product_id IS NOT NULL AS in_catalogue", "product_name", "category"
        ),
        *cols(
            brand=f"coalesce({mapped_brand}, IF({trim_to_null('brand')} IS NULL, '{UNKNOWN}', brand))"
        ),
        "pack_root_sku",
        "pack_quantity",
    )


def dim_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the product dimension and the SKU alias table."""
    lake = Lake(spark, data_dir, line_items=["sku"], variants=PACK_FIELDS)
    warehouse = Warehouse(spark, out_dir)
    products = build_product_master(
        lake.catalogue, lake.orders.selectExpr("inline(line_items)"), lake.settings
    )
    products = with_aliases(products, lake.invoice_lines, lake.settings).drop(
        "pack_root_sku", "pack_quantity"
    )
    dimension = warehouse.publish("dim_products", products)
    warehouse.publish(
        "dim_sku_aliases",
        dimension.filter("alias_source <> 'none'").select("sku", *ALIAS_COLUMNS),
    )
    return dimension
