"""Geography dimension built from order and customer addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import cols
from tallyhouse.functions.text import UNKNOWN, surrogate_key, trim_to_null
from tallyhouse.model.customers import FIRST_ADDRESS
from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.tables import Warehouse

DEFAULT_COUNTRY = "Homeland"
ADDRESS_FIELDS = ("province", "district", "ward", "country")


def clean_address_columns(address: str) -> dict[str, str]:
    """Return SQL expressions for the cleaned address fields. A blank or unknown province becomes null."""
    return {
        "province": f"nullif({trim_to_null(f'{address}.province')}, '{UNKNOWN}')",
        "district": f"coalesce(trim({address}.district), '')",
        "ward": f"coalesce(trim({address}.ward), '')",
        "country": f"coalesce(trim({address}.country), '{DEFAULT_COUNTRY}')",
    }


def geography_key(address: str) -> str:
    """Return the surrogate key expression for an address, shared by the dimension and all fact tables."""
    return surrogate_key(*clean_address_columns(address).values())


def extract_order_addresses(orders: DataFrame) -> DataFrame:
    """Return one row per shipping and billing `address`, with the order's `modified_on` and a `uses` count of 1."""
    return orders.selectExpr(
        "modified_on", "1L AS uses", "explode(array(ship_to, bill_to)) AS address"
    )


def build_geography_dimension(
    order_addresses: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per order or customer location, with its usage count and last use, plus an unknown member."""
    addresses = union_by_name(
        order_addresses,
        customers.selectExpr(
            "modified_on", "1L AS uses", f"{FIRST_ADDRESS} AS address"
        ),
    )
    locations = (
        addresses.groupBy(*cols(**clean_address_columns("address")))
        .agg(*cols(uses="sum(uses)", last_seen_at="max(modified_on)"))
        .filter("province IS NOT NULL")
    )
    unknown_columns = cols(**dict.fromkeys(ADDRESS_FIELDS, f"'{UNKNOWN}'"), uses="0L")
    unknown_member = customers.sparkSession.range(0, 1, 1, 1).select(*unknown_columns)
    return union_by_name(locations, unknown_member).select(
        *cols("*", geography_key=geography_key(f"struct({', '.join(ADDRESS_FIELDS)})"))
    )


def dim_geography(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the geography dimension from shipping, billing and customer addresses."""
    lake = Lake(spark, data_dir)
    dimension = build_geography_dimension(
        extract_order_addresses(lake.orders), lake.customers
    )
    return (
        Warehouse(spark, out_dir)
        .publish("dim_geography", dimension)
        .drop("geography_key")
    )
