"""Standardize customer contact details and normalize nested arrays into child tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import cols, non_null_elements, map_lookup
from tallyhouse.functions.text import to_e164
from tallyhouse.model.customers import FIRST_ADDRESS
from tallyhouse.model.lake import Lake
from tallyhouse.operators.nested import unnest
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.settings import Settings
from tallyhouse.sources.tables import Warehouse

# Maps each array column of a customer record to (element alias, columns to select from the element).
CHILD_LISTS = {
    "addresses": ("address", "address.*"),
    "contacts": ("contact", "contact.*"),
    "notes": ("note", "note"),
    "tags": ("tag", "tag"),
}


def standardize_contacts(customers: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per customer with local and E.164 phone numbers, email, region, and arrays with element counts."""
    region = map_lookup(f"{FIRST_ADDRESS}.province", settings.mapping("region"))
    return customers.select(
        *cols(
            "customer_id",
            *CHILD_LISTS,
            "is_masked",
            phone_local="normal_phone",
            phone_e164=to_e164("normal_phone"),
            email="normal_email",
            region=f"coalesce({region}, 'OTHER')",
            **{
                f"{alias}_count": f"size({non_null_elements(name)})"
                for name, (alias, _) in CHILD_LISTS.items()
            },
        )
    )


def customer_contact_cleanup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize each customer's phone, email and region, and write the address, contact, note and tag tables."""
    lake = Lake(spark, data_dir)
    cleaned = stage(standardize_contacts(lake.customers, lake.settings))
    child_tables = {
        f"customer_{name}": unnest(cleaned, name, alias, "position").select(
            "customer_id", "position", columns
        )
        for name, (alias, columns) in CHILD_LISTS.items()
    }
    customers, *_ = Warehouse(spark, out_dir).publish_all(
        customers=cleaned.drop(*CHILD_LISTS), **child_tables
    )
    return customers
