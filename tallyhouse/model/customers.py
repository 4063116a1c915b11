"""Current customers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import cols, first_label
from tallyhouse.functions.text import is_masked, normal_email, normal_phone
from tallyhouse.operators.picking import first_per_key

from .versions import LATEST_VERSION_ORDER

# Customer types matched against `group_code`, in order of precedence. Unmatched customers default to RETAIL.
GROUP_TYPES = ("WHOLESALE", "PARTNER", "STAFF", "KOL", "CROSSBORDER")

FIRST_ADDRESS = "get(array_compact(addresses), 0)"


def get_current_customers(customer_versions: DataFrame) -> DataFrame:
    """Return the latest version of each customer, with their customer type and normalized phone and email."""
    return first_per_key(
        customer_versions, ["customer_id"], LATEST_VERSION_ORDER
    ).select(
        *cols(
            "*",
            customer_type=first_label(
                {name: f"contains(group_code, '{name}')" for name in GROUP_TYPES},
                "RETAIL",
            ),
            is_masked=is_masked("phone"),
            normal_phone=normal_phone("phone"),
            normal_email=normal_email("email"),
        )
    )
