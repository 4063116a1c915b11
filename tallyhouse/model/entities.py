"""Returns, opt-ins, advertising metrics and other entities ingested as JSON envelopes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import local_date
from tallyhouse.functions.expressions import cols, is_in
from tallyhouse.functions.reading import read_instant, parse_money
from tallyhouse.operators.nested import parse_json_object
from tallyhouse.operators.picking import first_per_key

from .versions import LATEST_VERSION_ORDER

DOCUMENT_DATE = local_date(
    f"coalesce({read_instant('issued_on')}, {read_instant('created_on')})"
)


def parse_entity_versions(
    entity_log: DataFrame, entity_types: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Parse all envelopes of the given types, extracting `fields` as strings and `modified_on` as a timestamp."""
    payload_schema = ", ".join(f"{field} STRING" for field in ("modified_on", *fields))
    parsed_df = parse_json_object(
        entity_log.filter(is_in("entity_type", entity_types)), "payload", payload_schema
    )
    payload_cols = (f"doc.{field}" for field in fields)
    return parsed_df.select(
        *cols(
            "* EXCEPT (payload, doc)",
            *payload_cols,
            modified_on=read_instant("doc.modified_on"),
        )
    )


def get_current_entities(
    entity_log: DataFrame, entity_type: str, fields: Sequence[str]
) -> DataFrame:
    """Return the latest version of each entity of the given type."""
    return first_per_key(
        parse_entity_versions(entity_log, [entity_type], fields),
        ["entity_id"],
        LATEST_VERSION_ORDER,
    )


def get_current_returns(entity_log: DataFrame) -> DataFrame:
    """Return the latest version of each order return, dated by `issued_on` with a fallback to `created_on`."""
    fields = (
        "order_code",
        "status",
        "reason",
        "total_amount",
        "created_on",
        "issued_on",
    )
    return get_current_entities(entity_log, "order_return", fields).select(
        *cols(
            "entity_id AS return_id",
            "order_code",
            "status",
            "reason",
            total_amount=parse_money("total_amount"),
            return_date=DOCUMENT_DATE,
        )
    )
