"""Extract typed customer records from raw webhook and batch sync messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import cols
from tallyhouse.functions.reading import read_instant
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.nested import parse_json_object
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.progress import consume_feed
from tallyhouse.streaming.webhooks import route_messages

from .envelopes import as_envelopes, messages_of
from .pages import extract_page_records

LATEST_ENVELOPE_ORDER = (
    "modified_on DESC",
    "ingest_method <> 'webhook'",
    "msg_id DESC",
    "record_no DESC",
)


def parse_customers(envelopes: DataFrame) -> DataFrame:
    """Parse customer envelopes into typed customer versions."""
    payload_schema = "code STRING, name STRING, phone STRING, modified_on STRING"
    return parse_json_object(
        envelopes.filter("entity = 'customer'"), "payload", payload_schema
    ).select(
        *cols(
            "entity_id AS customer_id",
            "doc.code AS customer_code",
            "doc.name AS full_name",
            "doc.phone",
        ),
        *cols(modified_on=read_instant("doc.modified_on")),
        "ingest_method",
        "msg_id",
        "record_no",
    )


def customer_state_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest record per customer from webhooks and the batch sync, which backfills missed webhooks."""
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table("live_customers", keys=["customer_id"])

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        messages = batch.filter("lower(entity_type) IN ('customer', 'customers')")
        envelopes = union_by_name(
            as_envelopes(
                route_messages(messages).filter("outcome = 'landed'"), "webhook"
            ),
            as_envelopes(
                extract_page_records(messages_of(messages, "pos_page")), "batch_sync"
            ),
        )
        table.merge_first(parse_customers(envelopes), LATEST_ENVELOPE_ORDER)

    consume_feed(
        Feeds(spark, data_dir),
        "inbound_messages",
        merge_batch,
        warehouse.progress_folder("live_customers"),
    )
    return table.read()
