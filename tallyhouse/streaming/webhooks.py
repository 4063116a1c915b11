"""Ingest the shop system's webhook queue and maintain the live order tables from its messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import MONEY_TYPE
from tallyhouse.functions.expressions import (
    cols,
    non_null_elements,
    first_label,
    map_lookup,
    named_struct,
)
from tallyhouse.functions.reading import read_instant, parse_money, read_whole
from tallyhouse.ingest.envelopes import as_envelopes, envelope_log, messages_of
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.nested import with_columns_evaluated_once, parse_json_object
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.scratch import staged
from tallyhouse.sources.tables import Warehouse

from .progress import consume_feed

SINGULAR_ENTITIES = {"orders": "order", "customers": "customer", "products": "product"}
LATEST_MESSAGE_ORDER = ("modified_on DESC", "received_at DESC", "msg_id DESC")


def route_messages(inbound_messages: DataFrame) -> DataFrame:
    """Return one row per webhook message with its entity and `outcome`: 'landed' or the rejection reason."""
    parsed = parse_json_object(
        messages_of(inbound_messages, "pos_webhook"),
        "body",
        "action STRING, payload VARIANT",
    )
    with_payload_id = with_columns_evaluated_once(
        parsed, head="try_cast(doc.payload AS STRUCT<id: VARIANT>)"
    )
    rejection_conditions = {
        "bad_json": "doc IS NULL",
        "no_payload": "head IS NULL",
        "no_id": "coalesce(string(head.id), '') = '' OR to_json(head.id) = '0'",
    }
    return with_payload_id.select(
        *cols(
            "msg_id",
            record_no="1",
            entity=f"coalesce({map_lookup('lower(entity_type)', SINGULAR_ENTITIES)}, lower(entity_type), 'unknown')",
            outcome=first_label(rejection_conditions, "landed"),
            entity_id="string(head.id)",
            event_type="coalesce(doc.action, 'unknown')",
            event_at="received_at",
            payload="IF(outcome = 'landed', to_json(doc.payload), body)",
        )
    )


def _accepted_envelopes(routed: DataFrame) -> DataFrame:
    return as_envelopes(routed.filter("outcome = 'landed'"), "webhook")


def _rejected_messages(routed: DataFrame) -> DataFrame:
    return routed.filter("outcome <> 'landed'").selectExpr(
        "msg_id", "entity", "outcome", "event_at", "payload AS body"
    )


def _write_routed_messages(routed: DataFrame, warehouse: Warehouse) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: envelope_log(warehouse, "webhook").insert_new(
            _accepted_envelopes(routed)
        ),
        lambda: warehouse.table("webhook_quarantine", keys=["msg_id"]).insert_new(
            _rejected_messages(routed)
        ),
    )


def webhook_landing_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    progress_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Land valid webhook messages in the raw lake, quarantine the rest, and return each message's outcome.

    The queue delivers at least once and progress is checkpointed after the write, so messages may be duplicated but
    are never lost. Writes are idempotent because both tables skip existing ids.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)

    def land_batch(batch: DataFrame, _batch_id: int) -> None:
        with staged(route_messages(batch)) as routed:
            _write_routed_messages(routed, warehouse)

    checkpoint_dir = progress_dir or warehouse.progress_folder("webhook_landing")
    consume_feed(
        feeds, "inbound_messages", land_batch, checkpoint_dir, files_per_batch, every
    )
    landed = (
        envelope_log(warehouse, "webhook").read().selectExpr("*", "'landed' AS outcome")
    )
    outcomes = union_by_name(landed, warehouse.read("webhook_quarantine"))
    return outcomes.select(
        "msg_id", "entity", "outcome", "entity_id", "event_type", "event_month"
    )


def parse_orders(routed: DataFrame) -> DataFrame:
    """Parse landed order messages into order versions with nested line items. Invalid values become null."""
    order_schema = """
        code STRING, status STRING, payment_status STRING, customer_code STRING, total STRING, total_tax STRING,
        created_on STRING, modified_on STRING,
        line_items ARRAY<STRUCT<sku: STRING, quantity: STRING, amount: STRING>>"""
    line_struct = named_struct(
        sku="item.sku",
        quantity=read_whole("item.quantity", "INT"),
        amount=parse_money("item.amount"),
    )
    return parse_json_object(
        routed.filter("outcome = 'landed' AND entity = 'order'"),
        "payload",
        order_schema,
    ).select(
        *cols(
            "entity_id AS order_id",
            "msg_id",
            "event_at AS received_at",
            "doc.code AS order_code",
            "doc.status",
            "doc.payment_status",
            "doc.customer_code",
            total=parse_money("doc.total"),
            net_revenue=f"try_cast(total - coalesce({parse_money('doc.total_tax')}, 0) AS {MONEY_TYPE})",
            created_on=read_instant("doc.created_on"),
            modified_on=read_instant("doc.modified_on"),
            line_items=f"transform({non_null_elements('doc.line_items')}, item -> {line_struct})",
        )
    )


def read_live_orders(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read the live orders and their lines as of the last completed batch, ignoring writes from a running batch."""
    published_versions = warehouse.table("live_order_runs").state
    return (
        warehouse.table("live_orders").read(
            version=published_versions["orders_version"]
        ),
        warehouse.table("live_order_lines").read(
            version=published_versions["lines_version"]
        ),
    )


def _refresh_orders(routed: DataFrame, warehouse: Warehouse, batch_id: int) -> None:
    orders, lines = (
        warehouse.table(name, keys=["order_id"])
        for name in ("live_orders", "live_order_lines")
    )
    order_versions = parse_orders(routed)
    order_events = routed.filter("outcome = 'landed' AND entity = 'order'").selectExpr(
        "entity_id AS order_id", "event_at"
    )
    orders.merge_first(order_versions, LATEST_MESSAGE_ORDER)
    affected_orders = (
        orders.read_keys_of(order_events) if lines.exists else orders.read()
    )
    lines.upsert(
        affected_orders.selectExpr("order_id", "inline(line_items)"), order_events
    )
    current_run = order_events.agg(
        *cols(
            batch_id=f"bigint({batch_id})",
            messages="count(*)",
            orders_written="count(DISTINCT order_id)",
            received_through="max(event_at)",
        )
    )
    run_log = warehouse.table("live_order_runs")
    previous_runs = run_log.read(like=current_run).filter(f"batch_id <> {batch_id}")
    run_log.replace(
        union_by_name(previous_runs, current_run).coalesce(1),
        orders_version=orders.version,
        lines_version=lines.version,
    )


def realtime_order_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Refresh the live order and order line tables from raw webhook messages, and return the orders.

    Each batch is landed, merged and logged. A late-arriving older version never overwrites a newer one. The log entry
    records both table versions, so that single commit publishes them atomically (see `read_live_orders`).
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)

    def refresh_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(route_messages(batch)) as routed:
            run_concurrently(
                spark,
                lambda: _write_routed_messages(routed, warehouse),
                lambda: _refresh_orders(routed, warehouse, batch_id),
            )

    consume_feed(
        feeds,
        "inbound_messages",
        refresh_batch,
        warehouse.progress_folder("live_orders"),
        files_per_batch,
        every,
    )
    orders, _lines = read_live_orders(warehouse)
    summary_columns = (
        "order_id",
        "msg_id",
        "status",
        "total",
        "net_revenue",
        "modified_on",
    )
    return orders.select(*cols(*summary_columns, line_count="size(line_items)"))
