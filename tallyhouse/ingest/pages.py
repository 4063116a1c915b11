"""Nightly batch ingestion of paginated orders and customers, and of full catalogue snapshots."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import array_sum, ratio, compare_ratio
from tallyhouse.functions.dates import local_date
from tallyhouse.functions.expressions import (
    cols,
    non_null_elements,
    is_true,
    named_struct,
)
from tallyhouse.functions.reading import read_instant, parse_money, read_whole
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.nested import parse_json_object, unnest
from tallyhouse.operators.picking import first_per_key
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.progress import consume_feed

from .envelopes import as_envelopes, envelope_log, messages_of

logger = logging.getLogger(__name__)

FULL_COVERAGE_THRESHOLD = 0.98


def extract_page_records(pages: DataFrame) -> DataFrame:
    """Explode pages into records that have an ID and a valid event time (`modified_on`, or `created_on` if absent)."""
    records = unnest(
        parse_json_object(pages, "body", "records ARRAY<VARIANT>"),
        "doc.records",
        "content",
        "record_no",
    )
    header_expr = "try_cast(content AS STRUCT<id: STRING, modified_on: STRING, created_on: STRING>)"
    parsed = records.select(*cols("*", head=header_expr)).select(
        *cols(
            "msg_id",
            "record_no",
            entity="entity_type",
            entity_id="head.id",
            event_type="'snapshot'",
            event_at=read_instant(
                "coalesce(nullif(head.modified_on, ''), head.created_on)"
            ),
            payload="to_json(content)",
        )
    )
    return parsed.filter("entity_id IS NOT NULL AND event_at IS NOT NULL")


def batch_pull_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    full_refresh: bool = False,
) -> DataFrame:
    """Land order and customer pages in the raw lake, and return all records landed so far.

    Incremental runs read only new pages and land only records newer than their entity's cursor; `full_refresh`
    ignores the cursors. Inserts are idempotent per page record in both modes, so a run that fails before advancing
    the cursors is safe to retry.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    log = envelope_log(warehouse, "batch_sync")
    cursors = warehouse.table("batch_sync_cursors")

    def land_batch(batch: DataFrame, _batch_id: int) -> None:
        records = extract_page_records(messages_of(batch, "pos_page"))
        if cursors.exists and not full_refresh:
            records = lookup_join(records, cursors.read(), "entity", nulls_match=True)
            records = records.filter(
                "newest_event_at IS NULL OR event_at > newest_event_at"
            )
        landed = log.insert_new(as_envelopes(records, "batch_sync"))
        cursors.replace(
            landed.groupBy("entity").agg(*cols(newest_event_at="max(event_at)"))
        )

    if full_refresh:
        land_batch(feeds.read("inbound_messages"), 0)
    else:
        consume_feed(
            feeds,
            "inbound_messages",
            land_batch,
            warehouse.progress_folder("batch_sync"),
        )
    return log.read().select(
        "msg_id",
        "record_no",
        "entity",
        "entity_id",
        "event_at",
        "event_month",
        "payload_hash",
    )


def parse_catalogue_pages(messages: DataFrame) -> DataFrame:
    """Parse catalogue pages, dropping those that are malformed or have no run ID."""
    body_schema = """
        run STRING, total STRING, records ARRAY<STRUCT<
            id: STRING, modified_on: STRING, variants: ARRAY<STRUCT<sku: STRING, price: STRING, on_hand: STRING>>>>"""
    parsed = parse_json_object(messages, "body", body_schema).filter(
        "doc.run IS NOT NULL"
    )
    return parsed.selectExpr(
        "msg_id", "received_at", "doc.run AS run_id", "doc.total", "doc.records"
    )


def build_catalogue_snapshots(pages: DataFrame) -> DataFrame:
    """Return one row per run and product with its SKUs, prices and stock, plus the run's catalogue coverage."""
    variant_struct = named_struct(
        sku="v.sku", price=parse_money("v.price"), on_hand=read_whole("v.on_hand")
    )
    product_records = unnest(pages, "records", "product", "record_no").filter(
        "product.id IS NOT NULL"
    )
    product_records = product_records.select(
        *cols(
            "run_id",
            "msg_id",
            "record_no",
            product_id="product.id",
            modified_on=read_instant("product.modified_on"),
            variants=f"transform({non_null_elements('product.variants')}, v -> {variant_struct})",
        )
    )
    products = first_per_key(
        product_records,
        ["run_id", "product_id"],
        ["modified_on DESC", "msg_id", "record_no"],
    )
    reported_totals = pages.select(
        *cols("run_id", "received_at", claimed=read_whole("total"))
    )
    run_stats = (
        union_by_name(reported_totals, product_records.select("run_id", "product_id"))
        .groupBy("run_id")
        .agg(
            *cols(
                captured_at="min(received_at)",
                seen="count(DISTINCT product_id)",
                claimed="max(claimed)",
            )
        )
        .select(
            *cols(
                "run_id",
                "captured_at",
                coverage=ratio("seen", "greatest(claimed, 0)"),
                is_short=is_true(
                    compare_ratio(
                        "seen", "greatest(claimed, 0)", "<", FULL_COVERAGE_THRESHOLD
                    )
                ),
                year=f"year({local_date('captured_at')})",
                month=f"month({local_date('captured_at')})",
            )
        )
    )
    return lookup_join(
        products.select("run_id", "product_id", "variants"), run_stats, "run_id"
    )


def catalog_daily_capture(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert one catalogue snapshot per run, and warn about runs below the coverage threshold.

    Price and stock history are derived from these snapshots, so an incomplete one would make products appear delisted.
    When a run receives another page, its snapshot is recomputed from all of its pages.
    """
    warehouse = Warehouse(spark, out_dir)
    pages_table = warehouse.table("catalog_pages", keys=["run_id"])
    snapshots_table = warehouse.table(
        "catalog_captures", keys=["run_id"], partition_by=["year", "month"]
    )

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        new_pages = parse_catalogue_pages(batch.filter("feed = 'catalog_page'"))
        stored_pages = pages_table.merge_first(
            new_pages, ["received_at"], per=["msg_id"]
        )
        snapshots_table.upsert(
            build_catalogue_snapshots(
                pages_table.read_keys_of(new_pages)
                if snapshots_table.exists
                else stored_pages
            ),
            new_pages,
        )

    consume_feed(
        Feeds(spark, data_dir),
        "inbound_messages",
        upsert_batch,
        warehouse.progress_folder("catalog_captures"),
    )
    snapshots = snapshots_table.read()
    incomplete = (
        snapshots.filter("is_short")
        .selectExpr("count(DISTINCT run_id) AS runs", "max(run_id) AS last_run")
        .first()
    )
    if incomplete.runs:
        logger.warning(
            "%d catalogue captures are short; the last is %s",
            incomplete.runs,
            incomplete.last_run,
        )
    return snapshots.select(
        *cols("run_id", "product_id", skus="sort_array(array_compact(variants.sku))"),
        *cols(on_hand=array_sum("variants.on_hand", "BIGINT")),
        "captured_at",
        "coverage",
        "is_short",
    )
