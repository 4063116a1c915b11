"""Parcel touchpoints: a buyer scans the token printed on a parcel and may then opt in with a phone number."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import cols, is_true
from tallyhouse.functions.reading import read_instant
from tallyhouse.model.entities import parse_entity_versions
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.picking import first_per_key
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.scratch import staged
from tallyhouse.sources.tables import Warehouse

from .progress import consume_feed
from .state import emit_latest_changes, build_stateful_session

TOUCHPOINT_KEY = ("token", "phone")
LATEST_TOUCHPOINT_ORDER = ("occurred_at DESC", "record_id DESC")


def extract_touchpoint_events(entity_log: DataFrame, *entity_types: str) -> DataFrame:
    """Extract events of the given types ('scan' or 'optin') from the entity log.

    Phone numbers are not normalized. An unparseable `occurred_at` falls back to the log's `event_at`.
    """
    fields = ("occurred_at", "campaign", "buyer_code", "is_gift", "phone", "chat_uid")
    return parse_entity_versions(entity_log, entity_types, fields).select(
        *cols(
            "entity_type",
            "record_id",
            "loaded_at",
            "campaign",
            "buyer_code",
            "chat_uid",
            token="entity_id",
            phone="IF(entity_type = 'optin', coalesce(phone, ''), '')",
            occurred_at=f"coalesce({read_instant('occurred_at')}, event_at)",
            is_gift=is_true("is_gift = 'true'"),
        )
    )


def get_latest_optins(entity_log: DataFrame) -> DataFrame:
    """Return the latest opt-in per token and phone, the batch equivalent of the streaming opt-in table."""
    return first_per_key(
        extract_touchpoint_events(entity_log, "optin"),
        TOUCHPOINT_KEY,
        LATEST_TOUCHPOINT_ORDER,
    )


def changed_touchpoints(entity_log: DataFrame) -> DataFrame:
    """Return a stream that emits each event when it becomes the latest for its entity type, token and phone."""
    events = extract_touchpoint_events(entity_log, "scan", "optin")
    return emit_latest_changes(
        events, ["entity_type", *TOUCHPOINT_KEY], ["occurred_at", "record_id"]
    )


def touchpoint_latest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest scan per token and the latest opt-in per token and phone.

    The state store holds the latest event per key, so stale events and duplicates are never written to the tables.
    """
    feeds = Feeds(build_stateful_session(spark), data_dir)
    warehouse = Warehouse(spark, out_dir)
    tables = {
        entity_type: warehouse.table(f"latest_{entity_type}s", keys=TOUCHPOINT_KEY)
        for entity_type in ("scan", "optin")
    }

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        with staged(batch) as changes:
            changes_by_type = (
                changes.filter(f"entity_type = '{entity_type}'")
                for entity_type in tables
            )
            run_concurrently(
                spark,
                *(
                    partial(table.upsert, df)
                    for table, df in zip(tables.values(), changes_by_type)
                ),
            )

    checkpoint_dir = warehouse.progress_folder("latest_touchpoints")
    consume_feed(
        feeds,
        "entity_log",
        upsert_batch,
        checkpoint_dir,
        files_per_batch,
        every,
        changed_touchpoints,
    )
    latest = union_by_name(*(table.read() for table in tables.values()))
    return latest.select(
        "entity_type", "token", "phone", "occurred_at", "campaign", "buyer_code"
    )
