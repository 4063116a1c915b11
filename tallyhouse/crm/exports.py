"""Exports between systems: CRM items to the lake, and audiences to the campaign service."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.customers.actions import SPOKEN_OUTCOMES
from tallyhouse.customers.segments import build_customer_profile
from tallyhouse.functions.dates import local_date
from tallyhouse.functions.expressions import cols, first_label, is_true, is_in
from tallyhouse.functions.text import normal_email, normal_phone
from tallyhouse.model.lake import Lake
from tallyhouse.model.versions import LATEST_CRM_VERSION_ORDER
from tallyhouse.operators.joins import lookup_join, union_by_name, anti_join
from tallyhouse.operators.picking import first_per_key
from tallyhouse.periods import DEFAULT_TODAY, start_of_day, week_start
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Table, Warehouse
from tallyhouse.streaming.progress import (
    get_catch_up_cutoffs,
    consume_feed,
    split_by_cutoffs,
)
from tallyhouse.streaming.touchpoints import extract_touchpoint_events

from .survivors import SurvivorResolver

IS_HIDDEN_NOTE = is_true("kind = 'note' AND status IN ('private', 'deleted')")
LOGGED_KINDS = ("activity", "task", "note")
ITEM_KEY = ("kind", "item_id")
ITEM_COLUMNS = (*ITEM_KEY, "customer_id", "staff_email", "status", "created_date")
KIND_COLUMNS = {
    "activity": (
        "is_reached",
        "channel",
        "outcome",
        "duration_s",
        "task_id",
        "order_ref",
        "body",
    ),
    "task": ("origin", "priority", "due_at", "completed_at", "action_types"),
    "note": ("body",),
    "tag": ("tag", "origin"),
}
AUDIENCE_FIELDS = ("customer_type", "value_group", "recency_days", "is_contactable")


def redact_hidden_notes(versions: DataFrame, hidden_notes: DataFrame) -> DataFrame:
    """Null out the body of each note version if the note was hidden in that version or is currently hidden."""
    flagged = lookup_join(
        versions, hidden_notes.selectExpr(*ITEM_KEY, "true AS hidden_now"), ITEM_KEY
    )
    return flagged.select(
        *cols(
            "* EXCEPT (body, hidden_now)",
            body=f"IF(hidden_now OR {IS_HIDDEN_NOTE}, NULL, body)",
        )
    )


def conform_items(items: DataFrame, customer_versions: DataFrame) -> DataFrame:
    """Return the visible items in normalised form, with a null `customer_id` if the customer is not in the warehouse."""
    known_customers = customer_versions.selectExpr(
        "customer_id", "customer_id AS known_id"
    ).distinct()
    return lookup_join(
        items.filter(f"NOT {IS_HIDDEN_NOTE}"), known_customers, "customer_id"
    ).select(
        *cols(
            "* EXCEPT (customer_id, known_id, staff_email)",
            customer_id="known_id",
            staff_email=normal_email("staff_email"),
            created_date=local_date("created_at"),
            is_reached=is_true(is_in("outcome", SPOKEN_OUTCOMES)),
        )
    )


def crm_writeback_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    cutoffs: Sequence[datetime] | None = None,
) -> DataFrame:
    """Export CRM activities, tasks, notes and tags to the lake, excluding private notes, and return the current items.

    Activity, task and note versions that arrived since the last run are appended to a log regardless of their
    timestamp, in increments ending at `cutoffs` (default: `get_catch_up_cutoffs`). Tags are exported as a snapshot.
    A current-state table is published for each kind.
    """
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    version_log = warehouse.table("crm_version_log", keys=["record_id"])
    hidden_notes = stage(
        lake.crm("note").filter(IS_HIDDEN_NOTE).select("kind", "item_id")
    )

    def append_batch(batch: DataFrame, _batch_id: int) -> None:
        versions = batch.filter(is_in("kind", LOGGED_KINDS))
        for increment in split_by_cutoffs(
            versions,
            "updated_at",
            get_catch_up_cutoffs(today) if cutoffs is None else cutoffs,
        ):
            version_log.insert_new(redact_hidden_notes(increment, hidden_notes))

    consume_feed(
        lake.feeds,
        "crm_records",
        append_batch,
        warehouse.progress_folder("crm_version_log"),
    )
    latest_versions = anti_join(
        first_per_key(version_log.read(), ITEM_KEY, LATEST_CRM_VERSION_ORDER),
        hidden_notes,
        ITEM_KEY,
    )
    current_items = union_by_name(latest_versions, lake.crm("tag"))
    items = stage(conform_items(current_items, lake.raw("customer_versions")))
    items_by_table = {
        f"crm_{kind}": items.filter(f"kind = '{kind}'").select(*ITEM_COLUMNS, *columns)
        for kind, columns in KIND_COLUMNS.items()
    }
    return union_by_name(*warehouse.publish_all(**items_by_table)).select(
        *ITEM_COLUMNS, "is_reached"
    )


def build_audience(lake: Lake, resolver: SurvivorResolver, today: date) -> DataFrame:
    """Build the campaign service's targeting fields. A party is contactable if any member has a phone or an opt-in."""
    opted_in = extract_touchpoint_events(lake.raw("entity_log"), "optin")
    opted_in = opted_in.filter(f"NOT is_gift AND {normal_phone('phone')} IS NOT NULL")
    opted_in = opted_in.selectExpr("buyer_code", "true AS has_opted_in").distinct()
    contactable = lookup_join(
        lake.customers, opted_in, {"customer_code": "buyer_code"}
    ).filter("phone <> '' OR has_opted_in")
    contactable = (
        resolver.resolve(contactable)
        .selectExpr("customer_id", "true AS is_reached")
        .distinct()
    )
    parties = resolver.merged(lake)
    return (
        build_customer_profile(parties.customers, parties.orders, today)
        .join(contactable, "customer_id", "left")
        .select(
            *cols("customer_id", "customer_type", "value_group"),
            *cols(
                recency_days="coalesce(recency_days, 0)",
                is_contactable=is_true("is_reached"),
            ),
        )
    )


def diff_audience(current: DataFrame, sent: DataFrame) -> DataFrame:
    """Classify each current or previously sent customer as 'new', 'changed', 'unchanged' or 'removed' (null fields)."""
    fields_struct = f"struct({', '.join(AUDIENCE_FIELDS)})"
    joined = current.join(
        sent.select(*cols("customer_id", was_sent=fields_struct)), "customer_id", "full"
    )
    conditions = {
        "new": "was_sent IS NULL",
        "removed": "customer_type IS NULL",
        "unchanged": f"was_sent = {fields_struct}",
    }
    return joined.select(
        *cols("customer_id", change_kind=first_label(conditions, "changed")),
        *AUDIENCE_FIELDS,
    )


def _sent_table(warehouse: Warehouse) -> Table:
    return warehouse.table("audience_sent", keys=["customer_id"])


def push_audience(
    lake: Lake, warehouse: Warehouse, today: date, force: bool = False
) -> DataFrame:
    """Write changed rows (all rows if `force`) to the outbox, then record exactly those rows as sent and return them."""
    current = build_audience(lake, SurvivorResolver(warehouse), today)
    sent_table = _sent_table(warehouse)
    changes = diff_audience(current, sent_table.read(like=current)).filter(
        f"{force} OR change_kind <> 'unchanged'"
    )
    pushed = lake.spark.read.schema(changes.schema).parquet(
        warehouse.export("audience_outbox", changes.write.parquet)
    )
    sent_table.upsert(
        pushed.filter("change_kind <> 'removed'").drop("change_kind"), touched=pushed
    )
    return pushed


def audience_delta_push(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    synced_on: date | None = None,
    force_push: bool = False,
) -> DataFrame:
    """Write customers whose exported fields changed to a new outbox directory, and only then record them as sent.

    On the first run, the service is assumed to hold the audience from its last full sync, based on data that arrived
    before `synced_on` (default: Monday of the current week). `force_push` sends all customers.
    """
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    if not _sent_table(warehouse).exists:
        lake_at_last_sync = lake.as_loaded_before(
            start_of_day(synced_on or week_start(today))
        )
        _sent_table(warehouse).replace(
            build_audience(lake_at_last_sync, SurvivorResolver(warehouse), today)
        )
    return push_audience(lake, warehouse, today, force_push)
