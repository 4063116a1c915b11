"""Order lifecycle events, derived by comparing consecutive audit log snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import seconds_between, utc_date
from tallyhouse.functions.expressions import any_of, cols, first_label
from tallyhouse.operators.sequences import apply_skew_aware_window
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.progress import consume_feed

IS_SNAPSHOT = "ingest_method = 'history_log'"
TRACKED_STATUSES = ("status", "fulfillment_status", "payment_status")
SNAPSHOT_ORDER = ("event_at", "record_id")


def _changed(column: str) -> str:
    return f"{column} <> coalesce(earlier.{column}, '')"


def _changed_to(column: str, value: str) -> str:
    return f"{column} = '{value}' AND {_changed(column)}"


def extract_status_transitions(events: DataFrame) -> DataFrame:
    """Return the snapshots that create an order or change a tracked status.

    `events` must contain the first snapshot of every audit event for the orders being processed.
    """
    with_previous = apply_skew_aware_window(
        events.select("order_id", *SNAPSHOT_ORDER, *TRACKED_STATUSES),
        ["order_id"],
        SNAPSHOT_ORDER,
        utc_date("event_at"),
        running={"place": "1"},
        previous={"earlier": f"struct(event_at, {', '.join(TRACKED_STATUSES)})"},
    )
    transition_rules = {
        "created": "earlier IS NULL",
        "cancelled": _changed_to("status", "cancelled"),
        "completed": _changed_to("status", "completed"),
        "shipped": _changed_to("fulfillment_status", "shipped"),
        "payment_received": _changed_to("payment_status", "paid"),
        "updated": any_of(map(_changed, TRACKED_STATUSES)),
    }
    days_since_prev = f"{seconds_between('earlier.event_at', 'event_at')} / 86400"
    return with_previous.select(
        *cols("order_id", "int(place) AS snapshot_seq", "event_at", "status"),
        *cols(
            transition=first_label(transition_rules), days_since_prev=days_since_prev
        ),
    ).filter("transition IS NOT NULL")


def order_transitions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the table of order lifecycle events.

    A late-arriving snapshot can change adjacent transitions, so every order with a new snapshot is recomputed.
    """
    warehouse = Warehouse(spark, out_dir)
    events, transitions = (
        warehouse.table(name, ["order_id"])
        for name in ("order_audit_events", "fact_order_transitions")
    )

    def process_batch(versions: DataFrame, _batch_id: int) -> None:
        snapshots = versions.filter(IS_SNAPSHOT).select(
            "order_id", "event_id", *SNAPSHOT_ORDER, *TRACKED_STATUSES
        )
        merged = events.merge_first(snapshots, SNAPSHOT_ORDER, per=["event_id"])
        transitions.upsert(
            extract_status_transitions(
                events.read_keys_of(snapshots) if transitions.exists else merged
            ),
            snapshots,
        )

    consume_feed(
        Feeds(spark, data_dir),
        "order_versions",
        process_batch,
        warehouse.progress_folder("order_transitions"),
    )
    return transitions.read()
