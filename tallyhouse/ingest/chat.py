"""Load chat webhooks into message and thread tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import seconds_between
from tallyhouse.functions.expressions import cols, first_label, is_true
from tallyhouse.functions.reading import read_whole
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.nested import parse_json_object, unnest
from tallyhouse.operators.picking import first_per_key
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.progress import consume_feed

logger = logging.getLogger(__name__)

_BODY_SCHEMA = """
    entry ARRAY<STRUCT<id: STRING, messaging: ARRAY<STRUCT<
        sender: STRUCT<id: STRING>, recipient: STRUCT<id: STRING>, timestamp: STRING,
        message: STRUCT<mid: STRING, text: STRING, is_echo: STRING>>>>>"""
_MAX_EPOCH_MILLIS = 253_402_300_799_999

THREAD_KEY = ("page_id", "thread_id")
RESPONSE_GOAL_SECONDS = 300
DELIVERY_ORDER = ("msg_id", "entry_no", "event_no")


def flatten_messages(webhooks: DataFrame) -> DataFrame:
    """Flatten webhooks to one row per delivered chat message, skipping read receipts.

    `thread_id` is the customer's ID for both inbound and outbound messages. A timestamp after the year 9999 is
    probably in the wrong unit and yields a null `sent_at`.
    """
    pages = unnest(
        parse_json_object(webhooks, "body", _BODY_SCHEMA),
        "doc.entry",
        "page",
        "entry_no",
    )
    events = unnest(pages, "page.messaging", "event", "event_no").select(
        *cols(
            "*",
            millis=read_whole("event.timestamp"),
            is_outbound=is_true(
                "event.message.is_echo = 'true' OR event.sender.id = page.id"
            ),
        )
    )
    return events.filter("event.message.mid <> '' AND millis > 0").select(
        *cols(
            *DELIVERY_ORDER,
            message_id="event.message.mid",
            page_id="page.id",
            thread_id="IF(is_outbound, event.recipient.id, event.sender.id)",
            direction="IF(is_outbound, 'out', 'in')",
            sent_at=f"timestamp_millis(IF(millis <= {_MAX_EPOCH_MILLIS}, millis, NULL))",
            text_length="coalesce(length(event.message.text), 0)",
            text="event.message.text",
        )
    )


def summarize_threads(messages: DataFrame) -> DataFrame:
    """Aggregate messages to one row per thread (page and customer)."""
    return messages.groupBy(*THREAD_KEY).agg(
        *cols(
            thread_messages="count(*)",
            inbound_messages="count_if(direction = 'in')",
            undated_messages="count_if(sent_at IS NULL)",
            first_sent_at="min(sent_at)",
            last_sent_at="max(sent_at)",
        )
    )


def chat_message_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new chat webhooks into the message and thread tables, deduplicating redelivered messages."""
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table("chat_messages", keys=["message_id"])

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        table.merge_first(
            flatten_messages(batch.filter("feed = 'chat_webhook'")), DELIVERY_ORDER
        )

    consume_feed(
        Feeds(spark, data_dir),
        "inbound_messages",
        merge_batch,
        warehouse.progress_folder("chat_messages"),
    )
    messages = table.read().drop(*DELIVERY_ORDER, "text")
    threads = warehouse.publish("chat_threads", summarize_threads(messages))
    if undated_count := threads.selectExpr("sum(undated_messages)").first()[0]:
        logger.warning(
            "%d chat messages are stored without a time, as theirs lies after the year 9999",
            undated_count,
        )
    return lookup_join(
        messages,
        threads.select(*THREAD_KEY, "thread_messages"),
        THREAD_KEY,
        nulls_match=True,
    )


def compute_first_responses(messages: DataFrame, goal_seconds: int) -> DataFrame:
    """Compute the first response time for each thread with an inbound message, ignoring earlier outbound messages."""
    valid_messages = messages.dropna(subset=[*THREAD_KEY, "sent_at"])
    first_inbound = (
        valid_messages.filter("direction = 'in'")
        .groupBy(*THREAD_KEY)
        .agg(*cols(first_in_at="min(sent_at)"))
    )
    first_reply_at = (
        "min(sent_at) FILTER (WHERE direction = 'out' AND sent_at >= first_in_at)"
    )
    by_thread = lookup_join(valid_messages, first_inbound, THREAD_KEY, "inner").groupBy(
        *THREAD_KEY, "first_in_at"
    )
    outcomes = {
        "unanswered": "response_seconds IS NULL",
        "in_goal": f"response_seconds < {goal_seconds}",
    }
    return by_thread.agg(*cols(first_reply_at=first_reply_at)).select(
        *cols("*", response_seconds=seconds_between("first_in_at", "first_reply_at")),
        *cols(outcome=first_label(outcomes, "late")),
    )


def chat_first_response(
    spark: SparkSession, data_dir: str, *, goal_seconds: int = RESPONSE_GOAL_SECONDS
) -> DataFrame:
    """Measure each chat thread's first response time against the support goal, including time outside business hours."""
    raw_messages = flatten_messages(
        Feeds(spark, data_dir).read("inbound_messages").filter("feed = 'chat_webhook'")
    )
    deduplicated = first_per_key(raw_messages, ["message_id"], DELIVERY_ORDER)
    messages = stage(deduplicated.select(*THREAD_KEY, "direction", "sent_at"))
    if undated_count := messages.filter("sent_at IS NULL").count():
        logger.warning(
            "%d chat messages count for nothing, as their time lies after the year 9999",
            undated_count,
        )
    return compute_first_responses(messages, goal_seconds)
