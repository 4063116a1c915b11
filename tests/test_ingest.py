"""Tests for the ingestion jobs' reruns, incremental loads and secondary outputs. All messages are synthetic."""

from __future__ import annotations
from tallyhouse.ingest.chat import chat_message_load
from tallyhouse.ingest.entities import ad_insights_load, entity_state_extract
from tallyhouse.ingest.pages import batch_pull_landing, catalog_daily_capture

from .shop import at, entity, message, tuples

JUNE_1, JUNE_2, JUNE_3 = (f"2026-06-0{day}T00:00:00Z" for day in (1, 2, 3))


def test_payload_hash_ignores_key_order(shop):
    records = [
        {"id": 1, "modified_on": JUNE_1, "lines": [{"a": 1, "b": 2}]},
        {"lines": [{"b": 2, "a": 1}], "modified_on": JUNE_1, "id": 1},
        {"id": 1, "modified_on": JUNE_1, "lines": [{"a": 1, "b": "2"}]},
        {
            "id": 1,
            "modified_on": JUNE_1,
            "lines": [{"a": 1, "b": 2}],
            "new_field": None,
        },
    ]
    shop.deliver("inbound_messages", message(1, "pos_page", {"records": records}))
    hashes = [
        digest
        for _, digest in tuples(
            shop.run(batch_pull_landing), "record_no", "payload_hash"
        )
    ]
    assert hashes[0] == hashes[1]
    assert len(set(hashes)) == 3


def test_catalog_capture_is_idempotent_and_reports_incomplete_captures(shop, caplog):
    shop.deliver(
        "inbound_messages",
        message(1, "catalog_page", {"run": "r1", "total": 3, "records": [{"id": 1}]}),
    )
    shop.run(catalog_daily_capture)
    assert tuples(shop.run(catalog_daily_capture), "product_id", "is_short") == [
        ("1", True)
    ]
    assert "short; the last is r1" in caplog.text


def test_late_arriving_page_completes_catalog_capture(shop):
    shop.deliver(
        "inbound_messages",
        message(1, "catalog_page", {"run": "r1", "total": 2, "records": [{"id": 1}]}),
    )
    shop.run(catalog_daily_capture)
    shop.deliver(
        "inbound_messages",
        message(2, "catalog_page", {"run": "r1", "total": 2, "records": [{"id": 2}]}),
    )
    assert tuples(shop.run(catalog_daily_capture), "product_id", "coverage") == [
        ("1", 1.0),
        ("2", 1.0),
    ]


def test_deduplicates_redelivered_chat_messages(shop):
    def make_chat_webhook(msg_id: int, *mids: str) -> dict:
        events = [
            {
                "sender": {"id": "u"},
                "timestamp": 1000,
                "message": {"mid": mid, "text": "x" * msg_id},
            }
            for mid in mids
        ]
        return message(
            msg_id, "chat_webhook", {"entry": [{"id": "page", "messaging": events}]}
        )

    shop.deliver("inbound_messages", make_chat_webhook(1, "a"))
    shop.run(chat_message_load)
    shop.deliver("inbound_messages", make_chat_webhook(2, "a", "b"))
    assert tuples(shop.run(chat_message_load), "message_id", "text_length") == [
        ("a", 1),
        ("b", 2),
    ]
    assert shop.stored("chat_threads", "thread_id", "thread_messages") == [("u", 2)]


def test_upserts_restated_ad_insights(shop):
    shop.deliver(
        "entity_log", entity("ad_insight", "day", ad="a", spend=10, modified_on=JUNE_1)
    )
    shop.run(ad_insights_load)
    restated = entity("ad_insight", "day", ad="a", spend="12", modified_on=JUNE_2)
    shop.deliver("entity_log", restated, entity("ad", "a", ad_set="gone"))
    assert tuples(shop.run(ad_insights_load), "spend", "ad_set", "ad_campaign") == [
        (12, "gone", None)
    ]


def test_merges_documents_per_entity_type_and_counts_unparseable_values(shop):
    shop.deliver(
        "entity_log",
        entity(
            "order_return",
            "1",
            total_amount="n/a",
            issued_on="soon",
            modified_on=JUNE_2,
        ),
    )
    shop.run(entity_state_extract)
    shop.deliver(
        "entity_log",
        entity("order_return", "1", total_amount=5, modified_on=JUNE_1),
        entity("purchase_order", "1"),
    )
    assert tuples(shop.run(entity_state_extract), "entity_type", "total_amount") == [
        ("order_return", None),
        ("purchase_order", None),
    ]
    assert shop.stored("document_lost_values", "field", "lost_values") == [
        ("issued_on", 1),
        ("total_amount", 1),
    ]


def test_batch_split_across_two_runs_is_fully_ingested(shop):
    for entity_id in "ab":
        shop.deliver(
            "entity_log",
            entity("ad_insight", entity_id) | {"loaded_at": at("2026-06-01")},
        )
        result_df = shop.run(ad_insights_load)
    assert tuples(result_df, "insight_id") == [("a",), ("b",)]
