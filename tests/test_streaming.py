"""Tests that streaming jobs match batch results regardless of micro-batching and recover from pre-commit failures."""

from __future__ import annotations

import hashlib
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tallyhouse.customers.preferences import customer_sku_affinity
from tallyhouse.model.lake import CURRENT_ORDERS_CONFIG_KEY
from tallyhouse.products.sales import product_movers
from tallyhouse.sources.schemas import FEED_SCHEMAS
from tallyhouse.streaming.orders import hourly_sales_stream, order_state_upsert
from tallyhouse.streaming.stock import stock_movement_load
from tallyhouse.streaming.touchpoints import touchpoint_latest_stream
from tallyhouse.streaming.webhooks import (
    read_live_orders,
    realtime_order_refresh,
    webhook_landing_stream,
)

from .compare import assert_same_rows, run_reference_sql
from .messy import MessyFeeds
from .shop import at, message, order, stopped_before_commit, tuples

STREAMING_JOBS = [
    webhook_landing_stream,
    realtime_order_refresh,
    order_state_upsert,
    hourly_sales_stream,
    stock_movement_load,
    touchpoint_latest_stream,
]


def webhook(msg_id: int, order_id: int, modified_on: str, *skus: str) -> dict:
    payload = {
        "id": order_id,
        "modified_on": at(modified_on).isoformat(),
        "line_items": [{"sku": sku} for sku in skus],
    }
    return message(msg_id, "pos_webhook", {"action": "update", "payload": payload})


@pytest.mark.parametrize("stream", STREAMING_JOBS)
def test_stream_matches_reference_sql_with_one_file_per_batch(shop, stream):
    MessyFeeds(seed=2).fill(shop)
    assert_same_rows(
        shop.run(stream, files_per_batch=1),
        run_reference_sql(stream.__name__, shop.data_dir),
    )


def test_live_orders_and_lines_are_published_atomically(shop):
    shop.deliver(
        "inbound_messages",
        webhook(1, 7, "2026-06-02", "A", "B"),
        webhook(2, 8, "2026-06-02", "C"),
    )
    shop.run(realtime_order_refresh)
    stale_update = webhook(3, 7, "2026-06-01", "OLD")
    update_without_lines = webhook(4, 8, "2026-06-03")
    new_order = webhook(5, 9, "2026-06-03", "D")
    shop.deliver("inbound_messages", stale_update, update_without_lines, new_order)
    with stopped_before_commit("live_order_lines"):
        shop.run(realtime_order_refresh)
    orders, lines = read_live_orders(shop.warehouse)
    assert (tuples(orders, "msg_id"), lines.count()) == ([(1,), (2,)], 3)

    assert tuples(shop.run(realtime_order_refresh), "order_id", "msg_id") == [
        ("7", 1),
        ("8", 4),
        ("9", 5),
    ]
    assert tuples(read_live_orders(shop.warehouse)[1], "order_id", "sku") == [
        ("7", "A"),
        ("7", "B"),
        ("9", "D"),
    ]
    assert shop.stored("live_order_runs", "batch_id", "orders_written") == [
        (0, 2),
        (1, 3),
    ]


def test_full_refresh_rebuilds_current_orders(shop):
    shop.deliver("order_versions", order(1), order(2, status="cancelled"))
    shop.run(order_state_upsert)
    table = shop.warehouse.table("current_orders")
    table.replace(table.read().filter("order_id = 1"))
    assert tuples(shop.run(order_state_upsert), "order_id") == [(1,)]
    assert tuples(shop.run(order_state_upsert, full_refresh=True), "state") == [
        ("CANCELLED",),
        ("COMPLETED",),
    ]


def test_schema_evolution_leaves_new_column_null_for_existing_orders(shop, monkeypatch):
    shop.deliver("order_versions", order(1))
    shop.run(order_state_upsert)
    monkeypatch.setitem(
        FEED_SCHEMAS,
        "order_versions",
        FEED_SCHEMAS["order_versions"] + ", gift_wrap BOOLEAN",
    )
    shop.deliver("order_versions", order(2, gift_wrap=True))
    shop.run(order_state_upsert)
    assert shop.stored("current_orders", "order_id", "gift_wrap") == [
        (1, None),
        (2, True),
    ]


@pytest.mark.parametrize("unwritten", ["hourly_sales", "orders_by_weekday_and_hour"])
def test_order_update_retracts_previous_sales_exactly_once(shop, unwritten):
    shop.deliver(
        "order_versions",
        order(1, "2026-06-01 09:30", 100),
        order(2, "2026-06-01 09:45", 30),
    )
    shop.run(hourly_sales_stream)
    shop.deliver(
        "order_versions",
        order(1, "2026-06-02 10:00", 70),
        order(3, "2026-06-01 09:00", status="cancelled"),
    )
    with stopped_before_commit(unwritten):
        shop.run(hourly_sales_stream)
    hours_with_orders = shop.run(hourly_sales_stream).filter("order_count > 0")
    assert tuples(hours_with_orders) == [
        (date(2026, 6, 1), 9, 1, 30, 30, 0),
        (date(2026, 6, 2), 10, 1, 70, 70, 30),
    ]
    assert shop.stored("orders_by_weekday_and_hour") == [(1, 9, 1, 30), (2, 10, 1, 70)]


def test_late_arriving_stale_record_does_not_restore_voided_movement(shop):
    assert shop.run(stock_movement_load).count() == 0
    shop.deliver(
        "stock_moves",
        {"move_hash": "m", "loaded_at": at("2026-06-02"), "export_quantity": 0.0},
    )
    shop.run(stock_movement_load)
    stale_move = {
        "move_hash": "m",
        "loaded_at": at("2026-06-01"),
        "export_quantity": 3.0,
    }
    shop.deliver("stock_moves", stale_move, {"move_hash": "n", "import_quantity": 2.0})
    assert tuples(shop.run(stock_movement_load), "move_hash", "quantity_delta") == [
        ("n", 2.0)
    ]


def test_stock_upsert_rewrites_only_partitions_with_matching_keys(shop):
    def make_move(index: int, month: int) -> dict:
        digest = hashlib.md5(bytes(index)).hexdigest()
        return {
            "move_hash": digest,
            "issued_at": at(f"2026-{month:02d}-10"),
            "import_quantity": 1.0,
        }

    shop.deliver(
        "stock_moves", *(make_move(index, index % 6 + 1) for index in range(600))
    )
    initial_files = set(shop.run(stock_movement_load).inputFiles())
    shop.deliver("stock_moves", *(make_move(index, 6) for index in range(600, 630)))
    files_after_insert = set(shop.run(stock_movement_load).inputFiles())
    assert initial_files < files_after_insert and [
        path.split("/")[-2] for path in files_after_insert - initial_files
    ] == ["issued_month=2026-06-01"]
    shop.deliver("stock_moves", make_move(1, 5))
    updated_df = shop.run(stock_movement_load)
    assert [
        path.split("/")[-2]
        for path in files_after_insert - set(updated_df.inputFiles())
    ] == ["issued_month=2026-02-01"]
    assert updated_df.count() == 630


def test_jobs_match_reference_sql_when_reading_current_orders_table(shop, configure):
    MessyFeeds(seed=7).fill(shop)
    shop.run(order_state_upsert, files_per_batch=2)
    configure({CURRENT_ORDERS_CONFIG_KEY: f"{shop.warehouse.root}/current_orders"})
    for job in (customer_sku_affinity, product_movers):
        result_df = shop.run(job)
        assert all("/current_orders/" in path for path in result_df.inputFiles())
        assert_same_rows(result_df, run_reference_sql(job.__name__, shop.data_dir))


def test_processing_time_trigger_picks_up_new_files(shop):
    def wait_for_version(version: int) -> None:
        deadline = time.monotonic() + 120
        while shop.warehouse.table("current_orders").version < version:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(shop.run, order_state_upsert, every="500 milliseconds")
        try:
            wait_for_version(1)
            shop.deliver("order_versions", order(1))
            wait_for_version(2)
            shop.spark.streams.active[0].processAllAvailable()
        finally:
            for query in shop.spark.streams.active:
                query.stop()
    assert tuples(future.result(), "order_id") == [(1,)]


def test_webhook_accepts_duplicate_json_keys_and_rejects_spoofed_end_marker(shop):
    # The second body is intentionally malformed JSON.
    bodies = (
        '{"payload":{"id":1,"note":"x","note":"x"}}',
        '{"payload":{"id":2}},"end of the delivered text"] junk',
    )
    shop.deliver(
        "inbound_messages",
        *(message(msg_id, "pos_webhook", body) for msg_id, body in enumerate(bodies)),
    )
    assert tuples(shop.run(webhook_landing_stream), "msg_id", "outcome") == [
        (0, "landed"),
        (1, "bad_json"),
    ]
    assert tuples(shop.run(realtime_order_refresh), "order_id") == [("1",)]
