"""Tests for stateful streaming queries: output, state eviction and recovery after a restart."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.progress import run_stream
from tallyhouse.streaming.scans import scan_hourly_stream
from tallyhouse.streaming.state import (
    STATE_PARTITIONS_SETTING,
    build_stateful_session,
    deduplicate_stream,
)
from tallyhouse.streaming.stock import stock_movement_load
from tallyhouse.streaming.touchpoints import touchpoint_latest_stream

from .compare import assert_same_rows, run_reference_sql
from .messy import MessyFeeds
from .shop import at, entity, stopped_before_commit, tuples

START = at("2026-06-01 00:00")


@pytest.fixture(autouse=True)
def few_stores(configure):
    configure({STATE_PARTITIONS_SETTING: "2"})


def hour(offset: float):
    return START + timedelta(hours=offset)


def scan(
    token: str, event_hour: float, load_hour: float, campaign: str | None = "spring"
) -> dict:
    return entity(
        "scan", token, occurred_at=hour(event_hour).isoformat(), campaign=campaign
    ) | {"loaded_at": hour(load_hour)}


def test_deduplicates_across_restarts_with_bounded_state(shop):
    def run_dedup(*moves: tuple[str, float]):
        shop.deliver(
            "stock_moves",
            *(
                {"move_hash": key, "issued_at": hour(event_hour)}
                for key, event_hour in moves
            ),
        )
        stream_df = Feeds(build_stateful_session(shop.spark), shop.data_dir).stream(
            "stock_moves"
        )
        output_rows = []
        deduplicated_df = deduplicate_stream(
            stream_df, ["move_hash"], "issued_at", timedelta(hours=2)
        )
        checkpoint_dir = shop.warehouse.progress_folder("moves")
        report = run_stream(
            deduplicated_df,
            lambda batch, _: output_rows.extend(tuples(batch, "move_hash")),
            checkpoint_dir,
        )
        return (
            "".join(key for (key,) in output_rows),
            report.late_rows,
            report.state_rows,
        )

    assert run_dedup(("a", 1), ("a", 1), ("b", 3)) == ("ab", 0, 2)
    assert run_dedup(("b", 3), ("c", 1), ("d", 0.9)) == ("c", 1, 3)
    assert run_dedup(("e", 100)) == ("e", 0, 1)
    assert run_dedup(("a", 1), ("e", 100)) == ("", 1, 1)


def test_optional_stock_deduplication_avoids_rewrites_and_logs_late_rows(shop, caplog):
    def make_move(move_hash: str, load_hour: float, quantity: float = 1.0) -> dict:
        return {
            "move_hash": move_hash,
            "issued_at": START,
            "loaded_at": hour(load_hour),
            "import_quantity": quantity,
        }

    def load_moves(*moves: dict):
        shop.deliver("stock_moves", *moves)
        return shop.run(stock_movement_load, repeat_hours=6)

    initial_files = set(load_moves(make_move("a", 10)).inputFiles())
    assert initial_files < set(
        load_moves(
            make_move("a", 11), make_move("b", 11), make_move("late", 3)
        ).inputFiles()
    )
    assert "1 rows came behind the watermark" in caplog.text
    assert tuples(
        load_moves(make_move("a", 12, 5.0)), "move_hash", "quantity_delta"
    ) == [("a", 5.0), ("b", 1.0)]


def test_stateful_session_inherits_config_without_modifying_parent(spark):
    original_conf = spark.conf.getAll
    session = build_stateful_session(spark)
    assert spark.conf.getAll == original_conf
    assert (
        session.conf.get("spark.sql.session.timeZone")
        == original_conf["spark.sql.session.timeZone"]
    )
    assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_stateful_session_inherits_core_config_set_by_later_builder(spark):
    reconfigured_session = spark.builder.config(
        "spark.driver.maxResultSize", "1g"
    ).getOrCreate()
    assert (
        build_stateful_session(reconfigured_session).conf.get(
            "spark.driver.maxResultSize"
        )
        == "1g"
    )


def test_upserts_only_changed_touchpoints_after_restart(shop, monkeypatch):
    shop.deliver(
        "entity_log",
        scan("a", 5, 5) | {"record_id": 1},
        scan("b", 5, 5),
        scan("c", 5, 5),
    )
    shop.run(touchpoint_latest_stream)
    duplicate = scan("a", 5, 9) | {"record_id": 1}
    older = scan("b", 4, 9, "old")
    newer = scan("c", 6, 9, None)
    shop.deliver(
        "entity_log", duplicate, older, newer, entity("optin", "a", phone="0901")
    )
    with stopped_before_commit("latest_scans"):
        shop.run(touchpoint_latest_stream)
    upserted_rows, original_upsert = [], Table.upsert
    monkeypatch.setattr(
        Table,
        "upsert",
        lambda table, df: [
            upserted_rows.extend(df.collect()),
            original_upsert(table, df),
        ],
    )
    latest = tuples(
        shop.run(touchpoint_latest_stream), "entity_type", "token", "campaign"
    )
    assert latest == [
        ("optin", "a", None),
        ("scan", "a", "spring"),
        ("scan", "b", "spring"),
        ("scan", "c", None),
    ]
    assert sorted((row.entity_type, row.token) for row in upserted_rows) == [
        ("optin", "a"),
        ("scan", "c"),
    ]


def test_scan_lateness_uses_first_arrival_and_windows_are_finalized_once(shop, caplog):
    early_scan = scan("early", 1.5, 1.2)
    repeated_scans = [scan("a", 1.1, 1.1), scan("a", 1.1, 1.3), scan("a", 1.2, 1.3)]
    shop.deliver(
        "entity_log",
        early_scan,
        *repeated_scans,
        scan("far", 9000, 1.3),
        scan("n", 1, 1.4, None),
    )
    shop.run(scan_hourly_stream)
    assert shop.stored("scan_hours") == []

    at_threshold = scan("b", 1, 25)
    past_threshold = scan("c", 1, 25.001)
    shop.deliver(
        "entity_log",
        scan("early", 1.5, 2),
        at_threshold,
        past_threshold,
        scan("d", 27, 27),
    )
    with stopped_before_commit("scan_hours"):
        shop.run(scan_hourly_stream)
    shop.run(scan_hourly_stream)
    closed_windows = [(hour(1), "none", 1, 1), (hour(1), "spring", 3, 2)]
    assert shop.stored("scan_hours") == closed_windows

    shop.deliver(
        "entity_log", scan("a", 1.1, 500), scan("c", 1, 500), scan("e", 1, 500)
    )
    assert tuples(shop.run(scan_hourly_stream)) == [
        (hour(1), "none", 1, 1, 0),
        (hour(1), "spring", 3, 2, 3),
        (hour(27), "spring", 1, 1, 0),
        (hour(9000), "spring", 0, 0, 1),
    ]
    assert shop.stored("scan_hours") == closed_windows
    late_or_early_scans = [
        ("c", "late"),
        ("e", "late"),
        ("early", "early"),
        ("far", "early"),
    ]
    assert shop.stored("untimely_scans", "token", "arrival") == late_or_early_scans
    assert "4 scans arrived late or before their time" in caplog.text
    state_reader = build_stateful_session(shop.spark).read.format("statestore")
    checkpoint_dir = shop.warehouse.progress_folder("scan_hours")
    state_rows = [
        row
        for op_id in range(3)
        for row in state_reader.option("operatorId", op_id)
        .load(checkpoint_dir)
        .collect()
    ]
    assert [row.key.token for row in state_rows] == ["d", "d"]
    with pytest.raises(ValueError, match="another lateness"):
        shop.run(scan_hourly_stream, lateness_hours=1)


@pytest.mark.parametrize("in_order", [True, False])
def test_hourly_scan_totals_match_reference_sql_regardless_of_arrival_order(
    shop, monkeypatch, in_order
):
    deliver, rng = shop.deliver, random.Random(4)
    with monkeypatch.context() as patch:
        patch.setattr(
            shop, "deliver", lambda feed, *rows: feed == "entity_log" or deliver(feed)
        )
        MessyFeeds(seed=4).fill(shop)
    events = ((f"t{rng.randrange(4)}", rng.randrange(200) / 2) for _ in range(600))
    scans = [
        scan(token, time, time + rng.choice([-1, 0, 0.1, 3, 24, 24.5, 60]))
        for token, time in events
    ]
    scans.sort(key=lambda row: in_order and row["loaded_at"])
    for offset in range(0, 600, 200):
        deliver("entity_log", *scans[offset : offset + 200])
    result_df = shop.run(scan_hourly_stream, files_per_batch=1)
    assert_same_rows(result_df, run_reference_sql("scan_hourly_stream", shop.data_dir))
    closed_windows = shop.stored("scan_hours")
    assert len(closed_windows) == len({row[:2] for row in closed_windows}) > 40
    assert (set(closed_windows) <= set(tuples(result_df.drop("untimely")))) == in_order


def test_stateful_streams_return_no_rows_when_feed_is_missing(shop):
    assert (
        shop.run(scan_hourly_stream).count()
        == shop.run(touchpoint_latest_stream).count()
        == 0
    )
    assert shop.run(stock_movement_load, repeat_hours=1).count() == 0
