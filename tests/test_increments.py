"""Tests that incremental jobs produce the same result as a full refresh, even with late-arriving rows."""

from __future__ import annotations

from datetime import date

import pytest
from tallyhouse.ingest.compaction import raw_log_compaction
from tallyhouse.jobs import discover_jobs
from tallyhouse.quality.coverage import ARRIVAL_COLUMNS
from tallyhouse.sources.snapshots import SnapshotStore

from .compare import assert_same_rows, run_reference_sql
from .messy import MessyFeeds
from .shop import at, message, order, tuples

# Maps each job to the source feed it reads incrementally.
INCREMENTAL_JOB_SOURCES = {
    "customer_metrics_refresh": "order_versions",
    "order_transitions": "order_versions",
    "nightly_warehouse_build": "order_versions",
    "raw_log_compaction": "order_versions",
    "entity_state_extract": "entity_log",
    "ad_insights_load": "entity_log",
    "chat_message_load": "inbound_messages",
    "customer_state_extract": "inbound_messages",
    "catalog_daily_capture": "inbound_messages",
    "crm_writeback_export": "crm_records",
}


@pytest.mark.parametrize("job", INCREMENTAL_JOB_SOURCES)
def test_ingests_late_file_with_equal_and_older_timestamps(shop, monkeypatch, job):
    feed = INCREMENTAL_JOB_SOURCES[job]
    deliver = shop.deliver
    deferred_rows = []
    with monkeypatch.context() as patch:
        patch.setattr(
            shop,
            "deliver",
            lambda target, *rows: (
                deferred_rows.extend(rows) if target == feed else deliver(target, *rows)
            ),
        )
        MessyFeeds(seed=9).fill(shop)
    newest_first = sorted(
        deferred_rows, key=lambda row: row[ARRIVAL_COLUMNS[feed]], reverse=True
    )
    for batch in (newest_first[0::2], newest_first[1::2]):
        deliver(feed, *batch)
        result_df = shop.run(discover_jobs()[job])
    assert_same_rows(result_df, run_reference_sql(job, shop.data_dir))


def test_compacts_versions_by_age_without_rewriting_cold_partitions(shop, caplog):
    def make_version(record_id: int, load_date: str, **fields) -> dict:
        return order(1, record_id=record_id, loaded_at=at(load_date), **fields)

    january_rows = (
        make_version(1, "2026-01-05"),
        make_version(2, "2026-01-06", ingest_method="history_log"),
        make_version(3, "2026-01-07"),
    )
    may_rows = (
        make_version(4, "2026-05-18"),
        make_version(5, "2026-05-19"),
        make_version(6, "2026-05-19"),
    )
    shop.deliver("order_versions", *january_rows, *may_rows)
    first_run_df = shop.run(raw_log_compaction)
    assert tuples(first_run_df, "record_id", "tier") == [
        (2, "cold"),
        (3, "cold"),
        (4, "warm"),
        (5, "hot"),
        (6, "hot"),
    ]
    assert "1 periods of order_versions shrank unusually" in caplog.text

    second_run_df = shop.run(raw_log_compaction, today=date(2026, 6, 18))
    periods = tuples(second_run_df, "record_id", "string(period_start)")
    assert periods == [(2, "2026-01-01"), (3, "2026-01-01"), (6, "2026-05-18")]
    assert [
        path.split("/")[-3]
        for path in set(first_run_df.inputFiles()) & set(second_run_df.inputFiles())
    ] == ["tier=cold"]
    log_df = (
        SnapshotStore(shop.warehouse, "compacted")
        .tables.read("compaction_log")
        .filter("day(as_of) = 18")
    )
    assert tuples(log_df, "tier", "rows_before", "rows_after") == [("warm", 3, 1)]
