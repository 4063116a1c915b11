"""Stateful streaming operators: watermarked deduplication, latest row per key and windowed aggregation.

State is stored off-heap in RocksDB and persisted with the stream's checkpoint, so it survives executor loss and
restarts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from tallyhouse.functions.expressions import cols
from tallyhouse.session import clone_session

# Number of state store partitions for a new stream (default: one per core). Fixed once the stream has a checkpoint.
STATE_PARTITIONS_SETTING = "spark.tallyhouse.statePartitions"
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The no-data micro-batch that follows the last data batch is needed to close windows and evict state.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}


def build_stateful_session(spark: SparkSession) -> SparkSession:
    """Clone the session and apply the state store settings, leaving the original unchanged."""
    num_partitions = spark.conf.get(STATE_PARTITIONS_SETTING, None) or str(
        spark.sparkContext.defaultParallelism
    )
    return clone_session(
        spark, _STATE_STORE_SETTINGS | {"spark.sql.shuffle.partitions": num_partitions}
    )


def with_watermark(
    stream: DataFrame, event_time_col: str, allowed_lateness: timedelta
) -> DataFrame:
    """Accept rows up to `allowed_lateness` behind the max event time. Stateful operators drop and count older rows."""
    # Add 1 ms because Spark tracks the watermark in milliseconds and drops rows that fall exactly on it.
    return stream.withWatermark(
        event_time_col,
        f"{allowed_lateness // timedelta(milliseconds=1) + 1} milliseconds",
    )


def deduplicate_stream(
    stream: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    allowed_lateness: timedelta,
) -> DataFrame:
    """Deduplicate a stream by key, retaining state only while a duplicate could still be accepted.

    If the event time is part of the key, state expires when the watermark passes it. Otherwise a duplicate's event time
    may be up to `allowed_lateness` later, so the key is retained that much longer.
    """
    watermarked = with_watermark(stream, event_time_col, allowed_lateness)
    return (
        watermarked.dropDuplicates(list(keys))
        if event_time_col in keys
        else watermarked.dropDuplicatesWithinWatermark(list(keys))
    )


def emit_latest_changes(
    stream: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Emit the latest row per key, ordered by `version_cols`, only when that row changes. Use with update mode.

    Spark would otherwise emit every key present in a batch. To avoid this, the state records the batch in which each
    row first arrived, and only rows from the current batch are emitted.
    """
    with_batch_time = stream.select(
        *cols("*", _batch="unix_millis(current_timestamp())")
    )
    latest = with_batch_time.groupBy(*keys).agg(
        *cols(_row=f"max_by(struct(*), struct({', '.join(version_cols)}, -_batch))")
    )
    return (
        latest.select("_row.*")
        .filter("_batch = unix_millis(current_timestamp())")
        .drop("_batch")
    )


def count_by_window(
    events: DataFrame,
    event_time_col: str,
    window_duration: str,
    group_cols: Sequence[str],
    distinct_col: str,
) -> DataFrame:
    """Return `window_start`, the `events` count and the exact `distinct_values` count per tumbling window and group.

    On a watermarked stream in append mode, each window is emitted once when it closes, and its state is then evicted.
    Two-stage aggregation keeps one small state row per value, regardless of cardinality. Also supports batch input.
    """
    value_counts = events.groupBy(
        window(event_time_col, window_duration), *group_cols, distinct_col
    ).count()
    windows = value_counts.groupBy(window("window", window_duration), *group_cols)
    counts = windows.agg(*cols(events="sum(count)", distinct_values="count(*)"))
    return counts.selectExpr(
        "window.start AS window_start", *group_cols, "events", "distinct_values"
    )
