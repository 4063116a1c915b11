"""Incremental processing helpers. Checkpoints track the files a job has consumed, never row timestamps."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from itertools import pairwise
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.expressions import all_of, literal
from tallyhouse.periods import month_start, start_of_day
from tallyhouse.sources.constants import create_empty_df
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import staged_by

logger = logging.getLogger(__name__)

PROGRESS_INTERVAL_SECONDS = 10

BatchHandler = Callable[[DataFrame, int], object]


class StreamReport(NamedTuple):
    """Counts of the rows dropped by the watermark during a run and the rows remaining in the state store."""

    late_rows: int
    state_rows: int


def _monitor_query(query: StreamingQuery, checkpoint_dir: str) -> StreamReport:
    """Wait for the query to terminate, logging a warning for each batch that drops late rows."""
    report = StreamReport(0, 0)
    last_batch_id = -1
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(PROGRESS_INTERVAL_SECONDS)
        for batch in query.recentProgress:
            if batch.batchId > last_batch_id and "addBatch" in batch.durationMs:
                if late_rows := sum(
                    op.numRowsDroppedByWatermark for op in batch.stateOperators
                ):
                    logger.warning(
                        "%d rows came behind the watermark of %s and were dropped",
                        late_rows,
                        checkpoint_dir,
                    )
                state_rows = sum(op.numRowsTotal for op in batch.stateOperators)
                report = StreamReport(report.late_rows + late_rows, state_rows)
                last_batch_id = batch.batchId
    return report


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamReport:
    """Pass each micro-batch to `handler`, committing it and any state to `checkpoint_dir` only after `handler` returns.

    A failed batch is replayed with the same rows on restart. Without `every`, the stream stops once all available data
    is processed. With a trigger interval such as "3 minutes", it keeps running.
    """
    errors = []

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            handler(batch, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    try:
        return _monitor_query(
            writer.start(outputMode=output_mode, checkpointLocation=checkpoint_dir),
            checkpoint_dir,
        )
    except StreamingQueryException as query_error:
        raise errors[0] if errors else query_error from None


def consume_feed(
    feeds: Feeds,
    feed: str,
    handler: BatchHandler,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    stateful_transform: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Process a feed with `run_stream`. If `stateful_transform` is given, apply it first and run in update mode.

    A feed that has never received a file is processed as one empty batch, so that the job's tables are created.
    """
    source = feeds.stream(feed, files_per_batch)
    stream, output_mode = (
        (stateful_transform(source), "update")
        if stateful_transform
        else (source, "append")
    )
    run_stream(stream, handler, checkpoint_dir, every, output_mode)
    if not Folder(feeds.spark, checkpoint_dir).matching("commits/[0-9]*", last=1):
        handler(create_empty_df(feeds.spark, stream.schema.toDDL()), 0)


def get_catch_up_cutoffs(today: date) -> list[datetime]:
    """Return the intermediate commit points for a job with a backlog: the start of this month and of today."""
    return [start_of_day(month_start(today)), start_of_day(today)]


def split_by_cutoffs(
    batch: DataFrame, column: str, cutoffs: Sequence[datetime | int]
) -> list[DataFrame]:
    """Split a batch into increments ending at the cutoffs, oldest first. Only an empty batch gives an empty one."""
    bounds = pairwise([None, *map(literal, sorted(cutoffs)), None])
    predicates = [
        all_of(
            f"{column} {op} {bound}" for op, bound in zip((">", "<="), pair) if bound
        )
        for pair in bounds
    ]
    row_counts = batch.selectExpr(
        *(f"count_if({predicate})" for predicate in predicates)
    ).first()
    return [
        batch.filter(predicate)
        for predicate, row_count in zip(predicates, row_counts)
        if row_count
    ] or [batch]


@contextmanager
def staged_increments(
    batch: DataFrame, column: str, cutoffs: Sequence[datetime]
) -> Iterator[list[DataFrame]]:
    """Stage a batch so that it is read only once, and yield its increments from `split_by_cutoffs`.

    Predicate pushdown and column pruning do not reach a micro-batch's source files, so without staging every use of an
    increment would rescan them all.
    """
    increment_index = " + ".join(
        ["0", *(f"int({column} > {literal(cutoff)})" for cutoff in cutoffs)]
    )
    with staged_by(
        batch.selectExpr("*", f"{increment_index} AS _step"), "_step"
    ) as staged_batch:
        yield [
            increment.drop("_step")
            for increment in split_by_cutoffs(
                staged_batch, "_step", range(len(cutoffs))
            )
        ]
