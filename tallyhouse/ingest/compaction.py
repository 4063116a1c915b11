"""Version log compaction: downsample older versions to one per week, then to one per month."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import compare_ratio
from tallyhouse.functions.dates import local_date, month_start_of, week_start_of
from tallyhouse.functions.expressions import (
    any_of,
    case_when,
    cols,
    first_label,
    literal,
    is_in,
)
from tallyhouse.model.versions import LATEST_VERSION_ORDER
from tallyhouse.operators.joins import union_by_name, anti_join
from tallyhouse.operators.picking import first_per_key
from tallyhouse.periods import DEFAULT_TODAY
from tallyhouse.quality.assertions import require_no_violations
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.snapshots import SnapshotStore
from tallyhouse.sources.tables import Table, Warehouse
from tallyhouse.star.transitions import IS_SNAPSHOT
from tallyhouse.streaming.progress import consume_feed

logger = logging.getLogger(__name__)

HOT_BELOW_DAYS, WARM_BELOW_DAYS = 30, 45
# Expected fraction of rows removed per period. A value outside this range suggests a faulty loader.
EXPECTED_REDUCTION_RANGE = (0.10, 0.95)
PERIOD_KEY = ("tier", "period_start")


class VersionLog(NamedTuple):
    """A version log's feed name, entity ID column and predicate for rows exempt from compaction."""

    feed: str
    entity_id: str
    is_protected: str = "false"


VERSION_LOGS = {
    "order": VersionLog("order_versions", "order_id", IS_SNAPSHOT),
    "customer": VersionLog("customer_versions", "customer_id"),
}


def _period_columns(today: date) -> dict[str, str]:
    load_date = local_date("loaded_at")
    age_days = f"datediff({literal(today)}, {load_date})"
    is_hot = f"{age_days} < {HOT_BELOW_DAYS}"
    is_warm = f"{age_days} < {WARM_BELOW_DAYS}"
    return {
        "tier": first_label({"hot": is_hot, "warm": is_warm}, "cold"),
        "period_start": case_when(
            [(is_hot, load_date), (is_warm, week_start_of(load_date))],
            month_start_of(load_date),
        ),
    }


def downsample_versions(versions: DataFrame, log: VersionLog) -> DataFrame:
    """Keep all hot and protected rows, plus the latest version per entity and period."""
    is_exempt = f"tier = 'hot' OR {log.is_protected}"
    latest_versions = first_per_key(
        versions.filter("tier <> 'hot'"),
        [log.entity_id, *PERIOD_KEY],
        LATEST_VERSION_ORDER,
    )
    return union_by_name(
        versions.filter(is_exempt), latest_versions.filter(f"NOT ({is_exempt})")
    )


def compact_log(
    incoming: DataFrame, log: VersionLog, table: Table, today: date
) -> DataFrame:
    """Recompact only the partitions affected by new or aging rows, and return their before and after row counts."""
    period_exprs = _period_columns(today)
    incoming = incoming.select(*cols("*", **period_exprs))
    stored = table.read(like=incoming)
    path_template = "concat('tier=', {tier}, '/period_start=', {period_start})"
    current_path = path_template.format(tier="tier", period_start="period_start")
    target_path = path_template.format(**period_exprs)
    changed = union_by_name(
        incoming, stored.filter(f"tier <> 'cold' AND {current_path} <> {target_path}")
    )
    affected_paths = [
        path
        for (path,) in changed.selectExpr(
            f"explode(array({current_path}, {target_path}))"
        )
        .distinct()
        .collect()
    ]
    existing = stored.filter(is_in(current_path, affected_paths)).select(
        *cols("* EXCEPT (tier, period_start)", **period_exprs)
    )
    before = union_by_name(existing, anti_join(incoming, existing, "record_id"))

    def validate_current_rows(after: DataFrame) -> None:
        expected_ids, actual_ids = (
            first_per_key(df, [log.entity_id], LATEST_VERSION_ORDER).select("record_id")
            for df in (before, after)
        )
        require_no_violations(
            expected_ids.exceptAll(actual_ids), f"unchanged current rows of {log.feed}"
        )

    after = table.replace_partitions(
        downsample_versions(before, log),
        affected_paths,
        validate_current_rows,
        as_of=today.isoformat(),
    )
    combined = union_by_name(
        before.selectExpr(*PERIOD_KEY, "1 AS was"),
        after.filter(is_in(current_path, affected_paths)).select(*PERIOD_KEY),
    )
    return combined.groupBy(*PERIOD_KEY).agg(
        *cols(rows_before="count(was)", rows_after="count(*) - count(was)")
    )


def _compact_feed(feeds: Feeds, tables: Warehouse, name: str, today: date) -> None:
    log = VERSION_LOGS[name]
    table = tables.table(log.feed, partition_by=PERIOD_KEY)

    def compact_batch(batch: DataFrame, _batch_id: int = 0) -> None:
        row_counts = stage(compact_log(batch, log, table, today))
        tables.table("compaction_log").append(
            row_counts.select(*cols(as_of=literal(today), feed=literal(name)), "*")
        )
        anomaly_conditions = (
            compare_ratio("rows_before - rows_after", "rows_before", *bound)
            for bound in zip("<>", EXPECTED_REDUCTION_RANGE)
        )
        if anomaly_count := row_counts.filter(
            f"tier <> 'hot' AND {any_of(anomaly_conditions)}"
        ).count():
            logger.warning(
                "%d periods of %s shrank unusually little or much; see compaction_log",
                anomaly_count,
                log.feed,
            )

    consume_feed(feeds, log.feed, compact_batch, tables.progress_folder(log.feed))
    if table.state["as_of"] != today.isoformat():
        compact_batch(feeds.read(log.feed).limit(0))


def raw_log_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Maintain compacted copies of the order and customer logs, preserving their current rows and audit history.

    The source feeds are not modified. Both copies are published atomically to the `SnapshotStore` named "compacted".
    """
    feeds = Feeds(spark, data_dir)
    snapshots = SnapshotStore(Warehouse(spark, out_dir), "compacted")
    run_concurrently(
        spark,
        *(
            partial(_compact_feed, feeds, snapshots.tables, name, today)
            for name in VERSION_LOGS
        ),
    )
    snapshots.publish(today, (log.feed for log in VERSION_LOGS.values()))
    compacted_logs = (
        snapshots.read(log.feed).selectExpr(
            f"'{name}' AS feed",
            "record_id",
            f"{log.entity_id} AS entity_id",
            *PERIOD_KEY,
        )
        for name, log in VERSION_LOGS.items()
    )
    return union_by_name(*compacted_logs)
