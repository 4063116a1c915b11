"""Loader health metrics derived from the ingestion run log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import ratio, total
from tallyhouse.functions.dates import local_date, seconds_between, in_period
from tallyhouse.functions.expressions import case_when, cols, literal
from tallyhouse.functions.reading import read_whole
from tallyhouse.model.entities import get_current_entities
from tallyhouse.operators.joins import lookup_join
from tallyhouse.periods import DEFAULT_TODAY, end_of_day, trailing_days
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse

STALE_AFTER_HOURS = 12
# Rules are evaluated in order; the first match determines the status.
HEALTH_STATUS_RULES = (
    ("age_hours IS NULL", "'gray'"),
    (f"age_hours > {STALE_AFTER_HOURS}", "'red'"),
    ("rows_today < median_rows / 2", "'yellow'"),
    ("zero_streak >= 3", "'red'"),
    ("zero_streak = 2", "'yellow'"),
    ("last_run.status = 'failed'", "'red'"),
)


def extract_loader_runs(entity_log: DataFrame) -> DataFrame:
    """Return one row per loader run.

    `lost_ground` flags a successful run that moved its cursor but wrote no rows. It is null if the run did not
    succeed or a cursor is missing.
    """
    fields = ("asset", "status", "rows_written", "cursor_before", "cursor_after")
    cursor_moved = "IF(status = 'success', cursor_before <> cursor_after, NULL)"
    runs = get_current_entities(entity_log, "ingest_run", fields).filter(
        "asset IS NOT NULL"
    )
    return runs.select(
        *cols(
            "asset",
            run="struct(event_at, entity_id, status)",
            written=f"coalesce({read_whole('rows_written')}, 0)",
            lost_ground=f"IF({cursor_moved}, written = 0, {cursor_moved})",
        )
    )


def compute_loader_health(runs: DataFrame, today: date) -> DataFrame:
    """Return health metrics per loader. `zero_streak` counts flagged runs since the last healthy one, avoiding a sort."""
    daily = runs.groupBy(*cols("asset", run_date=local_date("run.event_at"))).agg(
        *cols(
            runs="count(*)",
            successes="count_if(run.status = 'success')",
            written="sum(written) FILTER (WHERE run.status = 'success')",
            last_alive="max(run.event_at) FILTER (WHERE run.status IN ('success', 'skipped'))",
            last_sound="max(run) FILTER (WHERE NOT lost_ground)",
            last_run="max(run)",
        )
    )
    loaders = daily.groupBy("asset").agg(
        *cols(
            age_hours=f"{seconds_between('max(last_alive)', literal(end_of_day(today)))} / 3600",
            rows_today=total("written", f"run_date = {literal(today)}"),
            median_rows=f"median(IF({in_period('run_date', trailing_days(today, 7))}, written, NULL))",
            success_rate=ratio("sum(successes)", "sum(runs)"),
            last_sound="max(last_sound)",
            last_run="max(last_run)",
        )
    )
    zero_row_runs = lookup_join(
        runs.filter("lost_ground"), loaders.select("asset", "last_sound"), "asset"
    )
    streaks = (
        zero_row_runs.filter("last_sound IS NULL OR run > last_sound")
        .groupBy("asset")
        .count()
    )
    return loaders.join(streaks, "asset", "left").select(
        *cols(
            "asset",
            "age_hours",
            "rows_today",
            "median_rows",
            "int(coalesce(count, 0)) AS zero_streak",
        ),
        *cols("success_rate", light=case_when(HEALTH_STATUS_RULES, "'green'")),
    )


def ingestion_health_digest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Publish the daily digest: freshness, volume, zero-row streak and a traffic-light status per loader."""
    runs = stage(extract_loader_runs(Feeds(spark, data_dir).read("entity_log")))
    return Warehouse(spark, out_dir).publish(
        "ingestion_digest", compute_loader_health(runs, today)
    )
