"""Parcel scan counts per hour and campaign, with each hour published once and never revised.

The pipeline chains two streams. The first classifies each scan by its earliest arrival and keeps future-dated scans
from advancing the watermark. Its state is a table because duplicates can arrive at any time. It forwards on-time scans
with at-least-once delivery. The second deduplicates them and counts them per window, keeping state only for open hours.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import total
from tallyhouse.functions.dates import month_start_of, utc_date
from tallyhouse.functions.expressions import cols, first_label, is_true, literal
from tallyhouse.operators.joins import semi_join, union_by_name, anti_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import Feeds, read_file_stream
from tallyhouse.sources.scratch import stage, staged
from tallyhouse.sources.tables import Warehouse

from .progress import consume_feed, run_stream
from .state import build_stateful_session, count_by_window, deduplicate_stream
from .touchpoints import extract_touchpoint_events

logger = logging.getLogger(__name__)

LATENESS_HOURS = 24
SCAN_KEY = ("occurred_at", "token", "campaign")
HOUR_KEY = ("scan_hour", "campaign")
_SCAN_SCHEMA = "occurred_at TIMESTAMP, token STRING, campaign STRING"
_MICROS_PER_HOUR = timedelta(hours=1) // timedelta(microseconds=1)


def classify_scan_deliveries(
    entity_log: DataFrame, allowed_lateness: timedelta
) -> DataFrame:
    """Return one row per scan delivery, with `arrival` set to 'early' (before its event time), 'timely' or 'late'."""
    delay = "unix_micros(loaded_at) - unix_micros(occurred_at)"
    arrival_rules = {
        "early": f"{delay} < 0",
        "late": f"{delay} > {allowed_lateness // timedelta(microseconds=1)}",
    }
    return extract_touchpoint_events(entity_log, "scan").select(
        *cols(
            "occurred_at",
            "token",
            "loaded_at",
            campaign="coalesce(campaign, 'none')",
            arrival=first_label(arrival_rules, "timely"),
            scan_hour=f"timestamp_micros(unix_micros(occurred_at) - pmod(unix_micros(occurred_at), {_MICROS_PER_HOUR}))",
            scan_month=month_start_of(utc_date("occurred_at")),
        )
    )


def aggregate_hourly_scans(scans: DataFrame) -> DataFrame:
    """Count scans and distinct tokens per hour and campaign in a deduplicated batch or streaming DataFrame."""
    return count_by_window(scans, "occurred_at", "1 hour", ["campaign"], "token").toDF(
        *HOUR_KEY, "scans", "tokens"
    )


class HourlyScanTables:
    """Maintains `scan_arrivals` (each scan's first delivery), `untimely_scans` and `scan_hours` (closed hours)."""

    def __init__(self, warehouse: Warehouse, allowed_lateness: timedelta):
        self._warehouse = warehouse
        self._lateness = allowed_lateness
        self._arrivals = warehouse.table("scan_arrivals", SCAN_KEY, ["scan_month"])
        self._untimely = warehouse.table("untimely_scans", SCAN_KEY)
        self._closed = warehouse.table("scan_hours", HOUR_KEY)
        self._handed_on = f"{warehouse.root}/_timely_scans"
        if (
            self._arrivals.state.get(
                "lateness_seconds", allowed_lateness.total_seconds()
            )
            != allowed_lateness.total_seconds()
        ):
            raise ValueError(
                "hours were closed under another lateness; a change takes a new output folder"
            )

    def receive(self, entity_log: DataFrame) -> None:
        """Classify and store a batch of scans, and forward the on-time ones.

        A scan is `out_of_order` if an earlier batch contained a later arrival, so its hour may already be closed.
        """
        loaded_through = literal(self._arrivals.state.get("loaded_through"))
        out_of_order = is_true(f"unix_micros(loaded_at) < {loaded_through}")
        with staged(
            classify_scan_deliveries(entity_log, self._lateness).select(
                *cols("*", out_of_order=out_of_order)
            )
        ) as deliveries:
            (max_loaded_at,) = deliveries.selectExpr(
                f"greatest(max(unix_micros(loaded_at)), {loaded_through})"
            ).first()
            state = {
                "loaded_through": max_loaded_at,
                "lateness_seconds": self._lateness.total_seconds(),
            }
            self._arrivals.merge_first(
                deliveries, ["loaded_at", "out_of_order"], **state
            )
            with staged(
                self._arrivals.read_keys_of(deliveries).filter("arrival <> 'timely'")
            ) as untimely:
                timely = anti_join(
                    deliveries.filter("arrival = 'timely'"), untimely, SCAN_KEY
                ).select(*SCAN_KEY)
                run_concurrently(
                    self._warehouse.spark,
                    lambda: self._untimely.upsert(untimely, touched=deliveries),
                    lambda: timely.write.parquet(self._handed_on, mode="append"),
                )

    def close_hours(self) -> None:
        """Aggregate the forwarded scans and write the hours that can no longer receive on-time scans."""
        timely_stream = read_file_stream(
            build_stateful_session(self._warehouse.spark), self._handed_on, _SCAN_SCHEMA
        )
        scans = deduplicate_stream(
            timely_stream, SCAN_KEY, "occurred_at", self._lateness
        )
        checkpoint_dir = self._warehouse.progress_folder("scan_hours")
        run_stream(aggregate_hourly_scans(scans), self._write_closed, checkpoint_dir)

    def _write_closed(self, batch: DataFrame, _batch_id: int) -> None:
        with staged(batch) as closed_hours:
            self._closed.insert_new(closed_hours)

    def totals(self) -> DataFrame:
        """Return totals for all hours, reusing closed hours and recomputing those open or with out-of-order scans."""
        arrivals = self._arrivals.read()
        timely = arrivals.filter("arrival = 'timely'")
        out_of_order = arrivals.filter("out_of_order")
        closed_hours = self._closed.read(like=aggregate_hourly_scans(timely))
        (last_closed,) = closed_hours.selectExpr("unix_micros(max(scan_hour))").first()
        is_closed = (
            "false"
            if last_closed is None
            else f"scan_hour <= timestamp_micros({last_closed})"
        )
        to_recompute = union_by_name(
            timely.filter(f"NOT {is_closed}"),
            semi_join(timely.filter(is_closed), out_of_order, HOUR_KEY),
        )
        untimely = self._untimely.read().select(*cols(*HOUR_KEY, untimely="1"))
        grouped = union_by_name(
            anti_join(closed_hours, out_of_order, HOUR_KEY),
            aggregate_hourly_scans(to_recompute),
            untimely,
        ).groupBy(*HOUR_KEY)
        return grouped.agg(
            *cols(**{name: total(name) for name in ("scans", "tokens", "untimely")})
        )


def scan_hourly_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lateness_hours: float = LATENESS_HOURS,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally count parcel scans per hour and campaign, quarantining late and future-dated scans.

    A scan is on time if it first arrives within `lateness_hours` after its event time. The result includes open hours.
    """
    warehouse = Warehouse(spark, out_dir)
    scan_tables = HourlyScanTables(warehouse, timedelta(hours=lateness_hours))

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        scan_tables.receive(batch)
        scan_tables.close_hours()

    checkpoint_dir = warehouse.progress_folder("scan_arrivals")
    consume_feed(
        Feeds(spark, data_dir),
        "entity_log",
        process_batch,
        checkpoint_dir,
        files_per_batch,
        every,
    )
    totals = stage(scan_tables.totals())
    if untimely_count := totals.selectExpr("sum(untimely)").first()[0]:
        logger.warning(
            "%d scans arrived late or before their time; see untimely_scans",
            untimely_count,
        )
    return totals
