"""Signed stock movements table, maintained from overlapping extracts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import local_date, month_start_of
from tallyhouse.functions.expressions import cols, first_label
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.tables import Warehouse

from .progress import consume_feed
from .state import build_stateful_session, deduplicate_stream

QUANTITY_DELTA = "coalesce(import_quantity, 0) - coalesce(export_quantity, 0)"


def build_signed_movements(stock_moves: DataFrame) -> DataFrame:
    """Return stock transactions with their local date, direction and net quantity change."""
    return stock_moves.select(
        *cols(
            "move_hash",
            "loaded_at",
            "trans_type",
            "sku",
            "branch_code",
            "document_code",
            "cost_amount",
            direction=first_label(
                {"IN": "import_quantity > 0", "OUT": "export_quantity > 0"}, "ZERO"
            ),
            quantity_delta=QUANTITY_DELTA,
            issued_date=local_date("issued_at"),
            issued_month=month_start_of("issued_date"),
        )
    )


def stock_movement_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    repeat_hours: float | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge extracts into one row per transaction, partitioned by issue month, and return the non-zero movements.

    Zero-quantity transactions are also stored, so that a late-arriving older extract cannot restore a stale quantity.

    With `repeat_hours`, unchanged duplicates within that interval are dropped before the merge, so overlapping extracts
    rewrite no files. The trade-off is that an extract arriving more than `repeat_hours` late is dropped with a warning,
    and a change reverted within the interval stays in the table.
    """
    feeds = Feeds(build_stateful_session(spark) if repeat_hours else spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    movements = warehouse.table(
        "stock_movements", keys=["move_hash"], partition_by=["issued_month"]
    )

    def merge_batch(stock_moves: DataFrame, _batch_id: int) -> None:
        movements.merge_first(build_signed_movements(stock_moves), ["loaded_at DESC"])

    def deduplicate_moves(stock_moves: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stock_moves,
            stock_moves.drop("loaded_at").columns,
            "loaded_at",
            timedelta(hours=repeat_hours),
        )

    checkpoint_dir = warehouse.progress_folder(
        "new_stock_pulls" if repeat_hours else "stock_movements"
    )
    consume_feed(
        feeds,
        "stock_moves",
        merge_batch,
        checkpoint_dir,
        files_per_batch,
        every,
        deduplicate_moves if repeat_hours else None,
    )
    nonzero_movements = movements.read().filter("quantity_delta <> 0")
    return nonzero_movements.select(
        "move_hash",
        "issued_date",
        "sku",
        "branch_code",
        "document_code",
        "direction",
        "quantity_delta",
        "cost_amount",
    )
