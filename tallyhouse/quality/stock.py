"""Reconcile the source system's two stock figures: catalogue snapshots and the balance after each stock movement."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import business_day
from tallyhouse.functions.expressions import (
    FRAME_TO_CURRENT_ROW,
    cols,
    first_label,
    over,
)
from tallyhouse.model.catalogue import explode_stock, explode_variants
from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import (
    lookup_join,
    union_by_name,
    with_scalar_aggregates,
)
from tallyhouse.products.stock import get_latest_daily_captures
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.stock import QUANTITY_DELTA

logger = logging.getLogger(__name__)

STOCK_KEY = ("sku", "branch_code")
DAILY_STOCK_KEY = (*STOCK_KEY, "business_day")
RECONCILIATION_STATUSES = {
    "no_ledger_history": "ledger_on_hand IS NULL",
    "match": "ledger_on_hand = on_hand",
}


def reconcile_stock(positions: DataFrame, moves: DataFrame) -> DataFrame:
    """Compare each stock position with the balance reported by the last movement at or before its `captured_at`.

    A movement takes effect on its own business day, or on the next if it follows that day's snapshot. Only the last
    movement per effective day is kept, so window partitions have at most one row per day, even for high-volume SKUs.
    """
    dated_moves = moves.filter(f"{QUANTITY_DELTA} <> 0").select(
        *cols("*", business_day=business_day("issued_at"))
    )
    effective_moves = lookup_join(
        dated_moves.dropna(subset=list(STOCK_KEY)),
        positions.drop("on_hand"),
        DAILY_STOCK_KEY,
    ).select(
        *cols(
            *STOCK_KEY, business_day="business_day + IF(issued_at > captured_at, 1, 0)"
        ),
        *cols(move="struct(issued_at, move_hash, onhand)"),
    )
    daily = union_by_name(positions, effective_moves).groupBy(*DAILY_STOCK_KEY)
    daily = daily.agg(
        *cols(captured_at="max(captured_at)", on_hand="max(on_hand)", move="max(move)")
    )
    forward_filled = daily.select(
        *cols(
            "*",
            last=f"max(move) {over(STOCK_KEY, ['business_day'], FRAME_TO_CURRENT_ROW)}",
        )
    )
    return forward_filled.filter("captured_at IS NOT NULL").select(
        *cols(
            *DAILY_STOCK_KEY,
            "captured_at",
            "on_hand",
            "last.move_hash",
            ledger_on_hand="last.onhand",
        ),
        *cols(
            difference="on_hand - ledger_on_hand",
            recon_status=first_label(RECONCILIATION_STATUSES, "mismatch"),
        ),
    )


def stock_ledger_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tolerated_mismatches: int = 0,
) -> DataFrame:
    """Reconcile each stock position with the ledger as of its capture time; publish the latest day's mismatches."""
    lake = Lake(spark, data_dir, variants=["sku", "stock"])
    warehouse = Warehouse(spark, out_dir)
    snapshots = get_latest_daily_captures(
        explode_stock(explode_variants(lake.raw("product_versions"))), *STOCK_KEY
    )
    positions = stage(
        snapshots.selectExpr(*DAILY_STOCK_KEY, "observed_at AS captured_at", "on_hand")
    )
    reconciled = warehouse.publish(
        "stock_reconciliation", reconcile_stock(positions, lake.moves)
    )
    latest = with_scalar_aggregates(
        reconciled, reconciled, last_day="max(business_day)"
    ).filter("business_day = last_day")
    mismatches = warehouse.publish(
        "stock_mismatches", latest.filter("recon_status = 'mismatch'").drop("last_day")
    )
    if (count := mismatches.count()) > tolerated_mismatches:
        logger.warning(
            "%d stock positions of the latest day differ from the ledger; see stock_mismatches",
            count,
        )
    return reconciled
