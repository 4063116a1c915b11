"""Stock history and current inventory health. Balances and unit costs are used as reported by the shop system."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import MONEY_TOTAL_TYPE, round_for_comparison
from tallyhouse.functions.dates import business_day, local_date
from tallyhouse.functions.expressions import cols, is_true, literal, map_lookup, over
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.model.catalogue import IS_DAILY_CAPTURE, explode_stock, explode_variants
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import SOLD_LINE_FIELDS
from tallyhouse.operators.picking import first_per_key
from tallyhouse.periods import DEFAULT_TODAY
from tallyhouse.sources.tables import Warehouse

from .sales import aggregate_monthly_sku_sales

OPEN_END_DATE = date(9999, 12, 31)
SLOW_MOVER_SUPPLY_DAYS = 90


def value_at_cost(quantity: str) -> str:
    """Build a SQL expression valuing `quantity` at unit cost. Negative stock is a booking error and counts as zero."""
    return (
        f"CAST(coalesce(greatest({quantity}, 0) * unit_cost, 0) AS {MONEY_TOTAL_TYPE})"
    )


def get_latest_daily_captures(entries: DataFrame, *keys: str) -> DataFrame:
    """Return the latest price or stock snapshot entry per key and business day."""
    snapshots = entries.filter(IS_DAILY_CAPTURE).select(
        *cols("*", business_day=business_day("observed_at"))
    )
    return first_per_key(
        snapshots, [*keys, "business_day"], ["observed_at DESC", "record_id DESC"]
    )


def build_balance_intervals(moves: DataFrame) -> DataFrame:
    """Return the closing balance per SKU, branch and day with a stock move, valid through the day before the next."""
    closing_exprs = {
        name: f"max_by({name}, IF({name} IS NULL, NULL, struct(issued_at, move_hash)))"
        for name in ("onhand", "unit_cost")
    }
    valid_moves = moves.filter("sku IS NOT NULL AND branch_code IS NOT NULL")
    daily_balances = valid_moves.groupBy(
        *cols("sku", "branch_code", valid_from=local_date("issued_at"))
    ).agg(*cols(**closing_exprs))
    next_move_date = f"lead(valid_from) {over(['sku', 'branch_code'], ['valid_from'])}"
    return daily_balances.select(*cols("*", next_day=next_move_date)).select(
        *cols(
            "sku",
            "branch_code",
            "valid_from",
            valid_to=f"coalesce(next_day - 1, {literal(OPEN_END_DATE)})",
        ),
        *cols(
            "onhand",
            "unit_cost",
            is_current="next_day IS NULL",
            is_negative=is_true("onhand < 0"),
        ),
    )


def stock_balance_intervals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert stock moves into balance intervals for point-in-time stock lookups."""
    return Warehouse(spark, out_dir).publish(
        "stock_balances", build_balance_intervals(Lake(spark, data_dir).moves)
    )


def stock_position_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build daily stock positions and valuations from catalogue snapshots."""
    lake = Lake(spark, data_dir, variants=["sku", "stock"])
    entries = explode_stock(explode_variants(lake.raw("product_versions")))
    positions = get_latest_daily_captures(entries, "sku", "branch_code").select(
        *cols(
            "sku",
            "branch_code",
            "business_day",
            branch_name=f"coalesce({map_lookup('branch_code', lake.settings.branch_names)}, '{UNKNOWN}')",
            on_hand="on_hand",
            stock_value=value_at_cost("on_hand"),
            reserved_value=value_at_cost("reserved"),
        )
    )
    return Warehouse(spark, out_dir).publish("stock_positions", positions)


def compute_stock_health(catalogue: DataFrame, monthly_sales: DataFrame) -> DataFrame:
    """Compute stock health per catalogue SKU and branch, using the velocity from the SKU's latest month with sales."""
    latest_velocity = monthly_sales.groupBy("sku").agg(
        *cols(velocity="max_by(velocity, sale_month)")
    )
    return explode_stock(catalogue.join(latest_velocity, "sku", "left")).select(
        *cols(
            "sku",
            "branch_code",
            "on_hand",
            "velocity",
            stock_value=value_at_cost("on_hand"),
            days_of_supply="CASE WHEN on_hand <= 0 THEN 0 WHEN velocity > 0 THEN on_hand / velocity END",
            is_out=is_true("on_hand <= 0"),
            is_low=is_true("on_hand > 0 AND on_hand <= min_qty"),
            is_over=is_true("max_qty > 0 AND on_hand > max_qty"),
            is_slow=is_true(
                f"velocity IS NULL OR {round_for_comparison('days_of_supply')} > {SLOW_MOVER_SUPPLY_DAYS}"
            ),
            is_dead="velocity IS NULL",
            value_at_risk="IF(is_dead, stock_value, 0)",
        )
    )


def inventory_health(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Flag out-of-stock, low, excess, slow-moving and dead stock per product and branch."""
    lake = Lake(spark, data_dir, line_items=SOLD_LINE_FIELDS, variants=["sku", "stock"])
    return compute_stock_health(
        lake.catalogue, aggregate_monthly_sku_sales(lake.sales_orders, today)
    )
