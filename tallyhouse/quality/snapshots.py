"""Compare two builds of a table, ignoring row order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import round_for_comparison
from tallyhouse.functions.expressions import cols, literal, named_struct
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import SOLD_LINE_FIELDS, explode_order_lines
from tallyhouse.operators.joins import union_by_name
from tallyhouse.periods import DEFAULT_TODAY, month_start, start_of_day
from tallyhouse.sources.tables import Warehouse

ALL_COLUMNS = "*"


def fingerprints(df: DataFrame) -> DataFrame:
    """Return the row count and checksums for each column and for whole rows. Floats are rounded to six decimals."""
    # xxhash64 skips nulls, so include a null indicator in the hash input.
    hash_inputs = {
        name: f"`{name}` IS NULL, "
        + (
            round_for_comparison(f"`{name}`", 6)
            if dtype in ("float", "double")
            else f"`{name}`"
        )
        for name, dtype in df.dtypes
    }
    hash_inputs[ALL_COLUMNS] = ", ".join(hash_inputs.values())
    fingerprint_exprs = (
        named_struct(
            column=literal(name),
            row_count="count(*)",
            hash_xor=f"bit_xor(xxhash64({hash_input}))",
            hash_sum=f"sum(CAST(xxhash64({hash_input}) AS DECIMAL(20,0)))",
        )
        for name, hash_input in hash_inputs.items()
    )
    return df.selectExpr(f"array({', '.join(fingerprint_exprs)}) AS prints").selectExpr(
        "inline(prints)"
    )


def changed_columns(fingerprints_df: DataFrame) -> DataFrame:
    """Return the columns whose fingerprints differ between builds."""
    fingerprint = "struct(row_count, hash_xor, hash_sum)"
    compared = fingerprints_df.groupBy("column").agg(
        *cols(differs=f"min({fingerprint}) <> max({fingerprint})")
    )
    return compared.filter("differs").select("column")


def multiset_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two tables, with both counts."""
    combined = union_by_name(
        old.selectExpr("*", "false AS _is_new"), new.selectExpr("*", "true AS _is_new")
    )
    counts = combined.groupBy(*old.columns).agg(
        *cols(old_count="count_if(NOT _is_new)", new_count="count_if(_is_new)")
    )
    return counts.filter("old_count <> new_count")


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Diff the current order line fact table against a build from data loaded before the start of the month.

    Both builds are published with their fingerprints, which are a cheap way to identify the changed columns.
    """
    current_lake = Lake(spark, data_dir, line_items=SOLD_LINE_FIELDS)
    warehouse = Warehouse(spark, out_dir)
    lakes = {
        "old": current_lake.as_loaded_before(start_of_day(month_start(today))),
        "new": current_lake,
    }
    columns = ("order_id", "status", *SOLD_LINE_FIELDS)
    builds = warehouse.publish_all(
        **{
            f"order_lines_{name}_build": explode_order_lines(lake.orders).select(
                *columns
            )
            for name, lake in lakes.items()
        }
    )
    fingerprint_dfs = (
        fingerprints(build).select(*cols("*", build=literal(name)))
        for name, build in zip(lakes, builds)
    )
    warehouse.publish(
        "changed_columns",
        changed_columns(
            warehouse.publish("build_fingerprints", union_by_name(*fingerprint_dfs))
        ),
    )
    return multiset_difference(*builds)
