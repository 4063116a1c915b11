"""Exact ranks and running totals over a whole table or over very large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.expressions import cols, sort_columns
from tallyhouse.sources.scratch import stage

from .joins import lookup_join
from .sequences import apply_skew_aware_window


def with_running_totals(
    df: DataFrame,
    order: Sequence[str],
    running: Mapping[str, str],
    totals: Mapping[str, str] | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add running sums in `order`, and grand totals, per key or over the whole table.

    Rows are range-partitioned into roughly equal parts. Spark samples the data to choose the range bounds, so the
    result is materialised once to ensure that every later step or retry sees the same partitioning.
    """
    partitioned = df.repartitionByRange(*sort_columns([*keys, *order]))
    staged = stage(
        partitioned.select(*cols("*", _range="spark_partition_id()", _whole="true"))
    )
    windowed = apply_skew_aware_window(
        staged,
        keys or ["_whole"],
        order,
        "_range",
        running=running,
        totals=totals,
        largest_whole_key=0,
    )
    return windowed.drop("_range", "_whole")


def with_rank(
    df: DataFrame, order: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add `rank`, the 1-based row number in `order`, and `size`, the group's row count. `order` must have no ties."""
    return with_running_totals(df, order, {"rank": "1"}, {"size": "1"}, keys)


def value_distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per key and distinct value, with its `percent_rank` and the key's `size` and interpolated `median`.

    Equal values are aggregated before sorting, so a large number of ties does not cause skew.
    """
    value_counts = df.groupBy(*keys, value_col).agg(*cols(_ties="count(*)"))
    cumulative_counts = with_running_totals(
        value_counts, [value_col], {"_through": "_ties"}, {"size": "_ties"}, keys
    )
    middle_values = cumulative_counts.filter(
        "2 * _through >= size AND 2 * (_through - _ties) <= size"
    )
    medians = middle_values.groupBy(*keys).agg(
        *cols(median=f"avg(double({value_col}))")
    )
    percent_rank = f"coalesce({ratio('_through - _ties', 'size - 1')}, 0)"
    ranked = cumulative_counts.select(
        *cols(*keys, value_col, "size", percent_rank=percent_rank)
    )
    return lookup_join(ranked, medians, keys, nulls_match=True)
