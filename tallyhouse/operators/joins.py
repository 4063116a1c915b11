"""Join helpers that allow Spark to split skewed partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from tallyhouse.functions.expressions import all_of

JoinKeys = str | Sequence[str] | Mapping[str, str]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Aggregating a union replaces a chain of outer joins with a single shuffle, preceded by partial aggregation.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _normalise_join_keys(on: JoinKeys) -> Mapping[str, str]:
    if isinstance(on, str):
        return {on: on}
    return on if isinstance(on, Mapping) else {key: key for key in on}


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join to a lookup table on a key that may be skewed, such as the walk-in customer or a best-selling SKU.

    `on` names shared columns, or maps expressions over `df` to columns of `table`; the table's join keys are dropped.

    Adaptive query execution (AQE) broadcasts the table if it is small at runtime, and otherwise splits skewed
    partitions. However, it only splits a join that has its own shuffles, which is not the case when the table was just
    grouped by the join key or the result is grouped by it next. Null-safe equality partitions on a derived key, which
    gives the join its own shuffles in both cases.
    """
    key_mapping = _normalise_join_keys(on)
    key_aliases = {
        column: f"_key_{index}" for index, column in enumerate(key_mapping.values())
    }
    table = table.withColumnsRenamed(key_aliases)
    if not nulls_match:
        table = table.filter(
            all_of(f"{key} IS NOT NULL" for key in key_aliases.values())
        )
    join_condition = all_of(
        f"({left}) <=> {key_aliases[right]}" for left, right in key_mapping.items()
    )
    return df.join(table, expr(join_condition), how).drop(*key_aliases.values())


def with_shuffle_hint(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with data volume, so neither side of its next join is broadcast.

    Spark estimates stored data by its compressed size and does not account for `explode`, so it can try to broadcast
    millions of rows through the driver. Skewed partitions of the join are still split.
    """
    return table.hint("merge")


def semi_join(df: DataFrame, table: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose key exists in `table`, using null-safe equality."""
    return lookup_join(
        df,
        table.select(*_normalise_join_keys(on).values()).distinct(),
        on,
        "left_semi",
        nulls_match=True,
    )


def anti_join(df: DataFrame, table: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose key does not exist in `table`, using null-safe equality."""
    return lookup_join(
        df,
        table.select(*_normalise_join_keys(on).values()).distinct(),
        on,
        "left_anti",
        nulls_match=True,
    )


def filter_by_key_range(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is null or within the key range of `table`. Unlike a join, this is pushed down to the scan."""
    min_key, max_key = (
        table.selectExpr(f"{agg_func}({key})").scalar() for agg_func in ("min", "max")
    )
    return df.filter(col(key).between(min_key, max_key) | isnull(key))


def with_scalar_aggregates(
    df: DataFrame, source: DataFrame, **aggregates: str
) -> DataFrame:
    """Add global aggregates of `source` to every row, as scalar subqueries."""
    return df.withColumns(
        {
            name: source.selectExpr(aggregate).scalar()
            for name, aggregate in aggregates.items()
        }
    )
