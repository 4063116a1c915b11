"""Top-k selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import over

from .joins import union_by_name


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows per key, with their 1-based rank.

    Spark also applies limits of up to 1,000 before the shuffle, so each task shuffles only `k` rows for a hot key.
    """
    return df.selectExpr("*", f"row_number() {over(keys, order)} AS {rank_col}").filter(
        f"{rank_col} <= {k}"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in `order`. Columns unused downstream are pruned from the scan."""
    return top_k_per_key(df, keys, order, 1, "_place").drop("_place")


def union_by_precedence(
    sources: Sequence[DataFrame], keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key, from the first source that contains it; `order` breaks ties within a source."""
    tagged_sources = (
        source.selectExpr("*", f"{precedence} AS _source")
        for precedence, source in enumerate(sources)
    )
    return first_per_key(
        union_by_name(*tagged_sources), keys, ["_source", *order]
    ).drop("_source")
