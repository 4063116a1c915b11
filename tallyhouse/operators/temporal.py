"""Temporal joins, resolved once per key and date so that a hot key's cost is bounded by the number of dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import FRAME_TO_CURRENT_ROW, cols, over

from .joins import lookup_join, union_by_name
from .picking import first_per_key


def _distinct_key_dates(facts: DataFrame, key: str, date_col: str) -> DataFrame:
    return facts.select(key, date_col).dropna().distinct()


def asof_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Left join each fact to the version of its key with the latest `valid_from` on or before its date.

    Unmatched facts are kept. Among versions with the same `valid_from`, the first by `tie_breakers` is used.
    """
    payload = ", ".join(column for column in versions.columns if column != key)
    distinct_versions = first_per_key(versions, [key, "valid_from"], tie_breakers)
    version_starts = distinct_versions.select(
        *cols(key, f"valid_from AS {date_col}", _version=f"struct({payload})")
    )
    timeline = union_by_name(version_starts, _distinct_key_dates(facts, key, date_col))
    effective_version = f"last(_version, true) {over([key], [date_col, '_version IS NULL'], FRAME_TO_CURRENT_ROW)}"
    versions_by_date = timeline.select(*cols("*", _in_force=effective_version)).filter(
        "_version IS NULL"
    )
    return lookup_join(
        facts, versions_by_date.select(key, date_col, "_in_force.*"), [key, date_col]
    )


def effective_date_join(
    facts: DataFrame,
    periods: DataFrame,
    key: str,
    date_col: str,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Left join each fact to the period of its key whose `valid_from` to `valid_to` range contains its date.

    A null `valid_to` is open-ended. Overlaps are resolved by the latest start, then by `tie_breakers`, so facts are
    never duplicated.
    """
    distinct_periods = first_per_key(
        periods, [key, "valid_from", "valid_to"], tie_breakers
    )
    matching_periods = lookup_join(
        _distinct_key_dates(facts, key, date_col), distinct_periods, key, "inner"
    ).filter(f"{date_col} BETWEEN valid_from AND coalesce(valid_to, {date_col})")
    return lookup_join(
        facts,
        first_per_key(
            matching_periods, [key, date_col], ["valid_from DESC", *tie_breakers]
        ),
        [key, date_col],
    )
