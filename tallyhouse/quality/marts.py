"""Key uniqueness checks, referential integrity checks and control totals across multiple marts."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.arithmetic import total
from tallyhouse.functions.expressions import (
    any_of,
    cols,
    first_label,
    literal,
    named_struct,
)
from tallyhouse.operators.joins import union_by_name

from .assertions import require_no_violations


class MartSpec(NamedTuple):
    """A mart's data contract: `key` is its unique key and `amount` is summed as its control total.

    Any column named after the key of a mart marked `is_referred_to` is treated as a foreign key to that mart.
    `refers_to` maps additional foreign key columns to the mart that must contain all their values.
    """

    key: tuple[str, ...]
    amount: str | None = None
    refers_to: Mapping[str, str] = {}
    is_referred_to: bool = False


def _extract_key_occurrences(
    df: DataFrame, key_specs: Collection[tuple[str, tuple[str, ...], str]]
) -> DataFrame:
    """Explode each row into one row per (mart, columns, role) spec in a single scan, preserving key data types."""
    types = dict(df.dtypes)
    alias_maps = [
        {f"key_{i}_{types[name]}": name for i, name in enumerate(columns)}
        for _, columns, _ in key_specs
    ]
    null_defaults = {
        alias: f"CAST(NULL AS {types[name]})"
        for aliases in alias_maps
        for alias, name in aliases.items()
    }
    key_structs = (
        named_struct(
            mart=literal(mart),
            columns=literal(", ".join(columns)),
            role=literal(role),
            **null_defaults | aliases,
        )
        for (mart, columns, role), aliases in zip(key_specs, alias_maps)
    )
    is_key_or_non_null = any_of(
        ["role = 'key'", *(f"{alias} IS NOT NULL" for alias in null_defaults)]
    )
    return df.selectExpr(f"inline(array({', '.join(key_structs)}))").filter(
        is_key_or_non_null
    )


def find_key_violations(
    marts: Mapping[str, DataFrame], specs: Mapping[str, MartSpec]
) -> DataFrame:
    """Find duplicate keys and orphaned foreign keys across all marts in a single aggregation."""
    parents = {
        spec.key[0]: mart
        for mart, spec in specs.items()
        if spec.is_referred_to and mart in marts
    }
    key_specs = {mart: {(mart, specs[mart].key, "key")} for mart in marts}
    for mart, df in marts.items():
        foreign_keys = {
            column: parents[column]
            for column in df.columns
            if parents.get(column, mart) != mart
        }
        for column, parent in {**foreign_keys, **specs[mart].refers_to}.items():
            key_specs[mart].add((parent, (column,), "use"))
            if specs[parent].key != (column,):
                key_specs[parent].add((parent, (column,), "value"))
    occurrences = union_by_name(
        *(
            _extract_key_occurrences(df, sorted(key_specs[mart]))
            for mart, df in marts.items()
        )
    )
    key_cols = sorted(name for name in occurrences.columns if name.startswith("key_"))
    problem = first_label(
        {"repeated": "count_if(role = 'key') > 1", "missing": "bool_and(role = 'use')"}
    )
    violations = (
        occurrences.groupBy("mart", "columns", *key_cols)
        .agg(*cols(problem=problem))
        .filter("problem IS NOT NULL")
    )
    return violations.selectExpr(
        "mart", f"concat_ws('|', {', '.join(key_cols)}) AS key", "problem"
    )


def require_key_integrity(
    marts: Mapping[str, DataFrame], specs: Mapping[str, MartSpec]
) -> None:
    require_no_violations(
        find_key_violations(marts, specs),
        "unique keys that every reference can resolve",
    )


def summarize_marts(
    marts: Mapping[str, DataFrame], specs: Mapping[str, MartSpec], amount_type: str
) -> DataFrame:
    """Return the row count and control total of each mart, including empty ones."""

    def summarize(mart: str) -> DataFrame:
        amount = total(specs[mart].amount) if specs[mart].amount else "NULL"
        aggregates = cols(
            mart=literal(mart),
            row_count="count(*)",
            amount=f"CAST({amount} AS {amount_type})",
        )
        return marts[mart].agg(*aggregates)

    return union_by_name(*map(summarize, marts))
