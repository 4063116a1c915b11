"""Helpers for building Spark SQL expressions: columns, literals, lookups and sort orders."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

Value = str | bool | int | float | Decimal | date | datetime | None

ENTRIES_PER_MAP = 24
FRAME_TO_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FRAME_ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def cols(*expressions: str, **aliased: str) -> list[Column]:
    """Convert SQL expressions to columns for `select`, `groupBy` or `agg`, using keyword names as aliases."""
    return [
        F.expr(expr)
        for expr in (
            *expressions,
            *(f"({expr}) AS `{alias}`" for alias, expr in aliased.items()),
        )
    ]


def literal(value: Value) -> str:
    """Render a Python value as a SQL literal. Use this for every value that comes from settings or arguments."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"double('{value!r}')"
        case Decimal():
            return f"{value:f}BD"
        case datetime():
            return f"TIMESTAMP'{value.isoformat()}'"
        case date():
            return f"DATE'{value.isoformat()}'"
        case str():
            # Escape dollar signs because Spark substitutes ${...} variables before parsing.
            return (
                "'"
                + value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("$", "\\u0024")
                + "'"
            )
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def named_struct(**fields: str) -> str:
    """Build a struct with the given fields."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
        + ")"
    )


def array_of(elements: Iterable[str], element_type: str) -> str:
    """Build an array that keeps its element type even when empty or all null."""
    return f"CAST(array({', '.join(elements)}) AS ARRAY<{element_type}>)"


def non_null_elements(array: str) -> str:
    """Remove nulls from an array, treating a null array as empty."""
    return f"coalesce(array_compact({array}), array())"


def is_true(condition: str) -> str:
    """Evaluate a condition, treating null as false."""
    return f"coalesce({condition}, false)"


def is_in(expression: str, values: Iterable[Value]) -> str:
    """Build an IN predicate that also accepts an empty list. A null input yields null."""
    literals = ", ".join(map(literal, values))
    return (
        f"({expression} IN ({literals}))"
        if literals
        else f"IF({expression} IS NULL, NULL, false)"
    )


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND (three-valued logic); true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR (three-valued logic); false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ordered (condition, result) pairs."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def first_label(labels: Mapping[Value, str], otherwise: Value = None) -> str:
    """Return the first label whose condition is true."""
    return case_when(
        ((condition, literal(label)) for label, condition in labels.items()),
        literal(otherwise),
    )


def all_labels(labels: Mapping[str, str]) -> str:
    """Return an array of all labels whose condition is true, in the given order."""
    label_exprs = (
        f"IF({condition}, {literal(label)}, NULL)"
        for label, condition in labels.items()
    )
    return f"array_compact({array_of(label_exprs, 'STRING')})"


def map_lookup(
    expression: str, mapping: Mapping[Value, Value], value_type: str = "STRING"
) -> str:
    """Look up a string or integer key in a mapping without a join, returning null for a missing key.

    Spark map lookups are linear scans, so large mappings are bucketed by CRC32 into an array of small maps.
    """
    buckets: list[list[str]] = [[] for _ in range(len(mapping) // ENTRIES_PER_MAP + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(str(key).encode()) % len(buckets)].append(
            f"{literal(key)}, {literal(value)}"
        )
    map_expr = ", ".join(
        f"map({', '.join(entries)})" if entries else "NULL" for entries in buckets
    )
    if len(buckets) > 1:
        map_expr = f"array({map_expr})[int(coalesce(crc32(string({expression})), 0) % {len(buckets)})]"
    lookup_expr = f"try_element_at({map_expr}, {expression})" if mapping else "NULL"
    return f"CAST({lookup_expr} AS {value_type})"


def over(
    partition_by: Sequence[str], order: Sequence[str] = (), frame: str = ""
) -> str:
    """Build an OVER clause. Sort terms are `"column"` or `"column DESC"`, and nulls always sort last."""
    order_clause = (
        "ORDER BY " + ", ".join(f"{term} NULLS LAST" for term in order) if order else ""
    )
    partition_clause = "PARTITION BY " + ", ".join(partition_by) if partition_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def sort_columns(order: Sequence[str]) -> list[Column]:
    """Convert sort terms to columns for `orderBy` and `repartitionByRange`, with the same ordering as `over`."""
    return [
        (
            F.expr(term.removesuffix(" DESC")).desc_nulls_last()
            if term.endswith(" DESC")
            else F.expr(term).asc_nulls_last()
        )
        for term in order
    ]
