"""Helpers for comparing a job's output with that of its reference SQL, ignoring row order."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.plain_sql import build_plain_sql
from tallyhouse.sources.schemas import FEED_SCHEMAS


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for feed in FEED_SCHEMAS:
            path = Path(data_dir) / f"{feed}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {feed} AS SELECT * FROM '{files}'")
        return connection.sql(build_plain_sql(name)).to_arrow_table()


def _sort_key(value) -> tuple:
    match value:
        case None:
            return (0,)
        case float():
            return 1, float(f"{value:.6e}") if abs(value) > 1e-6 else 0.0
        case dict():
            return 1, tuple(map(_sort_key, value.values()))
        case list():
            return 1, tuple(map(_sort_key, value))
        case datetime():
            return 1, value.astimezone(UTC)
    return 1, value


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int | Decimal):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[dict]:
    return sorted(
        table.to_pylist(),
        key=lambda row: [_sort_key(row[column]) for column in columns],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    sort_columns = [
        field.name
        for field in sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for actual_row, expected_row in zip(
        _sorted_rows(actual, sort_columns), _sorted_rows(expected, sort_columns)
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in sort_columns
        ), f"found {actual_row}, expected {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"found {actual.num_rows} rows, expected {expected.num_rows}"
