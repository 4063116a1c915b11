"""Helpers for reading cells by position or header and skipping files that have already been imported."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import array_of, cols, literal, named_struct
from tallyhouse.functions.text import trim_to_null
from tallyhouse.operators.joins import lookup_join, anti_join
from tallyhouse.sources.tables import Table

Fields = Mapping[str, str | Sequence[str]]

SHEET_KEY = ("source_file", "sheet")
SHEET_ROW_KEY = (*SHEET_KEY, "row_no")
LATEST_ROW_ORDER = tuple(f"{column} DESC" for column in SHEET_ROW_KEY)

# Window calculations over a sheet run in buckets of this many rows, so a very large sheet is still spread across tasks.
ROW_BUCKET = "row_no DIV 10000"


def filter_by_folder(sheet_rows: DataFrame, folder: str) -> DataFrame:
    """Return the rows of the workbooks in the given drop folder."""
    return sheet_rows.filter(f"startswith(source_file, {literal(folder + '/')})")


def cell(position: int | str, cells_column: str = "cells") -> str:
    """Return an expression for the trimmed cell at a 1-based position, or null if it is blank or out of range."""
    return trim_to_null(f"try_element_at({cells_column}, {position})")


def find_header_rows(rows: DataFrame, header_condition: str) -> DataFrame:
    """Return one row per sheet that has a header, with its `header_row` number and trimmed `headers`."""
    headers = "transform(cells, name -> coalesce(trim(name), ''))"
    return rows.filter(header_condition).select(
        *cols(*SHEET_KEY, header_row="row_no", headers=headers)
    )


def missing_headers(required: Sequence[str], headers_expr: str = "headers") -> str:
    """Return an expression for the required headers missing from a sheet (all of them if it has no header row)."""
    return f"array_except({array_of(map(literal, required), 'STRING')}, coalesce({headers_expr}, array()))"


def _read_fields(
    rows: DataFrame, header_rows: DataFrame, fields: Fields, data_condition: str
) -> DataFrame:
    positions = {}
    for field, names in fields.items():
        aliases = [names] if isinstance(names, str) else names
        candidate_positions = (
            f"nullif(int(array_position(headers, {literal(name)})), 0)"
            for name in aliases
        )
        positions[field] = f"coalesce({', '.join(candidate_positions)})"
    with_positions = lookup_join(
        rows,
        header_rows.select(
            *cols(*SHEET_KEY, "header_row", _at=named_struct(**positions))
        ),
        SHEET_KEY,
    )
    field_exprs = {field: cell(f"_at.{field}") for field in fields}
    return with_positions.filter(data_condition).select(
        *cols(*SHEET_ROW_KEY, first_cell=cell(1), **field_exprs)
    )


def read_rows_below_headers(
    rows: DataFrame, header_rows: DataFrame, fields: Fields
) -> DataFrame:
    """Return the rows below each of the given header rows, with one string column per field.

    Each field maps to a header, or to several in order of preference. Columns may appear in any order. If a header is
    duplicated, its first occurrence is used; a field with no matching column is null.
    """
    return _read_fields(rows, header_rows, fields, "row_no > header_row")


def parse_simple_sheet(sheet_rows: DataFrame, folder: str, fields: Fields) -> DataFrame:
    """Read fields from manually maintained sheets with the header in row 1. If that row is missing, all fields are null."""
    rows = filter_by_folder(sheet_rows, folder)
    return _read_fields(
        rows, find_header_rows(rows, "row_no = 1"), fields, "row_no > 1"
    )


def filter_unimported_rows(rows: DataFrame, imported_files: Table) -> DataFrame:
    """Return the rows of files that no previous run has recorded as imported."""
    return (
        anti_join(rows, imported_files.read(), "source_file")
        if imported_files.exists
        else rows
    )
