"""Detect schema drift by comparing dropped workbooks with their declared layouts, to catch export changes early."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import (
    any_of,
    array_of,
    case_when,
    cols,
    first_label,
    is_true,
    literal,
    map_lookup,
    named_struct,
)
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.quality.columns import DRIFT_CONDITIONS
from tallyhouse.quality.drift import record_schema_changes, warn_on_drift
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse

from .grid import SHEET_KEY, SHEET_ROW_KEY, cell
from .layouts import HEADER_ALIASES, CELL_PARSERS, SheetLayout, read_layouts

_COLUMN_POSITION_FIELDS = ("column_name", "expected_position", "actual_position")


def _matches_layout(layout: SheetLayout) -> str:
    sheet_condition = (
        "true" if layout.sheet is None else f"sheet = {literal(layout.sheet)}"
    )
    return (
        f"startswith(source_file, {literal(layout.folder + '/')}) AND {sheet_condition}"
    )


def _cell_value(position: str) -> str:
    """Return an expression for a data cell, treating a dash (the usual placeholder for no value) as null."""
    return f"nullif({cell(position)}, '-')"


def find_headers(rows: DataFrame, layouts: Mapping[str, SheetLayout]) -> DataFrame:
    """Return one row per sheet with its `layout`, `footer`, `header_row` and `headers` (empty if that row is missing)."""

    def lookup_layout_field(field: str, value_type: str = "STRING") -> str:
        return map_lookup(
            "layout",
            {name: getattr(layout, field) for name, layout in layouts.items()},
            value_type,
        )

    with_layout = rows.select(
        *cols(
            "*",
            layout=first_label(
                {name: _matches_layout(layout) for name, layout in layouts.items()}
            ),
        )
    )
    row_after_marker = (
        f"min(row_no + 1) FILTER (WHERE {cell(1)} = {lookup_layout_field('marker')})"
    )
    header_row = f"IF({lookup_layout_field('marker')} IS NULL, {lookup_layout_field('header_row', 'INT')}, {row_after_marker})"
    sheets = stage(
        with_layout.groupBy(*SHEET_KEY, "layout").agg(
            *cols(header_row=header_row, footer=lookup_layout_field("footer"))
        )
    )
    normalized_header = (
        f"coalesce({map_lookup('trim(name)', HEADER_ALIASES)}, trim(name), '')"
    )
    header_rows = lookup_join(
        rows, sheets, dict(zip(SHEET_ROW_KEY, (*SHEET_KEY, "header_row"))), "left_semi"
    )
    with_header_cells = lookup_join(
        sheets, header_rows.select(*SHEET_KEY, "cells"), SHEET_KEY
    )
    return with_header_cells.select(
        *cols(
            *sheets.columns,
            headers=f"coalesce(transform(cells, name -> {normalized_header}), array())",
        )
    )


def extract_data_rows(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the non-footer rows below the header, joined to their sheet's metadata."""
    is_footer = is_true(f"startswith({cell(1)}, footer)")
    return lookup_join(rows, sheets, SHEET_KEY, "inner").filter(
        f"row_no > header_row AND NOT {is_footer}"
    )


def detect_column_drift(
    rows: DataFrame, sheets: DataFrame, layouts: Mapping[str, SheetLayout]
) -> DataFrame:
    """Return one row per sheet and expected or actual column, with positions, non-null and unparseable counts, and drift."""

    def lookup_layout_columns(selector) -> str:
        arrays_by_layout = {
            name: array_of(map(literal, selector(layout.columns)), "STRING")
            for name, layout in layouts.items()
        }
        return case_when(
            (f"layout = {literal(name)}", array_expr)
            for name, array_expr in arrays_by_layout.items()
        )

    column_struct = named_struct(
        column_name="name",
        expected_position="int(nullif(array_position(names, name), 0))",
        actual_position="int(nullif(array_position(headers, name), 0))",
        kind="get(kinds, int(array_position(names, name)) - 1)",
    )
    sheet_schemas = sheets.select(
        *cols(
            "*",
            names=lookup_layout_columns(dict.keys),
            kinds=lookup_layout_columns(dict.values),
        )
    )
    columns = f"transform(array_remove(array_union(names, headers), ''), name -> {column_struct})"
    sheet_schemas = sheet_schemas.select(
        *cols(*SHEET_KEY, "header_row", "footer", columns=columns)
    )
    cells = extract_data_rows(rows, sheet_schemas).selectExpr(
        *SHEET_KEY, "cells", "inline(columns)"
    )
    cells = cells.select(
        *cols(
            *SHEET_KEY,
            *_COLUMN_POSITION_FIELDS,
            "kind",
            value=_cell_value("actual_position"),
        )
    )
    is_unparseable = case_when(
        (f"kind = '{column_type}'", f"{parser('value')} IS NULL")
        for column_type, parser in CELL_PARSERS.items()
    )
    column_stats = union_by_name(
        sheet_schemas.selectExpr(*SHEET_KEY, "inline(columns)"), cells
    ).groupBy(*SHEET_KEY, *_COLUMN_POSITION_FIELDS)
    column_stats = column_stats.agg(
        *cols(
            filled="count(value)",
            lost_values=f"count_if(value IS NOT NULL AND {is_unparseable})",
        )
    )
    return column_stats.select(*cols("*", drift=first_label(DRIFT_CONDITIONS, "ok")))


def conform_rows(rows: DataFrame, sheets: DataFrame, layout: SheetLayout) -> DataFrame:
    """Conform the given sheets' data rows to the layout's schema. Missing or unparseable values become null."""
    positions = array_of(
        (
            f"nullif(array_position(headers, {literal(name)}), 0)"
            for name in layout.columns
        ),
        "INT",
    )
    with_positions = sheets.select(
        *cols(*SHEET_KEY, "header_row", "footer", places=positions)
    )
    typed_columns = {
        re.sub(r"\W+", "_", name.lower()): CELL_PARSERS[column_type](
            _cell_value(f"places[{index}]")
        )
        for index, (name, column_type) in enumerate(layout.columns.items())
    }
    return extract_data_rows(
        rows.filter(_matches_layout(layout)), with_positions
    ).select(*cols(*SHEET_ROW_KEY, **typed_columns))


def schema_drift_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    layouts: str | None = None,
) -> DataFrame:
    """Report missing, extra, retyped and moved columns of every dropped sheet, and write its rows to typed tables.

    `layouts` is the path of a JSON file that replaces the default layouts. Each layout gets a `conformed_NAME` table,
    and `table_changes` records warehouse schema changes since the last run. Drift only triggers a warning.
    """
    declared_layouts = read_layouts(layouts)
    warehouse = Warehouse(spark, out_dir)
    rows = (
        Feeds(spark, data_dir)
        .read("sheet_rows")
        .filter(any_of(map(_matches_layout, declared_layouts.values())))
    )
    sheets = stage(find_headers(rows, declared_layouts))
    conformed_tables = {
        f"conformed_{name}": conform_rows(
            rows, sheets.filter(f"layout = {literal(name)}"), layout
        )
        for name, layout in declared_layouts.items()
    }
    report, *_ = warehouse.publish_all(
        sheet_drift=detect_column_drift(rows, sheets, declared_layouts),
        **conformed_tables,
    )
    warn_on_drift(report, "sheet_drift")
    record_schema_changes(warehouse)
    return report
