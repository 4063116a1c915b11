"""Import the cash budget, a matrix with one row per item and a (Suggested, Budget) column pair per month."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.finance.cash import find_rules_after_remainder
from tallyhouse.functions.expressions import cols, literal, is_in
from tallyhouse.functions.reading import read_date, read_number
from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import lookup_join, union_by_name, anti_join
from tallyhouse.operators.nested import unnest
from tallyhouse.periods import DEFAULT_TODAY, month_start
from tallyhouse.sources.tables import Warehouse

from .grid import SHEET_KEY, SHEET_ROW_KEY, cell, filter_by_folder
from .validation import CellRule, build_quarantine_rows, with_validation_errors

logger = logging.getLogger(__name__)

DIRECTIONS = ("inflow", "outflow")
ITEM_TYPES = ("recurring", "one_off", "reserve")
FIRST_ITEM_ROW = 3
FIRST_BUDGET_COLUMN = 9
BUDGET_COLUMNS = (
    "line_name",
    "account",
    "plan_month",
    "direction",
    "item_type",
    "planned",
    "goal",
    "goal_month",
)


def parse_budget_items(rows: DataFrame) -> DataFrame:
    """Parse the item rows, skipping headings. A recurring item's name may be prefixed with its account code."""
    typed_rows = rows.filter(f"row_no >= {FIRST_ITEM_ROW}").select(
        *cols(
            *SHEET_ROW_KEY,
            "cells",
            line=cell(1),
            direction=cell(3),
            item_type=cell(4),
            goal_month=read_date(cell(5)),
            goal=read_number(cell(7)),
        )
    )
    return typed_rows.filter("line IS NOT NULL AND item_type IS NOT NULL").select(
        *cols(
            "*",
            account="IF(item_type = 'recurring', regexp_substr(line, '^[0-9]+'), NULL)",
            line_name="coalesce(trim(substr(line, length(account) + 1)), line)",
        )
    )


def unpivot_budget_cells(rows: DataFrame) -> DataFrame:
    """Unpivot to one row per item and month with a nonzero budget. The month header is one column to the left."""
    cells = unnest(parse_budget_items(rows), "cells", "entry", "column_no")
    budget_cells = cells.filter(
        f"column_no >= {FIRST_BUDGET_COLUMN} AND (column_no - {FIRST_BUDGET_COLUMN}) % 2 = 0"
    )
    month_headers = rows.filter("row_no = 1").selectExpr(*SHEET_KEY, "cells AS months")
    plan_month = read_date(f"concat({cell('column_no - 1', 'months')}, '-01')")
    planned = lookup_join(budget_cells, month_headers, SHEET_KEY).select(
        *cols("*", plan_month=plan_month, planned=read_number("trim(entry)"))
    )
    return planned.filter("planned <> 0 AND plan_month IS NOT NULL").select(
        *SHEET_ROW_KEY, *BUDGET_COLUMNS
    )


def budget_errors(rows: DataFrame, known_accounts: Collection[str]) -> DataFrame:
    """Return all validation errors by row. Budgeting both a parent account and its child is rejected as double counting."""
    rules = (
        CellRule("Direction", is_in("direction", DIRECTIONS), "not inflow or outflow"),
        CellRule("Type", is_in("item_type", ITEM_TYPES), "not a known type"),
        CellRule(
            "Line",
            f"account IS NULL OR {is_in('account', known_accounts)}",
            "unknown account",
        ),
    )
    join_keys = ["source_file", "plan_month", "direction"]
    planned = unpivot_budget_cells(rows).filter("account IS NOT NULL")
    prefixes = (
        "transform(sequence(0, length(account) - 1), digits -> left(account, digits))"
    )
    parents = planned.selectExpr(*join_keys, "account AS parent").distinct()
    children = planned.selectExpr("*", f"explode({prefixes}) AS parent")
    hierarchy_errors = lookup_join(
        children, parents, [*join_keys, "parent"], "left_semi"
    ).select(
        *cols(
            *SHEET_ROW_KEY,
            field="'Line'",
            problem="concat('account ', parent, ' is also budgeted for ', plan_month)",
        )
    )
    return union_by_name(
        build_quarantine_rows(with_validation_errors(parse_budget_items(rows), rules)),
        hierarchy_errors,
    )


def merge_open_months(
    stored_budget: DataFrame, sheet_budget: DataFrame, today: date
) -> DataFrame:
    """Keep the stored budget for past months and take the current and future months from the sheet."""
    first_open_month = literal(month_start(today))
    return union_by_name(
        stored_budget.filter(f"plan_month < {first_open_month}").selectExpr(
            *BUDGET_COLUMNS, "'stored' AS origin"
        ),
        sheet_budget.filter(f"plan_month >= {first_open_month}").selectExpr(
            *BUDGET_COLUMNS, "'sheet' AS origin"
        ),
    )


def budget_sheet_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Merge the latest valid budget workbook into the stored budget, which is seeded from the settings.

    A file with any validation error is skipped entirely; all errors are written to `budget_errors`.
    """
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    for rule in find_rules_after_remainder(lake.settings):
        logger.warning(
            "the cash policy's rule for %s comes after the remainder and will get nothing",
            rule.fund,
        )
    rows = filter_by_folder(lake.raw("sheet_rows"), "budget")
    errors = warehouse.publish(
        "budget_errors", budget_errors(rows, lake.settings.mapping("account_name"))
    )
    valid_files = anti_join(
        rows.select("source_file").distinct(), errors, "source_file"
    )
    latest_valid_file = valid_files.selectExpr("max(source_file)").first()[0]

    table = warehouse.table("budget")
    stored_budget = table.read() if table.exists else lake.settings.table("budget")
    if latest_valid_file is None:
        budget = stored_budget.selectExpr(*BUDGET_COLUMNS, "'stored' AS origin")
    else:
        budget = merge_open_months(
            stored_budget,
            unpivot_budget_cells(
                rows.filter(f"source_file = {literal(latest_valid_file)}")
            ),
            today,
        )
    return table.replace(budget).drop("goal", "goal_month")
