"""Sales targets that are entered once and recur daily, weekly, monthly, quarterly or yearly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_diff
from tallyhouse.functions.expressions import cols, map_lookup, is_in
from tallyhouse.functions.reading import read_date, read_number
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse

from .grid import SHEET_ROW_KEY, parse_simple_sheet
from .validation import (
    IS_VALID,
    CellRule,
    build_quarantine_rows,
    with_validation_errors,
)

CYCLE_DAYS = {"daily": 1, "weekly": 7}
CYCLE_MONTHS = {"monthly": 1, "quarterly": 3, "yearly": 12}
REPORTED_METRICS = ("gmv", "orders", "net_revenue", "profit")
SCOPES = ("branch", "staff", "sku")

FIELDS = {
    "starts": "Start",
    "cycle": "Cycle",
    "repeat_until": "Repeat until",
    "metric": "Metric",
    "branch": "Branch",
    "staff": "Staff",
    "sku": "Sku",
    "value": "Value",
}
TARGET_RULES = (
    CellRule("Start", "first_start IS NOT NULL", "not a date"),
    CellRule(
        "Cycle", is_in("cycle_type", [*CYCLE_DAYS, *CYCLE_MONTHS]), "not a known cycle"
    ),
    CellRule(
        "Repeat until",
        "NOT repeats OR last_start >= coalesce(first_start, last_start)",
        "no date from Start on",
    ),
    CellRule("Metric", "metric IS NOT NULL", "blank"),
    CellRule("Value", "target_value > 0", "not a positive number"),
)


def validate_targets(sheet_rows: DataFrame) -> DataFrame:
    """Parse the target sheets into typed rows with their validation errors. A blank scope defaults to `ALL`."""
    parsed_df = parse_simple_sheet(sheet_rows, "targets", FIELDS).select(
        *cols(
            *SHEET_ROW_KEY,
            first_start=read_date("starts"),
            last_start=read_date("coalesce(repeat_until, starts)"),
            repeats="repeat_until IS NOT NULL",
            cycle_type="lower(cycle)",
            metric="lower(metric)",
            **{scope: f"coalesce({scope}, 'ALL')" for scope in SCOPES},
            target_value=read_number("value"),
        )
    )
    return with_validation_errors(parsed_df, TARGET_RULES)


def expand_target_cycles(validated_df: DataFrame) -> DataFrame:
    """Expand each valid target into one row per cycle.

    Cycle starts are offset from the first start date, so a monthly target starting on 31 January recurs on
    28 February and then on 31 March.
    """

    def cycle_start_expr(cycle_no: str) -> str:
        return f"coalesce(add_months(first_start, {cycle_no} * months), date_add(first_start, {cycle_no} * days))"

    interval_columns = cols(
        "*",
        days=map_lookup("cycle_type", CYCLE_DAYS, "INT"),
        months=map_lookup("cycle_type", CYCLE_MONTHS, "INT"),
    )
    span_months = month_diff("first_start", "last_start")
    span_days = "datediff(last_start, first_start)"
    max_cycle_no = f"int(coalesce({span_months} DIV months, {span_days} DIV days))"
    cycles_df = (
        validated_df.filter(IS_VALID)
        .select(*interval_columns)
        .selectExpr("*", f"explode(sequence(0, {max_cycle_no})) AS cycle_no")
    )
    return cycles_df.filter(f"{cycle_start_expr('cycle_no')} <= last_start").select(
        *cols(
            *SHEET_ROW_KEY,
            cycle_start=cycle_start_expr("cycle_no"),
            cycle_end=f"{cycle_start_expr('(cycle_no + 1)')} - 1",
        ),
        "cycle_type",
        "metric",
        *SCOPES,
        "target_value",
    )


def target_sheet_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the targets table with the expanded cycles of the valid sheet rows.

    Invalid rows go to `target_quarantine`. Targets whose metric is not used by any report are kept, but are also
    listed in `target_warnings` because the metric is probably a typo.
    """
    validated_df = stage(validate_targets(Feeds(spark, data_dir).read("sheet_rows")))
    targets, *_ = Warehouse(spark, out_dir).publish_all(
        targets=expand_target_cycles(validated_df),
        target_quarantine=build_quarantine_rows(validated_df),
        target_warnings=validated_df.filter(
            f"NOT {is_in('metric', REPORTED_METRICS)}"
        ).select(*SHEET_ROW_KEY, "metric"),
    )
    return targets
