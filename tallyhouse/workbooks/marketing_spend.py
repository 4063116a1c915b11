"""Import manually entered marketing spend, which uses display names, day-first dates and formatted amounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_start_of
from tallyhouse.functions.expressions import cols, map_lookup
from tallyhouse.functions.reading import parse_day_first_date, parse_digits
from tallyhouse.model.lake import Lake
from tallyhouse.periods import DEFAULT_TODAY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.settings import Settings
from tallyhouse.sources.tables import Warehouse

from .grid import SHEET_ROW_KEY, parse_simple_sheet
from .validation import CellRule, build_quarantine_rows, with_validation_errors

METRIC_FIELDS = {
    "amount": "Amount",
    "click_count": "Clicks",
    "impressions": "Impressions",
}
SPEND_RULES = (
    CellRule("Date", "spend_date IS NOT NULL", "not a date; the row is dropped"),
    CellRule("Category", "spend_code IS NOT NULL", "unknown category"),
    CellRule("Channel", "source_code IS NOT NULL", "unknown channel"),
)


def parse_spend_rows(
    sheet_rows: DataFrame, settings: Settings, today: date
) -> DataFrame:
    """Parse the spend sheets and resolve display names to codes. Dates without a year default to the current year."""
    source_code_by_name: dict[str, str] = {}
    for code, source in settings.sources.items():
        if source.source_name is not None:
            source_code_by_name.setdefault(source.source_name, code)
    fields = {
        "spent_on": "Date",
        "category": "Category",
        "channel": "Channel",
        **METRIC_FIELDS,
    }
    return parse_simple_sheet(sheet_rows, "ad_spend", fields).select(
        *cols(
            *SHEET_ROW_KEY,
            spend_date=parse_day_first_date("spent_on", today.year),
            spend_code=map_lookup("category", settings.mapping("spend_category")),
            source_code=map_lookup("channel", source_code_by_name),
            **{
                metric: f"coalesce({parse_digits(metric)}, 0)"
                for metric in METRIC_FIELDS
            },
        )
    )


def marketing_spend_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Import marketing spend, overwriting only the month partitions the sheets cover, and return the spend table.

    Rows with an unknown category or channel still count as spend. They are reported along with the undated rows.
    """
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    rows = parse_spend_rows(lake.raw("sheet_rows"), lake.settings, today)
    dated_rows = rows.filter("spend_date IS NOT NULL").select(
        *cols("*", spend_month=month_start_of("spend_date"))
    )
    spend, _ = run_concurrently(
        spark,
        lambda: warehouse.table(
            "marketing_spend", partition_by=["spend_month"]
        ).replace_partitions(dated_rows),
        lambda: warehouse.publish(
            "marketing_spend_problems",
            build_quarantine_rows(with_validation_errors(rows, SPEND_RULES)),
        ),
    )
    return spend.drop("spend_month")
