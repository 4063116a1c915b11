"""Validate the two manually maintained, effective-dated reference lists: team memberships and export prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import cols, first_label
from tallyhouse.functions.reading import read_date, read_number
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.sequences import apply_skew_aware_window
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.scratch import stage_all
from tallyhouse.sources.tables import Warehouse

from .grid import SHEET_ROW_KEY, parse_simple_sheet
from .validation import (
    IS_VALID,
    CellRule,
    build_quarantine_rows,
    with_validation_errors,
)

EMAIL_PATTERN = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+\z"

MEMBERSHIP_RULES = (
    CellRule("Staff", f"staff_email RLIKE r'{EMAIL_PATTERN}'", "not an email address"),
    CellRule("Team", "team IS NOT NULL", "blank"),
    CellRule("From", "valid_from IS NOT NULL", "not a date"),
    CellRule(
        "To",
        "is_open OR valid_to >= coalesce(valid_from, valid_to)",
        "no date from From on",
    ),
)
PRICE_RULES = (
    CellRule("Sku", "price_sku IS NOT NULL", "blank"),
    CellRule("From", "valid_from IS NOT NULL", "not a date"),
    CellRule("Price", "export_price > 0", "not a positive number"),
)


def validate_memberships(sheet_rows: DataFrame) -> DataFrame:
    """Parse the team sheets into typed rows with their validation errors."""
    fields = {"staff": "Staff", "team": "Team", "since": "From", "until": "To"}
    typed_rows = parse_simple_sheet(sheet_rows, "team_members", fields).select(
        *cols(
            *SHEET_ROW_KEY,
            staff_email="lower(staff)",
            team="upper(team)",
            valid_from=read_date("since"),
            valid_to=read_date("until"),
            is_open="until IS NULL",
        )
    )
    return with_validation_errors(typed_rows, MEMBERSHIP_RULES)


def validate_export_prices(sheet_rows: DataFrame) -> DataFrame:
    """Parse the export price sheets into typed rows with their validation errors."""
    fields = {
        "sku": "Sku",
        "since": "From",
        "price": "Price",
        "price_with_vat": "Price with VAT",
    }
    typed_rows = parse_simple_sheet(sheet_rows, "export_prices", fields).select(
        *cols(
            *SHEET_ROW_KEY,
            price_sku="upper(sku)",
            valid_from=read_date("since"),
            export_price=read_number("price"),
            export_price_with_vat=read_number("price_with_vat"),
        )
    )
    return with_validation_errors(typed_rows, PRICE_RULES)


def filter_valid_rows(validated_rows: DataFrame) -> DataFrame:
    """Return the rows that passed every validation rule."""
    return validated_rows.filter(IS_VALID).drop("problems")


def with_interval_issues(memberships: DataFrame) -> DataFrame:
    """Add `interval_issue`, which flags an overlap or gap between a membership and the same person's next one."""
    order_by = ["valid_from", *SHEET_ROW_KEY]
    bucket = "struct(valid_from, source_file)"
    with_next_start = apply_skew_aware_window(
        memberships,
        ["staff_email"],
        order_by,
        bucket,
        following={"next_from": "valid_from"},
    )
    issue_conditions = {
        "overlap": "coalesce(valid_to, next_from) >= next_from",
        "gap": "datediff(next_from, valid_to) > 1",
    }
    return with_next_start.select(
        *cols("*", interval_issue=first_label(issue_conditions))
    )


def reference_sheet_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the team and export price sheets into typed tables and quarantined rows; return per-row validation results.

    Overlaps and gaps between a person's memberships are reported because they misattribute sales or leave them unassigned.
    """
    sheet_rows = Feeds(spark, data_dir).read("sheet_rows")
    membership_rows, price_rows = stage_all(
        validate_memberships(sheet_rows), validate_export_prices(sheet_rows)
    )
    valid_memberships, *_ = Warehouse(spark, out_dir).publish_all(
        team_memberships=with_interval_issues(filter_valid_rows(membership_rows)),
        export_prices=filter_valid_rows(price_rows),
        list_quarantine=build_quarantine_rows(
            union_by_name(membership_rows, price_rows)
        ),
    )
    return union_by_name(
        valid_memberships, membership_rows.filter(f"NOT {IS_VALID}"), price_rows
    ).select(
        *cols(
            *SHEET_ROW_KEY,
            subject="coalesce(staff_email, price_sku)",
            problems="coalesce(problems.field, array())",
        ),
        "interval_issue",
    )
