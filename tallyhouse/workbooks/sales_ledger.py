"""Import the accounting system's sales ledger, which has one row per invoice line and a footer with the total cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import total
from tallyhouse.functions.dates import month_start_of
from tallyhouse.functions.expressions import cols, is_true
from tallyhouse.functions.reading import read_date, read_number
from tallyhouse.model.lake import INVOICE_LINE_KEY, Lake
from tallyhouse.model.versions import LATEST_IMPORT_ORDER
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.picking import union_by_precedence
from tallyhouse.operators.sequences import apply_skew_aware_window
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse

from .grid import (
    ROW_BUCKET,
    SHEET_KEY,
    SHEET_ROW_KEY,
    read_rows_below_headers,
    find_header_rows,
    filter_by_folder,
    missing_headers,
    filter_unimported_rows,
)

HEADER_ROW = 4
FOOTER_LABEL = "Grand total"
INVOICE_DIGITS = 8
REQUIRED_HEADERS = ("Voucher", "Product", "Revenue", "Cost")
FIELDS = {
    "posting_date": "Posting date",
    "voucher_no": "Voucher",
    "invoice_no": "Invoice",
    "product_code": "Product",
    "promo": "Promo",
    "quantity": "Quantity",
    "revenue_gross": "Revenue",
    "discount_amount": "Discount",
    "cogs_account": "Cost account",
    "cogs_amount": "Cost",
}
IS_LEDGER_LINE = "voucher_no IS NOT NULL AND NOT is_footer"


def parse_ledger_rows(rows: DataFrame) -> DataFrame:
    """Parse the sheets that have all required headers into typed rows, including footers."""
    valid_headers = find_header_rows(rows, f"row_no = {HEADER_ROW}").filter(
        f"size({missing_headers(REQUIRED_HEADERS)}) = 0"
    )
    numeric_columns = {
        name: read_number(name)
        for name in ("quantity", "revenue_gross", "discount_amount", "cogs_amount")
    }
    # Spreadsheets drop the leading zeros of invoice numbers.
    is_short_number = rf"invoice_no RLIKE r'^\d{{1,{INVOICE_DIGITS}}}\z'"
    return read_rows_below_headers(rows, valid_headers, FIELDS).select(
        *cols(
            *SHEET_ROW_KEY,
            "voucher_no",
            "product_code",
            "cogs_account",
            posting_date=read_date("posting_date"),
            invoice_no=f"IF({is_short_number}, lpad(invoice_no, {INVOICE_DIGITS}, '0'), invoice_no)",
            is_promo="promo IS NOT NULL",
            is_footer=is_true(f"startswith(first_cell, '{FOOTER_LABEL}')"),
            **numeric_columns,
        )
    )


def assign_line_numbers(typed_rows: DataFrame) -> DataFrame:
    """Return the ledger lines, numbered within each file and voucher in sheet and row order."""
    lines = typed_rows.filter(IS_LEDGER_LINE).select(
        *cols("* EXCEPT (is_footer)", posting_month=month_start_of("posting_date"))
    )
    bucket = f"struct(sheet, {ROW_BUCKET})"
    numbered_lines = apply_skew_aware_window(
        lines,
        ["source_file", "voucher_no"],
        ["sheet", "row_no"],
        bucket,
        running={"place": "1"},
    )
    return numbered_lines.select(*cols("* EXCEPT (place)", line_no="int(place)"))


def validate_sheets(rows: DataFrame, typed_rows: DataFrame) -> DataFrame:
    """Return one row per sheet with its missing headers and the difference between its line costs and footer total."""
    combined_rows = union_by_name(
        rows.select(*SHEET_KEY).distinct(),
        find_header_rows(rows, f"row_no = {HEADER_ROW}"),
        typed_rows,
    )
    sheet_stats = combined_rows.groupBy(*SHEET_KEY).agg(
        *cols(
            missing_headers=missing_headers(REQUIRED_HEADERS, "max(headers)"),
            line_cost=total("cogs_amount", IS_LEDGER_LINE),
            footer_cost="sum(cogs_amount) FILTER (WHERE is_footer)",
        )
    )
    return sheet_stats.select(
        *cols(
            "*",
            accepted="size(missing_headers) = 0",
            cost_difference="line_cost - footer_cost",
        )
    )


def merge_ledger(imported_lines: DataFrame, landed_lines: DataFrame) -> DataFrame:
    """Deduplicate by voucher and line, preferring the latest workbook and falling back to the previously landed row."""
    return union_by_precedence(
        [imported_lines, landed_lines], INVOICE_LINE_KEY, LATEST_IMPORT_ORDER
    ).drop("sheet", "posting_month")


def sales_ledger_file_drop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import new sales ledger workbooks and return the ledger with their lines merged in.

    `sales_ledger_files` records every processed sheet with its missing headers and footer difference; later runs skip those files.
    """
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    registry = warehouse.table("sales_ledger_files")
    rows = filter_unimported_rows(
        filter_by_folder(lake.raw("sheet_rows"), "sales_ledger"), registry
    )
    typed_rows = stage(parse_ledger_rows(rows))
    imported_lines = warehouse.table(
        "sales_ledger_imports", SHEET_ROW_KEY, ["posting_month"]
    ).insert_new(assign_line_numbers(typed_rows))
    ledger, _ = run_concurrently(
        spark,
        lambda: warehouse.publish(
            "sales_ledger", merge_ledger(imported_lines, lake.raw("invoice_lines"))
        ),
        lambda: registry.append(validate_sheets(rows, typed_rows)),
    )
    return ledger.select(
        "voucher_no",
        "line_no",
        "posting_date",
        "product_code",
        "is_promo",
        "quantity",
        "revenue_gross",
        "cogs_amount",
        "invoice_no",
        "source_file",
    )
