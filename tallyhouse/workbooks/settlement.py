"""Marketplace payout statements: an income sheet, a service-fee sheet and an optional adjustments sheet."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import total
from tallyhouse.functions.dates import month_start_of
from tallyhouse.functions.expressions import array_of, cols, literal
from tallyhouse.functions.reading import read_date, read_number
from tallyhouse.operators.joins import semi_join, lookup_join, union_by_name
from tallyhouse.operators.picking import first_per_key
from tallyhouse.quality.assertions import DataCheckError
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Table, Warehouse

from .grid import (
    LATEST_ROW_ORDER,
    SHEET_KEY,
    SHEET_ROW_KEY,
    read_rows_below_headers,
    cell,
    find_header_rows,
    filter_by_folder,
    missing_headers,
    filter_unimported_rows,
)

REQUIRED_INCOME_HEADERS = ("Row type", "Order code", "Payout date")
REQUIRED_FEE_HEADERS = ("Order code", "Infra fee", "Voucher fee")
ADJUSTMENT_MARKER = "Adjustment details"

TEXT_FIELDS = {
    "row_type": ("Row type",),
    "order_code": ("Order code",),
    "sku": ("Sku",),
    "adjusted_on": ("Date",),
    "adjustment_type": ("Type",),
}
MONEY_FIELDS = {
    "paid_amount": ("Paid amount",),
    "fixed_fee": ("Fixed fee",),
    "payment_fee": ("Payment fee", "Processing fee"),
    "vat": ("VAT",),
    "infra_fee": ("Infra fee",),
    "voucher_fee": ("Voucher fee",),
    "amount": ("Amount",),
}
FIELDS = {**TEXT_FIELDS, **MONEY_FIELDS, "payout_date": ("Payout date",)}

ORDER_VALUE_COLUMNS = ("payout_date", "paid_amount", "fixed_fee", "payment_fee", "vat")
# Maps each output table to its row filter and value columns.
STATEMENT_TABLE_SPECS = {
    "orders": ("sheet = 'income' AND row_type = 'Order'", ORDER_VALUE_COLUMNS),
    "items": ("sheet = 'income' AND row_type = 'Sku'", ("sku",)),
    "service_fees": ("sheet = 'service_fees'", ("infra_fee", "voucher_fee")),
    "adjustments": (
        "sheet = 'adjustments'",
        ("adjusted_on", "adjustment_type", "amount"),
    ),
}

# Overwriting a month partition with a statement that covers only a few days would delete the rest of that month.
MIN_OVERWRITE_SPAN_DAYS = 7


def extract_statement_headers(rows: DataFrame) -> DataFrame:
    """Return each sheet's header row: a fixed row for income and fees, the row after the marker for adjustments."""
    adjustments = rows.filter("sheet = 'adjustments'")
    markers = (
        adjustments.filter(f"{cell(1)} = '{ADJUSTMENT_MARKER}'")
        .groupBy(*SHEET_KEY)
        .agg(*cols(marker="min(row_no)"))
    )
    return union_by_name(
        find_header_rows(
            rows,
            "(sheet = 'income' AND row_no = 3) OR (sheet = 'service_fees' AND row_no = 2)",
        ),
        find_header_rows(
            lookup_join(adjustments, markers, SHEET_KEY, "inner"), "row_no = marker + 1"
        ),
    )


def validate_files(rows: DataFrame) -> DataFrame:
    """Return one row per file with its accepted flag, missing headers and unmapped headers.

    Fees in an unmapped column are not imported.
    """
    headers = "transform(cells, name -> coalesce(trim(name), ''))"
    known_headers = array_of(
        map(literal, ["", *(name for names in FIELDS.values() for name in names)]),
        "STRING",
    )
    missing_exprs = missing_headers(REQUIRED_INCOME_HEADERS, "income"), missing_headers(
        REQUIRED_FEE_HEADERS, "fees"
    )
    file_headers = rows.groupBy("source_file").agg(
        *cols(
            income=f"max({headers}) FILTER (WHERE sheet = 'income' AND row_no = 3)",
            fees=f"max({headers}) FILTER (WHERE sheet = 'service_fees' AND row_no = 2)",
        )
    )
    return file_headers.select(
        *cols(
            "source_file",
            missing_headers=f"array_union({', '.join(missing_exprs)})",
            unmapped_headers=f"array_except(flatten(array_compact(array(income, fees))), {known_headers})",
            accepted="size(missing_headers) = 0",
        )
    )


def parse_statement_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Parse all sheets of the accepted files into typed rows. Missing or unparseable amounts default to 0."""
    headers = extract_statement_headers(rows).join(
        files.filter("accepted"), "source_file", "left_semi"
    )
    money_exprs = {
        field: f"coalesce({read_number(field)}, 0)" for field in MONEY_FIELDS
    }
    typed_columns = cols(
        *SHEET_ROW_KEY,
        *TEXT_FIELDS,
        payout_date=read_date("payout_date"),
        **money_exprs,
    )
    return (
        read_rows_below_headers(rows, headers, FIELDS)
        .filter("order_code IS NOT NULL")
        .select(*typed_columns)
    )


def split_statement(
    statement: DataFrame, existing_orders: DataFrame | None
) -> dict[str, DataFrame]:
    """Split a statement into its four tables. Items, fees and adjustments inherit their order's payout month."""
    key_columns = (*SHEET_ROW_KEY, "order_code")
    table_dfs = {
        name: statement.filter(condition).select(*key_columns, *columns)
        for name, (condition, columns) in STATEMENT_TABLE_SPECS.items()
    }
    orders = table_dfs.pop("orders").select(
        *cols("*", payout_month=month_start_of("payout_date"))
    )
    all_orders = (
        orders if existing_orders is None else union_by_name(existing_orders, orders)
    )
    order_months = first_per_key(all_orders, ["order_code"], LATEST_ROW_ORDER).select(
        "order_code", "payout_month"
    )
    return {
        "orders": orders,
        **{
            name: lookup_join(df, order_months, "order_code")
            for name, df in table_dfs.items()
        },
    }


def compute_order_totals(
    orders: DataFrame, items: DataFrame, service_fees: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Return one row of totals per order.

    Statements overlap, so only the latest order and fee rows are used, and items and adjustments are deduplicated.
    """
    details = union_by_name(
        items.select("order_code", "sku").distinct(),
        first_per_key(service_fees, ["order_code"], LATEST_ROW_ORDER).select(
            "order_code", "infra_fee", "voucher_fee"
        ),
        adjustments.select(
            "order_code", "adjusted_on", "adjustment_type", "amount"
        ).distinct(),
    )
    detail_totals = details.groupBy("order_code").agg(
        *cols(
            service_fees=total("infra_fee + voucher_fee"),
            adjustments=total("amount"),
            item_count="count(sku)",
        )
    )
    zero_filled = {
        name: f"coalesce({name}, 0)"
        for name in ("service_fees", "adjustments", "item_count")
    }
    latest_orders = first_per_key(orders, ["order_code"], LATEST_ROW_ORDER)
    return latest_orders.join(detail_totals, "order_code", "left").select(
        *cols("order_code", "source_file", *ORDER_VALUE_COLUMNS, **zero_filled)
    )


def _require_min_date_span(orders: DataFrame) -> None:
    span_days = orders.selectExpr(
        "datediff(max(payout_date), min(payout_date))"
    ).first()[0]
    if span_days is not None and span_days < MIN_OVERWRITE_SPAN_DAYS:
        raise DataCheckError(
            f"these statements span {span_days} days, too few to replace whole months"
        )


def _write_table(
    table: Table, rows: DataFrame, replaced_months: DataFrame | None
) -> DataFrame:
    if replaced_months is None:
        return table.insert_new(rows)
    stale_rows = semi_join(
        table.read(like=rows), replaced_months.dropna(), "payout_month"
    )
    table.upsert(rows, touched=union_by_name(rows, stale_rows))
    return table.read()


def settlement_file_drop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    replace_months: bool = False,
) -> DataFrame:
    """Import new marketplace statements into order, item, service-fee and adjustment tables; return order totals.

    A file missing a required header is rejected entirely. With `replace_months`, the new statements overwrite the
    payout months they cover instead of appending to them. As the last step, files are recorded in
    `settlement_files` with their validation results, so later runs skip them.
    """
    warehouse = Warehouse(spark, out_dir)
    registry = warehouse.table("settlement_files")
    tables = {
        name: warehouse.table(
            f"settlement_{name}", SHEET_ROW_KEY, partition_by=["payout_month"]
        )
        for name in STATEMENT_TABLE_SPECS
    }
    rows = filter_unimported_rows(
        filter_by_folder(Feeds(spark, data_dir).read("sheet_rows"), "settlement"),
        registry,
    )
    files = stage(validate_files(rows))
    existing_orders = tables["orders"].read() if tables["orders"].exists else None
    table_dfs = split_statement(
        stage(parse_statement_rows(rows, files)), existing_orders
    )
    if replace_months:
        _require_min_date_span(table_dfs["orders"])
    replaced_months = (
        table_dfs["orders"].select("payout_month") if replace_months else None
    )
    stored_dfs = run_concurrently(
        spark,
        *(
            partial(_write_table, table, table_dfs[name], replaced_months)
            for name, table in tables.items()
        ),
    )
    registry.append(files)
    return compute_order_totals(*stored_dfs)
