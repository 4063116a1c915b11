"""Import the accounting system's account ledger, a print-formatted report with one section per account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import total
from tallyhouse.functions.dates import month_start_of
from tallyhouse.functions.expressions import cols, over
from tallyhouse.functions.reading import read_date, read_number
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.sequences import apply_skew_aware_window
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse

from .grid import ROW_BUCKET, cell, filter_by_folder, filter_unimported_rows

FIRST_BODY_ROW = 5
SECTION_PREFIX = "Account:"
OPENING_BALANCE_LABEL = "Opening balance"
SUBTOTAL_LABEL = "Subtotal"

BOOK_KEY = ("source_file", "book")
SECTION_KEY = (*BOOK_KEY, "account")
BOOK_MONTH_KEY = ("book", "posting_month")


def parse_section_rows(rows: DataFrame) -> DataFrame:
    """Parse the report into typed rows, forward-filling the account from each section heading."""
    amount_positions = {
        "debit": 5,
        "credit": 6,
        "debit_balance": 7,
        "credit_balance": 8,
    }
    heading = f"IF(startswith({cell(1)}, '{SECTION_PREFIX}'), trim(substr({cell(1)}, {len(SECTION_PREFIX) + 1})), NULL)"
    typed_rows = rows.filter(f"row_no >= {FIRST_BODY_ROW}").select(
        *cols(
            "source_file",
            "sheet AS book",
            "row_no",
            heading=heading,
            posting_date=read_date(cell(1)),
            voucher_no=cell(2),
            description=cell(3),
            offset_account=cell(4),
            **{
                name: f"coalesce({read_number(cell(position))}, 0)"
                for name, position in amount_positions.items()
            },
        )
    )
    with_account = apply_skew_aware_window(
        typed_rows, BOOK_KEY, ["row_no"], ROW_BUCKET, last_seen={"account": "heading"}
    )
    return with_account.filter("heading IS NULL AND account <> ''").drop("heading")


def flag_rollup_sections(sections: DataFrame) -> DataFrame:
    """Add `is_roll_up`, which flags sections that only repeat the lines of their descendant accounts.

    A section is a roll-up when its debits equal the total debits of its non-roll-up descendants. Account codes are
    therefore evaluated from longest to shortest, with one pass over the account totals per code length.
    """
    code_lengths = sorted(
        (row[0] for row in sections.selectExpr("length(account)").distinct().collect()),
        reverse=True,
    )
    flagged = sections.selectExpr("*", "false AS is_roll_up")
    for length in code_lengths[1:]:
        prefix_window = over([*BOOK_KEY, f"left(account, {length})"])
        descendant_debits = f"sum(IF(length(account) > {length} AND NOT is_roll_up, line_debits, NULL)) {prefix_window}"
        is_roll_up = f"IF(length(account) = {length}, line_debits <=> {descendant_debits}, is_roll_up)"
        flagged = flagged.select(*cols("* EXCEPT (is_roll_up)", is_roll_up=is_roll_up))
    return flagged


def reconcile_sections(section_rows: DataFrame) -> DataFrame:
    """Return one row per file, book and account that has lines, with subtotal reconciliation and roll-up flags."""
    sections = section_rows.groupBy(*SECTION_KEY).agg(
        *cols(
            line_count="count(posting_date)",
            line_debits=total("debit", "posting_date IS NOT NULL"),
            subtotal=f"max_by(debit, row_no) FILTER (WHERE description = '{SUBTOTAL_LABEL}')",
        )
    )
    with_reconciliation = sections.filter("line_count > 0").select(
        *cols("*", reconciled="coalesce(subtotal = line_debits, true)")
    )
    return flag_rollup_sections(with_reconciliation)


def journal_lines(section_rows: DataFrame, sections: DataFrame) -> DataFrame:
    """Return the dated rows of non-roll-up sections, each with its account's opening balance."""
    opening_balance = f"IF(description = '{OPENING_BALANCE_LABEL}', debit_balance - credit_balance, NULL)"
    with_opening_balance = apply_skew_aware_window(
        section_rows,
        SECTION_KEY,
        ["row_no"],
        ROW_BUCKET,
        last_seen={"opened_with": opening_balance},
    )
    detail_sections = sections.filter("NOT is_roll_up").select(
        *SECTION_KEY, "reconciled"
    )
    return lookup_join(
        with_opening_balance.filter("posting_date IS NOT NULL"),
        detail_sections,
        SECTION_KEY,
        "inner",
    ).select(
        *cols("* EXCEPT (opened_with)", opening_balance="coalesce(opened_with, 0)"),
        *cols(posting_month=month_start_of("posting_date")),
    )


def filter_to_latest_files(new_lines: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Keep new lines from the latest file (by name) for each book and month, across both new and stored files."""
    latest_files = (
        union_by_name(new_lines, stored_lines)
        .groupBy(*BOOK_MONTH_KEY)
        .agg(*cols(source_file="max(source_file)"))
    )
    return lookup_join(
        new_lines, latest_files, [*BOOK_MONTH_KEY, "source_file"], "left_semi"
    )


def account_ledger_file_drop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import new account ledger reports as journal lines, replacing the months they cover in each book.

    `account_ledger_sections` reports the excluded roll-ups and the unreconciled sections. It is written last
    and also serves as the registry of imported files.
    """
    warehouse = Warehouse(spark, out_dir)
    registry = warehouse.table("account_ledger_sections")
    journal = warehouse.table(
        "account_ledger_lines", keys=BOOK_MONTH_KEY, partition_by=["posting_month"]
    )
    rows = filter_unimported_rows(
        filter_by_folder(Feeds(spark, data_dir).read("sheet_rows"), "account_ledger"),
        registry,
    )
    section_rows = stage(parse_section_rows(rows))
    sections = stage(reconcile_sections(section_rows))
    lines = journal_lines(section_rows, sections)
    journal.upsert(filter_to_latest_files(lines, journal.read(like=lines)))
    registry.append(sections)
    return journal.read().select(
        "source_file",
        "book",
        "row_no",
        "account",
        "posting_date",
        "voucher_no",
        "offset_account",
        "debit",
        "credit",
        "opening_balance",
        "reconciled",
    )
