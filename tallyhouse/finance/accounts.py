"""Chart of accounts and monthly balances. Account codes are hierarchical: a parent's code is a prefix of its child's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import any_of, cols, is_true, map_lookup
from tallyhouse.model.lake import Lake
from tallyhouse.operators.matching import prefix_join
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.settings import Settings
from tallyhouse.sources.tables import Warehouse

CASH_ACCOUNTS = ("111", "112")
MIN_PARENT_CODE_LENGTH = 3


def is_cash(account_col: str) -> str:
    """Return a SQL predicate that is true for cash-on-hand and bank accounts."""
    return is_true(
        any_of(f"startswith({account_col}, '{prefix}')" for prefix in CASH_ACCOUNTS)
    )


def with_cash_line(df: DataFrame, account_col: str, settings: Settings) -> DataFrame:
    """Add `cash_line`, the cash flow statement line item for flows to or from the account in `account_col`."""
    joined = prefix_join(
        df, settings.mapping_table("cash_line", "prefix", "_line"), account_col
    )
    return joined.select(*cols(*df.columns, cash_line="coalesce(_line, 'Other')"))


def with_chart_of_accounts(df: DataFrame, settings: Settings) -> DataFrame:
    """Add the chart of accounts attributes for `account`: its class, nearest named parent and cash flag."""
    account_names = settings.mapping_table("account_name", "prefix", "parent_name")
    parents = account_names.filter(f"length(prefix) >= {MIN_PARENT_CODE_LENGTH}")
    joined = prefix_join(df, parents, "left(account, length(account) - 1)")
    return joined.select(
        *cols(*df.columns, account_class="left(account, 1)", parent_account="prefix"),
        *cols("parent_name", is_cash=is_cash("account")),
    )


def build_account_dimension(journal_lines: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per account in the ledger, including those that appear only as an offset account."""
    accounts = (
        journal_lines.selectExpr("explode(array(account, offset_account)) AS account")
        .dropna()
        .distinct()
    )
    named_accounts = stage(
        accounts.select(
            *cols(
                "*",
                account_name=map_lookup("account", settings.mapping("account_name")),
            )
        )
    )
    return with_chart_of_accounts(named_accounts, settings).join(
        with_cash_line(named_accounts.select("account"), "account", settings), "account"
    )


def compute_monthly_balances(journal: DataFrame) -> DataFrame:
    """Aggregate journal lines per account and month. The closing balance is the one reported on the last line."""
    line_sort_key = "struct(posting_date, voucher_no, ingested_at, source_file, row_no)"
    return journal.groupBy("account", "period_month").agg(
        *cols(
            opening_balance="max(opening_balance)",
            debit="sum(debit)",
            credit="sum(credit)",
            closing_balance=f"max_by(debit_balance - credit_balance, {line_sort_key})",
            line_count="count(*)",
        )
    )


def get_classified_balances(lake: Lake) -> DataFrame:
    """Return the output of `compute_monthly_balances` enriched with chart of accounts attributes."""
    return with_chart_of_accounts(
        stage(compute_monthly_balances(lake.journal)), lake.settings
    )


def account_balances_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build monthly opening balances, movements and closing balances per account, and the account dimension."""
    lake = Lake(spark, data_dir)
    balances, _ = Warehouse(spark, out_dir).publish_all(
        account_balances=get_classified_balances(lake),
        dim_accounts=build_account_dimension(lake.raw("journal_lines"), lake.settings),
    )
    return balances
