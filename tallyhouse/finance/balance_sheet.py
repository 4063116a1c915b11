"""Month-end balance sheet and liquidity ratios. Closing balances are debit minus credit."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import ratio, total
from tallyhouse.functions.expressions import cols, first_label, literal, is_in, over
from tallyhouse.model.lake import Lake
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse

from .accounts import is_cash, compute_monthly_balances

logger = logging.getLogger(__name__)

# Account prefix for each balance sheet class. Order matters: the first match wins.
CLASS_PREFIXES = {
    "current_assets": "1",
    "non_current_assets": "2",
    "non_current_liabilities": "34",
    "current_liabilities": "3",
    "equity": "4",
}
# An account's first digit determines its normal balance side.
NORMAL_SIDE_DIGITS = {"debit": "1268", "credit": "3457"}
INVENTORY_ACCOUNT = "15"
RECEIVABLES_ACCOUNT = "131"
REVENUE_ACCOUNT = "511"
TRAILING_MONTHS = 12
ASSETS = "current_assets + non_current_assets"
CLAIMS = "current_liabilities + non_current_liabilities + equity"


def with_balance_class(accounts: DataFrame) -> DataFrame:
    """Add each account's `balance_class` (null for income and expense accounts) and `normal_side`."""
    class_conditions = {
        name: f"startswith(account, '{prefix}')"
        for name, prefix in CLASS_PREFIXES.items()
    }
    side_conditions = {
        side: is_in("left(account, 1)", digits)
        for side, digits in NORMAL_SIDE_DIGITS.items()
    }
    return accounts.select(
        *cols(
            "*",
            balance_class=first_label(class_conditions),
            normal_side=first_label(side_conditions),
        )
    )


def build_balance_sheets(balances: DataFrame) -> DataFrame:
    """Return one row per month with a reported balance. Balances are not carried into months without postings.

    Days sales outstanding (DSO) annualizes revenue as 12 times the trailing average of the months that have revenue.
    """

    def sum_balances(condition: str) -> str:
        return total("closing_balance", condition)

    monthly = balances.filter("normal_side IS NOT NULL").groupBy("period_month")
    monthly = monthly.agg(
        *cols(
            current_assets=sum_balances("balance_class = 'current_assets'"),
            non_current_assets=sum_balances("balance_class = 'non_current_assets'"),
            cash=sum_balances(is_cash("account")),
            inventory=sum_balances(f"startswith(account, '{INVENTORY_ACCOUNT}')"),
            receivables=sum_balances(f"startswith(account, '{RECEIVABLES_ACCOUNT}')"),
            current_liabilities="-"
            + sum_balances("balance_class = 'current_liabilities'"),
            non_current_liabilities="-"
            + sum_balances("balance_class = 'non_current_liabilities'"),
            equity="-" + sum_balances("balance_class = 'equity'"),
            revenue=f"sum(credit) FILTER (WHERE startswith(account, '{REVENUE_ACCOUNT}'))",
            reported="count(closing_balance)",
        )
    )
    trailing_window = over(
        ["revenue IS NULL"], ["period_month"], f"ROWS {TRAILING_MONTHS - 1} PRECEDING"
    )
    ratios = cols(
        current_ratio=ratio("current_assets", "current_liabilities"),
        quick_ratio=ratio("current_assets - inventory", "current_liabilities"),
        revenue_months=f"IF(revenue IS NULL, NULL, int(count(revenue) {trailing_window}))",
        dso_days=ratio(
            "double(receivables) * 365", f"12 * avg(revenue) {trailing_window}"
        ),
    )
    return (
        monthly.select("*", *ratios).filter("reported > 0").drop("revenue", "reported")
    )


def balance_sheet_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tolerated_gap: float = 0.01,
) -> DataFrame:
    """Aggregate the account ledger into monthly balance sheets, with liquidity ratios and days sales outstanding.

    Log warnings for unclassified accounts and for months where liabilities plus equity differ from assets by more
    than `tolerated_gap`, a fraction of assets. Such a gap is expected until the month's profit is closed to equity.
    """
    warehouse = Warehouse(spark, out_dir)
    balances = compute_monthly_balances(Lake(spark, data_dir).journal)
    balances = stage(with_balance_class(balances))
    accounts = balances.groupBy("account", "balance_class", "normal_side").agg(
        *cols(line_count="sum(line_count)")
    )
    sheets, _, unclassified_accounts = warehouse.publish_all(
        balance_sheets=build_balance_sheets(balances),
        account_balance_classes=accounts,
        accounts_without_side=accounts.filter("normal_side IS NULL").select(
            "account", "line_count"
        ),
    )
    if count := unclassified_accounts.count():
        logger.warning(
            "%d accounts have postings but no normal side; see accounts_without_side",
            count,
        )
    unbalanced = sheets.filter(
        f"abs({ASSETS} - ({CLAIMS})) > {literal(tolerated_gap)} * abs({ASSETS})"
    )
    if months := sorted(
        f"{month:%Y-%m}" for (month,) in unbalanced.select("period_month").collect()
    ):
        logger.warning(
            "assets differ from liabilities and equity in %s", ", ".join(months)
        )
    return sheets
