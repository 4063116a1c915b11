"""Workbook import tests on synthetic data: rejected files, validation issues and overlapping file drops."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.quality.assertions import DataCheckError
from tallyhouse.workbooks.account_ledger import account_ledger_file_drop
from tallyhouse.workbooks.budget import budget_sheet_sync
from tallyhouse.workbooks.lists import reference_sheet_validation
from tallyhouse.workbooks.marketing_spend import marketing_spend_sync
from tallyhouse.workbooks.sales_ledger import sales_ledger_file_drop
from tallyhouse.workbooks.settlement import settlement_file_drop
from tallyhouse.workbooks.targets import target_sheet_sync

from .shop import listed, sheet, stopped_before_commit, tuples

APRIL, MAY, JUNE = (date(2026, month, 1) for month in (4, 5, 6))


def make_statement_rows(
    file_name: str,
    *income_rows: str,
    fee_headers: str = "Order code|Infra fee|Voucher fee|Box fee",
) -> list[dict]:
    return [
        *sheet(
            f"settlement/{file_name}",
            "income",
            "",
            "",
            "Row type|Order code|Payout date|Paid amount|Sku",
            *income_rows,
        ),
        *sheet(f"settlement/{file_name}", "service_fees", "", fee_headers, "A|-2|-3"),
    ]


def test_statements_are_validated_partitioned_by_payout_month_and_imported_once(shop):
    valid_rows = make_statement_rows("1", "Order|A|2026-05-20|1.000 ₫", "Sku|A|||TEA")
    shop.deliver(
        "sheet_rows",
        *valid_rows,
        *make_statement_rows(
            "2", "Order|B|2026-05-20|5", fee_headers="Order code|Infra fee"
        ),
    )
    with stopped_before_commit("settlement_files"):
        shop.run(settlement_file_drop)
    assert tuples(
        shop.run(settlement_file_drop), "order_code", "paid_amount", "service_fees"
    ) == [("A", 1000, -5)]
    assert shop.stored("settlement_items", "sku", "payout_month") == [("TEA", MAY)]
    assert shop.stored("settlement_files") == [
        ("settlement/1", [], ["Box fee"], True),
        ("settlement/2", ["Voucher fee"], [], False),
    ]


def test_replace_months_requires_minimum_date_range(shop):
    shop.deliver(
        "sheet_rows",
        *make_statement_rows(
            "1", "Order|A|2026-04-20|1", "Order|B|2026-05-20|2", "Sku|B|||TEA"
        ),
    )
    shop.run(settlement_file_drop)
    shop.deliver(
        "sheet_rows",
        *make_statement_rows("2", "Order|C|2026-05-01|3", "Order|D|2026-05-07|4"),
    )
    with pytest.raises(DataCheckError, match="6 days"):
        shop.run(settlement_file_drop, replace_months=True)
    shop.deliver("sheet_rows", *make_statement_rows("3", "Order|E|2026-05-08|5"))
    assert tuples(
        shop.run(settlement_file_drop, replace_months=True), "order_code"
    ) == [("A",), ("C",), ("D",), ("E",)]
    assert shop.stored("settlement_items") == []


def test_sales_ledger_import_reconciles_footer_totals_and_is_idempotent(shop):
    header = "Posting date|Voucher|Product|Revenue|Cost|Invoice"
    lines = (
        "2026-05-02|V1|TEA|10|4|12",
        "2026-05-02|V1|CUP|10|5|A-1",
        "Grand total||||10",
    )
    shop.deliver(
        "sheet_rows",
        *sheet("sales_ledger/1", "s", "", "", "", header, *lines),
        *sheet("sales_ledger/2", "s", "x"),
    )
    shop.deliver(
        "invoice_lines",
        *({"voucher_no": "V1", "line_no": n, "product_code": "OLD"} for n in (2, 3)),
    )
    shop.run(sales_ledger_file_drop)
    merged_rows = tuples(
        shop.run(sales_ledger_file_drop), "line_no", "product_code", "invoice_no"
    )
    assert merged_rows == [(1, "TEA", "00000012"), (2, "CUP", "A-1"), (3, "OLD", None)]
    assert shop.stored("sales_ledger_files", "accepted", "cost_difference") == [
        (False, None),
        (True, -1),
    ]


def test_account_ledger_drops_rollups_and_only_newer_file_overwrites_month(shop):
    def make_report_rows(file_name: str, *rows: str) -> list[dict]:
        return sheet(f"account_ledger/{file_name}", "book", "", "", "", "", *rows)

    leaf_rows = ("2026-04-03||||10", "2026-05-03||||20")
    parent_rows = (
        "Account: 642",
        *leaf_rows,
        "2026-05-04||||1",
        "Account: 6421",
        *leaf_rows,
    )
    shop.deliver(
        "sheet_rows",
        *make_report_rows(
            "2", *parent_rows, "Account: 64211", *leaf_rows, "||Subtotal||31"
        ),
    )
    shop.run(account_ledger_file_drop)
    assert shop.stored(
        "account_ledger_sections", "account", "is_roll_up", "reconciled"
    ) == [
        ("642", False, True),
        ("6421", True, True),
        ("64211", False, False),
    ]
    shop.deliver(
        "sheet_rows",
        *make_report_rows("1", "Account: 111", "2026-04-09||||7"),
        *make_report_rows("3", "Account: 112", "2026-05-09||||8"),
    )
    assert tuples(shop.run(account_ledger_file_drop), "account", "debit") == [
        ("112", 8),
        ("642", 10),
        ("64211", 10),
    ]


def test_monthly_targets_stay_anchored_to_month_end_and_invalid_rows_are_quarantined(
    shop,
):
    rows = ("2026-01-31|Monthly|2026-03-31|visits|5", "soon|monthly||gmv|0")
    shop.deliver(
        "sheet_rows",
        *sheet("targets/1", "t", "Start|Cycle|Repeat until|Metric|Value", *rows),
    )
    assert tuples(
        shop.run(target_sheet_sync), "string(cycle_start)", "string(cycle_end)"
    ) == [
        ("2026-01-31", "2026-02-27"),
        ("2026-02-28", "2026-03-30"),
        ("2026-03-31", "2026-04-29"),
    ]
    assert shop.stored("target_quarantine", "row_no", "field") == [
        (3, "Start"),
        (3, "Value"),
    ]
    assert shop.stored("target_warnings", "row_no", "metric") == [(2, "visits")]


def test_memberships_are_parsed_and_headerless_sheet_is_quarantined(shop):
    rows = (
        "A@shop.example|red|2026-04-01|2026-04-29",
        "a@shop.example|blue|2026-05-01|",
    )
    headerless_rows = sheet("export_prices/1", "p", "", "TEA|2026-04-01|5")[1:]
    shop.deliver(
        "sheet_rows",
        *sheet("team_members/1", "m", "Staff|Team|From|To", *rows),
        *headerless_rows,
    )
    shop.run(reference_sheet_validation)
    assert shop.stored("team_memberships", "valid_from", "team", "interval_issue") == [
        (APRIL, "RED", "gap"),
        (MAY, "BLUE", None),
    ]
    assert shop.stored("list_quarantine", "field") == [("From",), ("Price",), ("Sku",)]


def test_marketing_spend_overwrites_only_months_in_sheet(shop):
    existing_spend_sql = f"SELECT 9L AS amount, explode(array(DATE'{APRIL}', DATE'{MAY}')) AS spend_month"
    shop.warehouse.table("marketing_spend", partition_by=["spend_month"]).append(
        shop.spark.sql(existing_spend_sql)
    )
    shop.deliver(
        "sheet_rows",
        *sheet(
            "ad_spend/1", "s", "Date|Category|Amount", "3/5|Ads|-1,500", "31/4|Ads|2"
        ),
    )
    shop.deliver("config_rows", *listed("spend_category", {"Ads": "ADS"}))
    shop.run(marketing_spend_sync)
    assert shop.stored("marketing_spend", "spend_month", "amount") == [
        (APRIL, 9),
        (MAY, 1500),
    ]
    assert shop.stored("marketing_spend_problems", "row_no", "field") == [
        (2, "Channel"),
        (3, "Channel"),
        (3, "Date"),
    ]


def test_budget_sync_preserves_past_months_and_rejects_invalid_file(shop, caplog):
    def make_budget_rows(file_name: str, *items: str) -> list[dict]:
        return sheet(
            f"budget/{file_name}", "plan", "|||||||2026-05||2026-06", "", *items
        )

    policy = [
        {"priority": 1, "rule_type": "remainder"},
        {"priority": 2, "rule_type": "fixed", "fund": "Loan"},
    ]
    shop.deliver(
        "config_rows",
        *listed("account_name", {"642": "", "6421": ""}),
        *({"cash_policy": rule} for rule in policy),
    )
    shop.deliver(
        "sheet_rows", *make_budget_rows("1", "642 Costs||outflow|recurring|||||1||2")
    )
    shop.run(budget_sheet_sync, today=MAY)
    invalid_items = (
        "642 Costs||outflow|recurring|||||5",
        "6421 Ads||outflow|recurring|||||6",
        "Fair||sideways|one_off",
    )
    shop.deliver(
        "sheet_rows",
        *make_budget_rows("2", "642 Costs||outflow|recurring|||||3||4"),
        *make_budget_rows("3", *invalid_items),
    )
    budget_df = shop.run(budget_sheet_sync, today=JUNE)
    assert tuples(budget_df, "plan_month", "planned", "origin") == [
        (MAY, 1, "stored"),
        (JUNE, 4, "sheet"),
    ]
    assert shop.stored("budget_errors", "source_file", "row_no") == [
        ("budget/3", 4),
        ("budget/3", 5),
    ]
    assert "Loan comes after the remainder" in caplog.text
