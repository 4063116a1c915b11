"""Finance job tests using small examples that can be verified by hand."""

from __future__ import annotations

from datetime import date

from tallyhouse.finance.accounts import account_balances_monthly
from tallyhouse.finance.balance_sheet import balance_sheet_monthly
from tallyhouse.finance.budget import budget_suggestions, budget_vs_actual
from tallyhouse.finance.cash import cash_flow_statement, cash_surplus_waterfall
from tallyhouse.finance.cogs import cogs_reconciliation
from tallyhouse.finance.orders import order_economics
from tallyhouse.finance.overhead import overhead_allocation

from .shop import line, listed, order, tuples

APRIL, MAY = date(2026, 4, 1), date(2026, 5, 1)


def issued(order_code: str, cost: float, sku: str = "A") -> dict:
    return {
        "document_code": order_code,
        "sku": sku,
        "trans_type": 301,
        "export_quantity": 1.0,
        "cost_amount": cost,
    }


def make_pooled_overhead_setting(account: str, base_metric: str) -> dict:
    return {
        "overhead_class": {
            "account": account,
            "treatment": "keep_it",
            "pool": "office",
            "base_metric": base_metric,
        }
    }


def test_missing_cost_is_not_treated_as_zero(shop):
    shop.deliver(
        "order_versions",
        order(1, "2026-05-05", 800),
        order(2, None, 300),
        order(3, "2026-05-05", 800),
    )
    shop.deliver("stock_moves", issued("SO2", 0), issued("SO3", 450))
    shop.deliver(
        "payout_rows",
        {"order_code": "SO3", "row_kind": "order", "fixed_fee": -50, "vat_tax": -20},
    )
    shop.deliver("journal_lines", {"account": "6422", "debit": 80})
    shop.deliver("config_rows", make_pooled_overhead_setting("6422", "order_count"))
    assert tuples(
        shop.run(order_economics),
        "order_id",
        "coverage",
        "gross_profit",
        "channel_profit",
        "loaded_profit",
    ) == [
        (1, "missing", None, None, None),
        (2, "zero_cost", 300, 300, None),
        (3, "covered", 350, 280, 240),
    ]


def test_overhead_allocation_reconciles_estimates_open_month_and_reports_findings(shop):
    shop.deliver(
        "order_versions",
        order(1, "2026-05-05", 100),
        order(2, "2026-05-06", 300),
        order(3, "2026-06-02", 40),
    )
    costs = [("64214", MAY, 80), ("64211", APRIL, 20), ("6429", MAY, 7)]
    shop.deliver(
        "journal_lines",
        *(
            {"account": code, "posting_date": day, "debit": cost}
            for code, day, cost in costs
        ),
    )
    shop.deliver("config_rows", make_pooled_overhead_setting("6421", "net_revenue"))
    allocations = tuples(
        shop.run(overhead_allocation), "order_id", "amount", "is_estimated"
    )
    assert allocations == [(1, 20, False), (2, 60, False), (3, 10, True)]
    assert shop.stored("overhead_findings") == [
        ("account_without_class", "6429", MAY, 7),
        ("pool_not_allocated", "office", APRIL, 20),
        ("promo_goods_in_pool", "64214", MAY, 80),
    ]


def test_cogs_reconciliation_reports_unbooked_gifts(shop):
    shop.deliver(
        "order_versions",
        order(1, line_items=[line("A"), line("A", 0), line("B", 0), line("C", 0)]),
    )
    shop.deliver(
        "stock_moves",
        issued("SO1", 10, "A"),
        issued("SO1", 2, "B"),
        issued("SO1", 3, "C"),
    )
    shop.deliver(
        "invoice_lines",
        {
            "voucher_no": "SO1",
            "product_code": "B",
            "cogs_account": "64214",
            "cogs_amount": 2,
        },
    )
    shop.run(cogs_reconciliation)
    assert shop.stored("order_cogs", "cogs", "promo_cost") == [(15, 5)]
    assert shop.stored("unbooked_gifts") == [("SO1", "C", 3)]


def test_sequential_waterfall_sums_to_cash_balance(shop):
    rules = [
        ("fill_to_target", 400),
        ("fixed", 200),
        ("pct_remaining", 25),
        ("remainder", None),
    ]
    shop.deliver(
        "config_rows",
        *(
            {"cash_policy": {"rule_type": kind, "amount": amount}}
            for kind, amount in rules
        ),
    )
    shop.deliver(
        "journal_lines", {"account": "111", "debit_balance": 1000, "credit_balance": 0}
    )
    assert tuples(
        shop.run(cash_surplus_waterfall),
        "step",
        "allocated_amount",
        "sequential_amount",
    ) == [
        (1, 400, 400),
        (2, 200, 200),
        (3, 200, 100),
        (4, 550, 300),
    ]


def test_cash_jobs_write_secondary_tables(shop):
    receipt = {
        "account": "1121",
        "offset_account": "131",
        "debit": 90,
        "posting_date": APRIL,
    }
    shop.deliver(
        "journal_lines",
        receipt,
        {"account": "1121", "offset_account": "3311", "credit": 30},
    )
    shop.deliver("config_rows", *listed("cash_line", {"131": "Receipts"}))
    for job in (cash_flow_statement, budget_vs_actual, account_balances_monthly):
        shop.run(job)
    monthly_flows = shop.stored(
        "cash_flow_statement", "cash_line", "`2026-04`", "`2026-05`"
    )
    assert monthly_flows == [("Other", None, -30), ("Receipts", 90, None)]
    assert shop.stored("unbudgeted_flows", "account", "actual") == [
        ("131", 90),
        ("3311", 30),
    ]
    assert shop.stored("dim_accounts", "account", "is_cash") == [
        ("1121", True),
        ("131", False),
        ("3311", False),
    ]


def test_reserve_shortfall_is_spread_over_remaining_months(shop):
    reserve = {
        "line_name": "Van",
        "item_type": "reserve",
        "plan_month": MAY,
        "goal": 1000,
        "goal_month": date(2026, 8, 1),
    }
    shop.deliver("config_rows", {"budget": reserve | {"planned": 400}})
    shop.run(budget_suggestions)
    assert shop.stored("reserve_status", "gap", "monthly_need", "progress") == [
        (600, 200, 0.4)
    ]
    export_df = shop.spark.read.csv(
        shop.warehouse.latest_export("budget_suggestion_sheet"), header=True
    )
    assert tuples(export_df, "line_name", "suggestion") == [("Van", "200.0")]


def test_balance_sheet_does_not_forward_fill_and_averages_only_revenue_months(
    shop, caplog
):
    def make_journal_line(
        account: str, month: int, balance: int | None, credit: int = 0
    ) -> dict:
        balance_fields = {
            "debit_balance": balance and max(balance, 0),
            "credit_balance": balance and max(-balance, 0),
        }
        return {
            "account": account,
            "posting_date": date(2026, month, 1),
            "credit": credit,
            **balance_fields,
        }

    balances = {
        "1111": 50,
        "131": 120,
        "156": 30,
        "211": 100,
        "331": -100,
        "341": -50,
        "411": -150,
        "911": 7,
    }
    shop.deliver(
        "journal_lines",
        *(
            make_journal_line(account, 3, balance)
            for account, balance in balances.items()
        ),
    )
    shop.deliver(
        "journal_lines",
        make_journal_line("5111", 1, None, 100),
        make_journal_line("5111", 3, 0, 46),
        make_journal_line("1111", 4, -5),
    )
    assert tuples(shop.run(balance_sheet_monthly)) == [
        (date(2026, 3, 1), 200, 100, 50, 30, 120, 100, 50, 150, 2.0, 1.7, 2, 50.0),
        (date(2026, 4, 1), -5, 0, -5, 0, 0, 0, 0, 0, None, None, None, None),
    ]
    assert shop.stored("accounts_without_side") == [("911", 1)]
    assert "liabilities and equity in 2026-04\n" in caplog.text
