"""Job tests on small synthetic inputs with hand-calculated results. Each covers a boundary value, a tie or a null."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.customers.cohorts import cohort_retention
from tallyhouse.jobs import discover_jobs
from tallyhouse.metrics.definitions import METRICS
from tallyhouse.metrics.extracts import PROFIT_METRICS

from .shop import (
    at,
    campaign,
    customer,
    entity,
    line,
    message,
    order,
    make_sale_movement,
    sheet,
    tuples,
)

APRIL, MAY, JUNE = (date(2026, month, 1) for month in (4, 5, 6))


@pytest.fixture
def run(shop):
    return lambda job, *columns, **options: tuples(
        shop.run(discover_jobs()[job], **options), *columns
    )


def returned(
    return_id: str,
    order_code: str,
    day: str | None,
    amount: int | None = None,
    **fields,
) -> dict:
    issued_on = day and at(day).isoformat()
    return entity(
        "order_return",
        return_id,
        order_code=order_code,
        issued_on=issued_on,
        total_amount=amount,
        **fields,
    )


def make_payout_row(order_code: str, **amounts: int) -> dict:
    return {"order_code": order_code, "row_kind": "order", **amounts}


def product(product_id: int, sku: str, on_hand: int = 0, **fields) -> dict:
    stock = [{"branch_code": "B1", "on_hand": on_hand, "unit_cost": 2}]
    return {
        "product_id": product_id,
        "variants": [{"sku": sku, "stock": stock}],
        **fields,
    }


def make_ledger_line(
    product_code: str, month: date, quantity: int, cost: int, **fields
) -> dict:
    base_fields = {
        "quantity": quantity,
        "cogs_amount": cost,
        "cogs_account": "632",
        "posting_date": month,
    }
    return {
        "voucher_no": f"{product_code} {month}",
        "product_code": product_code,
        **base_fields,
        **fields,
    }


def test_customer_state_extract(shop, run):
    modified_fields = {"modified_on": "2026-06-01T00:00:00Z"}
    page_records = [
        {"id": 1, "name": "Pulled", **modified_fields},
        {"id": 2, "name": "Pulled", **modified_fields},
    ]
    shop.deliver(
        "inbound_messages",
        message(
            1,
            "pos_webhook",
            {"payload": {"id": 1, "name": "Tied", **modified_fields}},
            "Customers",
        ),
        message(2, "pos_page", {"records": page_records}, "customer"),
        message(
            3, "pos_webhook", {"payload": {"id": 2, "name": "Undated"}}, "customer"
        ),
    )
    current_state = run("customer_state_extract", "customer_id", "full_name", "phone")
    assert current_state == [("1", "Tied", None), ("2", "Pulled", None)]


def test_fact_payments_and_shipments(shop, run):
    payments = [
        {"status": "paid", "amount": 5},
        None,
        {"status": "paid", "amount": 5},
        {"status": None},
    ]
    shipments = [
        {"status": "received", "shipped_on": at("2026-06-02 00:00")},
        {"status": "lost"},
    ]
    shop.deliver(
        "order_versions",
        order(1, "2026-06-01 23:59", payments=payments, shipments=shipments),
        order(2),
    )
    payment_facts = run("fact_payments", "payment_pos", "amount", "payment_state")
    assert payment_facts == [(1, 5, "SUCCESS"), (3, 5, "SUCCESS"), (4, None, "PENDING")]
    assert run("fact_shipments", "shipment_state", "days_to_ship") == [
        ("DELIVERED", 1),
        ("PENDING", None),
    ]


def test_fact_returns_and_return_cohorts(shop, run):
    orders = (
        order(1, "2026-04-30 23:59"),
        order(2, "2026-04-01", order_code="SO1"),
        order(3, "2026-05-01 00:00"),
    )
    shop.deliver("order_versions", *orders)
    shop.deliver(
        "entity_log",
        returned("a", "SO1", "2026-05-01 00:00", 10),
        returned("b", "SO1", "2026-05-09"),
        returned("c", "SO3", "2026-05-09", 7, status="cancelled"),
        returned("d", "SO9", None),
    )
    return_facts = run("fact_returns", "return_id", "order_id", "days_to_return")
    assert return_facts == [("a", 1, 1), ("b", 1, 9), ("c", 3, 8), ("d", None, None)]
    assert run("return_cohort_rates") == [(APRIL, MAY, 1, 10, 2, 0.5)]


def test_dim_staff(shop, run):
    shop.deliver(
        "order_versions",
        order(1, seller_email=" A@shop.example"),
        order(2, seller_email=" "),
    )
    shop.deliver(
        "crm_records",
        *({"kind": "task", "staff_email": f"{name}@shop.example"} for name in "ab"),
    )
    tied_memberships = (
        "a@shop.example|red|2026-06-17|",
        "a@shop.example|blue|2026-06-17|",
    )
    rows = *tied_memberships, "b@shop.example|red|2026-01-01|2026-06-16"
    shop.deliver(
        "sheet_rows", *sheet("team_members/1", "m", "Staff|Team|From|To", *rows)
    )
    assert run("dim_staff", "staff_email", "is_seller", "uses_crm", "team") == [
        ("Unknown", None, None, None),
        ("a@shop.example", True, True, "BLUE"),
        ("b@shop.example", False, True, None),
    ]


def test_dim_lookups(shop, run):
    shop.deliver(
        "order_versions",
        order(
            1, status=None, payments=[{"pay_method": "cod"}, {"pay_method": "cod"}, {}]
        ),
    )
    shop.deliver("product_versions", product(1, "A", category="Tea"), product(2, "B"))
    assert run("dim_lookups", "dimension", "member", "uses") == [
        ("category", "Tea", 1),
        ("fulfillment_state", "IN_PROGRESS", 1),
        ("pay_method", "cod", 2),
        ("payment_state", "UNPAID", 1),
        ("state", "OPEN", 1),
    ]


def test_purchase_gap_histogram_and_peak_hours(shop, run):
    shop.deliver("customer_versions", customer(1))
    order_times = [
        "2026-06-01 00:00",
        "2026-06-01 00:59",
        "2026-06-08 01:00",
        "2026-06-16 01:00",
        None,
    ]
    shop.deliver(
        "order_versions",
        *(order(n, order_time, n or None) for n, order_time in enumerate(order_times)),
    )
    assert run("purchase_gap_histogram") == [("1-7", 1, 1, 7), ("8-14", 1, 1, 8)]
    assert run("peak_hours") == [(1, 0, 2, 1), (1, 1, 1, 2), (2, 1, 1, 3)]


def test_product_lifecycle(shop, run):
    first_sale_dates = {
        "A": "2026-03-20",
        "B": "2026-03-19",
        "C": "2026-03-18",
        "D": None,
    }
    lines = {sku: [line(sku), line("GIFT", 0)] for sku in first_sale_dates}
    shop.deliver(
        "order_versions",
        *(
            order(ord(sku), day, line_items=lines[sku])
            for sku, day in first_sale_dates.items()
        ),
    )
    stages = run("product_lifecycle", "sku", "idle_days", "lifecycle_stage")
    assert stages == [("A", 89, "NEW"), ("B", 90, "MATURE"), ("C", 91, "DORMANT")]


def test_promo_goods_and_order_cost_ledger(shop, run):
    lines = [line("A"), line("A", 0), line("GIFT", 0)]
    discounts = [{"amount": 4, "rate": 5.0}, {"amount": 9, "rate": 100.0}]
    shop.deliver(
        "order_versions", order(1, "2026-05-31", line_items=lines, discounts=discounts)
    )
    shop.deliver("order_versions", order(2, "2026-06-01", order_code="SO1"))
    shop.deliver(
        "stock_moves",
        make_sale_movement("SO1", "A", 40.0),
        make_sale_movement("SO1", "GIFT", 6.0),
        make_sale_movement("SO1", "B", None),
    )
    shop.deliver(
        "invoice_lines", make_ledger_line("GIFT", MAY, 1, 5, cogs_account="6421")
    )
    shop.deliver("payout_rows", make_payout_row("SO1", fixed_fee=-3, vat_tax=0))
    overhead_rule = {
        "account": "642",
        "treatment": "keep_admin",
        "pool": "admin",
        "base_metric": "order_count",
    }
    shop.deliver("config_rows", {"overhead_class": overhead_rule})
    shop.deliver("journal_lines", {"account": "6422", "debit": 20})
    assert run("promo_goods_monthly") == [(MAY, 1, 6, 5, 1)]
    assert run("order_cost_ledger") == [
        (1, "cogs", "COGS", 46, False),
        (1, "discount", "DISCOUNT", 4, False),
        (1, "fixed_fee", "PLATFORM_FEE", 3, False),
        (1, "overhead_admin", "OVERHEAD", 20, False),
        (1, "promo_goods", "PROMO_GOODS", 6, False),
        (2, "overhead_admin", "OVERHEAD", 20, True),
    ]


def test_entity_labels(shop, run):
    shop.deliver(
        "config_rows",
        {"order_source": {"source_code": "fair", "channel_format": "Stall"}},
    )
    shop.deliver(
        "order_versions",
        order(1),
        order(2, source_code="fair"),
        order(3, source_code=None),
    )
    labels = run("entity_labels", "entity_id", "label", "label_std", "is_declared")
    assert labels == [
        (1, "Web", "Web", True),
        (2, "Stall", "UNMAPPED", False),
        (3, None, "UNKNOWN", False),
    ]


def test_profit_metrics_and_take_rates_attribute_duplicate_order_code_to_first_order(
    shop, run
):
    discounted_order = order(1, "2026-06-01 00:00", 200)
    zero_cost_order = order(2)
    duplicate_code_order = order(3, order_code="SO0")
    shop.deliver(
        "order_versions",
        order(0, "2025-01-01"),
        discounted_order | {"total_discount": 50},
        zero_cost_order,
        duplicate_code_order,
    )
    shop.deliver(
        "stock_moves",
        make_sale_movement("SO0", "A", 1.0),
        make_sale_movement("SO1", "A", 150.0),
        make_sale_movement("SO2", "A", 0.0),
    )
    shop.deliver(
        "payout_rows",
        make_payout_row("SO1", fixed_fee=-20, vat_tax=-5, paid_amount=175),
    )
    profit = run("profit_metric_extracts", *PROFIT_METRICS, windows=["mtd"])
    assert profit == [(2, pytest.approx(200 / 3), 300, 150, 50, 125)]
    assert run("marketplace_take_rates") == [("web", JUNE, 1, 250, 25, 175, 0.1, 0.7)]


def test_metric_trends_and_breakdowns(shop, run):
    shop.deliver("customer_versions", customer(1))
    order_times = {
        "B2": "2026-06-07 23:59",
        "B1": "2026-06-08 00:00",
        None: "2026-06-09",
    }
    shop.deliver(
        "order_versions",
        *(
            order(n, order_times[code], branch_code=code)
            for n, code in enumerate(order_times)
        ),
    )
    trend = run("metric_trend", metrics=["net_sales", "new_customers"])
    assert trend == [(JUNE, "Web", 100, 1), (date(2026, 6, 8), "Web", 200, 0)]
    assert run("metric_breakdown", by=["branch_code"], top=2) == [
        (1, "B1", 100, 1, 0),
        (2, "B2", 100, 1, 1),
    ]
    ascending_ranks = run(
        "metric_breakdown",
        "rank",
        "branch_code",
        sort_by="new_customers",
        ascending=True,
    )
    assert ascending_ranks == [(1, "B1"), (2, None), (3, "B2")]
    assert run("windowed_sql_report") == [("RETAIL", 3, 1, 300)]
    assert len(run("metric_breakdown", metrics=list(METRICS), by=["branch_code"])) == 3
    with pytest.raises(
        ValueError, match="gmv_target.* cannot be broken down by .*channel_format"
    ):
        run("metric_trend", metrics=["gmv_pace_index"])


def test_target_attainment(shop, run):
    shop.deliver(
        "order_versions",
        order(
            1,
            "2026-05-31 23:59",
            300,
            seller_email="a@shop.example",
            line_items=[line("A", 200), line("B")],
        ),
        order(2, "2026-05-01", 50),
        order(3, "2026-06-01 00:00", 70),
    )
    shop.deliver(
        "stock_moves",
        make_sale_movement("SO1", "A", 120.0),
        make_sale_movement("SO1", "B", 30.0),
    )
    rows = "2026-04-01|monthly|2026-07-01|profit|600", "2026-05-01|monthly||joy|1"
    shop.deliver(
        "sheet_rows",
        *sheet("targets/1", "t", "Start|Cycle|Repeat until|Metric|Value", *rows),
    )
    shop.deliver(
        "sheet_rows",
        *sheet(
            "team_members/1",
            "m",
            "Staff|Team|From|To",
            "a@shop.example|red|2026-05-31|",
        ),
    )
    may_cycle = {"cycle_start": MAY, "cycle_end": date(2026, 5, 31)}
    shop.deliver(
        "scoped_targets",
        {
            "target_id": 1,
            "metric": "profit",
            "sku": "A",
            "team": " red",
            "target_value": 160,
            **may_cycle,
        },
        {
            "target_id": 2,
            "metric": "orders",
            "channel": "ALL",
            "target_value": 0,
            **may_cycle,
        },
        {"target_id": 3, "metric": "net_revenue", "channel": "Nowhere", **may_cycle},
    )
    columns = (
        "target_id",
        "metric",
        "month(cycle_start)",
        "actual",
        "attainment",
        "uncosted_orders",
    )
    assert run("target_attainment", *columns) == [
        (1, "profit", 5, 80, 0.5, 0),
        (2, "orders", 5, 2, None, None),
        (3, "net_revenue", 5, 0, None, None),
        (None, "joy", 5, None, None, None),
        (None, "profit", 4, 0, 0, 0),
        (None, "profit", 5, 150, 0.25, 1),
        (None, "profit", 6, None, None, 1),
    ]


def test_discount_depth_bands(shop, run):
    discounts = {1: 9, 2: 10, 3: 30, 4: 0, 5: None}
    shop.deliver(
        "order_versions",
        *(
            order(n, total=100 - (d or 0), total_discount=d)
            for n, d in discounts.items()
        ),
    )
    assert run("discount_depth_bands") == [
        ("0-10%", 1, 9, 91, 91),
        ("10-20%", 1, 10, 90, 90),
        ("30%+", 1, 30, 70, 70),
    ]


def test_promotion_category_lift(shop, run):
    shop.deliver(
        "product_versions",
        product(1, "A", category="Tea"),
        product(2, "B", category="Cups"),
        product(3, "C"),
    )
    recent_lines = [
        line("A", quantity=1, discount=5),
        line("A", quantity=3),
        line("B", quantity=2),
        line("C"),
    ]
    shop.deliver(
        "order_versions",
        order(1, "2026-05-17 23:59", line_items=[line("A", quantity=2)]),
        order(2, "2026-05-18 00:00", line_items=recent_lines),
        order(3, "2026-06-17", line_items=recent_lines),
    )
    assert run("promotion_category_lift") == [
        ("Cups", 0, 2, 0, None),
        ("Tea", 2, 4, 0.25, 1),
    ]


def test_cancellation_speed(shop, run):
    def make_snapshot(
        order_id: int, event_id: int, event_time: str, status: str | None
    ) -> dict:
        return order(
            order_id,
            status=status,
            ingest_method="history_log",
            event_id=event_id,
            event_at=at(event_time),
        )

    shop.deliver(
        "order_versions",
        *(
            make_snapshot(order_id, 1, "2026-05-31 23:00", None)
            for order_id in (1, 2, 3)
        ),
        make_snapshot(1, 2, "2026-06-01 00:00", "cancelled"),
        make_snapshot(2, 2, "2026-06-01 23:00", "cancelled"),
        make_snapshot(3, 1, "2026-06-02 00:00", "cancelled"),
    )
    cancellation_stats = run(
        "cancellation_speed",
        "cancel_month",
        "cancelled_orders",
        "within_24h",
        "mean_hours",
    )
    assert cancellation_stats == [(JUNE, 2, 2, 12.5)]


def test_cohort_retention(shop):
    shop.deliver("customer_versions", *map(customer, range(19)))
    first_orders = [
        order(n, "2026-04-30" if n < 10 else "2026-05-01", 10, customer_id=n)
        for n in range(19)
    ]
    shop.deliver(
        "order_versions",
        *first_orders,
        order(20, "2026-05-01", 25),
        order(21, "2026-05-02", None),
    )
    assert tuples(
        shop.run(cohort_retention).filter("axis = 'entry_month'").drop("axis")
    ) == [
        ("2026-04", "calendar", "2026-04", 10, 10, 1, 100, 1, 0.1),
        ("2026-04", "calendar", "2026-05", 10, 1, 0.1, 25, 0.25, 0.1),
        ("2026-04", "relative", "0", 10, 10, 1, 100, 1, 0.1),
        ("2026-04", "relative", "1", 10, 1, 0.1, 25, 0.25, 0.1),
    ]


def test_sku_economics_before_and_after_returns(shop, run):
    may_lines = [line("A", 100, 2), line("B", 100), line("C", 200)]
    shop.deliver(
        "order_versions", order(1, "2026-04-10", line_items=[line("A", 100, 2)])
    )
    shop.deliver("order_versions", order(2, "2026-05-10", 400, line_items=may_lines))
    invoice_amounts = {"revenue_gross": 700, "discount_amount": 100}
    shop.deliver(
        "invoice_lines",
        make_ledger_line("A", APRIL, 10, 150),
        make_ledger_line("A", MAY, 10, 450, **invoice_amounts),
    )
    shop.deliver("invoice_lines", make_ledger_line("B", MAY, 0, 1))
    shop.deliver(
        "stock_moves", make_sale_movement("SO2", "B", 91.0, issued_at=at("2026-05-10"))
    )
    shop.deliver(
        "entity_log",
        returned("a", "SO1", "2026-05-01", 8),
        returned("b", "SO2", "2026-05-31", 40),
    )
    columns = (
        "sku",
        "cogs",
        "cost_source",
        "round(margin, 9)",
        "cost_index",
        "is_outlier",
    )
    assert run("sku_economics_monthly", *columns) == [
        ("A", 30, "ledger", 0.7, 1, False),
        ("A", 90, "ledger", 0.1, 1.5, False),
        ("B", 91, "stock", 0.09, None, True),
        ("C", None, None, None, None, False),
    ]
    assert run("sku_return_adjusted_margins") == [
        ("A", APRIL, 0, 0, 0, 0, 30, "ledger", 0, -30, None),
        ("A", MAY, 2, 4, 18, 2, 90, "ledger", 120, 12, 0.1),
        ("B", MAY, 1, 1, 10, 1, 91, "stock", 100, -1, -0.01),
        ("C", MAY, 1, 1, 20, 1, None, None, None, None, None),
    ]


def test_product_health_classes(shop, run):
    units_and_cost = {
        "A": (1, 90.0),
        "B": (1, 20.0),
        "C": (3, 50.0),
        "D": (4, 80.0),
        "E": (5, 10.0),
        "F": (9, None),
    }
    lines = [line(sku, 100, units) for sku, (units, _) in units_and_cost.items()]
    shop.deliver("order_versions", order(1, "2026-05-10", 600, line_items=lines))
    movements = (
        make_sale_movement("SO1", sku, cost, issued_at=at("2026-05-10"))
        for sku, (_, cost) in units_and_cost.items()
    )
    shop.deliver("stock_moves", *movements)
    shop.deliver(
        "product_versions",
        product(1, "D", 56),
        product(2, "E", 69),
        product(3, "G", 1),
        product(4, "H", 0),
    )
    assert run("product_health_classes") == [
        ("A", 1, 1, "DOG", 0, False, False),
        ("B", 2, 4, "QUESTION", 0, False, False),
        ("C", 3, 3, "BALANCED", 0, False, False),
        ("D", 4, 2, "WORKHORSE", 112, False, False),
        ("E", 5, 5, "STAR", 138, False, True),
        ("F", None, None, None, 0, False, False),
        ("G", None, None, None, 2, True, False),
    ]


def test_worklist_ranking(shop, run):
    def make_task(item_id: int, due: str | None, **fields) -> dict:
        return {
            "kind": "task",
            "item_id": item_id,
            "status": "open",
            "due_at": due and at(due),
            **fields,
        }

    shop.deliver("customer_versions", *map(customer, (1, 2, 3)))
    order_dates = {1: "2026-05-26", 2: "2026-05-27", 3: "2026-05-27"}
    shop.deliver(
        "order_versions",
        *(order(n, day, customer_id=n) for n, day in order_dates.items()),
    )
    claim_task = make_task(14, None, origin="claim", customer_id=3)
    shop.deliver(
        "crm_records",
        make_task(11, "2026-06-16 23:59"),
        make_task(12, "2026-06-17 00:00"),
        make_task(13, None, priority=2),
    )
    shop.deliver(
        "crm_records",
        claim_task,
        make_task(15, None),
        make_task(16, None, status="done"),
    )
    assert run(
        "worklist_ranking", "band", "band_rank", "item_kind", "ref_id", "urgency"
    ) == [
        (0, 1, "task", 11, 7),
        (1, 1, "task", 13, 9),
        (1, 2, "task", 12, 7),
        (2, 1, "task", 14, 7),
        (2, 2, "task", 15, 7),
        (2, 3, "action", 2, 4),
        (3, 1, "action", 1, 4),
    ]


def test_order_records(shop, run):
    payments = [
        {"status": "paid", "amount": 30},
        {"status": "paid", "amount": 30},
        {"status": "voided", "amount": 9},
    ]
    shipments = [
        {"carrier": "z"},
        *({"carrier": carrier, "shipped_on": at("2026-06-02")} for carrier in "yx"),
    ]
    array_fields = {
        "line_items": [line("B"), None, line("A", 0)],
        "payments": payments,
        "shipments": shipments,
    }
    versions = [
        ("finalized", "2026-06-01"),
        ("draft", "2026-06-01"),
        ("completed", "2026-06-02"),
    ]
    shop.deliver(
        "order_versions",
        *(
            order(1, status=status, modified_on=at(day), **array_fields)
            for status, day in versions
        ),
    )
    shop.deliver("order_versions", order(2, order_code="SO1"))
    shop.deliver("product_versions", product(1, "A", product_name="Green tea"))
    shop.deliver("entity_log", returned("9", "SO1", None), returned("10", "SO1", None))
    shop.deliver("payout_rows", make_payout_row("SO1", paid_amount=80))
    shop.deliver(
        "stock_moves",
        make_sale_movement("SO1", "A", 1.005),
        make_sale_movement("SO1", "B", 40.0),
    )
    order_columns = (
        "order_id",
        "line_items.product_name",
        "paid",
        "order_returns.return_id",
        "settlement",
        "status_history",
    )
    assert run("order_360", *order_columns) == [
        (
            1,
            [None, "Green tea"],
            60,
            ["10", "9"],
            80,
            ["draft", "finalized", "completed"],
        ),
        (2, [], 0, [], None, []),
    ]
    finance_columns = (
        "order_id",
        "costs.amount",
        "sku_costs.stock_cost",
        "size(payments)",
        "shipments.carrier",
        "is_repriced",
    )
    assert run("order_finance_record", *finance_columns) == [
        (
            1,
            [Decimal("41.01"), Decimal("1.01")],
            [40, Decimal("1.01")],
            3,
            ["y", "x", "z"],
            False,
        ),
        (2, [], [], 0, [], False),
    ]


def test_reorder_last_terms_with_many_sku_aliases(shop, run):
    aliases = (
        {"sku_alias": {"sku": f"BOX{n}", "base_sku": "TEA", "units": n}}
        for n in range(2000)
    )
    regimen = {"sku": "TEA", "days_per_unit": 1, "buffer": 1.0, "lead_days": 3}
    shop.deliver("config_rows", *aliases, {"regimen": regimen})
    shop.deliver("customer_versions", customer(1))
    tied_lines = line("BOX4", 80, 2, price=50, discount=20), line("BOX9", 80, 1)
    last_order = order(
        1,
        "2026-06-03",
        150,
        total_discount=50,
        total_tax=30,
        line_items=[*tied_lines, line("CUP", 40)],
    )
    shop.deliver("order_versions", last_order)
    assert run("reorder_last_terms") == [
        (1, "TEA", "REORDER_PREEMPT", 1, "SO1", 6, 0.4)
    ]


def test_voucher_campaign_margins(shop, run):
    shop.deliver(
        "config_rows",
        campaign("a", {}, voucher_code="HI"),
        campaign("b", {}, voucher_code="HI"),
    )
    shop.deliver("customer_versions", *map(customer, (1, 2, 3)))
    optins = [(1, "a"), (1, "b"), (2, "a"), (3, "b")]
    rows = (
        entity(
            "optin", f"{n}{name}", buyer_code=f"CU{n}", phone=f"090{n}", campaign=name
        )
        for n, name in optins
    )
    shop.deliver("entity_log", *rows)
    shop.deliver(
        "order_versions",
        order(1, coupon_code="HI"),
        order(3, total=60, coupon_code="HI", customer_id=3),
    )
    shop.deliver("stock_moves", make_sale_movement("SO1", "A", 70.0))
    assert run("voucher_campaign_margins") == [
        ("a", "HI", 2, 1, 1, 0.5, 100, 30),
        ("b", "HI", 1, 1, 0, 1, 60, None),
    ]


def test_sales_explore_publish(shop, run):
    shop.deliver("customer_versions", customer(1, group_code="WHOLESALE"))
    order_fields = {
        "line_items": [line("A"), line(None)],
        "ship_to": {"province": " North "},
    }
    shop.deliver(
        "order_versions",
        order(1, **order_fields),
        order(2, status="draft", customer_id=9, line_items=[line("A")]),
    )
    shop.deliver("product_versions", product(1, "A", brand="Leaf", category="Tea"))
    columns = (
        "order_id",
        "category",
        "brand",
        "province",
        "customer_type",
        "scope_sales",
    )
    assert run("sales_explore_publish", *columns) == [
        (1, "Tea", "Leaf", "North", "WHOLESALE", True),
        (1, None, "Unknown", "North", "WHOLESALE", True),
        (2, "Tea", "Leaf", "Unknown", "RETAIL", False),
    ]


def test_chat_first_response(shop, run, caplog):
    chat_messages = [
        ("page", "a", 1),
        ("a", "page", 1000),
        ("page", "a", 301_000),
        ("b", "page", 5),
        ("page", "b", 5),
    ]
    chat_messages += [("c", "page", 9), ("page", "c", 10**18)]
    events = [
        {
            "sender": {"id": sender},
            "recipient": {"id": recipient},
            "timestamp": millis,
            "message": {"mid": f"m{n}"},
        }
        for n, (sender, recipient, millis) in enumerate(chat_messages)
    ]
    shop.deliver(
        "inbound_messages",
        message(1, "chat_webhook", {"entry": [{"id": "page", "messaging": events}]}),
    )
    response_times = run(
        "chat_first_response", "thread_id", "response_seconds", "outcome"
    )
    assert response_times == [
        ("a", 300, "late"),
        ("b", 0, "in_goal"),
        ("c", None, "unanswered"),
    ]
    assert (
        len(run("chat_message_load")) == 7
        and "1 chat messages are stored without a time" in caplog.text
    )
