"""Check reports against hand-computed results, covering boundary values, ties and nulls."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.crm.search import customer_term_lookup
from tallyhouse.customers.retention import retention_waterfall
from tallyhouse.finance.cash import cash_forecast
from tallyhouse.metrics.extracts import target_pacing
from tallyhouse.products.stock import inventory_health
from tallyhouse.reports.operations import fulfillment_sla
from tallyhouse.reports.promotions import promotion_roi
from tallyhouse.star.products import dim_products

from .shop import at, customer, line, listed, order, sheet, tuples


def test_retention_waterfall(shop):
    shop.deliver(
        "customer_versions",
        *map(customer, range(1, 6)),
        customer(6, group_code="WHOLESALE"),
    )
    # As of 31 May, the first four customers have been inactive for 30, 31, 90 and 91 days.
    days = ["2026-05-01", "2026-04-30", "2026-03-02", "2026-03-01", None, "2026-05-01"]
    shop.deliver(
        "order_versions",
        *(order(n, day, customer_id=n) for n, day in enumerate(days, 1)),
    )
    shop.deliver(
        "order_versions",
        order(7, "2026-05-01"),
        order(8, "2026-06-01", 4_999_900, customer_id=4),
    )
    result_df = shop.run(retention_waterfall)
    assert tuples(result_df.filter("month(month_end) = 5"), "* EXCEPT (month_end)") == [
        ("ACTIVE", "BRONZE", 1, 4),
        ("AT_RISK", "BRONZE", 2, 4),
        ("CHURNED", "SILVER", 1, 4),
    ]
    assert set(tuples(result_df, "month(month_end)", "base_count")) == {
        (3, 2),
        (4, 3),
        (5, 4),
    }


def test_inventory_health(shop):
    def stock(branch: str, on_hand: int | None) -> dict:
        return {
            "branch_code": branch,
            "on_hand": on_hand,
            "min_qty": 180,
            "max_qty": 180,
            "unit_cost": 2,
        }

    variant = {
        "sku": "A",
        "stock": [
            stock("1", 180),
            stock("1", 7),
            stock("2", 181),
            stock("3", 0),
            stock("4", None),
        ],
    }
    shop.deliver(
        "product_versions",
        {
            "product_id": 1,
            "variants": [variant, {"sku": "B", "stock": [stock("1", 5)]}],
        },
    )
    sales = enumerate(
        [("2026-04-01", 50), ("2026-05-01", 1), ("2026-05-09", 3), ("2026-06-01", 50)]
    )
    shop.deliver(
        "order_versions",
        *(
            order(n, day, line_items=[line("A", quantity=qty)])
            for n, (day, qty) in sales
        ),
    )
    assert tuples(shop.run(inventory_health)) == [
        ("A", "1", 180, 2.0, 360, 90.0, False, True, False, False, False, 0),
        ("A", "2", 181, 2.0, 362, 90.5, False, False, True, True, False, 0),
        ("A", "3", 0, 2.0, 0, 0.0, True, False, False, False, False, 0),
        ("A", "4", None, 2.0, 0, None, False, False, False, False, False, 0),
        ("B", "1", 5, None, 10, None, False, True, False, True, True, 10),
    ]


def test_cash_forecast(shop):
    def posting(account: str, month: int, voucher: str | None, balance: int) -> dict:
        fields = {
            "account": account,
            "posting_date": date(2026, month, 9),
            "voucher_no": voucher,
        }
        return fields | {"debit_balance": balance, "credit_balance": 0}

    plans = [
        (5, "inflow", 999),
        (6, "inflow", 30),
        (6, "outflow", 10),
        (6, "outflow", None),
        (8, "outflow", 200),
    ]
    rows = (
        {"plan_month": date(2026, month, 1), "direction": flow, "planned": amount}
        for month, flow, amount in plans
    )
    shop.deliver("config_rows", *({"budget": row} for row in rows))
    assert shop.run(cash_forecast).count() == 0
    same_day = (
        posting("1111", 5, "B", 100),
        posting("1111", 5, "A", 1),
        posting("1111", 5, None, 2),
    )
    shop.deliver(
        "journal_lines",
        posting("1121", 4, "A", 40),
        *same_day,
        posting("131", 6, "A", 5),
    )
    assert tuples(
        shop.run(cash_forecast), "month(period_month)", "* EXCEPT (period_month)"
    ) == [
        (4, "actual", None, None, 40),
        (5, "actual", None, None, 100),
        (6, "forecast", 30, 10, 120),
        (8, "forecast", 0, 200, -80),
    ]


def test_fulfillment_sla(shop):
    def shipment(
        carrier: str | None, shipped_on: str | None, status: str = "fulfilled"
    ) -> dict:
        return {
            "carrier": carrier,
            "shipped_on": shipped_on and at(shipped_on),
            "status": status,
        }

    tied = [
        shipment("air", None, "received"),
        *(shipment(name, "2026-06-01 13:00") for name in ("post", "air")),
    ]
    shop.deliver(
        "order_versions",
        order(
            1, "2026-06-01 09:59", shipments=tied, completed_on=at("2026-06-02 09:00")
        ),
        order(2, "2026-06-01 23:00", shipments=[shipment("post", "2026-06-02 02:59")]),
        order(3, "2026-06-01 09:00", shipments=[shipment(None, "2026-06-02 09:00")]),
        order(4, "2026-06-17 00:00", status=None),
        order(5, "2026-06-16 23:59", status="finalized"),
        order(6, "2026-06-01", status="cancelled"),
    )
    assert tuples(shop.run(fulfillment_sla).drop("order_month")) == [
        ("post", 2, 1, 2, 2, 3.5, 0.5, 0.5, 24.0, 0, 0),
        ("unknown", 1, 0, 0, 0, 24.0, 0.0, 0.0, None, 0, 0),
        ("unshipped", 2, 0, 0, 0, None, 0.0, 0.0, None, 1, 0),
    ]


def test_promotion_roi(shop):
    shop.deliver(
        "order_versions",
        order(1, "2026-05-18 00:00", 40, total_discount=0),
        order(2, "2026-06-16 23:59", 60, total_discount=0),
        order(3, "2026-06-17 00:00", 900, total_discount=0),
        order(4, total=900, total_discount=None, coupon_code="A"),
        order(5, total=70, total_discount=30, coupon_code="A"),
        order(6, total=70, total_discount=20, coupon_code="A"),
        order(7, total=100, total_discount=10, total_tax=10),
    )
    assert tuples(shop.run(promotion_roi)) == [
        ("(none)", 1, 10, 90, 50.0, 3.0, 0),
        ("A", 2, 50, 140, 100.0, -0.2, 1),
    ]


def test_target_pacing(shop):
    shop.deliver(
        "config_rows", *({"branch": {"branch_code": code}} for code in ("B1", "B2"))
    )
    targets = [
        "2026-06-01|monthly||gmv|B1|||150",
        "2026-05-18|monthly||gmv|B1|||150",
        "2026-05-17|monthly||gmv|B1|||9",
    ]
    header = "Start|Cycle|Repeat until|Metric|Branch|Staff|Sku|Value"
    shop.deliver(
        "sheet_rows",
        *sheet("targets/1", "t", header, *targets, "2026-06-01|monthly||gmv|B2||TEA|9"),
    )
    days = enumerate(
        [
            "2026-05-31 23:59",
            "2026-06-01 00:00",
            "2026-06-17 23:59",
            "2026-06-18 00:00",
            None,
        ]
    )
    shop.deliver(
        "order_versions",
        *(order(n, day, 80, total_discount=5, branch_code="B1") for n, day in days),
    )
    with_target, without_target = tuples(shop.run(target_pacing))
    assert with_target[:3] == ("B1", 170, 300) and with_target[3:] == pytest.approx(
        (17 / 30, 1, 300, 10)
    )
    assert without_target == ("B2", 0, None, 0, None, 0, None)


def test_dim_products(shop):
    packs = [
        {"sku": "BOX", "pack_root_sku": "RL-1"},
        {"sku": "CRATE", "pack_root_sku": "BOX", "pack_quantity": 4},
    ]
    shop.deliver(
        "product_versions", {"product_id": 1, "brand": "ACME", "variants": packs}
    )
    shop.deliver(
        "product_versions", {"product_id": 2, "brand": " ", "variants": packs[1:]}
    )
    aliases = (
        {"sku_alias": {"sku": "CRATE", "base_sku": "RL-1", "units": units}}
        for units in (24, 99)
    )
    shop.deliver("config_rows", *listed("brand", {"acme": "Acme Ltd"}), *aliases)
    shop.deliver(
        "order_versions",
        order(
            1, status="cancelled", line_items=[line("RL-2"), line("RL-3"), line(None)]
        ),
    )
    lines = {"voucher_no": "a", "product_code": "SK-2"}, {
        "voucher_no": "b",
        "product_code": "SK-3",
        "is_promo": True,
    }
    shop.deliver("invoice_lines", *lines)
    assert tuples(shop.run(dim_products).drop("product_name", "category")) == [
        ("BOX", True, "Acme Ltd", "pack", "RL-1", 1, "SK-1"),
        ("CRATE", True, "Unknown", "manual", "RL-1", 24, "RL-1"),
        ("RL-2", False, "Unknown", "relisted", "SK-2", 1, "SK-2"),
        ("RL-3", False, "Unknown", "none", "RL-3", 1, "RL-3"),
    ]


def test_customer_term_lookup(shop):
    customers = (
        customer(7, phone="7"),
        customer(8, phone="(7)", email=" An@Shop.example"),
        customer(9, phone="+84 9*1"),
    )
    shop.deliver("customer_versions", *customers)
    terms = "'7', ' 7 ', 'cu8', 'an@shop.EXAMPLE', '8491', '091', 'CU', ' ', NULL"
    shop.spark.sql(f"SELECT explode(array({terms})) AS term").write.parquet(
        f"{shop.data_dir}/search_terms.parquet"
    )
    assert tuples(shop.run(customer_term_lookup).drop("full_name")) == [
        ("7", 7, "id", 2),
        ("7", 8, "phone", 2),
        ("8491", 9, "phone", 1),
        ("an@shop.EXAMPLE", 8, "email", 1),
        ("cu8", 8, "code", 1),
    ]
    assert shop.stored("customer_terms_unmatched") == [("091",), ("CU",)]
