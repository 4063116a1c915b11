from __future__ import annotations

import csv
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.functions.text import hash_fraction
from tallyhouse.products.health import HOLDOUT_SHARE, deadstock_target_queue
from tallyhouse.products.prices import price_history
from tallyhouse.products.returns import return_allocation
from tallyhouse.products.sales import product_movers, sku_sales_monthly

from .shop import at, entity, line, order, tuples


def make_product_snapshot(day: int, **prices: int) -> dict:
    variants = [
        {"sku": sku, "prices": [{"price_list": "SHOP", "price": price}]}
        for sku, price in prices.items()
    ]
    return {
        "product_id": 1,
        "ingest_method": "daily_capture",
        "observed_at": at(f"2026-06-0{day}"),
        "variants": variants,
    }


def test_price_history_opens_interval_for_reverted_price_and_closes_delisted_sku(shop):
    shop.deliver(
        "product_versions",
        make_product_snapshot(1, A=40, B=9),
        make_product_snapshot(2, A=40, B=9),
        make_product_snapshot(3, A=50),
        make_product_snapshot(4, A=40),
    )
    assert tuples(
        shop.run(price_history), "sku", "valid_from", "valid_to", "price_change"
    ) == [
        ("A", at("2026-06-01"), at("2026-06-03"), None),
        ("A", at("2026-06-03"), at("2026-06-04"), 0.25),
        ("A", at("2026-06-04"), None, pytest.approx(-0.2)),
        ("B", at("2026-06-01"), at("2026-06-02"), None),
    ]


def test_refund_just_below_half_a_cent_rounds_down(shop):
    lines = [
        line("A", Decimal("4999999.99")),
        line("B", Decimal("5000000.01")),
        line("GIFT", 0),
    ]
    shop.deliver("order_versions", order(1, line_items=lines))
    shop.deliver(
        "entity_log", entity("order_return", "r", order_code="SO1", total_amount="0.01")
    )
    assert tuples(shop.run(return_allocation), "sku", "refund") == [
        ("A", 0),
        ("B", Decimal("0.01")),
    ]


def test_flags_only_inactive_skus_ranked_outside_top_200_as_slow(shop):
    best_sellers = [line(f"TOP{n}", 1000 + n) for n in range(199)]
    old_order = order(
        1,
        "2026-05-01",
        line_items=[
            *best_sellers,
            line("TIED1", 50),
            line("TIED2", 50),
            line("SLOW", 49),
        ],
    )
    shop.deliver(
        "order_versions",
        old_order,
        order(2, "2026-05-17", line_items=[line("RECENT", 1)]),
    )
    assert tuples(shop.run(sku_sales_monthly).filter("is_slow"), "sku") == [("SLOW",)]


def test_order_with_updated_date_counts_only_on_new_date(shop):
    order_fields = {"line_items": [line("A")]}
    shop.deliver(
        "order_versions",
        order(1, "2026-05-01", **order_fields),
        order(5, "2026-06-01", **order_fields),
    )
    shop.deliver(
        "order_versions",
        order(9, "2026-06-01", **order_fields),
        order(9, "2020-01-01", **order_fields),
    )
    shop.deliver(
        "order_versions",
        order(0, "2020-01-01", **order_fields),
        order(0, "2026-06-16 23:59", **order_fields),
    )
    assert tuples(
        shop.run(product_movers, today=date(2026, 6, 17)),
        "recent_revenue",
        "prior_revenue",
    ) == [(200, 100)]


def test_holdout_rate_is_about_20_percent(spark):
    holdout_rate_df = spark.range(5000).selectExpr(
        f"avg(int({hash_fraction('id % 7', 'id')} < {HOLDOUT_SHARE}))"
    )
    assert 0.18 < holdout_rate_df.first()[0] < 0.22


def test_marketplace_export_is_ranked_and_excludes_holdout(
    spark, sample_dir, warehouse
):
    queue = deadstock_target_queue(spark, sample_dir, warehouse.root)
    part_files = sorted(
        Path(warehouse.latest_export("clearance_marketplace_list")).glob("*.csv")
    )
    exported_rows = [
        (row["sku"], int(row["target_rank"]))
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert exported_rows
    assert exported_rows == tuples(
        queue.filter("route = 'marketplace' AND NOT is_holdout"), "sku", "target_rank"
    )
