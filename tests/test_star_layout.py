from __future__ import annotations

from pyspark.sql import DataFrameWriter

from tallyhouse.plans.nightly import MONTHLY_FACTS, nightly_warehouse_build
from tallyhouse.sources.snapshots import SnapshotStore

from .shop import customer, line, order, sheet, tuples


def test_facts_share_one_shuffle_and_retain_orders_with_null_keys(shop, monkeypatch):
    order_fields = {
        "seller_email": "a@shop.example",
        "line_items": [line("A"), line(None)],
    }
    shop.deliver(
        "sheet_rows",
        *sheet(
            "team_members/1",
            "m",
            "Staff|Team|From|To",
            "a@shop.example|red|2026-03-05|",
        ),
    )
    shop.deliver("customer_versions", customer(4, group_code="WHOLESALE"))
    shop.deliver(
        "order_versions",
        *[order(1, "2026-03-05", 10, customer_id=4, **order_fields)] * 2,
        order(2, "2026-03-04", 20, customer_id=None, **order_fields),
        order(3, None, 30, customer_id=4, **order_fields),
        order(4, "2026-04-05", 40, customer_id=9, **order_fields) | {"order_id": None},
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        plans.append(
            (
                path.split("/")[-2],
                writer._df._jdf.queryExecution().executedPlan().toString(),
            )
        )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    shop.run(nightly_warehouse_build)
    assert {
        table for table, plan in plans if "Exchange" not in plan
    } >= MONTHLY_FACTS.keys()
    facts, lines, teams = map(
        SnapshotStore(shop.warehouse, "star").read,
        ("fact_orders", "fact_order_lines", "dim_teams"),
    )
    assert tuples(
        facts.join(teams, "team_key"), "total", "order_id", "team", "scope_b2b"
    ) == [
        (10, 1, "RED", True),
        (20, 2, "Unknown", False),
        (30, 3, "Unknown", True),
        (40, None, "RED", False),
    ]
    assert tuples(lines.join(teams, "team_key").groupBy("team").count()) == [
        ("RED", 4),
        ("Unknown", 4),
    ]
    assert len(facts.inputFiles()) == len(lines.inputFiles()) == 3
