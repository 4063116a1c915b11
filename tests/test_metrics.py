from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.metrics.definitions import METRICS
from tallyhouse.metrics.evaluate import run_windowed_sql
from tallyhouse.metrics.extracts import (
    channel_period_comparison,
    report_metric_extracts,
)
from tallyhouse.metrics.windows import resolve_reporting_window
from tallyhouse.model.lake import Lake

from .shop import at, entity, order, sheet, tuples


def test_all_governed_metrics_match_expected_values(shop):
    shop.deliver("customer_versions", {"customer_id": 1}, {"customer_id": 2})
    shop.deliver(
        "order_versions",
        order(1, "2026-03-01"),
        order(2, "2026-04-02", 330, total_tax=30, total_discount=70),
        order(3, "2026-04-05", 100, total_discount=0, customer_id=2),
        order(4, "2026-04-06", status="draft", customer_id=2),
        order(5, "2026-04-06", source_code="internal"),
        order(6, "2026-04-11"),
    )
    stock_move = {
        "document_code": "SO2",
        "sku": "A",
        "trans_type": 301,
        "export_quantity": 1.0,
        "cost_amount": 120.0,
    }
    shop.deliver("stock_moves", stock_move)
    shop.deliver(
        "payout_rows", {"order_code": "SO2", "row_kind": "order", "fixed_fee": -30}
    )
    order_return = entity(
        "order_return",
        "r",
        order_code="SO1",
        status="returned",
        issued_on="2026-04-03T00:00:00Z",
    )
    shop.deliver("entity_log", order_return)
    shop.deliver(
        "sheet_rows",
        *sheet(
            "targets/1", "t", "Start|Cycle|Metric|Value", "2026-04-01|monthly|gmv|1000"
        ),
    )

    result_df = shop.run(
        report_metric_extracts,
        today=date(2026, 4, 10),
        metrics=list(METRICS),
        windows=["mtd"],
    )
    assert result_df.toArrow().to_pylist() == [
        {
            **{"window_name": "mtd", "last_order_at": at("2026-04-06")},
            **{
                "net_sales": 400,
                "gross_revenue": 500,
                "discount_amount": 70,
                "aov": 200,
                "discount_rate": 0.14,
            },
            **{
                "orders_count": 3,
                "active_orders_count": 2,
                "cancelled_orders": 1,
                "return_count": 1,
            },
            **{
                "gmv_target": 1000,
                "gmv_month_end_forecast": 1500,
                "gmv_pace_index": 1.5,
            },
            **{
                "gmv_required_daily_run_rate": 25,
                "new_customers": 1,
                "new_customer_orders": 1,
            },
            **{"returning_customers": 1, "returning_customer_orders": 2},
            **{"net_sales_returning_customers": 300, "returning_share": 0.75},
            **{"gross_profit": 180, "channel_net_profit": 150, "gross_margin_pct": 60},
            **{
                "net_sales_with_cogs": 300,
                "orders_with_cogs": 1,
                "cogs_coverage_pct": 50,
            },
        }
    ]
    assert shop.stored("metric_extracts", "window_start", "window_end") == [
        (date(2026, 4, 1), date(2026, 4, 10))
    ]


def test_empty_window_returns_zero_sums_and_null_ratios_and_target(shop):
    metrics = [
        "net_sales",
        "aov",
        "discount_rate",
        "gmv_required_daily_run_rate",
        "gross_profit",
    ]
    assert tuples(
        shop.run(report_metric_extracts, metrics=metrics, windows=["wtd"])
    ) == [("wtd", 0, 0, None, None, None)]


@pytest.mark.parametrize(
    "options", [{"metrics": ["happiness"]}, {"windows": ["last_0_days"]}]
)
def test_rejects_unknown_metrics_and_windows(shop, options):
    with pytest.raises(ValueError, match="unknown"):
        shop.run(report_metric_extracts, **options)


def test_period_comparison_excludes_channels_with_only_cancelled_orders(shop):
    shop.deliver(
        "config_rows",
        {"order_source": {"source_code": "chat", "channel_format": "Social"}},
    )
    shop.deliver(
        "order_versions",
        order(1, "2026-06-09"),
        order(2, "2026-06-16", source_code="chat", status="cancelled"),
    )
    assert tuples(
        shop.run(channel_period_comparison), "source_code", "net_sales", "sales_change"
    ) == [("web", 0, -1)]


def test_custom_sql_binds_window_parameters_and_latest_order_versions(shop):
    shop.deliver(
        "order_versions",
        order(1, "2026-06-16", 5),
        order(1, "2026-06-16", 7),
        order(2, "2026-06-14"),
    )
    query = "SELECT sum(net) FROM {orders} WHERE scope_sales AND order_date BETWEEN :window_start AND :window_end"
    today = date(2026, 6, 17)
    assert tuples(
        run_windowed_sql(
            Lake(shop.spark, shop.data_dir),
            query,
            resolve_reporting_window("wtd", today),
            today,
        )
    ) == [(7,)]
