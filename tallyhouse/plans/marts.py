"""Full nightly build of the star schema and the customer, product and finance marts from the same current records."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.customers.actions import build_action_queue
from tallyhouse.customers.benchmarks import benchmarks, get_rankable_customers
from tallyhouse.customers.cohorts import (
    build_entry_attributes,
    compute_cohort_retention,
)
from tallyhouse.customers.metrics import customer_metrics, build_purchase_history
from tallyhouse.customers.preferences import FIRST_SOURCE, compute_buying_preferences
from tallyhouse.customers.retention import count_month_end_statuses, status_timeline
from tallyhouse.customers.segments import SEGMENTS, build_customer_profile
from tallyhouse.customers.supply import get_consumable_lines, build_replenishment_queue
from tallyhouse.finance.accounts import get_classified_balances
from tallyhouse.finance.budget import compare_budget
from tallyhouse.finance.cash import (
    extract_cash_flows,
    aggregate_monthly_flows,
    project_cash_balances,
)
from tallyhouse.finance.cogs import GIFT_SKUS, compute_cogs, reconcile_costs
from tallyhouse.finance.marketplace import settlements
from tallyhouse.finance.orders import (
    SharedCosts,
    costed_orders,
    compute_lifetime_profits,
    build_order_costs,
    order_profits,
)
from tallyhouse.finance.overhead import (
    OVERHEAD_MONTH,
    compute_account_costs,
    build_monthly_pools,
    overhead_shares,
    compute_pool_residuals,
)
from tallyhouse.finance.products import ECONOMICS_COLUMNS, compute_sku_economics
from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import union_by_name
from tallyhouse.periods import DEFAULT_TODAY
from tallyhouse.products.health import (
    HEALTH_COLUMNS,
    clearance_targets,
    recommend_product_actions,
    compute_product_health,
)
from tallyhouse.products.prices import build_price_intervals, extract_price_observations
from tallyhouse.products.returns import allocate_refunds, join_returns_to_orders
from tallyhouse.products.sales import (
    with_monthly_share_metrics,
    aggregate_monthly_sku_sales,
)
from tallyhouse.products.stock import build_balance_intervals, compute_stock_health
from tallyhouse.quality.assertions import require_no_violations
from tallyhouse.quality.marts import MartSpec, summarize_marts, require_key_integrity
from tallyhouse.session import (
    release_freed_memory,
    build_concurrent_session,
    run_concurrently,
)
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.snapshots import SnapshotStore
from tallyhouse.sources.tables import Warehouse
from tallyhouse.star.teams import get_valid_memberships

from .nightly import STAR, with_merged_orders, write_star_schema

logger = logging.getLogger(__name__)

_CUSTOMER_REFERENCES = {"customer_id": "dim_customers"}
_PRODUCT_REFERENCES = {"sku": "dim_products"}
# Each mart stores the output of the job with the same name.
MARTS = {
    "fact_orders": STAR["fact_orders"]._replace(amount="net_revenue"),
    "fact_order_lines": STAR["fact_order_lines"]._replace(amount="net_revenue"),
    "return_allocation": MartSpec(("return_id", "sku"), "refund", _PRODUCT_REFERENCES),
    "customer_metrics_refresh": MartSpec(("customer_id",), "lifetime_value"),
    "customer_segments": MartSpec(("customer_id",), refers_to=_CUSTOMER_REFERENCES),
    "customer_preferences": MartSpec(("customer_id",)),
    "customer_benchmarks": MartSpec(("customer_id",), refers_to=_CUSTOMER_REFERENCES),
    "customer_status_snapshots": MartSpec(
        ("customer_id", "month_end"), refers_to=_CUSTOMER_REFERENCES
    ),
    "cohort_retention": MartSpec(
        ("axis", "cohort", "period_kind", "period_label"), "revenue"
    ),
    "retention_waterfall": MartSpec(
        ("month_end", "status", "value_group"), "customer_count"
    ),
    "customer_action_queue": MartSpec(
        ("customer_id",), "value_at_stake", _CUSTOMER_REFERENCES
    ),
    "supply_reorder_queue": MartSpec(
        ("customer_id", "base_sku"), refers_to=_CUSTOMER_REFERENCES
    ),
    "sku_sales_monthly": MartSpec(
        ("sku", "sale_month"), "net_revenue", _PRODUCT_REFERENCES
    ),
    "sku_economics_monthly": MartSpec(
        ("sku", "sale_month"), "cogs", _PRODUCT_REFERENCES
    ),
    "inventory_health": MartSpec(
        ("sku", "branch_code"), "stock_value", _PRODUCT_REFERENCES
    ),
    "product_health_classes": MartSpec(("sku",), "stock_value", _PRODUCT_REFERENCES),
    "product_action_queue": MartSpec(("sku",), "value_at_stake", _PRODUCT_REFERENCES),
    "deadstock_target_queue": MartSpec(
        ("sku", "customer_id"), "quantity", _PRODUCT_REFERENCES | _CUSTOMER_REFERENCES
    ),
    "price_history": MartSpec(("sku", "price_list", "valid_from")),
    "stock_balance_intervals": MartSpec(("sku", "branch_code", "valid_from")),
    "cogs_reconciliation": MartSpec(("order_code", "sku"), "stock_cost"),
    "marketplace_settlement": MartSpec(("order_code",), "settlement"),
    "overhead_allocation": MartSpec(("order_id", "pool", "base_metric"), "amount"),
    "order_cost_ledger": MartSpec(("order_id", "cost_type"), "amount"),
    "order_economics": MartSpec(("order_id",), "channel_profit"),
    "customer_economics": MartSpec(("customer_id",), "lifetime_contribution"),
    "account_balances_monthly": MartSpec(("account", "period_month"), "debit"),
    "cash_flow_statement": MartSpec(
        ("period_month", "cash_line", "is_internal"), "inflow"
    ),
    "budget_vs_actual": MartSpec(("period_month", "direction", "item"), "actual"),
    "cash_forecast": MartSpec(("period_month",)),
}

# Some marts materialize intermediate results, so each is built by a callable and several can run concurrently.
MartBuilders = dict[str, Callable[[], DataFrame]]
# Enough to keep cores busy between one mart's stages. More would only queue for cores while using driver memory.
MAX_CONCURRENT_MARTS = 4


def _customer_mart_builders(
    lake: Lake, profile: DataFrame, history: DataFrame, today: date
) -> MartBuilders:
    entry_attributes = build_entry_attributes(
        lake.sales_orders, lake.retail_customer_ids, lake.catalogue
    )
    return {
        "customer_metrics_refresh": lambda: customer_metrics(history, today),
        "customer_segments": lambda: profile.select("customer_id", *SEGMENTS),
        "customer_preferences": lambda: compute_buying_preferences(
            lake.channel_orders, lake.catalogue, lake.settings
        ),
        "customer_benchmarks": lambda: benchmarks(
            get_rankable_customers(lake, history)
        ),
        "customer_status_snapshots": lambda: status_timeline(
            profile.filter("order_count > 0"), today
        ),
        "cohort_retention": lambda: compute_cohort_retention(
            entry_attributes, lake.sales_orders
        ),
        "retention_waterfall": lambda: count_month_end_statuses(lake, today),
        "customer_action_queue": lambda: build_action_queue(
            lake, today, history=history
        ),
        "supply_reorder_queue": lambda: build_replenishment_queue(
            get_consumable_lines(lake), lake.retail_customer_ids, today
        ),
    }


def _product_mart_builders(
    lake: Lake, profile: DataFrame, monthly_sales: DataFrame, health: DataFrame
) -> MartBuilders:
    economics = compute_sku_economics(
        monthly_sales, lake.catalogue, lake.invoice_lines, lake.moves, lake.settings
    )
    return {
        "return_allocation": lambda: allocate_refunds(
            join_returns_to_orders(lake.returns, lake.orders)
        ).drop("reason"),
        "sku_sales_monthly": lambda: with_monthly_share_metrics(monthly_sales),
        "sku_economics_monthly": lambda: economics.select(*ECONOMICS_COLUMNS),
        "inventory_health": lambda: compute_stock_health(lake.catalogue, monthly_sales),
        "product_health_classes": lambda: health.select(*HEALTH_COLUMNS),
        "product_action_queue": lambda: recommend_product_actions(health),
        "deadstock_target_queue": lambda: clearance_targets(
            health, lake.orders, profile
        ),
        "price_history": lambda: build_price_intervals(
            extract_price_observations(lake.raw("product_versions"))
        ),
        "stock_balance_intervals": lambda: build_balance_intervals(lake.moves),
    }


def _finance_mart_builders(lake: Lake, costs: SharedCosts, today: date) -> MartBuilders:
    cash_flows = extract_cash_flows(lake.journal, lake.settings)
    return {
        "marketplace_settlement": lambda: settlements(lake.payouts),
        "overhead_allocation": lambda: overhead_shares(
            costs.orders, costs.pools, today
        ),
        "order_cost_ledger": lambda: build_order_costs(lake, today, costs),
        "order_economics": lambda: order_profits(lake, today, costs),
        "customer_economics": lambda: compute_lifetime_profits(lake, costs),
        "account_balances_monthly": lambda: get_classified_balances(lake),
        "cash_flow_statement": lambda: aggregate_monthly_flows(cash_flows),
        "budget_vs_actual": lambda: compare_budget(cash_flows, lake.settings),
        "cash_forecast": lambda: project_cash_balances(lake),
    }


def _require_allocated_pools(
    pools: DataFrame, allocations: DataFrame, today: date
) -> None:
    residuals = stage(compute_pool_residuals(pools, allocations, today))
    require_no_violations(
        residuals.filter("could_bear"),
        "overhead allocations that add up to their pools",
    )
    if unallocated_count := residuals.count():
        logger.warning(
            "%d monthly overhead pools had no fulfilled order to bear them",
            unallocated_count,
        )


def _summarize_published_marts(snapshots: SnapshotStore) -> DataFrame:
    """Read the published marts in batches and return the combined output of `summarize_marts`."""
    batches = (
        {mart: snapshots.read(mart) for mart in marts}
        for marts in batched(MARTS, MAX_CONCURRENT_MARTS)
    )
    return union_by_name(
        *(stage(summarize_marts(batch, MARTS, "DOUBLE")) for batch in batches)
    )


def nightly_marts_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    full_refresh: bool = False,
) -> DataFrame:
    """Build, validate and publish the star schema and all marts as one snapshot; return their row counts and totals.

    The current records of each feed are staged, as are the customer and cost metrics shared between marts. If validation
    fails or the run is interrupted, readers of the "marts" `SnapshotStore` continue to see the previous snapshot.
    """
    warehouse = Warehouse(spark, out_dir)
    session = build_concurrent_session(spark)
    snapshots = SnapshotStore(Warehouse(session, warehouse.root), "marts")
    lake = with_merged_orders(Lake(session, data_dir), snapshots.tables, full_refresh)
    views = (
        "customers",
        "catalogue",
        "returns",
        "moves",
        "invoice_lines",
        "payouts",
        "journal",
    )
    lake = lake.with_staged(**{view: getattr(lake, view) for view in views})
    fulfilled_orders = lake.orders.selectExpr("net", OVERHEAD_MONTH)
    fingerprints = write_star_schema(
        lake, stage(get_valid_memberships(lake)), snapshots, today, full_refresh
    )
    reconciled_costs = reconcile_costs(
        compute_cogs(lake.moves, lake.invoice_lines),
        lake.orders.selectExpr("*", GIFT_SKUS),
    )
    monthly_sales, health, profile, history, orders_with_costs, cogs, pools = (
        run_concurrently(
            session,
            lambda: stage(aggregate_monthly_sku_sales(lake.sales_orders, today)),
            lambda: stage(compute_product_health(lake, today)),
            lambda: stage(build_customer_profile(lake.customers, lake.orders, today)),
            lambda: stage(
                build_purchase_history(lake.orders, first_source=FIRST_SOURCE)
            ),
            lambda: stage(costed_orders(lake)),
            lambda: snapshots.tables.publish("cogs_reconciliation", reconciled_costs),
            lambda: stage(
                build_monthly_pools(
                    compute_account_costs(lake.journal, lake.settings), fulfilled_orders
                )
            ),
            at_most=MAX_CONCURRENT_MARTS,
        )
    )
    release_freed_memory(session)
    builders = _customer_mart_builders(
        lake, profile, history, today
    ) | _product_mart_builders(lake, profile, monthly_sales, health)
    builders |= _finance_mart_builders(
        lake, SharedCosts(orders_with_costs, cogs, pools), today
    )

    def write_mart(mart: str) -> DataFrame:
        df = snapshots.tables.publish(mart, builders[mart]())
        release_freed_memory(session)
        return df

    write_tasks = (partial(write_mart, mart) for mart in builders)
    written_marts = dict(
        zip(
            builders,
            run_concurrently(session, *write_tasks, at_most=MAX_CONCURRENT_MARTS),
        ),
        cogs_reconciliation=cogs,
    )
    extra_keys = {
        "fact_orders": (),
        "fact_returns": (),
        "dim_customers": _CUSTOMER_REFERENCES,
        "dim_products": _PRODUCT_REFERENCES,
    }
    referenced_marts = {
        mart: snapshots.tables.read(mart).select(*STAR[mart].key, *columns)
        for mart, columns in extra_keys.items()
    }
    run_concurrently(
        session,
        lambda: require_key_integrity(written_marts | referenced_marts, STAR | MARTS),
        lambda: _require_allocated_pools(
            pools, written_marts["overhead_allocation"], today
        ),
    )
    snapshots.publish(today, STAR | MARTS, months=fingerprints)
    release_freed_memory(session)
    return _summarize_published_marts(SnapshotStore(warehouse, "marts"))
