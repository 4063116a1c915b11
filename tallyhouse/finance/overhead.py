"""Overhead costs from the ledger, pooled by month and allocated to fulfilled orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import money_total, ratio, total
from tallyhouse.functions.expressions import cols, first_label, literal, named_struct
from tallyhouse.model.lake import Lake
from tallyhouse.operators.intervals import find_interval_matches
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.matching import explode_prefixes
from tallyhouse.operators.picking import top_k_per_key, union_by_precedence
from tallyhouse.periods import DEFAULT_TODAY, month_start
from tallyhouse.sources.scratch import stage, stage_all
from tallyhouse.sources.settings import Settings
from tallyhouse.sources.tables import Warehouse
from tallyhouse.star.facts import FIRST_SHIPPED_AT

from .cogs import OPERATING_EXPENSE_ACCOUNT

# Credits against this account are period-closing entries and do not reduce cost.
CLOSING_ACCOUNT = "911"
# Gift costs are charged directly to their orders, so this account must be excluded from the pools.
PROMO_GOODS_ACCOUNT = "64214"
ESTIMATE_LOOKBACK_MONTHS = 3

POOL_KEY = ("pool", "base_metric")
IS_POOLED = "startswith(treatment, 'keep_')"
# The functions below require this column on `orders`: the order month if fulfilled, otherwise null.
OVERHEAD_MONTH = f"IF(status = 'completed' OR {FIRST_SHIPPED_AT} IS NOT NULL, order_month, NULL) AS overhead_month"


def _allocation_base(metric: str, revenue: str, order_count: str) -> str:
    return f"CASE {metric} WHEN 'net_revenue' THEN {revenue} WHEN 'order_count' THEN {order_count} END"


def compute_account_costs(journal: DataFrame, settings: Settings) -> DataFrame:
    """Return monthly cost per account, classified by longest prefix match on the classes valid in that month."""
    cost = f"sum(debit - IF(offset_account <> '{CLOSING_ACCOUNT}', credit, 0))"
    monthly = journal.groupBy("account", "period_month").agg(*cols(cost=cost))
    classes = settings.table("overhead_class").withColumnRenamed("account", "prefix")
    matches = find_interval_matches(
        explode_prefixes(monthly, "account"), classes, "period_month", on=["prefix"]
    )
    longest_prefix_first = ["length(prefix) DESC", "config_no"]
    classified = union_by_precedence(
        [matches, monthly], ["account", "period_month"], longest_prefix_first
    )
    return classified.select(*monthly.columns, "treatment", *POOL_KEY)


def build_monthly_pools(costs: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the `cost` and the orders' allocation base (`total_base`) for each pool and month with postings."""
    bases = orders.groupBy(*cols(period_month="overhead_month"))
    bases = bases.agg(*cols(revenue=money_total("net"), orders="count(*)"))
    pools = (
        costs.filter(IS_POOLED)
        .groupBy(*POOL_KEY, "period_month")
        .agg(*cols(cost="sum(cost)"))
    )
    total_base = f"coalesce({_allocation_base('base_metric', 'revenue', 'orders')}, 0)"
    return pools.join(bases, "period_month", "left").select(
        *cols(*POOL_KEY, "period_month", "cost", total_base=total_base)
    )


def with_overheads(orders: DataFrame, pools: DataFrame, today: date) -> DataFrame:
    """Add `overheads`, the order's allocated amount per pool, and `is_estimated`.

    The open month is not fully booked, so its orders use the average rate of the latest closed months. Rates are
    collected into one small array per month, so allocations are computed without shuffling or regrouping the orders.
    """
    open_month = literal(month_start(today))
    closed_pools = pools.filter(f"period_month < {open_month}")
    recent_pools = top_k_per_key(
        closed_pools, POOL_KEY, ["period_month DESC"], ESTIMATE_LOOKBACK_MONTHS
    ).groupBy(*POOL_KEY)
    estimates = recent_pools.agg(
        *cols(period_month=open_month, cost="sum(cost)", total_base="sum(total_base)")
    )
    rates = union_by_name(closed_pools, estimates.filter("total_base > 0")).groupBy(
        "period_month"
    )
    rates = stage(
        rates.agg(
            *cols(
                rates="sort_array(collect_list(struct(pool, base_metric, cost, total_base)))"
            )
        )
    )

    order_base = f"double({_allocation_base('r.base_metric', 'coalesce(net, 0)', '1')})"
    allocation = named_struct(
        pool="r.pool",
        base_metric="r.base_metric",
        amount=ratio(f"r.cost * {order_base}", "r.total_base"),
    )
    is_estimated = f"overhead_month >= {open_month}"
    with_rates = lookup_join(
        orders,
        rates,
        {f"IF({is_estimated}, {open_month}, overhead_month)": "period_month"},
    )
    return with_rates.select(
        *cols(
            "* EXCEPT (rates)",
            overheads=f"transform(rates, r -> {allocation})",
            is_estimated=is_estimated,
        )
    )


def overhead_shares(orders: DataFrame, pools: DataFrame, today: date) -> DataFrame:
    """Return overhead allocations with one row per order and pool."""
    allocations = with_overheads(orders, pools, today)
    return allocations.selectExpr(
        "order_id", "inline(overheads)", "is_estimated", "overhead_month"
    )


def compute_pool_residuals(
    pools: DataFrame, allocations: DataFrame, today: date
) -> DataFrame:
    """Return closed-month pools with a residual `amount`; `could_bear` flags a non-zero allocation base."""
    combined = union_by_name(
        pools, allocations.withColumnRenamed("overhead_month", "period_month")
    )
    closed_pools = combined.filter(
        f"period_month < {literal(month_start(today))}"
    ).groupBy(*POOL_KEY, "period_month")
    residual_amount = f"{total('cost')} - {total('amount')}"
    residuals = closed_pools.agg(
        *cols(amount=residual_amount, could_bear="NOT max(total_base) <=> 0")
    )
    return residuals.filter("abs(amount) > 1")


def overhead_findings(
    costs: DataFrame, pools: DataFrame, allocations: DataFrame, today: date
) -> DataFrame:
    """Return findings for accounting review: pool residuals, unclassified expense accounts and pooled gift costs."""
    residuals = compute_pool_residuals(pools, allocations, today)
    account_findings = {
        "account_without_class": f"startswith(account, '{OPERATING_EXPENSE_ACCOUNT}') AND treatment IS NULL",
        "promo_goods_in_pool": f"startswith(account, '{PROMO_GOODS_ACCOUNT}') AND {IS_POOLED}",
    }
    return union_by_name(
        residuals.selectExpr(
            "'pool_not_allocated' AS finding",
            "pool AS subject",
            "period_month",
            "amount",
        ),
        costs.select(
            *cols(
                "period_month",
                finding=first_label(account_findings),
                subject="account",
                amount="cost",
            )
        ),
    ).filter("finding IS NOT NULL")


def overhead_allocation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Allocate each month's overhead pools to its fulfilled orders; write the pools, allocations and findings."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    costs, orders = stage_all(
        compute_account_costs(lake.journal, lake.settings),
        lake.orders.selectExpr("order_id", "net", OVERHEAD_MONTH),
    )
    pools = warehouse.publish("overhead_pools", build_monthly_pools(costs, orders))
    allocations = warehouse.publish(
        "overhead_allocations", overhead_shares(orders, pools, today)
    )
    warehouse.publish(
        "overhead_findings", overhead_findings(costs, pools, allocations, today)
    )
    return allocations.drop("overhead_month")
