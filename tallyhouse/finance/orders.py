"""Cost and profit per order. `order_code` is the only join key to stock, ledger, marketplace and returns data."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import (
    array_sum,
    money_total,
    ratio,
    round_money_for_comparison,
)
from tallyhouse.functions.expressions import (
    cols,
    non_null_elements,
    first_label,
    literal,
    named_struct,
)
from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import union_by_name
from tallyhouse.periods import DEFAULT_TODAY
from tallyhouse.quality.assertions import unique_key_check
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import stage, stage_all
from tallyhouse.sources.tables import Warehouse
from tallyhouse.star.discounts import with_discount_summary

from .cogs import PREFERRED_COST, GIFT_SKUS, compute_cogs, reconcile_costs
from .marketplace import (
    CHARGE_AGGREGATES,
    PLATFORM_FEES,
    SERVICE_FEES,
    TAXES,
    settlements,
)
from .overhead import (
    OVERHEAD_MONTH,
    compute_account_costs,
    build_monthly_pools,
    with_overheads,
)

GROSS_PROFIT = "double(net) - cogs"
CHANNEL_PROFIT = f"{GROSS_PROFIT} + coalesce(fees, 0)"
CHARGE_CATEGORIES = {
    "PLATFORM_FEE": (*PLATFORM_FEES, *SERVICE_FEES),
    "TAX": TAXES,
    "SHIPPING": ("shipping_net",),
}
_LEDGER_COLUMNS = ("order_id", "order_code", "net", "discount_amount")


class SharedCosts(NamedTuple):
    """Materialized DataFrames that a job reuses across cost reports to avoid recomputing them."""

    orders: DataFrame  # output of `costed_orders`
    goods: DataFrame  # output of `reconcile_costs`
    pools: DataFrame  # output of `build_monthly_pools`


def cogs_by_code(lake: Lake) -> DataFrame:
    """Return `cogs` amounts for `with_order_amounts`."""
    return compute_cogs(lake.moves, lake.invoice_lines).select(
        *cols("order_code", cogs=PREFERRED_COST)
    )


def fees_by_code(lake: Lake) -> DataFrame:
    """Return `fees` (negative) and `settlement` amounts for `with_order_amounts`."""
    fees = "platform_fees + service_fees + taxes"
    return settlements(lake.payouts).select(
        *cols("order_code", "settlement", fees=fees)
    )


def get_returns_by_code(lake: Lake) -> DataFrame:
    """Return the `returned` amount and `return_count` for `with_order_amounts`."""
    return lake.returns.select(
        *cols("order_code", returned="total_amount", return_count="1")
    )


def with_order_amounts(
    orders: DataFrame, *amount_dfs: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Sum amounts per `order_code` and join them to that code's lowest `order_id`; other orders get nulls.

    Order codes can be reused, so `among` (or `orders`, if it is omitted) must contain every order that shares a code.
    """
    order_keys = (orders if among is None else among).select("order_code", "order_id")
    combined = union_by_name(order_keys, *amount_dfs).filter("order_code IS NOT NULL")
    sum_aggs = {
        name: f"sum({name})"
        for name in combined.columns
        if name not in ("order_code", "order_id")
    }
    order_totals = (
        combined.groupBy("order_code")
        .agg(*cols(order_id="min(order_id)", **sum_aggs))
        .drop("order_code")
    )
    return orders.join(
        order_totals.dropna("all", subset=list(sum_aggs)), "order_id", "left"
    )


def with_subset_amounts(
    order_subset: DataFrame, lake: Lake, *amount_fns: Callable[[Lake], DataFrame]
) -> DataFrame:
    """Apply `with_order_amounts` to a subset of orders, aggregating only the rows that match their order codes."""
    filtered_lake = lake.about_codes_of(order_subset)
    return with_order_amounts(
        order_subset,
        *(fn(filtered_lake) for fn in amount_fns),
        among=filtered_lake.orders,
    )


def costed_orders(lake: Lake) -> DataFrame:
    """Return all orders with their COGS, fees, returns and the other columns that the cost reports need."""
    with_discounts = with_discount_summary(lake.orders, lake.settings)
    orders = with_discounts.selectExpr(
        *_LEDGER_COLUMNS, "customer_id", "is_active", OVERHEAD_MONTH
    )
    return with_order_amounts(
        orders,
        cogs_by_code(lake),
        fees_by_code(lake),
        get_returns_by_code(lake),
        among=lake.orders,
    )


def _with_all_costs(
    orders: DataFrame, amounts: DataFrame, pools: DataFrame, today: date
) -> DataFrame:
    return with_overheads(with_order_amounts(orders, amounts), pools, today)


def order_profits(
    lake: Lake, today: date, shared_costs: SharedCosts | None = None
) -> DataFrame:
    """Return one row per order with its gross, channel and fully loaded profit."""
    if shared_costs:
        with_costs = with_overheads(shared_costs.orders, shared_costs.pools, today)
    else:
        orders, amounts, account_costs = run_concurrently(
            lake.spark,
            lambda: stage(
                lake.orders.selectExpr("order_id", "order_code", "net", OVERHEAD_MONTH)
            ),
            lambda: stage(
                union_by_name(
                    cogs_by_code(lake), fees_by_code(lake), get_returns_by_code(lake)
                )
            ),
            lambda: stage(compute_account_costs(lake.journal, lake.settings)),
        )
        with_costs = _with_all_costs(
            orders, amounts, build_monthly_pools(account_costs, orders), today
        )
    overhead_amounts = non_null_elements("overheads.amount")
    return with_costs.select(
        *cols(
            "order_id",
            "net AS net_revenue",
            "cogs",
            coverage=first_label(
                {"missing": "cogs IS NULL", "zero_cost": "abs(cogs) < 1e-6"}, "covered"
            ),
            gross_profit=GROSS_PROFIT,
            fees="fees",
            channel_profit=CHANNEL_PROFIT,
            overhead=f"IF(size({overhead_amounts}) > 0, {array_sum(overhead_amounts, 'DOUBLE')}, NULL)",
            loaded_profit="channel_profit - overhead",
            return_amount="coalesce(returned, 0)",
        )
    )


def order_economics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Compute gross, channel and fully loaded profit per order. Returns are reported but not deducted."""
    economics = order_profits(Lake(spark, data_dir), today)
    return Warehouse(spark, out_dir).publish(
        "fact_order_economics", economics, unique_key_check("order_id")
    )


def compute_lifetime_profits(
    lake: Lake, shared_costs: SharedCosts | None = None
) -> DataFrame:
    """Return lifetime profit metrics for each customer with an active order."""
    if shared_costs:
        with_costs = shared_costs.orders
    else:
        with_costs = with_order_amounts(
            lake.orders,
            cogs_by_code(lake),
            fees_by_code(lake),
            get_returns_by_code(lake),
        )
    per_customer = with_costs.filter("is_active AND customer_id IS NOT NULL").groupBy(
        "customer_id"
    )
    return per_customer.agg(
        *cols(
            active_orders="count(*)",
            costed_orders="count(cogs)",
            coverage=ratio("costed_orders", "active_orders"),
            lifetime_gross_profit=f"sum({GROSS_PROFIT})",
            lifetime_contribution=f"sum({CHANNEL_PROFIT})",
            is_negative=f"{round_money_for_comparison('lifetime_contribution')} < 0",
            returned=money_total("returned"),
        )
    )


def customer_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each customer's lifetime profit over active orders with a known cost, and report cost coverage."""
    return compute_lifetime_profits(Lake(spark, data_dir).with_orders_at_hand())


def _cost_struct(
    cost_type: str, category: str, amount: str, is_estimated: str = "false"
) -> str:
    return named_struct(
        cost_type=cost_type,
        category=literal(category),
        amount=f"double({amount})",
        is_estimated=is_estimated,
    )


def build_order_costs(
    lake: Lake, today: date, shared_costs: SharedCosts | None = None
) -> DataFrame:
    """Return one row per order and cost type with a non-zero amount."""
    charges = lake.payouts.groupBy("order_code").agg(*cols(**CHARGE_AGGREGATES))
    if shared_costs:
        orders = shared_costs.orders.select(*_LEDGER_COLUMNS, "overhead_month")
        cogs = shared_costs.goods
        pools = shared_costs.pools
    else:
        orders, cogs, charges, account_costs = stage_all(
            with_discount_summary(lake.orders, lake.settings).selectExpr(
                *_LEDGER_COLUMNS, GIFT_SKUS, OVERHEAD_MONTH
            ),
            compute_cogs(lake.moves, lake.invoice_lines),
            charges,
            compute_account_costs(lake.journal, lake.settings),
        )
        cogs = reconcile_costs(cogs, orders)
        pools = build_monthly_pools(account_costs, orders)
    amounts = union_by_name(
        cogs.select(
            *cols("order_code", "promo_cost", cogs=f"greatest({PREFERRED_COST}, 0)")
        ),
        charges,
    )
    direct_costs = [
        _cost_struct("'cogs'", "COGS", "cogs"),
        _cost_struct("'promo_goods'", "PROMO_GOODS", "promo_cost"),
        _cost_struct("'discount'", "DISCOUNT", "discount_amount"),
        *(
            _cost_struct(literal(name), category, f"abs({name})")
            for category, names in CHARGE_CATEGORIES.items()
            for name in names
        ),
    ]
    pool_amount = array_sum(
        "filter(overheads, share -> share.pool <=> pool).amount", "DOUBLE"
    )
    pool_struct = _cost_struct(
        "concat('overhead_', pool)", "OVERHEAD", pool_amount, "is_estimated"
    )
    overhead_costs = f"transform(array_distinct(coalesce(overheads.pool, array())), pool -> {pool_struct})"
    with_costs = _with_all_costs(orders, amounts, pools, today).select(
        *cols("*", pooled=overhead_costs)
    )
    ledger = with_costs.selectExpr(
        "order_id", f"inline(concat(array({', '.join(direct_costs)}), pooled))"
    )
    return ledger.filter("amount <> 0")


def order_cost_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Publish all order costs as a long-format table, by cost type and category."""
    ledger = build_order_costs(
        Lake(spark, data_dir, line_items=["sku", "amount"]), today
    )
    return Warehouse(spark, out_dir).publish("fact_order_costs", ledger)
