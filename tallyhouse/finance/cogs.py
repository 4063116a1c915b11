"""Cost of goods sold (COGS), reconciled between the stock system and the sales ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import round_money_for_comparison, total
from tallyhouse.functions.dates import month_start_of
from tallyhouse.functions.expressions import cols, first_label
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import deduplicate_by_order_code
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.tables import Warehouse

IS_SALE_MOVE = "trans_type = 301 AND export_quantity > 0"
IS_RETURN_MOVE = "trans_type = 350 AND import_quantity > 0"
COGS_ACCOUNT = "632"
OPERATING_EXPENSE_ACCOUNT = "642"
HIGH_VARIANCE_THRESHOLD = 0.1

_STOCK_COST = "sum(issued) - coalesce(sum(returned), 0)"
# Prefer the stock cost when both are available, since it reflects the specific units issued.
PREFERRED_COST = "coalesce(stock_cost, ledger_cost)"
# SKUs that appear in an order only as gifts (zero-amount line items).
GIFT_SKUS = """array_except(
    filter(line_items, l -> l.amount <=> 0).sku, filter(line_items, l -> NOT l.amount <=> 0).sku) AS gift_skus"""


def _stock_move_costs(moves: DataFrame) -> DataFrame:
    return moves.filter(f"({IS_SALE_MOVE}) OR ({IS_RETURN_MOVE})").select(
        *cols(
            "document_code AS order_code",
            "sku",
            issued=f"IF({IS_SALE_MOVE}, cost_amount, NULL)",
            returned=f"IF({IS_RETURN_MOVE}, cost_amount, NULL)",
        )
    )


def compute_cogs(moves: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Return one row per order code and SKU that has a `stock_cost` (net of returns), a `ledger_cost` or both."""
    cogs_lines = invoice_lines.filter(
        f"NOT is_service AND startswith(cogs_account, '{COGS_ACCOUNT}')"
    )
    return (
        union_by_name(
            _stock_move_costs(moves),
            cogs_lines.selectExpr(
                "voucher_no AS order_code", "product_code AS sku", "cogs_amount"
            ),
        )
        .filter("order_code IS NOT NULL AND sku IS NOT NULL")
        .groupBy("order_code", "sku")
        .agg(*cols(stock_cost=_STOCK_COST, ledger_cost="sum(cogs_amount)"))
        .filter(f"{PREFERRED_COST} IS NOT NULL")
    )


def _explode_gift_skus(orders: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_by_order_code(orders).selectExpr(
        "order_code", "explode(gift_skus) AS sku", *columns
    )


def reconcile_costs(costs: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare stock and ledger costs, and add `promo_cost`: the stock cost of SKUs in the order's `GIFT_SKUS`."""
    excess_variance = round_money_for_comparison(
        f"abs(variance) - {HIGH_VARIANCE_THRESHOLD} * abs(ledger_cost)"
    )
    return costs.join(
        _explode_gift_skus(orders, "true AS is_gift"), ["order_code", "sku"], "left"
    ).select(
        *cols(
            *costs.columns,
            variance="stock_cost - ledger_cost",
            is_high=f"IF(ledger_cost <> 0, {excess_variance} > 0, NULL)",
            cost_source=first_label(
                {"ledger": "stock_cost IS NULL", "stock": "ledger_cost IS NULL"}, "both"
            ),
            promo_cost="IF(is_gift, stock_cost, NULL)",
        )
    )


def cogs_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile COGS per order and product; also write per-order totals and the gifts missing from the ledger."""
    lake = Lake(spark, data_dir, line_items=["sku", "amount"])
    warehouse = Warehouse(spark, out_dir)
    costs = compute_cogs(lake.moves, lake.invoice_lines)
    orders = lake.orders.selectExpr("*", GIFT_SKUS)
    reconciled = warehouse.publish(
        "cogs_reconciliation", reconcile_costs(costs, orders)
    )
    sum_aggs = {
        name: f"sum({name})"
        for name in ("stock_cost", "ledger_cost", "variance", "promo_cost")
    }
    ledger_keys = lake.invoice_lines.selectExpr(
        "voucher_no AS order_code", "product_code AS sku"
    ).distinct()
    warehouse.publish_all(
        order_cogs=reconciled.groupBy("order_code").agg(
            *cols(
                cogs=f"sum({PREFERRED_COST})",
                **sum_aggs,
                high_variances="count_if(is_high)",
            )
        ),
        unbooked_gifts=reconciled.filter("promo_cost IS NOT NULL")
        .select("order_code", "sku", "promo_cost")
        .join(ledger_keys, ["order_code", "sku"], "left_anti"),
    )
    return reconciled


def promo_goods_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly stock cost of gifts with the promotional goods expense booked in the ledger."""
    lake = Lake(spark, data_dir, line_items=["sku", "amount"])
    gifts = _explode_gift_skus(
        lake.orders.selectExpr("*", GIFT_SKUS), "order_month AS period_month"
    )
    costs = (
        _stock_move_costs(lake.moves)
        .groupBy("order_code", "sku")
        .agg(*cols(stock_cost=_STOCK_COST))
    )
    gift_costs = costs.join(gifts, ["order_code", "sku"])
    promo_lines = lake.invoice_lines.filter(
        f"startswith(cogs_account, '{OPERATING_EXPENSE_ACCOUNT}')"
    )
    combined = union_by_name(
        gift_costs,
        promo_lines.select(
            *cols("cogs_amount", period_month=month_start_of("posting_date"))
        ),
    )
    return combined.groupBy("period_month").agg(
        *cols(
            gifts="count(stock_cost)",
            gift_cost=total("stock_cost"),
            booked_cost=total("cogs_amount"),
            unbooked_cost="gift_cost - booked_cost",
        )
    )
