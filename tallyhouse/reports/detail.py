"""Denormalized, nested order and customer records that serve a detail page with a single lookup."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.customers.benchmarks import benchmarks, get_rankable_customers
from tallyhouse.customers.preferences import (
    compute_buying_preferences,
    compute_sku_affinity,
)
from tallyhouse.customers.retention import status_timeline
from tallyhouse.customers.segments import SEGMENTS, build_customer_profile
from tallyhouse.finance.cogs import GIFT_SKUS, compute_cogs, reconcile_costs
from tallyhouse.finance.marketplace import IS_ORDER_ROW
from tallyhouse.finance.orders import (
    CHANNEL_PROFIT,
    GROSS_PROFIT,
    cogs_by_code,
    fees_by_code,
    build_order_costs,
    order_profits,
    get_returns_by_code,
    with_order_amounts,
)
from tallyhouse.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    array_sum,
    money_total,
    ratio,
    round_money_for_comparison,
)
from tallyhouse.functions.expressions import cols, non_null_elements, named_struct
from tallyhouse.functions.text import normal_email
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import (
    HEADER_COLUMNS,
    SOLD_LINE_FIELDS,
    deduplicate_by_order_code,
    explode_order_lines,
)
from tallyhouse.operators.joins import semi_join, lookup_join, union_by_name
from tallyhouse.operators.sequences import apply_skew_aware_window
from tallyhouse.periods import DEFAULT_TODAY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse
from tallyhouse.star.channels import with_channel
from tallyhouse.star.repricing import aggregate_export_orders, price_export_lines
from tallyhouse.workbooks.lists import validate_export_prices, filter_valid_rows

ORDERS_PER_PAGE = 1000


def _listed(element: str, order: str) -> str:
    """Return an aggregate expression that collects `element` into an array sorted by `order`."""
    return f"sort_array(collect_list({named_struct(place=order, element=element)})).element"


def _struct(*columns: str) -> str:
    return f"struct({', '.join(columns)})"


def order_records(lake: Lake) -> DataFrame:
    """Build one nested record per order. Child tables are aggregated per order first to avoid join fan-out."""
    lines = explode_order_lines(lake.orders).select(
        "order_id", "line_pos", "sku", "quantity", "amount"
    )
    lines = lookup_join(
        lines, lake.catalogue.select("sku", "product_name"), "sku"
    ).groupBy("order_id")
    lines = lines.agg(
        *cols(
            lines=_listed(
                _struct("sku", "product_name", "quantity", "amount"), "line_pos"
            )
        )
    )

    order_id_lookup = deduplicate_by_order_code(lake.orders).select(
        "order_code", "order_id"
    )
    returns_and_payouts = union_by_name(
        lake.returns.select(
            *cols("order_code", refund=_struct("return_id", "status", "total_amount"))
        ),
        lake.payouts.filter(IS_ORDER_ROW).select("order_code", "paid_amount"),
    )
    transactions = lookup_join(
        returns_and_payouts, order_id_lookup, "order_code", "inner"
    ).groupBy("order_id")
    transactions = transactions.agg(
        *cols(refunds="sort_array(collect_list(refund))", settlement="max(paid_amount)")
    )

    versions = lake.raw("order_versions").filter(
        "status IS NOT NULL AND modified_on IS NOT NULL"
    )
    statuses = versions.groupBy("order_id", "status").agg(
        *cols(since="min(modified_on)")
    )
    statuses = statuses.groupBy("order_id").agg(
        *cols(statuses=_listed("status", "since"))
    )

    paid = array_sum("filter(payments, p -> p.status = 'paid').amount")
    headers = lake.orders.select(*cols("order_id", "customer_id", paid=paid))
    records = lookup_join(
        headers, lake.customers.select("customer_id", "full_name"), "customer_id"
    )
    for child_df in (lines, transactions, statuses):
        records = records.join(child_df, "order_id", "left")
    return records.select(
        *cols(
            "order_id",
            "full_name AS customer_name",
            line_items="coalesce(lines, array())",
            paid="paid",
            order_returns="coalesce(refunds, array())",
            settlement="settlement",
            status_history="coalesce(statuses, array())",
        )
    )


def order_360(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one nested record per order: customer, lines, payments, returns, payout and status history.

    Arrays are not truncated, so all returns that reference an order must fit in a single row.
    """
    lake = Lake(
        spark, data_dir, line_items=SOLD_LINE_FIELDS, variants=["sku"]
    ).with_orders_at_hand("line_items", "payments")
    return Warehouse(spark, out_dir).publish("order_records", order_records(lake))


def build_finance_records(lake: Lake, today: date) -> DataFrame:
    """Build one finance record per order. Child tables are aggregated per order first to avoid join fan-out."""

    def cast_to_money(column: str) -> str:
        return f"CAST({round_money_for_comparison(column)} AS {MONEY_TOTAL_TYPE}) AS {column}"

    prices = filter_valid_rows(validate_export_prices(lake.raw("sheet_rows")))
    profits, costs, exports = run_concurrently(
        lake.spark,
        lambda: order_profits(lake, today).select(
            "order_id", "channel_profit", "loaded_profit"
        ),
        lambda: build_order_costs(lake, today),
        lambda: aggregate_export_orders(
            price_export_lines(lake.channel_orders, prices)
        ),
    )
    cost = _struct("category", "cost_type", cast_to_money("amount"), "is_estimated")
    costs = costs.groupBy("order_id").agg(
        *cols(costs=_listed(cost, _struct("category", "cost_type IS NULL")))
    )
    cogs = reconcile_costs(
        compute_cogs(lake.moves, lake.invoice_lines),
        lake.orders.selectExpr("*", GIFT_SKUS),
    )
    cogs = lookup_join(
        cogs,
        deduplicate_by_order_code(lake.orders).select("order_code", "order_id"),
        "order_code",
        "inner",
    )
    sku_cost = _struct(
        "sku",
        cast_to_money("stock_cost"),
        "ledger_cost",
        "cost_source",
        "promo_cost IS NOT NULL AS is_promo",
    )
    cogs = cogs.groupBy("order_id").agg(
        *cols(sku_costs=_listed(sku_cost, "promo_cost IS NOT NULL"))
    )

    records = with_channel(lake.orders, lake.settings)
    for child_df in (profits, costs, cogs, exports):
        records = records.join(child_df, "order_id", "left")
    sort_struct = named_struct(
        undated="s.shipped_on IS NULL", at="s.shipped_on", place="i", shipment="s"
    )
    return records.select(
        *cols(
            "order_id",
            "channel_name",
            "channel_profit",
            "loaded_profit",
            **{
                name: non_null_elements(name)
                for name in ("costs", "sku_costs", "payments")
            },
            shipments=f"sort_array(transform({non_null_elements('shipments')}, (s, i) -> {sort_struct})).shipment",
            is_repriced="unpriced_lines IS NOT NULL",
            effective_revenue=f"CAST(IF(is_repriced, revenue_with_vat, total) AS {MONEY_TOTAL_TYPE})",
            unpriced_lines="unpriced_lines",
        )
    )


def order_finance_record(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Publish one finance record per order: costs, cost per SKU, payments, shipments and repriced revenue."""
    lake = Lake(spark, data_dir, line_items=SOLD_LINE_FIELDS)
    orders = lake.orders.select(
        *HEADER_COLUMNS, "tags", "line_items", "discounts", "payments", "shipments"
    )
    lake = lake.with_staged(
        orders=orders, moves=lake.moves, invoice_lines=lake.invoice_lines
    )
    return Warehouse(spark, out_dir).publish(
        "order_finance_records", build_finance_records(lake, today)
    )


def paginate_order_history(costed_orders: DataFrame, page_size: int) -> DataFrame:
    """Paginate each customer's orders, newest first, with per-order margins and per-page totals."""
    base_cols = (
        "order_id",
        "order_code",
        "order_date",
        "status",
        "source_code",
        "channel_name",
        "total",
        "net",
        "cogs",
    )
    derived_cols = {
        "gross_profit": GROSS_PROFIT,
        "channel_profit": CHANNEL_PROFIT,
        "margin": ratio("gross_profit", "net"),
        "returned": "returned",
        "has_return": "return_count IS NOT NULL",
        "seller": normal_email("seller_email"),
        "carrier": f"get({non_null_elements('shipments.carrier')}, 0)",
        "pay_method": f"get({non_null_elements('payments.pay_method')}, 0)",
    }
    orders = costed_orders.filter("customer_id IS NOT NULL")
    orders = stage(
        orders.select(
            *cols("customer_id", "created_on", "is_active", *base_cols, **derived_cols)
        )
    )
    newest_first = ["created_on DESC", "order_id DESC"]
    day_bucket = "struct(order_date IS NULL, -unix_date(order_date))"
    ranked = apply_skew_aware_window(
        orders, ["customer_id"], newest_first, day_bucket, running={"place": "1"}
    )
    return ranked.groupBy(
        *cols("customer_id", page=f"(place - 1) DIV {int(page_size)} + 1")
    ).agg(
        *cols(
            orders=_listed(_struct(*base_cols, *derived_cols), "place"),
            costed_orders="count_if(is_active AND cogs IS NOT NULL)",
            gross_profit="sum(gross_profit) FILTER (WHERE is_active)",
            contribution="sum(channel_profit) FILTER (WHERE is_active)",
            returned=money_total("returned", "is_active"),
        )
    )


def _aggregate_customer_history(pages: DataFrame) -> DataFrame:
    totals = {
        name: f"sum({name})"
        for name in ("costed_orders", "gross_profit", "contribution")
    }
    economics = named_struct(**totals, returned=money_total("returned"))
    return pages.groupBy("customer_id").agg(
        *cols(economics=economics, pages="count(*)")
    )


def customer_360(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    page_size: int = ORDERS_PER_PAGE,
) -> DataFrame:
    """Publish nested customer records: profile, value, behaviour, benchmarks, timeline and order history.

    The walk-in customer has too many orders for one row, so the key is (`customer_id`, `page`). Page 1 holds every
    section and the newest orders, and is the only page for nearly all customers. Later pages hold only older orders.
    """
    fields = {
        "line_items": SOLD_LINE_FIELDS,
        "payments": ["pay_method"],
        "shipments": ["carrier"],
        "variants": ["sku"],
    }
    lake = Lake(spark, data_dir, **fields)
    lake = lake.with_staged(
        orders=lake.orders.select(
            *HEADER_COLUMNS,
            "seller_email",
            "tags",
            "line_items",
            "payments",
            "shipments",
        ),
        customers=lake.customers.drop("contacts", "notes"),
    )
    costed_orders = with_order_amounts(
        lake.orders, cogs_by_code(lake), fees_by_code(lake), get_returns_by_code(lake)
    )
    preferences = compute_buying_preferences(
        lake.channel_orders, lake.catalogue, lake.settings
    )
    pages, ranks, preferences, profile = run_concurrently(
        spark,
        lambda: stage(
            paginate_order_history(
                with_channel(costed_orders, lake.settings), page_size
            )
        ),
        lambda: stage(benchmarks(get_rankable_customers(lake)).drop("value_group")),
        lambda: stage(
            preferences.join(compute_sku_affinity(lake.orders), "customer_id", "left")
        ),
        lambda: stage(build_customer_profile(lake.customers, lake.orders, today)),
    )
    timeline = status_timeline(profile.filter("order_count > 0"), today).groupBy(
        "customer_id"
    )
    section_dfs = (
        preferences,
        ranks.select(*cols("customer_id", benchmarks=_struct(*ranks.columns[1:]))),
        timeline.agg(
            *cols(
                timeline=_listed(
                    _struct("month_end", "status", "is_new", "purchase_signal"),
                    "month_end",
                )
            )
        ),
        _aggregate_customer_history(pages),
        pages.filter("page = 1").select("customer_id", "orders"),
    )
    for section_df in section_dfs:
        profile = profile.join(section_df, "customer_id", "left")
    identity_cols = (
        "customer_code",
        "full_name",
        "normal_phone",
        "normal_email",
        "customer_type",
        "group_code",
    )
    behaviour_cols = (
        "recency_days",
        "gap_days",
        "next_date",
        "purchase_signal",
        "discount_share",
        "cancel_rate",
    )
    records = profile.select(
        *cols(
            "customer_id",
            page="1L",
            profile=_struct(
                *identity_cols, "loyalty_points", "created_on", "tags", "addresses"
            ),
            value=_struct(
                "first_date", "last_date", "order_count", "lifetime_value", *SEGMENTS
            ),
            economics="economics",
            behaviour=_struct(*behaviour_cols, *preferences.columns[1:]),
            benchmarks="benchmarks",
            status_timeline="coalesce(timeline, array())",
            order_history="coalesce(orders, array())",
            history_pages="coalesce(pages, 0)",
        )
    )
    later_pages = pages.filter("page > 1").selectExpr(
        "customer_id", "page", "orders AS order_history"
    )
    overflow_records = semi_join(later_pages, lake.customers, "customer_id")
    return Warehouse(spark, out_dir).publish(
        "customer_records", union_by_name(records, overflow_records)
    )
