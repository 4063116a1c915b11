"""Fact tables at order, line, payment, shipment and return grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import date_key, hours_between, local_date, time_key
from tallyhouse.functions.expressions import cols, is_in
from tallyhouse.functions.text import UNKNOWN_KEY, member_key
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import (
    deduplicate_by_order_code,
    explode_order_lines,
    with_customer_scope,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.nested import unnest
from tallyhouse.quality.assertions import unique_key_check
from tallyhouse.sources.settings import Settings
from tallyhouse.sources.tables import Warehouse

from .channels import with_channel
from .geography import geography_key
from .statuses import payment_state, shipment_state
from .teams import get_valid_memberships, with_team

FIRST_SHIPPED_AT = "array_min(shipments.shipped_on)"
ATTRIBUTION_KEYS = {"channel_key": "channel_key", "team_key": "team_key"}


def line_discount_rate(line_col: str = "") -> str:
    """Return a SQL expression for a line's discount as a fraction of its list value; null unless it is discounted."""
    discount, price, quantity = (
        f"{line_col}.{field}" if line_col else field
        for field in ("discount", "price", "quantity")
    )
    return f"IF({discount} > 0 AND {price} > 0 AND {quantity} > 0, {discount} / ({price} * {quantity}), NULL)"


def build_attributed_orders(lake: Lake, memberships: DataFrame) -> DataFrame:
    """Return all orders enriched with their channel, sales scope and team."""
    return with_channel(with_team(lake.channel_orders, memberships), lake.settings)


def build_order_fact(
    scoped_orders: DataFrame, settings: Settings, **extra_columns: str
) -> DataFrame:
    """Build one row per order. As in the other fact builders, `extra_columns` maps added columns to SQL expressions."""
    columns = {
        "customer_key": member_key("customer_id", "is_known"),
        "branch_key": member_key(
            "branch_code", is_in("branch_code", settings.branch_names)
        ),
        "geography_key": geography_key("ship_to"),
        "date_key": date_key("order_date"),
        "time_key": time_key("created_on"),
        "gross_revenue": "gross",
        "net_revenue": "net",
        "first_shipped_at": FIRST_SHIPPED_AT,
        "hours_to_complete": hours_between("created_on", "completed_on"),
        **{
            flag: flag
            for flag in ("is_active", "scope_sales", "scope_retail", "scope_b2b")
        },
    }
    return scoped_orders.select(*cols("order_id", **{**columns, **extra_columns}))


def build_line_fact(orders: DataFrame, **extra_columns: str) -> DataFrame:
    """Build one row per order line."""
    return explode_order_lines(
        orders.select(*cols("*", geography_key=geography_key("ship_to")))
    ).select(
        *cols(
            "order_id",
            "line_pos",
            "geography_key",
            "sku",
            "quantity",
            "order_date",
            net_revenue="line_net",
            is_gift="amount = 0",
            discount_rate=f"try_cast({line_discount_rate()} AS DECIMAL(18,4))",
            **extra_columns,
        )
    )


def build_payment_fact(orders: DataFrame, **extra_columns: str) -> DataFrame:
    """Build one row per payment."""
    return unnest(orders, "payments", "payment", "payment_pos").select(
        *cols(
            "order_id",
            "payment_pos",
            "order_date",
            "payment.pay_method",
            "payment.amount",
        ),
        *cols(payment_state=payment_state("payment.status"), **extra_columns),
    )


def build_shipment_fact(orders: DataFrame, **extra_columns: str) -> DataFrame:
    """Build one row per shipment."""
    return unnest(orders, "shipments", "shipment", "shipment_pos").select(
        *cols(
            "order_id",
            "shipment_pos",
            "shipment.tracking_code",
            "shipment.carrier",
            shipment_state=shipment_state("shipment.status"),
            shipped_at="shipment.shipped_on",
            days_to_ship=f"datediff({local_date('shipment.shipped_on')}, order_date)",
            **extra_columns,
        )
    )


def build_return_fact(
    returns: DataFrame, orders: DataFrame, **extra_columns: str
) -> DataFrame:
    """Build one row per return, joined by `order_code` to its order, if any, and that order's `channel_key`."""
    order_lookup = deduplicate_by_order_code(orders).select(
        "order_code", "order_id", "source_code", "order_date", "channel_key"
    )
    return lookup_join(returns, order_lookup, "order_code").select(
        *cols(
            "return_id",
            "order_code",
            "order_id",
            "source_code",
            "order_date",
            "return_date",
            "status",
            "reason",
            "total_amount",
            days_to_return="datediff(return_date, order_date)",
            channel_key=f"coalesce(channel_key, {UNKNOWN_KEY})",
            **extra_columns,
        )
    )


def fact_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    attributed: bool = False,
) -> DataFrame:
    """Build the order fact: stable keys, revenue, timings and reporting scopes. In-scope orders may be inactive.

    With `attributed`, also read the team sheets and add foreign keys to `dim_channels` and `dim_teams`.
    """
    lake = Lake(spark, data_dir)
    orders = (
        build_attributed_orders(lake, get_valid_memberships(lake))
        if attributed
        else lake.channel_orders
    )
    attribution_keys = ATTRIBUTION_KEYS if attributed else {}
    fact = build_order_fact(
        with_customer_scope(orders, lake.customers), lake.settings, **attribution_keys
    )
    return (
        Warehouse(spark, out_dir)
        .publish("fact_orders", fact, unique_key_check("order_id"))
        .drop("geography_key")
    )


def fact_order_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    attributed: bool = False,
) -> DataFrame:
    """Build the line fact. Tax is only available per order, so it is deducted from each line pro rata.

    With `attributed`, each line inherits its order's foreign keys to `dim_channels` and `dim_teams`.
    """
    lake = Lake(spark, data_dir)
    orders = (
        build_attributed_orders(lake, get_valid_memberships(lake))
        if attributed
        else lake.orders
    )
    attribution_keys = ATTRIBUTION_KEYS if attributed else {}
    return (
        Warehouse(spark, out_dir)
        .publish("fact_order_lines", build_line_fact(orders, **attribution_keys))
        .drop("geography_key")
    )


def fact_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the payment fact, with canonical statuses."""
    return Warehouse(spark, out_dir).publish(
        "fact_payments", build_payment_fact(Lake(spark, data_dir).orders)
    )


def fact_shipments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the shipment fact, with canonical statuses and the days from order to dispatch."""
    return Warehouse(spark, out_dir).publish(
        "fact_shipments", build_shipment_fact(Lake(spark, data_dir).orders)
    )


def fact_returns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the return fact. Each return is attributed to its return date and to the original order's channel."""
    lake = Lake(spark, data_dir)
    fact = build_return_fact(lake.returns, with_channel(lake.orders, lake.settings))
    return Warehouse(spark, out_dir).publish("fact_returns", fact).drop("channel_key")
