"""Current orders, their revenue measures, reporting scopes and line items. Prices include tax."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.arithmetic import MONEY_TYPE
from tallyhouse.functions.dates import local_date, month_start_of
from tallyhouse.functions.expressions import cols, is_true, literal, map_lookup, is_in
from tallyhouse.operators.joins import lookup_join, filter_by_key_range
from tallyhouse.operators.nested import unnest
from tallyhouse.operators.picking import first_per_key
from tallyhouse.periods import Period, end_of_day, start_of_day
from tallyhouse.sources.settings import Settings

from .versions import LATEST_VERSION_ORDER

NON_SALES_FORMATS = ("System", "CrossBorder", "Other")
BUSINESS_CUSTOMER_TYPES = ("WHOLESALE", "PARTNER")

ORDER_SORT_COLUMNS = ("created_on", "order_id")
ORDER_SORT_KEY = "struct(created_on, order_id)"
NOT_CANCELLED = "status IS DISTINCT FROM 'cancelled'"
SOLD_LINE_FIELDS = ("sku", "quantity", "amount")
IS_PAID_LINE = "amount > 0 AND sku IS NOT NULL"

MEASURES = {
    "order_date": local_date("created_on"),
    "order_month": month_start_of("order_date"),
    "gross": f"CAST(total + total_discount AS {MONEY_TYPE})",
    "net": f"CAST(total - coalesce(total_tax, 0) AS {MONEY_TYPE})",
    "is_active": "coalesce(status NOT IN ('cancelled', 'draft'), true)",
    "is_purchase": "is_active AND created_on IS NOT NULL AND customer_id IS NOT NULL",
}
HEADER_COLUMNS = (
    "order_id",
    "order_code",
    "customer_id",
    "created_on",
    "status",
    "source_code",
    "branch_code",
    "total",
    "total_discount",
    "total_tax",
    *MEASURES,
)


def with_measures(orders: DataFrame) -> DataFrame:
    """Add the local order date and month, gross and net revenue, and the `is_active` and `is_purchase` flags."""
    return orders.select(*cols("*", **MEASURES))


def current_orders(order_versions: DataFrame) -> DataFrame:
    """Return the latest version of each order, with its measures."""
    return with_measures(
        first_per_key(order_versions, ["order_id"], LATEST_VERSION_ORDER)
    )


def placed_in_period_expr(period: Period) -> str:
    """Build a predicate for orders placed in a period.

    The time zone offset is applied to the bounds rather than the column, so Parquet predicate pushdown still works.
    """
    return f"created_on >= {literal(start_of_day(period.first))} AND created_on < {literal(end_of_day(period.last))}"


def get_current_orders_in_period(
    order_versions: DataFrame, period: Period
) -> DataFrame:
    """Return the current orders placed in a period.

    An update can change an order's date, so the version log cannot simply be filtered by date. However, only orders
    with at least one version in the period can qualify, and ids increase over time, so filtering on their id range
    prunes most of the log.
    """
    candidate_versions = filter_by_key_range(
        order_versions, order_versions.filter(placed_in_period_expr(period)), "order_id"
    )
    return current_orders(candidate_versions).filter(placed_in_period_expr(period))


def is_sales_format_expr(channel_format: str) -> str:
    """Build a predicate for domestic sales channel formats, excluding internal use and exports."""
    return is_true(f"NOT {is_in(channel_format, NON_SALES_FORMATS)}")


def with_channel_scope(orders: DataFrame, settings: Settings) -> DataFrame:
    """Add the `channel_format` of the order's source and the `scope_sales` flag."""
    channel_format = map_lookup("source_code", settings.channel_formats)
    return orders.select(
        *cols(
            "*",
            channel_format=channel_format,
            scope_sales=is_sales_format_expr("channel_format"),
        )
    )


def with_customer_scope(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `is_known`, `scope_retail` and `scope_b2b` to orders that already have a channel scope.

    Unknown customers default to retail.
    """
    with_customer_type = lookup_join(
        orders, customers.select("customer_id", "customer_type"), "customer_id"
    )
    is_business = is_true(is_in("customer_type", BUSINESS_CUSTOMER_TYPES))
    return with_customer_type.select(
        *cols(
            "* EXCEPT (customer_type)",
            is_known="customer_type IS NOT NULL",
            scope_retail="scope_sales AND coalesce(customer_type, 'RETAIL') = 'RETAIL' AND channel_format <> 'B2B'",
            scope_b2b=f"scope_sales AND ({is_business} OR channel_format = 'B2B')",
        )
    )


def explode_order_lines(orders: DataFrame) -> DataFrame:
    """Return one row per line item, with its order's columns. `line_net` excludes tax, prorated from the order."""
    line_net = "IF(total <> 0, double(line.amount) * double(net) / double(total), double(line.amount))"
    lines = unnest(orders, "line_items", "line", "line_pos")
    return lines.select(
        *cols("* EXCEPT (line, line_items)", "line.*", line_net=line_net)
    )


def deduplicate_by_order_code(orders: DataFrame) -> DataFrame:
    """Return one order per non-null order code. Codes are sometimes reused, in which case the lowest id is kept."""
    return first_per_key(
        orders.filter("order_code IS NOT NULL"), ["order_code"], ["order_id"]
    )
