"""Date, time and simple lookup dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import (
    date_key,
    month_start_of,
    week_start_of,
    in_period,
)
from tallyhouse.functions.expressions import (
    cols,
    non_null_elements,
    first_label,
    literal,
)
from tallyhouse.functions.text import (
    UNKNOWN,
    UNKNOWN_KEY,
    member_key,
    normal_email,
    surrogate_key,
)
from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import union_by_name
from tallyhouse.periods import Period
from tallyhouse.sources.constants import create_small_df
from tallyhouse.sources.settings import Settings
from tallyhouse.sources.tables import Warehouse

from .statuses import ORDER_STATES

CALENDAR = Period(date(2010, 1, 1), date(2030, 12, 30))
UNKNOWN_DATE = date(1900, 1, 1)

PRODUCT_KEY = surrogate_key("sku")
STAFF_KEY = surrogate_key(normal_email("seller_email"))
PROMOTION_KEY = surrogate_key("coupon_code")

# Hour-of-day ranges, inclusive at both ends.
BUSINESS_HOURS = "hour BETWEEN 9 AND 16"
PEAK_HOURS = "hour BETWEEN 11 AND 13 OR hour BETWEEN 16 AND 18"
DAY_PERIODS = {
    "Morning": "hour BETWEEN 5 AND 11",
    "Afternoon": "hour BETWEEN 12 AND 16",
    "Evening": "hour BETWEEN 17 AND 20",
}


def date_key_expr(day: str) -> str:
    """Return a SQL expression for the date dimension key. Dates outside the calendar map to Unknown."""
    return date_key(f"IF({in_period(day, CALENDAR)}, {day}, NULL)")


def with_unknown_member(dimension: DataFrame, key: str, name: str) -> DataFrame:
    """Add the Unknown member that unmatched facts reference, so that inner joins drop no rows."""
    return union_by_name(
        dimension,
        dimension.sparkSession.sql(
            f"SELECT {UNKNOWN_KEY} AS {key}, '{UNKNOWN}' AS {name}"
        ),
    )


def build_date_dimension(spark: SparkSession) -> DataFrame:
    """Build the date dimension: one row per calendar day, plus one for an unknown date. Sunday is weekday 0."""
    date_expr = f"IF(id < 0, {literal(UNKNOWN_DATE)}, date_add({literal(CALENDAR.first)}, int(id)))"
    days = spark.range(
        -1, (CALENDAR.last - CALENDAR.first).days + 1, numPartitions=1
    ).select(*cols(full_date=date_expr))
    return days.select(
        *cols(
            date_key=date_key("full_date"),
            full_date="full_date",
            year="year(full_date)",
            quarter="quarter(full_date)",
            month_start=month_start_of("full_date"),
            week_start=week_start_of("full_date"),
            weekday="dayofweek(full_date) - 1",
            is_weekend="weekday IN (0, 6)",
        )
    )


def build_time_dimension(spark: SparkSession) -> DataFrame:
    """Build the time dimension: one row per minute of the day."""
    minutes = spark.range(24 * 60, numPartitions=1).select(
        *cols(hour="int(id DIV 60)", minute="int(id % 60)")
    )
    return minutes.select(
        *cols("hour * 100 + minute AS time_key", "*"),
        *cols(
            is_business_hour=BUSINESS_HOURS,
            is_peak_hour=PEAK_HOURS,
            day_period=first_label(DAY_PERIODS, "Night"),
        ),
    )


def build_customer_dimension(customers: DataFrame) -> DataFrame:
    """Build the customer dimension: one row per known customer."""
    attribute_cols = (
        "customer_id",
        "customer_code",
        "full_name",
        "customer_type",
        "group_code",
        "status",
        "created_on",
    )
    members = customers.select(
        *cols(customer_key=member_key("customer_id")), *attribute_cols
    )
    return with_unknown_member(members, "customer_key", "full_name")


def build_branch_dimension(settings: Settings) -> DataFrame:
    """Build the branch dimension: one row per configured branch."""
    rows = (
        {"branch_code": code, "branch_name": name}
        for code, name in settings.branch_names.items()
    )
    branches = create_small_df(
        settings.spark, rows, "branch_code STRING, branch_name STRING"
    )
    members = branches.select(*cols(branch_key=member_key("branch_code")), "*")
    return with_unknown_member(members, "branch_key", "branch_name")


def staff_dimension(orders: DataFrame) -> DataFrame:
    """Build the staff dimension: one row per seller, deduplicated by email ignoring case and surrounding spaces."""
    sellers = (
        orders.select(*cols(seller_email=normal_email("seller_email")))
        .dropna()
        .distinct()
    )
    members = sellers.select(*cols(staff_key=STAFF_KEY, staff_email="seller_email"))
    return with_unknown_member(members, "staff_key", "staff_email")


def build_promotion_dimension(orders: DataFrame) -> DataFrame:
    """Build the promotion dimension: one row per redeemed coupon code, with its first and last use dates."""
    orders_by_coupon = orders.filter("coupon_code IS NOT NULL").groupBy("coupon_code")
    coupon_usage = orders_by_coupon.agg(
        *cols(first_used="min(order_date)", last_used="max(order_date)")
    )
    return with_unknown_member(
        coupon_usage.select(*cols(promotion_key=PROMOTION_KEY), "*"),
        "promotion_key",
        "coupon_code",
    )


def dim_lookups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine the small dimensions used as dashboard filters into one table, with a usage count per member."""
    lake = Lake(
        spark,
        data_dir,
        payments=["pay_method"],
        shipments=["carrier"],
        variants=["sku", "prices"],
    )

    def explode_members(df: DataFrame, **array_exprs: str) -> DataFrame:
        member_arrays = (
            f"transform({non_null_elements(expr)}, m -> struct('{name}' AS dimension, m AS member))"
            for name, expr in array_exprs.items()
        )
        return df.selectExpr(f"inline(concat({', '.join(member_arrays)}))")

    order_members = explode_members(
        lake.orders,
        **{name: f"array({state})" for name, state in ORDER_STATES.items()},
        pay_method="payments.pay_method",
        carrier="shipments.carrier",
    )
    catalogue_members = explode_members(
        lake.catalogue, category="array(category)", price_list="prices.price_list"
    )
    grouped_members = union_by_name(order_members, catalogue_members).groupBy(
        "dimension", "member"
    )
    lookups = grouped_members.agg(
        *cols(uses="count(*)", member_key=surrogate_key("dimension", "member"))
    )
    return Warehouse(spark, out_dir).publish("dim_lookups", lookups)
