"""Team and staff dimensions, and sales attribution by point-in-time team membership."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import money_total
from tallyhouse.functions.dates import month_start_of
from tallyhouse.functions.expressions import cols, literal
from tallyhouse.functions.text import UNKNOWN, normal_email, surrogate_key
from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import lookup_join, with_shuffle_hint, union_by_name
from tallyhouse.operators.picking import first_per_key
from tallyhouse.operators.temporal import effective_date_join
from tallyhouse.periods import DEFAULT_TODAY
from tallyhouse.sources.scratch import stage, stage_all
from tallyhouse.sources.tables import Warehouse
from tallyhouse.workbooks.grid import LATEST_ROW_ORDER
from tallyhouse.workbooks.lists import validate_memberships, filter_valid_rows

from .dimensions import with_unknown_member


def _is_member_on(day: date) -> str:
    return f"{literal(day)} BETWEEN valid_from AND coalesce(valid_to, {literal(day)})"


def build_team_dimension(memberships: DataFrame, today: date) -> DataFrame:
    """Return one row per team with its head count as of `today`."""
    head_count = f"count(DISTINCT IF({_is_member_on(today)}, staff_email, NULL))"
    teams = memberships.groupBy("team").agg(*cols(head_count=head_count))
    return with_unknown_member(
        teams.select(*cols(team_key=surrogate_key("team")), "*"), "team_key", "team"
    )


def get_valid_memberships(lake: Lake) -> DataFrame:
    """Return the team membership sheet rows that passed validation."""
    return filter_valid_rows(validate_memberships(lake.raw("sheet_rows")))


def with_team(orders: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add each order's `seller`, and that seller's `team` and `team_key` as of the order date."""
    orders_with_seller = orders.select(*cols("*", seller=normal_email("seller_email")))
    seller_dates = orders_with_seller.selectExpr(
        "seller AS staff_email", "order_date"
    ).distinct()
    teams = effective_date_join(
        seller_dates, memberships, "staff_email", "order_date", LATEST_ROW_ORDER
    )
    teams = stage(
        teams.selectExpr("staff_email", "order_date", "team AS member_of").dropna()
    )
    attributed = lookup_join(
        orders_with_seller,
        with_shuffle_hint(teams),
        {"seller": "staff_email", "order_date": "order_date"},
    )
    team_columns = cols(
        team=f"coalesce(member_of, '{UNKNOWN}')", team_key=surrogate_key("member_of")
    )
    return attributed.select(*cols("* EXCEPT (member_of)"), *team_columns)


def aggregate_daily_seller_sales(orders: DataFrame) -> DataFrame:
    """Aggregate active orders by seller and day, the grain needed for attribution."""
    active_orders = orders.filter("is_active AND order_date IS NOT NULL")
    return active_orders.groupBy(
        *cols("order_date", staff_email=normal_email("seller_email"))
    ).agg(*cols(order_count="count(*)", net=money_total("net")))


def aggregate_team_sales(daily_sales: DataFrame, memberships: DataFrame) -> DataFrame:
    """Aggregate sales by team and month. Each order is counted once, even if a seller's memberships overlap."""
    attributed = effective_date_join(
        daily_sales, memberships, "staff_email", "order_date", LATEST_ROW_ORDER
    )
    return attributed.groupBy(
        *cols(
            team=f"coalesce(team, '{UNKNOWN}')",
            order_month=month_start_of("order_date"),
        )
    ).agg(
        *cols(
            order_count="sum(order_count)",
            net_revenue=money_total("net"),
            sellers="count(DISTINCT staff_email)",
        )
    )


def team_sales_attribution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Attribute sales to the seller's team as of the order date, so team changes do not restate history."""
    lake = Lake(spark, data_dir)
    daily_sales, memberships = stage_all(
        aggregate_daily_seller_sales(lake.orders), get_valid_memberships(lake)
    )
    Warehouse(spark, out_dir).publish(
        "dim_teams", build_team_dimension(memberships, today)
    )
    return aggregate_team_sales(daily_sales, memberships)


def dim_staff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Build the staff dimension from sellers and CRM users, matched by email, with their team as of `today`."""
    lake = Lake(spark, data_dir)
    activity = union_by_name(
        lake.orders.select(
            *cols(
                staff_email=normal_email("seller_email"),
                sold_on="order_date",
                sells="true",
            )
        ),
        lake.raw("crm_records").select(
            *cols(staff_email=normal_email("staff_email"), sells="false")
        ),
    )
    staff = activity.filter("staff_email IS NOT NULL").groupBy("staff_email")
    staff = staff.agg(
        *cols(
            is_seller="bool_or(sells)",
            uses_crm="bool_or(NOT sells)",
            last_sold_on="max(sold_on)",
        )
    )
    current_memberships = get_valid_memberships(lake).filter(_is_member_on(today))
    teams = first_per_key(
        current_memberships, ["staff_email"], ["valid_from DESC", *LATEST_ROW_ORDER]
    ).select("staff_email", "team")
    dimension = staff.join(teams, "staff_email", "left").select(
        *cols(staff_key=surrogate_key("staff_email")), "*"
    )
    return Warehouse(spark, out_dir).publish(
        "dim_staff", with_unknown_member(dimension, "staff_key", "staff_email")
    )
