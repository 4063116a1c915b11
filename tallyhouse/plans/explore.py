"""Denormalized sales tables that analysts can query without joins."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.customers.segments import build_customer_profile
from tallyhouse.functions.expressions import cols, map_lookup
from tallyhouse.functions.text import UNKNOWN, trim_to_null
from tallyhouse.model.catalogue import PACK_FIELDS
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import explode_order_lines, with_customer_scope
from tallyhouse.operators.joins import lookup_join
from tallyhouse.periods import DEFAULT_TODAY
from tallyhouse.quality.marts import require_key_integrity
from tallyhouse.sources.scratch import stage_all
from tallyhouse.sources.settings import Settings
from tallyhouse.sources.snapshots import SnapshotStore
from tallyhouse.sources.tables import Warehouse
from tallyhouse.star.channels import build_channel_dimension, with_channel
from tallyhouse.star.facts import build_attributed_orders, build_return_fact
from tallyhouse.star.products import build_product_master
from tallyhouse.star.teams import build_team_dimension, get_valid_memberships

from .nightly import STAR, build_monthly_facts

REPORTING_SCOPES = ("scope_sales", "scope_retail", "scope_b2b")
SLICE_COLUMNS = (
    "channel_name",
    "channel_category",
    "team",
    "seller",
    "branch_name",
    "province",
    "customer_type",
    "value_group",
    *REPORTING_SCOPES,
)


def enrich_orders(
    orders: DataFrame, profile: DataFrame, settings: Settings
) -> DataFrame:
    """Add all `SLICE_COLUMNS` to orders from `build_attributed_orders` that already have their customer scope.

    Unlike in the fact tables, the scope flags are true only for active orders.
    """
    return lookup_join(
        orders,
        profile.select("customer_id", "customer_type", "value_group"),
        "customer_id",
    ).select(
        *cols(
            "order_id",
            "order_code",
            "order_date",
            "status",
            "total",
            "gross",
            "net",
            "line_items",
            "channel_name",
            "channel_category",
            "team",
            "seller",
            branch_name=f"coalesce({map_lookup('branch_code', settings.branch_names)}, '{UNKNOWN}')",
            province=f"coalesce({trim_to_null('ship_to.province')}, '{UNKNOWN}')",
            customer_type="coalesce(customer_type, 'RETAIL')",
            value_group="coalesce(value_group, 'BRONZE')",
            **{scope: f"is_active AND {scope}" for scope in REPORTING_SCOPES},
        )
    )


def enrich_order_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Explode the output of `enrich_orders` into order lines and add each product's category and brand."""
    lines = lookup_join(
        explode_order_lines(orders), products.select("sku", "category", "brand"), "sku"
    )
    line_columns = (
        "order_id",
        "line_pos",
        "sku",
        "quantity",
        "order_date",
        "line_net AS net_revenue",
        "category",
    )
    return lines.select(
        *cols(*line_columns, brand=f"coalesce(brand, '{UNKNOWN}')"), *SLICE_COLUMNS
    )


def sales_explore_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Publish wide order and line tables with product, channel, team, location and customer attributes; return the lines.

    The tables are published atomically to the "explore" `SnapshotStore`, together with the channel and team dimensions
    and the facts that reference them, and only if all of those foreign keys resolve.
    """
    lake = Lake(spark, data_dir, variants=PACK_FIELDS)
    snapshots = SnapshotStore(Warehouse(spark, out_dir), "explore")
    orders, customers, memberships = stage_all(
        lake.orders.drop("note"), lake.customers, get_valid_memberships(lake)
    )
    lake = lake.with_current(orders=orders, customers=customers)
    attributed_orders = build_attributed_orders(lake, memberships)
    profile = build_customer_profile(customers, orders, today)
    enriched_orders = enrich_orders(
        with_customer_scope(attributed_orders, customers), profile, lake.settings
    )
    order_facts = build_monthly_facts(attributed_orders, customers, lake.settings)
    marts = {
        "dim_channels": build_channel_dimension(lake.settings),
        "dim_teams": build_team_dimension(memberships, today),
        **{name: order_facts[name] for name in ("fact_orders", "fact_order_lines")},
        "fact_returns": build_return_fact(
            lake.returns, with_channel(orders, lake.settings)
        ),
        "explore_orders": enriched_orders.drop("line_items"),
        "explore_lines": enrich_order_lines(
            enriched_orders,
            build_product_master(
                lake.catalogue, lake.catalogue.limit(0), lake.settings
            ),
        ),
    }
    written_marts = dict(zip(marts, snapshots.tables.publish_all(**marts)))
    require_key_integrity(
        {mart: df for mart, df in written_marts.items() if mart in STAR}, STAR
    )
    snapshots.publish(today, written_marts)
    return snapshots.read("explore_lines")
