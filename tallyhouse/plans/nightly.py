"""Nightly build of the star schema. All of its marts are published atomically as a single snapshot."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import MONEY_TOTAL_TYPE
from tallyhouse.functions.expressions import (
    cols,
    non_null_elements,
    is_in,
    over,
    named_struct,
)
from tallyhouse.model.catalogue import PACK_FIELDS
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import (
    placed_in_period_expr,
    with_customer_scope,
    with_measures,
)
from tallyhouse.model.versions import LATEST_VERSION_ORDER
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.picking import first_per_key
from tallyhouse.periods import DEFAULT_TODAY, Period, month_period
from tallyhouse.quality.coverage import feed_status
from tallyhouse.quality.marts import MartSpec, summarize_marts, require_key_integrity
from tallyhouse.session import (
    release_freed_memory,
    build_concurrent_session,
    run_concurrently,
)
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.settings import Settings
from tallyhouse.sources.snapshots import SnapshotStore
from tallyhouse.sources.tables import Warehouse
from tallyhouse.star import dimensions, facts
from tallyhouse.star.channels import build_channel_dimension, with_channel
from tallyhouse.star.discounts import with_discount_summary
from tallyhouse.star.geography import build_geography_dimension
from tallyhouse.star.products import build_product_master
from tallyhouse.star.statuses import ORDER_STATES
from tallyhouse.star.teams import build_team_dimension, get_valid_memberships
from tallyhouse.streaming.progress import consume_feed

logger = logging.getLogger(__name__)

SOURCE_FEEDS = ("order_versions", "customer_versions", "product_versions", "entity_log")
# Fact tables derived from individual orders, partitioned by order month.
MONTHLY_FACTS = {
    "fact_orders": MartSpec(("order_id",), "total", is_referred_to=True),
    "fact_order_lines": MartSpec(("order_id", "line_pos"), "amount"),
    "fact_payments": MartSpec(("order_id", "payment_pos"), "amount"),
    "fact_shipments": MartSpec(("order_id", "shipment_pos")),
}
DIMENSION_KEYS = {
    "dim_customers": "customer_key",
    "dim_products": "product_key",
    "dim_branches": "branch_key",
    "dim_staff": "staff_key",
    "dim_promotions": "promotion_key",
    "dim_date": "date_key",
    "dim_time": "time_key",
    "dim_geography": "geography_key",
    "dim_channels": "channel_key",
    "dim_teams": "team_key",
}
STAR = {
    **MONTHLY_FACTS,
    "fact_returns": MartSpec(("return_id",), "total_amount", is_referred_to=True),
    **{
        name: MartSpec((key,), is_referred_to=True)
        for name, key in DIMENSION_KEYS.items()
    },
}
# The run summary includes only the marts whose row counts are worth monitoring.
SUMMARIZED_MARTS = tuple(
    mart for mart in STAR if mart not in ("dim_geography", "dim_channels", "dim_teams")
)

_ORDER_MEMBERS_TABLE = "order_members"
_ORDER_DATE_KEY = dimensions.date_key_expr("order_date")
_ORDER_MONTH_KEY = f"int({_ORDER_DATE_KEY} DIV 100)"
# Columns looked up from the team sheets and the customer, followed by the order columns that the monthly facts need.
_LOOKUP_COLUMNS = ("team_key", "is_known", "scope_retail", "scope_b2b")
_FACT_INPUT_COLUMNS = (
    "order_id",
    "order_code",
    "customer_id",
    "source_code",
    "branch_code",
    "seller_email",
    "coupon_code",
    "ship_to",
    "created_on",
    "completed_on",
    "order_date",
    "total",
    "total_tax",
    "total_discount",
    "gross",
    "net",
    "status",
    "payment_status",
    "fulfillment_status",
    "packed_status",
    "received_status",
    "is_active",
    "scope_sales",
    "channel_key",
    "max_rate",
    "primary_type",
    "line_items",
    "payments",
    "shipments",
)


def build_monthly_facts(
    orders: DataFrame, customers: DataFrame | None, settings: Settings
) -> dict[str, DataFrame]:
    """Build the `MONTHLY_FACTS` for orders from `build_attributed_orders`. Only the order fact needs `customers`.

    If `customers` is None, the orders must already include the customer scope and discount summary columns.
    """
    scoped_orders = (
        orders
        if customers is None
        else with_discount_summary(with_customer_scope(orders, customers), settings)
    )
    common_keys = {
        "date_key": _ORDER_DATE_KEY,
        **facts.ATTRIBUTION_KEYS,
        "month_key": _ORDER_MONTH_KEY,
    }
    passthrough_columns = (
        "order_code",
        "source_code",
        "total",
        "total_tax",
        "total_discount",
        "max_rate",
        "primary_type",
    )
    return {
        "fact_orders": facts.build_order_fact(
            scoped_orders,
            settings,
            staff_key=dimensions.STAFF_KEY,
            promotion_key=dimensions.PROMOTION_KEY,
            **{column: column for column in passthrough_columns},
            **ORDER_STATES,
            **common_keys,
        ),
        "fact_order_lines": facts.build_line_fact(
            orders, amount="amount", product_key=dimensions.PRODUCT_KEY, **common_keys
        ),
        "fact_payments": facts.build_payment_fact(orders, **common_keys),
        "fact_shipments": facts.build_shipment_fact(orders, **common_keys),
    }


def partition_orders_by_month(
    orders: DataFrame, headers: DataFrame, settings: Settings
) -> DataFrame:
    """Prepare the input of `build_monthly_facts`, range-partitioned into consecutive months or parts of a month.

    Team and customer lookups are done on the narrow `headers`, which have one row per order. The range shuffle also
    co-locates each order with its header, so lines, payments and shipments are shuffled only once.
    """
    partition_keys = ("month_key", "order_id")
    enriched_orders = with_discount_summary(with_channel(orders, settings), settings)
    orders_and_headers = union_by_name(
        enriched_orders.select(*cols(*_FACT_INPUT_COLUMNS, month_key=_ORDER_MONTH_KEY)),
        headers.select(
            *cols(
                "order_id",
                *_LOOKUP_COLUMNS,
                month_key=_ORDER_MONTH_KEY,
                is_header="true",
            )
        ),
    )
    lookup_exprs = {
        name: f"max({name}) {over(partition_keys)}" for name in _LOOKUP_COLUMNS
    }
    partitioned_df = orders_and_headers.repartitionByRange(*partition_keys).select(
        *cols(*_FACT_INPUT_COLUMNS, "is_header", **lookup_exprs)
    )
    return partitioned_df.filter("is_header IS NULL").drop("is_header")


def order_members(orders: DataFrame) -> DataFrame:
    """Extract each month's dimension members from the orders in one pass: SKUs, sellers, addresses and coupon dates."""
    null_fields = dict.fromkeys(
        ("sku", "seller_email", "coupon_code", "order_date", "address"), "NULL"
    )

    def member_struct(**fields: str) -> str:
        return named_struct(**null_fields | fields)

    coupon_member = member_struct(
        coupon_code="coupon_code",
        order_date="IF(coupon_code IS NULL, NULL, order_date)",
    )
    header_members = [
        member_struct(seller_email="seller_email"),
        coupon_member,
        member_struct(address="ship_to"),
        member_struct(address="bill_to"),
    ]
    members_expr = f"concat(array({', '.join(header_members)}), transform({non_null_elements('line_items.sku')}, s -> {member_struct(sku='s')}))"
    exploded_members = orders.select(
        *cols("modified_on", f"inline({members_expr})", month_key=_ORDER_MONTH_KEY)
    )
    return exploded_members.groupBy("month_key", *null_fields).agg(
        *cols(uses="count(*)", modified_on="max(modified_on)")
    )


def build_order_derived_dimensions(
    lake: Lake, members: DataFrame
) -> dict[str, DataFrame]:
    """Build the dimensions that take members from orders, using the stored `order_members` table."""
    products = build_product_master(lake.catalogue, members, lake.settings)
    products = products.select(*cols(product_key=dimensions.PRODUCT_KEY), "*")
    return {
        "dim_products": dimensions.with_unknown_member(
            products, "product_key", "product_name"
        ),
        "dim_staff": dimensions.staff_dimension(members),
        "dim_promotions": dimensions.build_promotion_dimension(members),
        "dim_geography": build_geography_dimension(members, lake.customers),
    }


def build_full_refresh_marts(
    lake: Lake, memberships: DataFrame, today: date
) -> dict[str, DataFrame]:
    """Build the returns fact and the remaining dimensions, which are small enough to be fully rewritten every night."""
    settings = lake.settings
    return_date_key = dimensions.date_key_expr("return_date")
    return {
        "fact_returns": facts.build_return_fact(
            lake.returns, with_channel(lake.orders, settings), date_key=return_date_key
        ),
        "dim_customers": dimensions.build_customer_dimension(lake.customers),
        "dim_branches": dimensions.build_branch_dimension(settings),
        "dim_date": dimensions.build_date_dimension(lake.spark),
        "dim_time": dimensions.build_time_dimension(lake.spark),
        "dim_channels": build_channel_dimension(settings),
        "dim_teams": build_team_dimension(memberships, today),
    }


def compute_month_fingerprints(
    headers: DataFrame, settings: Settings
) -> dict[str, str]:
    """Return a fingerprint per calendar month that changes when, and only when, the inputs to its facts change."""
    settings_repr = repr(
        (
            settings.sources,
            sorted(settings.branch_names),
            settings.mapping("discount_type"),
        )
    )
    hash_columns = "order_id, record_id, is_known, scope_retail, scope_b2b, team_key"
    checksums = headers.groupBy(*cols(month=_ORDER_MONTH_KEY)).agg(
        *cols("count(*)", f"bit_xor(xxhash64({hash_columns}))")
    )
    settings_digest = hashlib.sha256(settings_repr.encode()).hexdigest()[:16]
    return {
        str(month): f"{settings_digest}:{count}:{checksum}"
        for month, count, checksum in checksums.collect()
    }


def _build_month_predicate(months: Collection[int]) -> str:
    """Build a filter for orders in `months`. It supports Parquet predicate pushdown unless the unknown month is included."""
    month_starts = [date(*divmod(month, 100), 1) for month in months]
    month_filter = is_in(_ORDER_MONTH_KEY, months)
    if not month_starts or dimensions.UNKNOWN_DATE in month_starts:
        return month_filter
    return f"{placed_in_period_expr(Period(min(month_starts), month_period(max(month_starts)).last))} AND {month_filter}"


def _publish(warehouse: Warehouse, marts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    written_marts = dict(zip(marts, warehouse.publish_all(**marts)))
    release_freed_memory(warehouse.spark)
    return written_marts


def _replace_stale_months(
    lake: Lake, memberships: DataFrame, snapshots: SnapshotStore, full_refresh: bool
) -> tuple[dict[str, str], list[int], dict[str, DataFrame]]:
    """Overwrite the stale month partitions.

    Return the fingerprints of all months, the replaced months, and those months' facts together with the dimensions
    from `build_order_derived_dimensions`.
    """
    scoped_orders = with_customer_scope(
        facts.build_attributed_orders(lake, memberships), lake.customers
    )
    headers = stage(
        scoped_orders.select("order_id", "record_id", "order_date", *_LOOKUP_COLUMNS)
    )
    tables = {
        name: snapshots.tables.table(name, partition_by=["month_key"])
        for name in (*MONTHLY_FACTS, _ORDER_MEMBERS_TABLE)
    }
    fingerprints = compute_month_fingerprints(headers, lake.settings)
    previous_fingerprints = [
        store.state.get("months", {}) for store in (snapshots, *tables.values())
    ]
    changed_months = (
        m
        for previous in previous_fingerprints
        for m in {*previous, *fingerprints}
        if full_refresh or previous.get(m) != fingerprints.get(m)
    )
    stale_months = sorted(set(map(int, changed_months)))

    def replace_months(name: str, df: DataFrame, grouped: bool = False) -> DataFrame:
        stale_partitions = [f"month_key={month}" for month in stale_months]
        stored_df = tables[name].replace_partitions(
            df, stale_partitions, grouped=grouped, months=fingerprints
        )
        release_freed_memory(lake.spark)
        return stored_df

    def refresh_dimensions() -> dict[str, DataFrame]:
        members = replace_months(
            _ORDER_MEMBERS_TABLE,
            order_members(lake.orders.filter(_build_month_predicate(stale_months))),
        )
        return _publish(snapshots.tables, build_order_derived_dimensions(lake, members))

    orders = lake.channel_orders.filter(_build_month_predicate(stale_months))
    headers = headers.filter(is_in(_ORDER_MONTH_KEY, stale_months))
    monthly_facts = build_monthly_facts(
        stage(partition_orders_by_month(orders, headers, lake.settings)),
        None,
        lake.settings,
    )
    write_tasks = (
        partial(replace_months, name, df, grouped=True)
        for name, df in monthly_facts.items()
    )
    dimension_marts, *written_facts = run_concurrently(
        lake.spark, refresh_dimensions, *write_tasks
    )
    return (
        fingerprints,
        stale_months,
        dimension_marts
        | {
            name: df.filter(is_in("month_key", stale_months))
            for name, df in zip(monthly_facts, written_facts)
        },
    )


def write_star_schema(
    lake: Lake,
    memberships: DataFrame,
    snapshots: SnapshotStore,
    today: date,
    full_refresh: bool,
) -> dict[str, str]:
    """Write and validate all star schema marts, and return the month fingerprints to publish with them.

    A monthly fact partition is overwritten and validated only if its fingerprint differs from the published or stored
    one. This detects late-arriving orders and orders that moved between months, as well as customer type changes and
    team sheet corrections. For orders in unchanged months, only a few header columns are read.
    """
    (fingerprints, stale_months, incremental_marts), full_refresh_marts = (
        run_concurrently(
            lake.spark,
            lambda: _replace_stale_months(lake, memberships, snapshots, full_refresh),
            lambda: _publish(
                snapshots.tables, build_full_refresh_marts(lake, memberships, today)
            ),
        )
    )
    order_id_to_validate = (
        f"IF({is_in(_ORDER_MONTH_KEY, stale_months)}, order_id, NULL)"
    )
    returns = full_refresh_marts["fact_returns"].select(
        *cols("* EXCEPT (order_id)", order_id=order_id_to_validate)
    )
    require_key_integrity(
        {**incremental_marts, **full_refresh_marts, "fact_returns": returns}, STAR
    )
    release_freed_memory(lake.spark)
    return fingerprints


def with_merged_orders(lake: Lake, warehouse: Warehouse, full_refresh: bool) -> Lake:
    """Upsert the order files that arrived since the last run into a table; return a lake that reads orders from it."""
    table = warehouse.table("source_orders", keys=["order_id"])

    def merge_batch(versions: DataFrame, _batch_id: int) -> None:
        table.merge_first(versions.drop("note"), LATEST_VERSION_ORDER)

    if full_refresh:
        table.replace(
            first_per_key(
                lake.raw("order_versions").drop("note"),
                ["order_id"],
                LATEST_VERSION_ORDER,
            )
        )
    else:
        consume_feed(
            lake.feeds,
            "order_versions",
            merge_batch,
            warehouse.progress_folder("source_orders"),
        )
    return lake.with_current(orders=with_measures(table.read()))


def _warn_on_empty_feeds(lake: Lake, warehouse: Warehouse) -> None:
    report = warehouse.publish(
        "feed_status", feed_status(lake.feeds, SOURCE_FEEDS, declared=SOURCE_FEEDS)
    )
    for row in report.filter("status <> 'OK'").take(len(SOURCE_FEEDS)):
        logger.warning("the feed %s is declared but has no data", row.feed)


def nightly_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    full_refresh: bool = False,
) -> DataFrame:
    """Build the star schema, validate its keys and publish it; return the row count and total of each published mart.

    Only new order versions are merged and only changed months are overwritten, unless `full_refresh` is set. If
    validation fails or the run is interrupted, readers of the "star" `SnapshotStore` still see the previous snapshot.
    """
    warehouse = Warehouse(spark, out_dir)
    session = build_concurrent_session(spark)
    source_lake = Lake(session, data_dir, variants=PACK_FIELDS)
    snapshots = SnapshotStore(Warehouse(session, warehouse.root), "star")
    lake, customers, memberships, _ = run_concurrently(
        session,
        lambda: with_merged_orders(source_lake, snapshots.tables, full_refresh),
        lambda: stage(source_lake.customers),
        lambda: stage(get_valid_memberships(source_lake)),
        lambda: _warn_on_empty_feeds(source_lake, snapshots.tables),
    )
    fingerprints = write_star_schema(
        lake.with_current(customers=customers),
        memberships,
        snapshots,
        today,
        full_refresh,
    )
    snapshots.publish(today, STAR, months=fingerprints)
    published = SnapshotStore(warehouse, "star")
    return summarize_marts(
        {mart: published.read(mart) for mart in SUMMARIZED_MARTS},
        STAR,
        MONEY_TOTAL_TYPE,
    )
