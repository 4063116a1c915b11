"""Current orders and hourly sales tables, maintained from the order version stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import money_total, total
from tallyhouse.functions.dates import local_hour
from tallyhouse.functions.expressions import cols
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import with_channel_scope, with_measures
from tallyhouse.model.versions import LATEST_VERSION_ORDER, VERSION_COLUMNS
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.picking import first_per_key
from tallyhouse.reports.sales import intraday_sales, orders_by_weekday_and_hour
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.tables import Table, Warehouse
from tallyhouse.star.statuses import ORDER_STATES

from .progress import consume_feed


def order_state_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    full_refresh: bool = False,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest order versions from all three ingestion channels, adding canonical statuses.

    Each run merges only the files that arrived since the last one. `full_refresh` rebuilds the table from the log.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    orders = warehouse.table("current_orders", keys=["order_id"])

    def merge_batch(versions: DataFrame, _batch_id: int) -> None:
        orders.merge_first(
            versions.select(*cols("*", **ORDER_STATES)), LATEST_VERSION_ORDER
        )

    if full_refresh:
        latest_versions = first_per_key(
            feeds.read("order_versions"), ["order_id"], LATEST_VERSION_ORDER
        )
        orders.replace(latest_versions.select(*cols("*", **ORDER_STATES)))
    else:
        consume_feed(
            feeds,
            "order_versions",
            merge_batch,
            warehouse.progress_folder("orders"),
            files_per_batch,
            every,
        )
    return orders.read().select("order_id", "record_id", "total", *ORDER_STATES)


def _hourly_deltas(orders: DataFrame, sign: int) -> DataFrame:
    return orders.filter("is_active AND sale_date IS NOT NULL").select(
        *cols(
            "sale_date",
            "sale_hour",
            "source_code",
            order_count=f"bigint({sign})",
            net_revenue=f"{sign} * net",
        )
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    aggregates = cols(
        order_count=total("order_count"), net_revenue=money_total("net_revenue")
    )
    return (
        deltas.groupBy("sale_date", "sale_hour", "source_code")
        .agg(*aggregates)
        .filter("order_count > 0")
    )


def update_hourly_totals(versions: DataFrame, orders: Table, totals: Table) -> None:
    """Retract the affected orders' previous contributions from the totals and add their current values.

    The totals record which version of the order table they reflect, and retractions are read from that version.
    This ensures that a batch replayed after a restart is neither double-counted nor lost.
    """
    facts = with_measures(versions).select(
        *cols(*VERSION_COLUMNS, "order_id", "source_code", "net", "is_active"),
        *cols(sale_date="order_date", sale_hour=local_hour("created_on")),
    )
    merged = orders.merge_first(facts, LATEST_VERSION_ORDER)
    deltas = [_hourly_deltas(merged, 1)]
    if totals.exists:
        previous_orders = orders.read_keys_of(
            facts, version=totals.state["orders_version"]
        )
        deltas = [
            totals.read(),
            _hourly_deltas(previous_orders, -1),
            _hourly_deltas(orders.read_keys_of(facts), 1),
        ]
    totals.replace(_sum_deltas(union_by_name(*deltas)), orders_version=orders.version)


def hourly_sales_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly and cumulative daily sales, compared day over day, as orders are edited and cancelled.

    Totals are stored per source, so changes to the list of sales channels apply retroactively.
    """
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    orders = warehouse.table("hourly_sales_orders", keys=["order_id"])
    totals = warehouse.table("hourly_sales")

    def read_sales() -> DataFrame:
        return with_channel_scope(totals.read(), lake.settings).filter("scope_sales")

    def process_batch(versions: DataFrame, _batch_id: int) -> None:
        update_hourly_totals(versions, orders, totals)
        warehouse.publish(
            "orders_by_weekday_and_hour", orders_by_weekday_and_hour(read_sales())
        )

    checkpoint_dir = warehouse.progress_folder("hourly_sales")
    consume_feed(
        lake.feeds,
        "order_versions",
        process_batch,
        checkpoint_dir,
        files_per_batch,
        every,
    )
    return intraday_sales(read_sales())
