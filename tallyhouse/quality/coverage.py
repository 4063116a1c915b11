"""Data completeness reports that help consumers assess the reliability of downstream metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.finance.orders import (
    cogs_by_code,
    fees_by_code,
    get_returns_by_code,
    with_order_amounts,
)
from tallyhouse.functions.arithmetic import money_total, ratio
from tallyhouse.functions.dates import local_date
from tallyhouse.functions.expressions import (
    cols,
    non_null_elements,
    first_label,
    literal,
    is_in,
)
from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.constants import create_names_df
from tallyhouse.sources.feeds import Feeds

# Arrival timestamp column for each feed; these columns are never null.
ARRIVAL_COLUMNS = {
    "order_versions": "loaded_at",
    "customer_versions": "loaded_at",
    "product_versions": "loaded_at",
    "stock_moves": "loaded_at",
    "entity_log": "loaded_at",
    "invoice_lines": "ingested_at",
    "payout_rows": "ingested_at",
    "journal_lines": "ingested_at",
    "inbound_messages": "received_at",
    "crm_records": "updated_at",
}


def feed_status(
    feeds: Feeds, feed_names: Sequence[str], declared: Sequence[str]
) -> DataFrame:
    """Return each feed's row count, last arrival date and status relative to the feeds `declared` to be in use."""
    arrivals = (
        feeds.read(name).select(
            *cols(feed=literal(name), arrived=ARRIVAL_COLUMNS[name])
        )
        for name in feed_names
    )
    all_feeds = create_names_df(feeds.spark, "feed", feed_names)
    is_declared = is_in("feed", declared)
    status_rules = {
        "OK": f"{is_declared} AND row_count > 0",
        "DECLARED_NO_DATA": is_declared,
        "DATA_NOT_DECLARED": "row_count > 0",
    }
    per_feed = union_by_name(all_feeds, *arrivals).groupBy("feed")
    per_feed = per_feed.agg(
        *cols(row_count="count(arrived)", last_date=local_date("max(arrived)"))
    )
    return per_feed.select(*cols("*", status=first_label(status_rules, "NOT_NEEDED")))


def feed_capability_report(
    spark: SparkSession,
    data_dir: str,
    *,
    declared: Sequence[str] = tuple(ARRIVAL_COLUMNS),
) -> DataFrame:
    """Report row counts and last arrival dates, flagging empty declared feeds and undeclared feeds with data."""
    return feed_status(Feeds(spark, data_dir), list(ARRIVAL_COLUMNS), declared)


def cost_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly cost, fee, shipment and return data coverage for completed orders, plus revenue without COGS."""
    lake = Lake(spark, data_dir, shipments=["carrier"]).with_orders_at_hand("shipments")
    orders = with_order_amounts(
        lake.orders, cogs_by_code(lake), fees_by_code(lake), get_returns_by_code(lake)
    )
    completed_orders = orders.filter("status = 'completed' AND order_month IS NOT NULL")
    return completed_orders.groupBy("order_month").agg(
        *cols(
            order_count="count(*)",
            with_both="count_if(cogs IS NOT NULL AND fees IS NOT NULL)",
            cost_only="count_if(cogs IS NOT NULL AND fees IS NULL)",
            fees_only="count_if(cogs IS NULL AND fees IS NOT NULL)",
            with_neither="count_if(cogs IS NULL AND fees IS NULL)",
            uncosted_revenue=money_total("net", "cogs IS NULL"),
            cost_rate=ratio("count(cogs)", "count(*)"),
            shipment_rate=ratio(
                f"count_if(size({non_null_elements('shipments')}) > 0)", "count(*)"
            ),
            return_rate=ratio("count(return_count)", "count(*)"),
        )
    )
