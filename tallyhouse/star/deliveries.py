"""Shipment delivery times, derived from the order change log because the shop system stores only the status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import hours_between, local_date
from tallyhouse.functions.expressions import cols
from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.tables import Warehouse

from .facts import build_shipment_fact

SHIPMENT_KEY = ("order_id", "tracking_code")
IS_DELIVERED = "shipment_state = 'DELIVERED'"


def get_first_delivery_events(order_versions: DataFrame) -> DataFrame:
    """Return the earliest received time per order and tracking code. Duplicates and later edits do not affect it."""
    received_codes = "explode(filter(shipments, shipment -> shipment.status = 'received').tracking_code)"
    delivery_events = order_versions.select(
        *cols("order_id", "modified_on", tracking_code=received_codes)
    )
    return delivery_events.groupBy(*SHIPMENT_KEY).agg(
        *cols(received_at="min(modified_on)")
    )


def with_delivery_times(shipments: DataFrame, order_versions: DataFrame) -> DataFrame:
    """Add `delivered_at` and the days and hours in transit to the shipment fact; null unless currently delivered."""
    return lookup_join(
        shipments,
        get_first_delivery_events(order_versions),
        SHIPMENT_KEY,
        nulls_match=True,
    ).select(
        *cols(
            *shipments.columns,
            delivered_at=f"IF({IS_DELIVERED}, received_at, NULL)",
            days_to_deliver=f"datediff({local_date('delivered_at')}, {local_date('shipped_at')})",
            hours_to_deliver=hours_between("shipped_at", "delivered_at"),
        )
    )


def shipment_delivery_times(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive each shipment's delivery and transit times; write all shipments and the mean transit time per carrier."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    shipments = with_delivery_times(
        build_shipment_fact(lake.orders), lake.raw("order_versions")
    )
    delivered = warehouse.publish("fact_shipment_deliveries", shipments).filter(
        IS_DELIVERED
    )
    carrier_metrics = cols(
        delivered="count(*)",
        timed="count(hours_to_deliver)",
        mean_hours="avg(hours_to_deliver)",
    )
    warehouse.publish(
        "carrier_delivery_hours", delivered.groupBy("carrier").agg(*carrier_metrics)
    )
    return delivered.drop("shipment_state", "days_to_ship").withColumnRenamed(
        "shipped_at", "shipped_on"
    )
