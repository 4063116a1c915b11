"""Repricing of cross-border orders, which are entered at zero price and settled using an export price list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import total
from tallyhouse.functions.expressions import cols
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import NOT_CANCELLED, SOLD_LINE_FIELDS, explode_order_lines
from tallyhouse.operators.temporal import asof_join
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse
from tallyhouse.workbooks.grid import LATEST_ROW_ORDER
from tallyhouse.workbooks.lists import validate_export_prices, filter_valid_rows


def price_export_lines(channel_orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Return non-cancelled cross-border order lines with the export price effective on the order date, if any."""
    export_orders = channel_orders.filter(
        f"channel_format = 'CrossBorder' AND {NOT_CANCELLED}"
    )
    columns = cols(
        "order_id", "line_pos", "order_date", "quantity", price_sku="upper(trim(sku))"
    )
    return asof_join(
        stage(explode_order_lines(export_orders).select(*columns)),
        prices,
        "price_sku",
        "order_date",
        LATEST_ROW_ORDER,
    )


def aggregate_export_orders(priced_lines: DataFrame) -> DataFrame:
    """Aggregate lines per order, counting unpriced lines to distinguish low revenue from missing prices."""
    return priced_lines.groupBy("order_id").agg(
        *cols(
            line_count="count(*)",
            unpriced_lines="count_if(export_price IS NULL)",
            revenue=total("quantity * export_price"),
            revenue_with_vat=total("quantity * export_price_with_vat"),
        )
    )


def crossborder_repricing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reprice cross-border orders at export prices as of the order date. Later prices never affect earlier orders."""
    lake = Lake(spark, data_dir, line_items=SOLD_LINE_FIELDS)
    warehouse = Warehouse(spark, out_dir)
    prices = filter_valid_rows(validate_export_prices(lake.raw("sheet_rows")))
    priced_lines = warehouse.publish(
        "export_order_lines", price_export_lines(lake.channel_orders, prices)
    )
    return warehouse.publish("export_orders", aggregate_export_orders(priced_lines))
