"""Depletion date estimates and replenishment reminders for consumable products."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import divide_rounded, array_sum, ratio
from tallyhouse.functions.expressions import cols, first_label, literal
from tallyhouse.model.catalogue import PACK_FIELDS
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import (
    HEADER_COLUMNS,
    SOLD_LINE_FIELDS,
    explode_order_lines,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.picking import first_per_key
from tallyhouse.operators.sequences import chain_durations
from tallyhouse.periods import DEFAULT_TODAY
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse
from tallyhouse.star.products import with_base_units

SUPPLY_KEY = ("customer_id", "base_sku")
REMINDER_CONDITIONS = {
    "GIFT_TO_PURCHASE": "supply_kind = 'gift_only' AND age BETWEEN 14 AND 45",
    None: "supply_kind = 'gift_only'",
    "USAGE_FOLLOWUP": "journey AND age BETWEEN 5 AND 9",
    "PROGRESS_CHECK": "journey AND age BETWEEN 12 AND 16",
    "REORDER_OVERDUE": "days_left < -7",
    "REORDER_NUDGE": "days_left <= 0",
    "REORDER_PREEMPT": "days_left <= lead_days",
}


def get_consumable_lines(lake: Lake) -> DataFrame:
    """Return purchase lines, including gifts, inner-joined to the regimen of their base SKU."""
    packs = lake.catalogue.filter("pack_root_sku IS NOT NULL").select(*PACK_FIELDS)
    purchases = lake.orders.filter("is_purchase").select(
        *cols("*", all_lines=array_sum("line_items.amount"))
    )
    lines = with_base_units(
        lookup_join(
            explode_order_lines(purchases).filter("quantity > 0"), packs, "sku"
        ),
        lake.settings,
    )
    return lookup_join(
        lines,
        lake.settings.lookup_table("regimen", "sku"),
        {"base_sku": "sku"},
        "inner",
    )


def build_replenishment_queue(
    lines: DataFrame, retail_customer_ids: DataFrame, today: date
) -> DataFrame:
    """Return the reminder due, if any, per retail customer and base SKU. Early reorders extend the remaining supply."""
    # The buffer accounts for customers taking less than the labeled dose. Cast to decimal so that halves round exactly.
    buffered_days_per_unit = (
        "CAST(max(days_per_unit) * CAST(max(buffer) AS DECIMAL(17,9)) AS DECIMAL(17,9))"
    )
    daily = lines.groupBy(*SUPPLY_KEY, "order_date", "journey", "lead_days").agg(
        *cols(
            supply_days=f"bigint(round(sum(bigint(quantity) * units) * {buffered_days_per_unit}))"
        ),
        *cols(only_gifts="bool_and(amount <=> 0)"),
    )
    supply_intervals = chain_durations(
        daily, SUPPLY_KEY, "order_date", "supply_days", "lasts_until"
    )
    supply = supply_intervals.groupBy(*SUPPLY_KEY, "journey", "lead_days").agg(
        *cols(
            supply_kind="IF(bool_and(only_gifts), 'gift_only', 'purchased')",
            last_date="max(order_date)",
            depletion_date="max_by(lasts_until, order_date)",
            age=f"datediff({literal(today)}, last_date)",
            days_left=f"datediff(depletion_date, {literal(today)})",
        )
    )
    return supply.join(retail_customer_ids, "customer_id").select(
        *cols(
            *SUPPLY_KEY,
            "supply_kind",
            "last_date",
            "depletion_date",
            action_type=first_label(REMINDER_CONDITIONS),
        )
    )


def get_latest_pricing(lines: DataFrame) -> DataFrame:
    """Return the net price per base unit and the discount rate of the latest line per customer and base SKU.

    The order-level discount is prorated by line amount.
    """
    latest_lines = first_per_key(
        lines,
        SUPPLY_KEY,
        ["created_on DESC", "order_id DESC", "amount DESC", "line_pos"],
    )
    allocated_cents = divide_rounded(
        "100 * coalesce(total_discount, 0) * amount", "all_lines"
    )
    pre_tax_ratio = f"coalesce({ratio('net', 'total')}, 1)"
    discount_amount = "coalesce(discount, 0) + share"
    list_amount = "price * quantity"
    return latest_lines.select(
        *cols(
            "*", share=f"IF(amount > 0 AND all_lines > 0, {allocated_cents} * 0.01, 0)"
        )
    ).select(
        *cols(
            *SUPPLY_KEY,
            "order_id",
            "order_code",
            unit_price=ratio(
                f"double(amount - share) * {pre_tax_ratio}", "bigint(quantity) * units"
            ),
            discount_rate=f"IF({discount_amount} > 0 AND {list_amount} > 0, {ratio(discount_amount, list_amount)}, NULL)",
        )
    )


def publish_supply(lake: Lake, warehouse: Warehouse, today: date) -> DataFrame:
    """Write the retail customer supply table and its due reminders, and return the supply table."""
    supply = warehouse.publish(
        "customer_supply",
        build_replenishment_queue(
            get_consumable_lines(lake), lake.retail_customer_ids, today
        ),
    )
    warehouse.publish("supply_reminders", supply.filter("action_type IS NOT NULL"))
    return supply


def supply_reorder_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Estimate depletion dates per retail customer and consumable, and write the supply table and reminder queue."""
    lake = Lake(spark, data_dir, line_items=SOLD_LINE_FIELDS, variants=PACK_FIELDS)
    return publish_supply(lake, Warehouse(spark, out_dir), today)


def reorder_last_terms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Enrich each supply reminder with the latest purchase's price and discount, so sales reps can repeat the offer."""
    lake = Lake(spark, data_dir, variants=PACK_FIELDS)
    warehouse = Warehouse(spark, out_dir)
    lines = stage(
        get_consumable_lines(
            lake.with_current(orders=lake.orders.select(*HEADER_COLUMNS, "line_items"))
        )
    )
    queue = build_replenishment_queue(lines, lake.retail_customer_ids, today).select(
        *SUPPLY_KEY, "action_type"
    )
    terms = warehouse.publish(
        "supply_last_terms", queue.join(get_latest_pricing(lines), list(SUPPLY_KEY))
    )
    warehouse.publish("supply_reminder_offers", terms.filter("action_type IS NOT NULL"))
    return terms
