"""Outreach briefs: select customers for personal outreach and summarise what a sales rep needs before calling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.customers.benchmarks import benchmarks, get_rankable_customers
from tallyhouse.customers.preferences import (
    compute_buying_preferences,
    compute_sku_affinity,
)
from tallyhouse.customers.segments import build_customer_profile
from tallyhouse.customers.supply import get_consumable_lines
from tallyhouse.finance.orders import (
    CHANNEL_PROFIT,
    cogs_by_code,
    fees_by_code,
    with_order_amounts,
)
from tallyhouse.functions.arithmetic import (
    ratio,
    round_for_comparison,
    round_money_for_comparison,
)
from tallyhouse.functions.dates import local_date
from tallyhouse.functions.expressions import cols, map_lookup, named_struct
from tallyhouse.model.catalogue import PACK_FIELDS
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import SOLD_LINE_FIELDS
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.picking import top_k_per_key
from tallyhouse.periods import DEFAULT_TODAY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse

RECENT_DAYS = 270
NOTES_IN_BRIEF = 5
VISIBLE_PHONE_DIGITS = 3
PROFILE_COLUMNS = (
    "customer_id",
    "full_name",
    "phone",
    "value_group",
    "purchase_signal",
    "recency_days",
    "order_count",
    "lifetime_value",
    "first_date",
    "last_date",
    "next_date",
    "discount_share",
)
SUMMARY_COLUMNS = (
    "customer_id",
    "value_group",
    "purchase_signal",
    "recency_days",
    "top_sku",
    "mean_margin",
    "recent_notes",
)


def filter_outreach_candidates(profile: DataFrame, recent_days: int) -> DataFrame:
    """Return recent retail repeat buyers who are reachable by phone and either high-value or due to reorder."""
    is_eligible = f"customer_type = 'RETAIL' AND NOT is_masked AND order_count >= 2 AND recency_days <= {recent_days:d}"
    is_high_value_or_due = (
        "value_group IN ('VIP', 'GOLD') OR purchase_signal IN ('DUE_SOON', 'OVERDUE')"
    )
    return (
        profile.filter(is_eligible)
        .filter(is_high_value_or_due)
        .select(*PROFILE_COLUMNS)
    )


def get_profitable_customers(costed_orders: DataFrame) -> DataFrame:
    """Return customers with non-negative total profit and positive `mean_margin` on active orders of known cost."""
    agg_exprs = cols(
        profit=f"sum({CHANNEL_PROFIT})",
        mean_margin=f"avg({ratio(CHANNEL_PROFIT, 'net')})",
    )
    margins = costed_orders.filter("is_active").groupBy("customer_id").agg(*agg_exprs)
    return margins.filter(
        f"{round_money_for_comparison('profit')} >= 0 AND {round_for_comparison('mean_margin')} > 0"
    ).drop("profit")


def recent_notes(items: DataFrame, max_notes: int = NOTES_IN_BRIEF) -> DataFrame:
    """Collect each customer's latest notes and activities with a non-null body. Within a day, notes sort first."""
    valid_items = items.filter(
        "body IS NOT NULL AND NOT (kind = 'note' AND status <=> 'deleted')"
    )
    dated_items = valid_items.select(*cols("*", note_date=local_date("created_at")))
    order_by = ["note_date DESC", "kind <> 'note'", "created_at DESC", "item_id DESC"]
    note_struct = named_struct(
        kind="kind", item_id="item_id", note_date="note_date", body="trim(body)"
    )
    sorted_notes = (
        f"sort_array(collect_list({named_struct(rank='rank', note=note_struct)})).note"
    )
    return (
        top_k_per_key(dated_items, ["customer_id"], order_by, max_notes)
        .groupBy("customer_id")
        .agg(*cols(recent_notes=sorted_notes))
    )


def assemble_briefs(lake: Lake, candidates: DataFrame, ranks: DataFrame) -> DataFrame:
    """Build briefs for profitable candidates who have a paid purchase and were not acquired through a B2B channel."""
    candidate_orders = semi_join(lake.channel_orders, candidates, "customer_id")
    preferences = compute_buying_preferences(
        candidate_orders, lake.catalogue, lake.settings
    )
    first_channel_format = map_lookup("first_source", lake.settings.channel_formats)
    costed_orders = with_order_amounts(
        candidate_orders, cogs_by_code(lake), fees_by_code(lake), among=lake.orders
    )
    briefs = (
        candidates.join(
            preferences.filter(f"{first_channel_format} IS DISTINCT FROM 'B2B'"),
            "customer_id",
        )
        .join(compute_sku_affinity(candidate_orders), "customer_id")
        .join(get_profitable_customers(costed_orders), "customer_id")
        .join(ranks.drop("value_group"), "customer_id", "left")
        .join(
            recent_notes(
                semi_join(lake.crm("activity", "note"), candidates, "customer_id")
            ),
            "customer_id",
            "left",
        )
    )
    return briefs.select(
        *cols("* EXCEPT (recent_notes)", recent_notes="coalesce(recent_notes, array())")
    )


def outreach_briefs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    recent_days: int = RECENT_DAYS,
    mask_phones: bool = False,
    supply_only: bool = False,
) -> DataFrame:
    """Select profitable retail repeat buyers for personal outreach and publish a brief for each.

    A brief contains the profile, preferences, benchmarks and recent CRM history; only the summary columns are returned.
    `mask_phones` masks all but the last phone digits, and `supply_only` keeps only buyers of a tracked consumable.
    """
    lake = Lake(
        spark,
        data_dir,
        line_items=SOLD_LINE_FIELDS,
        payments=["pay_method"],
        variants=PACK_FIELDS,
    )
    lake = lake.with_orders_at_hand("line_items", "payments")
    eligible = filter_outreach_candidates(
        build_customer_profile(lake.customers, lake.orders, today), recent_days
    )
    if supply_only:
        eligible = semi_join(eligible, get_consumable_lines(lake), "customer_id")
    if mask_phones:
        eligible = eligible.withColumn(
            "phone",
            *cols(f"lpad(right(phone, {VISIBLE_PHONE_DIGITS}), length(phone), '*')"),
        )
    candidates, ranks = run_concurrently(
        spark, lambda: stage(eligible), lambda: benchmarks(get_rankable_customers(lake))
    )
    briefs = assemble_briefs(lake, candidates, ranks)
    return (
        Warehouse(spark, out_dir)
        .publish("outreach_briefs", briefs)
        .select(*SUMMARY_COLUMNS)
    )
