"""Assign customers to campaigns that are limited by a quota, such as voucher campaigns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from tallyhouse.customers.segments import build_customer_profile
from tallyhouse.functions.expressions import cols, first_label, map_lookup, is_in
from tallyhouse.model.lake import Lake
from tallyhouse.operators.capacity import assign_under_capacity
from tallyhouse.operators.joins import lookup_join
from tallyhouse.periods import DEFAULT_TODAY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.constants import create_small_df
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.touchpoints import extract_touchpoint_events

from .campaigns import get_running_campaigns, match_campaigns

QUOTA_SCHEMA = "campaign STRING, quota BIGINT"
CUSTOMERS_PER_VOUCHER = 10
# Allocate to the earliest-created customers first.
ALLOCATION_ORDER = ("created_on", "customer_id")


def campaign_use(entity_log: DataFrame, campaigns: Iterable[str]) -> dict[str, int]:
    """Count the distinct parcel tokens scanned for each of the given campaigns."""
    scans = extract_touchpoint_events(entity_log, "scan").filter(
        is_in("campaign", campaigns)
    )
    return dict(scans.groupBy("campaign").agg(*cols("count(DISTINCT token)")).collect())


def campaign_quotas(
    campaigns: Sequence[Row],
    voucher_quota: int | None,
    quota_table: DataFrame,
    overrides: Sequence[str] = (),
) -> dict[str, int]:
    """Return the quota of each limited campaign.

    `overrides` such as "spring=500" take precedence, then `quota_table`, then `voucher_quota` for voucher campaigns.
    A null or empty quota means unlimited. If the table has several rows for a campaign, the lowest quota applies.
    """
    quotas = {
        row.campaign: None if row.voucher_code is None else voucher_quota
        for row in campaigns
    }
    quotas.update(
        quota_table.filter(is_in("campaign", quotas))
        .groupBy("campaign")
        .min("quota")
        .collect()
    )
    for name, separator, quota in (override.rpartition("=") for override in overrides):
        if not separator or name not in quotas:
            raise ValueError(
                f"expected a live campaign and its quota, like spring=500, but got {name}{separator}{quota}"
            )
        quotas[name] = int(quota) if quota else None
    return {name: quota for name, quota in quotas.items() if quota is not None}


def assign_campaigns(
    matched: DataFrame, quotas: Mapping[str, int], usage: Mapping[str, int]
) -> DataFrame:
    """Assign each customer the first campaign in `matches` with remaining quota.

    `choice` is the campaign's position in `matches`, and `slot` is the customer's position within the campaign.
    """
    remaining = {name: quota - usage.get(name, 0) for name, quota in quotas.items()}
    return assign_under_capacity(
        matched, "matches", ALLOCATION_ORDER, remaining
    ).select(
        *cols(
            "customer_id",
            campaign="option",
            choice="int(array_position(matches, option))",
            slot=f"coalesce({map_lookup('option', usage, 'BIGINT')}, 0) + place",
            outcome=first_label(
                {"assigned": "option IS NOT NULL", "no_match": "size(matches) = 0"},
                "exhausted",
            ),
        )
    )


def campaign_quota_assignment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    quotas: Sequence[str] = (),
    customers_per_voucher: int = CUSTOMERS_PER_VOUCHER,
) -> DataFrame:
    """Assign each customer the best matching campaign with remaining quota, and write each campaign's usage.

    Quotas come from `quotas` (e.g. spring=500) or from the optional `campaign_quotas` feed. Otherwise, a voucher
    campaign gets one slot per `customers_per_voucher` known customers (0 for no limit), and other campaigns are
    unlimited. Only scanned parcels count as prior usage, so the job is idempotent.
    """
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    campaigns = get_running_campaigns(lake.settings, today)
    names = [row.campaign for row in campaigns]
    profile = build_customer_profile(lake.customers, lake.orders, today)
    matched, usage = run_concurrently(
        spark,
        lambda: stage(match_campaigns(profile, campaigns, "created_on")),
        lambda: campaign_use(lake.raw("entity_log"), names),
    )
    voucher_quota = (
        matched.count() // customers_per_voucher if customers_per_voucher else None
    )
    limits = campaign_quotas(
        campaigns,
        voucher_quota,
        lake.feeds.read_optional("campaign_quotas", QUOTA_SCHEMA),
        quotas,
    )
    assignments = warehouse.publish(
        "campaign_assignments", assign_campaigns(matched, limits, usage)
    )
    rows = (
        {"campaign": name, "quota": limits.get(name), "used_before": usage.get(name, 0)}
        for name in names
    )
    usage_before = create_small_df(spark, rows, f"{QUOTA_SCHEMA}, used_before BIGINT")
    usage_after = lookup_join(
        usage_before,
        assignments.groupBy("campaign").agg(*cols(slot="max(slot)")),
        "campaign",
    )
    warehouse.publish(
        "campaign_use",
        usage_after.select(
            *cols(*usage_before.columns, used_after="coalesce(slot, used_before)")
        ),
    )
    return assignments
