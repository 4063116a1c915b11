"""Campaign audience matching, audience overlap and conversion attribution."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from tallyhouse.customers.segments import build_customer_profile
from tallyhouse.functions.arithmetic import money_total, ratio
from tallyhouse.functions.expressions import all_labels, cols, literal, map_lookup
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import ORDER_SORT_COLUMNS
from tallyhouse.model.versions import LATEST_CRM_VERSION_ORDER
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.picking import first_per_key, union_by_precedence
from tallyhouse.periods import DEFAULT_TODAY
from tallyhouse.sources.constants import create_names_df, create_small_df
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.settings import Settings, get_validity_period
from tallyhouse.sources.tables import Warehouse

from .survivors import SurvivorResolver
from .targeting import ATTRIBUTE_TYPES, meets

MEMBER_KEY = ("campaign", "customer_id")


def _priority_sort_key(campaign: Row) -> tuple:
    return campaign.priority is None, campaign.priority, campaign.campaign


def get_running_campaigns(settings: Settings, today: date) -> list[Row]:
    """Return the active campaigns whose validity period includes `today`."""
    return [
        row
        for row in settings.campaigns.values()
        if row.is_active and get_validity_period(row).contains(today)
    ]


def match_campaigns(
    profile: DataFrame, campaigns: Iterable[Row], *extra_columns: str
) -> DataFrame:
    """Return one row per customer with `matches`, the campaigns whose targeting rules they meet, in priority order."""
    conditions = {
        campaign.campaign: meets(campaign.targeting)
        for campaign in sorted(campaigns, key=_priority_sort_key)
    }
    return profile.select(
        *cols("customer_id", *extra_columns, matches=all_labels(conditions))
    )


def _campaign_names(spark: SparkSession, campaigns: Iterable[Row]) -> DataFrame:
    return create_names_df(
        spark, "campaign", (campaign.campaign for campaign in campaigns)
    )


def campaign_matching(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Find the live campaigns that each customer qualifies for and the one they would see; write audience sizes."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    running_campaigns = get_running_campaigns(lake.settings, today)
    matched = match_campaigns(
        build_customer_profile(lake.customers, lake.orders, today), running_campaigns
    )
    matched = warehouse.publish(
        "campaign_matches", matched.selectExpr("*", "get(matches, 0) AS winner")
    )
    members = union_by_name(
        _campaign_names(spark, running_campaigns),
        matched.selectExpr("winner", "explode(matches) AS campaign"),
    )
    audience_sizes = members.groupBy("campaign").agg(
        *cols(audience="count(winner)", shown_to="count_if(winner = campaign)")
    )
    warehouse.publish("campaign_audiences", audience_sizes)
    return matched


def _campaign_pairs(df: DataFrame, campaigns_column: str) -> DataFrame:
    """Explode each row's campaign array into one row per pair of campaigns, with each pair ordered by name."""
    exploded = df.selectExpr(
        "*", f"sort_array({campaigns_column}) AS sorted"
    ).selectExpr("*", "posexplode(sorted) AS (at, a)")
    return exploded.selectExpr(
        "count",
        "a AS campaign_a",
        "explode(slice(sorted, at + 2, size(sorted))) AS campaign_b",
    )


def campaign_audience_overlap(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Count the customers shared by each pair of configured campaigns, and report which campaign takes priority.

    Customers are pre-aggregated by the set of campaigns they match, and pairs are generated only within those sets.
    """
    lake = Lake(spark, data_dir)
    campaigns = sorted(lake.settings.campaigns.values(), key=_priority_sort_key)
    matched = match_campaigns(
        build_customer_profile(lake.customers, lake.orders, today), campaigns
    )
    match_counts = stage(matched.groupBy("matches").count())
    all_campaigns = create_small_df(
        spark,
        [{"matches": [c.campaign for c in campaigns], "count": 0}],
        match_counts.schema.toDDL(),
    )
    pairs = _campaign_pairs(
        union_by_name(match_counts, all_campaigns), "matches"
    ).groupBy("campaign_a", "campaign_b")
    pairs = pairs.agg(*cols(shared="sum(count)"))
    members = union_by_name(match_counts, all_campaigns).selectExpr(
        "count", "posexplode(matches) AS (place, campaign)"
    )
    audiences = members.groupBy("campaign").agg(
        *cols(size="sum(count)", place="max(place) FILTER (WHERE count = 0)")
    )
    for side in "ab":
        side_audiences = audiences.toDF(
            *(f"{name}_{side}" for name in audiences.columns)
        )
        pairs = lookup_join(pairs, side_audiences, f"campaign_{side}")
    winner = "IF(place_a < place_b, campaign_a, campaign_b)"
    return pairs.select(
        *cols("campaign_a", "campaign_b", "size_a", "size_b", "shared", winner=winner)
    )


def _active_campaigns(lake: Lake) -> list[Row]:
    return [
        campaign for campaign in lake.settings.campaigns.values() if campaign.is_active
    ]


def refresh_segments(lake: Lake, warehouse: Warehouse, today: date) -> DataFrame:
    """Recompute rule-based segment members, preserving manually added ones (any other `origin`).

    A survivor is a member if any customer in their party meets the rule. Rules use that customer's own metrics but
    party-level recency, so win-back campaigns do not target someone who has just purchased under another record.
    """
    resolver = SurvivorResolver(warehouse)
    members_table = warehouse.table("segment_members")
    profile = build_customer_profile(lake.customers, lake.orders, today).select(
        "customer_id", *ATTRIBUTE_TYPES
    )
    profile = stage(resolver.resolve(profile))
    party_recency = profile.groupBy("customer_id").agg(
        *cols(recency_days="min(recency_days)")
    )
    matched = match_campaigns(
        lookup_join(profile.drop("recency_days"), party_recency, "customer_id"),
        _active_campaigns(lake),
    )
    rule_members = matched.selectExpr(
        "explode(matches) AS campaign", "customer_id", "'rule' AS origin"
    )
    manual_members = resolver.resolve(
        members_table.read(like=rule_members).filter("NOT origin <=> 'rule'")
    )
    return members_table.replace(
        union_by_precedence([manual_members, rule_members], MEMBER_KEY, ["origin"])
    )


def segment_campaign_conversions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Refresh active campaign segments, target members who have not opted out, and attribute their first orders.

    Targets are append-only, and stored conversions are never overwritten. Both are counted per survivor. A conversion
    is stored under the customer who placed the order, so undoing a merge restores it to that customer.
    """
    lake = Lake(spark, data_dir).with_orders_at_hand()
    warehouse = Warehouse(spark, out_dir)
    active_campaigns = _active_campaigns(lake)
    members = refresh_segments(lake, warehouse, today)

    resolver = SurvivorResolver(warehouse)
    consents = first_per_key(
        resolver.resolve(lake.crm("consent")), ["customer_id"], LATEST_CRM_VERSION_ORDER
    )
    eligible_members = members.join(
        consents.filter("status = 'denied'"), "customer_id", "left_anti"
    ).select(*MEMBER_KEY)
    targets = resolver.resolve(
        warehouse.table("campaign_targets", MEMBER_KEY).insert_new(eligible_members)
    ).distinct()

    # Only a customer's first purchase of a day can convert, which limits join fan-out to one row per target per day.
    start_dates = {
        campaign.campaign: campaign.valid_from or today for campaign in active_campaigns
    }
    purchases = lake.orders.filter(
        f"is_purchase AND order_date >= {literal(min(start_dates.values(), default=today))}"
    )
    purchases = resolver.resolve(purchases.selectExpr("*", "customer_id AS buyer_id"))
    first_daily_purchases = first_per_key(
        purchases, ["customer_id", "order_date"], ORDER_SORT_COLUMNS
    )
    has_started = f"order_date >= {map_lookup('campaign', start_dates, 'DATE')}"
    eligible_orders = lookup_join(
        targets, first_daily_purchases, "customer_id", "inner"
    ).filter(has_started)
    first_orders = first_per_key(eligible_orders, MEMBER_KEY, ORDER_SORT_COLUMNS)
    first_orders = first_orders.selectExpr(
        "campaign", "buyer_id AS customer_id", *ORDER_SORT_COLUMNS, "order_date", "net"
    )
    conversions = resolver.add_once(
        warehouse.table("campaign_conversions", MEMBER_KEY),
        first_orders,
        ORDER_SORT_COLUMNS,
    )

    funnel = union_by_name(
        _campaign_names(spark, active_campaigns).selectExpr(
            "campaign", "true AS is_active"
        ),
        members.selectExpr("campaign", "true AS is_member"),
        targets.selectExpr("campaign", "true AS is_target"),
        conversions,
    )
    agg_exprs = cols(
        is_active="bool_or(is_active)",
        members="count(is_member)",
        targets="count(is_target)",
        converted="count(order_id)",
        revenue=money_total("net"),
        conversion_rate=ratio("converted", "targets"),
    )
    return (
        funnel.groupBy("campaign").agg(*agg_exprs).filter("is_active").drop("is_active")
    )
