"""Resolve parcel opt-ins to customers by phone number and issue vouchers to those customers.

Marketplaces mask their buyers' phone numbers, so an opt-in is often the only way to reach a buyer directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.finance.orders import (
    CHANNEL_PROFIT,
    cogs_by_code,
    with_subset_amounts,
    fees_by_code,
)
from tallyhouse.functions.arithmetic import money_total, ratio
from tallyhouse.functions.expressions import cols, first_label, map_lookup, is_in
from tallyhouse.functions.text import normal_phone, trim_to_null
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import ORDER_SORT_COLUMNS
from tallyhouse.operators.joins import semi_join, lookup_join, union_by_name
from tallyhouse.operators.picking import first_per_key
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.touchpoints import get_latest_optins

from .identities import (
    extract_customer_claims,
    get_identity_table,
    resolve_identity_owners,
)
from .survivors import SurvivorResolver

OPTIN_ORDER = ("occurred_at", "token", "phone")
VOUCHER_KEY = ("voucher_code", "customer_id")
CONTACT_QUALITIES = ("masked", "chat_follower", "unverified", "verified")
QUALITY_BY_OUTCOME = {
    "chat_only": "chat_follower",
    "assigned": "unverified",
    "linked": "unverified",
    "verified": "verified",
}
_SORT_KEY = f"struct({', '.join(OPTIN_ORDER)})"


def with_buyer_ids(optins: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `buyer_id`, the customer whose parcel was scanned, and the normalized phone number."""
    buyers = customers.groupBy("customer_code").agg(*cols(buyer_id="min(customer_id)"))
    joined = lookup_join(optins, buyers, {"buyer_code": "customer_code"})
    return joined.select(*cols("*", normal_phone=normal_phone("phone")))


def extract_phone_claims(optins: DataFrame) -> DataFrame:
    """Return a phone identity claim for each opt-in's buyer. Gifts are excluded because someone else opens them."""
    eligible_optins = optins.filter(
        "normal_phone IS NOT NULL AND buyer_id IS NOT NULL AND NOT is_gift"
    )
    return eligible_optins.select(
        *cols(
            identity_type="'phone'",
            identity_value="normal_phone",
            owner_id="buyer_id",
            assigned_by=_SORT_KEY,
        )
    )


def resolve_optins(optins: DataFrame, identities: DataFrame) -> DataFrame:
    """Add each opt-in's `outcome` and `resolved_id`, as if the opt-ins had been processed sequentially.

    A phone is assigned an owner only once, so comparing an opt-in's sort key with that of the assigning opt-in
    shows whether the phone already had an owner at that point.
    """
    phones = identities.filter("identity_type = 'phone'").select(
        "identity_value", "owner_id", "assigned_by"
    )
    prior_owner = f"IF(assigned_by >= {_SORT_KEY}, NULL, owner_id)"
    outcome_conditions = {
        "chat_only": f"normal_phone IS NULL AND {trim_to_null('chat_uid')} IS NOT NULL",
        "skipped": "normal_phone IS NULL",
        "assigned": f"assigned_by = {_SORT_KEY}",
        "review": "owner_then IS NULL OR buyer_id <> owner_then",
        "verified": "buyer_id = owner_then AND NOT is_gift",
    }
    resolved_id = "CASE outcome WHEN 'chat_only' THEN buyer_id WHEN 'assigned' THEN owner_id ELSE owner_then END"
    return (
        lookup_join(optins, phones, {"normal_phone": "identity_value"})
        .select(
            *cols(
                "*",
                owner_then=prior_owner,
                outcome=first_label(outcome_conditions, "linked"),
            )
        )
        .select(
            *cols(
                *OPTIN_ORDER, "campaign", "buyer_id", "outcome", resolved_id=resolved_id
            )
        )
    )


def contact_quality(customers: DataFrame, links: DataFrame) -> DataFrame:
    """Return every contact quality level derived from a customer's record or opt-ins, with its rank."""
    levels = union_by_name(
        customers.select(
            *cols(
                "customer_id",
                quality="IF(normal_phone IS NULL, 'masked', 'unverified')",
            )
        ),
        links.select(
            *cols(
                customer_id="resolved_id",
                quality=map_lookup("outcome", QUALITY_BY_OUTCOME),
            )
        ),
    )
    ranks = {quality: rank for rank, quality in enumerate(CONTACT_QUALITIES)}
    return levels.dropna().select(
        *cols("*", quality_rank=map_lookup("quality", ranks, "INT"))
    )


def _load_optins_and_identities(
    lake: Lake, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    optins = stage(
        with_buyer_ids(get_latest_optins(lake.raw("entity_log")), lake.customers)
    )
    identities = resolve_identity_owners(
        warehouse, extract_customer_claims(lake.customers), extract_phone_claims(optins)
    )
    return SurvivorResolver(warehouse).resolve(optins, "buyer_id"), identities


def link_optins(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Write and return the opt-in links, and update the identity, review and contact quality tables."""
    optins, identities = _load_optins_and_identities(lake, warehouse)
    links = warehouse.publish(
        "optin_links",
        resolve_optins(optins, get_identity_table(warehouse).replace(identities)),
    )
    quality_table = warehouse.table("contact_quality", keys=["customer_id"])
    customers = SurvivorResolver(warehouse).resolve(lake.customers)
    run_concurrently(
        lake.spark,
        lambda: warehouse.publish("optin_reviews", links.filter("outcome = 'review'")),
        lambda: quality_table.merge_first(
            contact_quality(customers, links), ["quality_rank DESC"]
        ),
    )
    return links


def optin_identity_resolution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link opt-ins to customers by phone ownership and flag conflicts for review.

    Phones without an owner are added to the identity table. A customer's stored contact quality is never downgraded.
    """
    links = link_optins(Lake(spark, data_dir), Warehouse(spark, out_dir))
    return links.select("token", "phone", "outcome", "resolved_id")


def issue_and_redeem_vouchers(
    links: DataFrame, lake: Lake, warehouse: Warehouse
) -> DataFrame:
    """Store vouchers for eligible opt-in links and their redemptions, and return the two left-joined."""
    voucher_codes = {
        name: row.voucher_code
        for name, row in lake.settings.campaigns.items()
        if row.voucher_code is not None
    }
    resolver = SurvivorResolver(warehouse)
    links = links.filter("outcome <> 'review'")
    eligible = links.select(
        *cols(
            "*",
            voucher_code=map_lookup("campaign", voucher_codes),
            customer_id="resolved_id",
        )
    )
    eligible = first_per_key(
        eligible.dropna(subset=list(VOUCHER_KEY)), VOUCHER_KEY, OPTIN_ORDER
    )
    eligible = eligible.selectExpr(
        *VOUCHER_KEY, "campaign", "token", "occurred_at AS issued_at"
    )
    vouchers = resolver.add_once(
        warehouse.table("vouchers", VOUCHER_KEY), eligible, ["issued_at", "token"]
    )

    coupon_orders = resolver.resolve(
        lake.orders.filter(
            f"created_on IS NOT NULL AND {is_in('coupon_code', voucher_codes.values())}"
        )
    )
    first_orders = first_per_key(
        coupon_orders.withColumnRenamed("coupon_code", "voucher_code"),
        VOUCHER_KEY,
        ORDER_SORT_COLUMNS,
    )
    redemptions = first_orders.join(vouchers, list(VOUCHER_KEY), "left_semi")
    redemptions = redemptions.selectExpr(
        *VOUCHER_KEY, "order_id", "created_on AS redeemed_at", "net AS net_revenue"
    )
    table = warehouse.table("voucher_redemptions", VOUCHER_KEY)
    return vouchers.join(
        resolver.add_once(table, redemptions, ["redeemed_at", "order_id"]),
        list(VOUCHER_KEY),
        "left",
    )


def voucher_attribution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Issue one voucher per code and resolved customer, and find the order that redeems it.

    Every run reprocesses all opt-ins, so a previously unresolved one gets its voucher as soon as it resolves.
    Stored vouchers and redemptions are immutable.
    """
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    return issue_and_redeem_vouchers(
        resolve_optins(*_load_optins_and_identities(lake, warehouse)), lake, warehouse
    ).drop("campaign")


def voucher_campaign_margins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate voucher redemptions, revenue and margin by campaign, and write per-voucher rows to `voucher_margins`.

    The margin is the channel profit of the redeeming order. An unknown margin is null, never 0.
    """
    lake = Lake(spark, data_dir).with_orders_at_hand("coupon_code")
    warehouse = Warehouse(spark, out_dir)
    vouchers = issue_and_redeem_vouchers(
        resolve_optins(*_load_optins_and_identities(lake, warehouse)), lake, warehouse
    )
    redemption_orders = with_subset_amounts(
        stage(semi_join(lake.orders, vouchers, "order_id")),
        lake,
        cogs_by_code,
        fees_by_code,
    )
    margins = lookup_join(
        vouchers,
        redemption_orders.select(*cols("order_id", margin=CHANNEL_PROFIT)),
        "order_id",
    )
    return (
        warehouse.publish("voucher_margins", margins)
        .groupBy("campaign", "voucher_code")
        .agg(
            *cols(
                issued="count(*)",
                redeemed="count(order_id)",
                costed="count(margin)",
                redeem_rate=ratio("redeemed", "issued"),
                revenue=money_total("net_revenue"),
                margin="sum(margin)",
            )
        )
    )
