"""Customer profiles and segmentation for marketing and sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import cols, first_label, literal
from tallyhouse.model.lake import Lake
from tallyhouse.periods import DEFAULT_TODAY
from tallyhouse.sources.tables import Warehouse

from .metrics import build_purchase_history, with_purchase_cadence

ACTIVE_DAYS = 30
CHURN_DAYS = 90

VALUE_GROUP = first_label(
    {
        "VIP": "lifetime_value >= 50000000 OR order_count >= 20",
        "GOLD": "lifetime_value >= 20000000",
        "SILVER": "lifetime_value >= 5000000",
    },
    "BRONZE",
)
CUSTOMER_STATUS = first_label(
    {
        "New/Unknown": "order_count = 0",
        "Active": f"recency_days <= {ACTIVE_DAYS}",
        "At Risk": f"recency_days <= {CHURN_DAYS}",
    },
    "Churned",
)
LIFECYCLE = first_label(
    {
        "NEW": "order_count <= 2 AND datediff(last_date, first_date) <= 30",
        "ACTIVE": f"recency_days <= {CHURN_DAYS}",
        "AT_RISK": "recency_days <= 180",
    },
    "CHURNED",
)
_IS_WINBACK_CANDIDATE = (
    "NOT is_masked AND (order_count >= 2 OR value_group <> 'BRONZE')"
)
TIER = first_label(
    {
        "NONBUYER": "order_count = 0",
        "MASKED_REPEAT": "is_masked AND order_count >= 2",
        "LIVE_CORE": f"NOT is_masked AND recency_days <= {CHURN_DAYS} AND order_count >= 2",
        "SECOND_ORDER": f"NOT is_masked AND recency_days <= {CHURN_DAYS}",
        "DORMANT_VALUABLE": f"{_IS_WINBACK_CANDIDATE} AND recency_days <= 365",
        "LAPSED_VALUABLE": _IS_WINBACK_CANDIDATE,
    },
    "GRAVEYARD",
)
DISCOUNT_HABIT = first_label(
    {
        "PROMO_DEPENDENT": "discount_share > 0.7",
        "MIXED": "discount_share > 0.3",
        "FULL_PRICE": "order_count > 0",
    }
)
IS_CANCEL_RISK = "coalesce(cancel_rate > 0.25, false)"
SEGMENTS = {
    "value_group": VALUE_GROUP,
    "customer_status": CUSTOMER_STATUS,
    "lifecycle": LIFECYCLE,
    "tier": TIER,
}


def build_customer_profile(
    customers: DataFrame, orders: DataFrame, today: date
) -> DataFrame:
    """Return metrics and segments for every known customer, including those with no purchases."""
    joined = customers.join(build_purchase_history(orders), "customer_id", "left")
    zero_fill_exprs = {
        name: f"coalesce({name}, 0)" for name in ("order_count", "lifetime_value")
    }
    filled = joined.select(
        *cols("* EXCEPT (order_count, lifetime_value)", **zero_fill_exprs)
    )
    return with_purchase_cadence(filled, literal(today)).select(*cols("*", **SEGMENTS))


def publish_segments(lake: Lake, warehouse: Warehouse, today: date) -> DataFrame:
    """Write the profile and tier tables, and return the tier table."""
    profile = build_customer_profile(lake.customers, lake.orders, today).select(
        "customer_id",
        "customer_code",
        "full_name",
        "customer_type",
        "is_masked",
        "first_date",
        "last_date",
        "recency_days",
        "order_count",
        "lifetime_value",
        "discount_share",
        "cancel_rate",
        "purchase_signal",
        *SEGMENTS,
        *cols(discount_habit=DISCOUNT_HABIT, is_cancel_risk=IS_CANCEL_RISK),
    )
    profile = warehouse.publish("customer_profiles", profile)
    return warehouse.publish("customer_tiers", profile.select("customer_id", *SEGMENTS))


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Assign each customer a value group, status, lifecycle stage and tier, and write the profile and tier tables.

    The tier also depends on whether the customer is contactable, since marketplaces mask their buyers' phone numbers.
    """
    return publish_segments(Lake(spark, data_dir), Warehouse(spark, out_dir), today)
