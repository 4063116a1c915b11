"""List price history, rebuilt from edits and daily snapshots because the shop system stores only current prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.expressions import cols, is_true, over
from tallyhouse.model.catalogue import (
    IS_DAILY_CAPTURE,
    explode_prices,
    explode_variants,
)
from tallyhouse.operators.joins import lookup_join, with_scalar_aggregates
from tallyhouse.operators.picking import first_per_key
from tallyhouse.operators.sequences import collapse_runs, build_hot_key_predicate
from tallyhouse.quality.assertions import (
    find_interval_violations,
    require_no_violations,
)
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse

from .stock import get_latest_daily_captures

PRICE_KEY = ("sku", "price_list")
PRICE_COLUMNS = ("price", "price_incl_tax")
COST_PRICE_LIST = "COST"


def _read_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feeds(spark, data_dir).read("product_versions", variants=["sku", "prices"])


def extract_price_observations(product_versions: DataFrame) -> DataFrame:
    """Deduplicate prices by SKU, price list and timestamp, preferring snapshots over edits, and stage the result."""
    entries = explode_prices(explode_variants(product_versions)).select(
        *cols("*", is_capture=IS_DAILY_CAPTURE)
    )
    observations = first_per_key(
        entries, [*PRICE_KEY, "observed_at"], ["is_capture DESC", "record_id DESC"]
    )
    return stage(
        observations.select(*PRICE_KEY, "observed_at", "is_capture", *PRICE_COLUMNS)
    )


def build_price_intervals(
    observations: DataFrame, hot_key_predicate: str | None = None
) -> DataFrame:
    """Return one row per SKU, price list and validity interval with unchanged prices.

    A key missing from the latest snapshot is treated as delisted, so its final interval ends at its last observation.
    """
    last_seen = observations.groupBy(*PRICE_KEY).agg(
        *cols(delisted_at="max(observed_at)")
    )
    delisting_candidates = with_scalar_aggregates(
        last_seen, observations.filter("is_capture"), last_capture="max(observed_at)"
    )

    runs = collapse_runs(
        observations,
        PRICE_KEY,
        "observed_at",
        PRICE_COLUMNS,
        utc_date("observed_at"),
        hot_key_predicate,
    )
    return lookup_join(
        runs, delisting_candidates.filter("delisted_at < last_capture"), PRICE_KEY
    ).select(
        *cols(
            *PRICE_KEY,
            valid_from="observed_at",
            valid_to="coalesce(next_start, delisted_at)",
            price="price",
            price_incl_tax="price_incl_tax",
            previous_price="previous.price",
            price_change=f"IF(previous_price > 0, {ratio('price', 'previous_price')} - 1, NULL)",
            is_current="valid_to IS NULL",
        )
    )


def price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 price history. Publish only if each key has no overlaps, gaps or multiple current rows."""
    observations = extract_price_observations(_read_product_prices(spark, data_dir))
    hot_key_predicate = build_hot_key_predicate(observations, PRICE_KEY)

    def validate_intervals(history: DataFrame) -> None:
        violations = find_interval_violations(
            history, PRICE_KEY, utc_date("valid_from"), hot_key_predicate
        )
        require_no_violations(violations, "price intervals that follow each other")

    return Warehouse(spark, out_dir).publish(
        "price_history",
        build_price_intervals(observations, hot_key_predicate),
        validate_intervals,
    )


def price_daily_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily margins against the purchase-cost price list. A zero price is treated as not configured."""
    entries = explode_prices(explode_variants(_read_product_prices(spark, data_dir)))
    cost_expr = f"max(IF(price_list = '{COST_PRICE_LIST}' AND price > 0, price, NULL)) {over(['sku', 'business_day'])}"
    prices_with_cost = get_latest_daily_captures(entries, *PRICE_KEY).select(
        *cols(
            *PRICE_KEY,
            "business_day",
            "price",
            is_configured=is_true("price > 0"),
            cost=cost_expr,
        )
    )
    margin_expr = f"IF(is_configured AND price_list <> '{COST_PRICE_LIST}', {ratio('price - cost', 'price')}, NULL)"
    return prices_with_cost.select(
        *cols("*", margin=margin_expr, is_below_cost=is_true("margin < 0"))
    )
