"""Percentile ranks and distribution of customer lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import money_total, ratio, ntile_from_rank
from tallyhouse.functions.expressions import array_of, cols, first_label, map_lookup
from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import with_running_totals, value_distribution
from tallyhouse.sources.scratch import stage

from .metrics import build_purchase_history
from .preferences import FIRST_SOURCE
from .segments import VALUE_GROUP

IS_REPEAT_BUYER = "order_count >= 2 AND lifetime_value > 0"
MIN_LIFESPAN_DAYS = 30
MIN_PEER_GROUP_SIZE = 30
PERCENTILE_BAND_THRESHOLDS = {
    "top_5pct": 0.95,
    "top_decile": 0.9,
    "top_quartile": 0.75,
    "above_median": 0.5,
}
PERCENTILES = (50, 75, 90, 95)


def get_rankable_customers(lake: Lake, history: DataFrame | None = None) -> DataFrame:
    """Return retail repeat buyers, excluding those acquired through a B2B channel, who are probably resellers.

    Pass `history` to reuse the lake's `build_purchase_history` result; it must include `first_source`.
    """
    history = (
        build_purchase_history(lake.orders, first_source=FIRST_SOURCE)
        if history is None
        else history
    )
    history = history.join(lake.retail_customer_ids, "customer_id")
    first_format = map_lookup("first_source", lake.settings.channel_formats)
    return history.filter(
        f"{IS_REPEAT_BUYER} AND {first_format} IS DISTINCT FROM 'B2B'"
    )


def benchmarks(customers: DataFrame) -> DataFrame:
    """Compute each customer's percent rank by lifetime value, by value per day, and within their value group."""
    # Whole cents are exact as doubles, so customers with the same value per day get an equal quotient and tie in rank.
    value_per_day = (
        f"cents / greatest(datediff(last_date, first_date), {MIN_LIFESPAN_DAYS})"
    )
    cents = "double(lifetime_value * 100)"
    metrics = customers.select(
        *cols("customer_id", value_group=VALUE_GROUP, cents=cents, pace=value_per_day)
    )
    unpivot_expr = (
        "stack(3, 'value', cents, 'pace', pace, value_group, cents) AS (scale, figure)"
    )
    unpivoted = stage(metrics).selectExpr("customer_id", "value_group", unpivot_expr)
    ranked = lookup_join(
        unpivoted,
        value_distribution(unpivoted, ["scale"], "figure"),
        ["scale", "figure"],
        "inner",
    )
    customer_ranks = ranked.groupBy("customer_id", "value_group").agg(
        *cols(
            value_rank="max(percent_rank) FILTER (WHERE scale = 'value')",
            pace_rank="max(percent_rank) FILTER (WHERE scale = 'pace')",
            peer_rank=f"max(percent_rank) FILTER (WHERE scale = value_group AND size >= {MIN_PEER_GROUP_SIZE})",
            to_median=f"max({ratio('figure', 'median')}) FILTER (WHERE scale = 'value')",
        )
    )
    band = first_label(
        {
            name: f"value_rank > {threshold}"
            for name, threshold in PERCENTILE_BAND_THRESHOLDS.items()
        },
        "below_median",
    )
    return customer_ranks.select(
        *cols("customer_id", "value_group", "value_rank", "pace_rank"),
        *cols(
            group_rank="coalesce(peer_rank, value_rank)",
            rank_band=band,
            to_median="to_median",
        ),
    )


def customer_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percent ranks for repeat retail buyers, overall and within their value group."""
    return benchmarks(get_rankable_customers(Lake(spark, data_dir)))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer quintile's share of total lifetime value; quintile 1 is the highest."""
    lake = Lake(spark, data_dir)
    buyers = build_purchase_history(lake.orders).join(
        lake.customers, "customer_id", "left_semi"
    )
    ranked = with_running_totals(
        buyers.select("customer_id", "lifetime_value"),
        ["lifetime_value DESC", "customer_id"],
        running={"rank": "1"},
        totals={"size": "1", "all_value": "lifetime_value"},
    )
    return ranked.groupBy(*cols(quintile=ntile_from_rank("rank", "size", 5))).agg(
        *cols(
            customers="count(*)",
            total_value=money_total("lifetime_value"),
            min_value="min(lifetime_value)",
            max_value="max(lifetime_value)",
            value_share=ratio("sum(lifetime_value)", "max(all_value)"),
        )
    )


def customer_value_percentiles_approx(
    spark: SparkSession, data_dir: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the lifetime-value percentiles of repeat buyers, per customer type and overall, without a sort.

    Each percentile is an actual customer's value, with a rank error of at most the group size divided by `accuracy`.
    """
    lake = Lake(spark, data_dir)
    buyers = (
        build_purchase_history(lake.orders)
        .filter(IS_REPEAT_BUYER)
        .join(lake.customers, "customer_id")
    )
    fractions = array_of((str(pct / 100) for pct in PERCENTILES), "DOUBLE")
    approx_percentiles = (
        buyers.selectExpr(
            "lifetime_value", "explode(array(customer_type, 'ALL')) AS customer_type"
        )
        .groupBy("customer_type")
        .agg(
            *cols(
                customers="count(*)",
                cuts=f"percentile_approx(lifetime_value, {fractions}, {int(accuracy)})",
            )
        )
    )
    explode_expr = f"inline(arrays_zip({array_of(map(str, PERCENTILES), 'INT')}, cuts)) AS (pct, cut_value)"
    return approx_percentiles.selectExpr("*", explode_expr).select(
        "customer_type", "pct", "customers", "cut_value"
    )
