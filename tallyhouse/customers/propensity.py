"""Repurchase propensity model, intended to replace the rule that marks a customer as churned after 90 inactive days."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import ratio, total
from tallyhouse.functions.expressions import (
    FRAME_TO_CURRENT_ROW,
    array_of,
    cols,
    literal,
    over,
)
from tallyhouse.model.lake import Lake
from tallyhouse.periods import DEFAULT_TODAY
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse

logger = logging.getLogger(__name__)

HORIZON_DAYS = 90
# Training snapshots are taken this many days before the cutoff, so every label is fully observed by the cutoff.
TRAINING_LAGS = (HORIZON_DAYS, HORIZON_DAYS + 30, HORIZON_DAYS + 60)
FEATURES = (
    "log1p(idle_days)",
    "idle_days / 365",
    "log1p(tenure_days)",
    "log(purchase_days)",
    "log1p(recent_purchase_days)",
)
# Fallback when there is no training data: starts at 0.5 and decays to 0.25 after `HORIZON_DAYS` of inactivity.
BASELINE_SCORE = f"0.5 / (1 + idle_days / {HORIZON_DAYS})"


def build_customer_snapshots(
    orders: DataFrame, customers: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Return one row per cutoff and known customer who had purchased by then, with point-in-time features and a label."""
    purchase_days = (
        orders.filter("is_purchase").select("customer_id", "order_date").distinct()
    )
    purchase_days = purchase_days.join(customers, "customer_id", "left_semi")
    with_cutoffs = purchase_days.selectExpr(
        "*", f"explode({array_of(map(literal, cutoffs), 'DATE')}) AS cutoff"
    )
    per_cutoff = with_cutoffs.selectExpr(
        "*", "datediff(cutoff, order_date) AS age"
    ).groupBy("customer_id", "cutoff")
    snapshots = per_cutoff.agg(
        *cols(
            idle_days="min(age) FILTER (WHERE age >= 0)",
            tenure_days="max(age)",
            purchase_days="count_if(age >= 0)",
            recent_purchase_days=f"count_if(age BETWEEN 0 AND {2 * HORIZON_DAYS})",
            bought_again=f"bool_or(age BETWEEN {-HORIZON_DAYS} AND -1)",
        )
    )
    features = array_of(FEATURES, "DOUBLE")
    return snapshots.filter("purchase_days > 0").select(
        *cols("customer_id", "cutoff", "idle_days", "bought_again", features=features)
    )


def _vectorize_features(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("features", array_to_vector("features"))


def train_model(snapshots: DataFrame) -> LogisticRegressionModel:
    """Fit a lightly regularized logistic regression. Identical samples are deduplicated and weighted by their count."""
    weighted = snapshots.groupBy(
        *cols("features", label="double(bought_again)")
    ).count()
    return LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4).fit(
        _vectorize_features(weighted)
    )


def score_customers(model: LogisticRegressionModel, snapshots: DataFrame) -> DataFrame:
    """Add `score`, the predicted probability of a purchase within the horizon."""
    return model.transform(_vectorize_features(snapshots)).withColumn(
        "score", vector_to_array("probability")[1]
    )


def evaluate_auc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and the recency baseline from histograms of their scores."""
    stacked_scores = "stack(2, 'model', round(score, 4), 'recency', double(-idle_days)) AS (ranker, level)"
    histogram = scored.selectExpr("bought_again", stacked_scores).groupBy(
        "ranker", "level"
    )
    histogram = histogram.agg(
        *cols(buyers="count_if(bought_again)", others="count_if(NOT bought_again)")
    )
    negatives_below = (
        f"sum(others) {over(['ranker'], ['level'], FRAME_TO_CURRENT_ROW)} - others / 2"
    )
    return (
        histogram.select(*cols("*", outranked=negatives_below))
        .groupBy("ranker")
        .agg(
            *cols(
                customers=total("buyers + others"),
                repurchase_rate=ratio("sum(buyers)", "sum(buyers + others)"),
                area_under_roc=ratio(
                    "sum(buyers * outranked)", "double(sum(buyers)) * sum(others)"
                ),
            )
        )
    )


def repurchase_propensity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Score each buyer's repurchase probability as of 90 days ago, so scores can be backtested against known outcomes.

    No data after that cutoff leaks into training or scoring. Scores come from the saved and reloaded model. The
    `repurchase_quality` table compares them with a recency baseline and records whether training data was available.
    """
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    cutoff = today - timedelta(HORIZON_DAYS)
    cutoffs = [cutoff - timedelta(lag) for lag in (0, *TRAINING_LAGS)]
    snapshots = stage(build_customer_snapshots(lake.orders, lake.customers, cutoffs))
    training_set, scoring_set = (
        snapshots.filter(f"cutoff {op} {literal(cutoff)}") for op in "<="
    )
    has_training_data = not training_set.isEmpty()
    if not has_training_data:
        logger.warning(
            "nobody had bought by %s, so the scores are a fixed rule and not learned",
            cutoffs[1],
        )
        scored = scoring_set.select(*cols("*", score=BASELINE_SCORE))
    else:
        model_path = warehouse.export(
            "repurchase_model", train_model(training_set).save
        )
        scored = score_customers(LogisticRegressionModel.load(model_path), scoring_set)
    scores = warehouse.publish(
        "repurchase_scores",
        scored.select("customer_id", "idle_days", "bought_again", "score"),
    )
    warehouse.publish(
        "repurchase_quality",
        evaluate_auc(scores).select(*cols("*", is_trained=literal(has_training_data))),
    )
    return scores
