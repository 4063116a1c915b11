"""Rule-based customer labelling, with coverage and parity reports."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import money_total, ratio, total
from tallyhouse.functions.expressions import cols, first_label, literal, is_in
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import NOT_CANCELLED
from tallyhouse.operators.joins import with_scalar_aggregates
from tallyhouse.operators.ranking import with_rank
from tallyhouse.periods import DEFAULT_TODAY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.settings import Settings
from tallyhouse.sources.tables import Warehouse

from .rules import UNKNOWN_LABEL, UNMAPPED_LABEL, RuleSet

logger = logging.getLogger(__name__)

# Maps each topic to the features that must be non-null to assign a label.
TOPICS = {"customer_type": (), "care_level": ("loyalty_points",)}
PROFILE_FEATURES = ("group_code", "email", "status", "loyalty_points", "tags")


def load_customer_rules(settings: Settings) -> RuleSet:
    """Load the labelling rules and standard code mapping from the settings."""
    return RuleSet.from_rows(settings.rows("label_rule"), settings.mapping("label_std"))


def build_customer_features(
    customers: DataFrame, orders: DataFrame, rules: RuleSet
) -> DataFrame:
    """Build one row of rule features per customer. Only orders whose source appears in a rule are aggregated."""
    relevant_orders = orders.filter(
        f"{NOT_CANCELLED} AND {is_in('source_code', rules.operands_of('sources'))}"
    )
    order_sources = relevant_orders.groupBy("customer_id").agg(
        *cols(seen="collect_set(source_code)")
    )
    return customers.join(order_sources, "customer_id", "left").select(
        *cols(
            "customer_id",
            "customer_type",
            *PROFILE_FEATURES,
            sources="coalesce(seen, array())",
        )
    )


def _first_labels(lake: Lake, rules: RuleSet) -> DataFrame:
    return rules.first_labels(
        build_customer_features(lake.customers, lake.orders, rules), TOPICS
    )


def rule_labels_first(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label each customer per topic using the first matching rule, and publish the labels with the rule set version."""
    lake = Lake(spark, data_dir)
    rules = load_customer_rules(lake.settings)
    for topic, label in rules.labels_without_standard():
        logger.warning("the %s label %s has no standard code", topic, label)
    columns = (
        "customer_id",
        "topic",
        "label",
        "label_std",
        "rule_id",
        "layer",
        "hit_count",
    )
    labels = _first_labels(lake, rules).select(
        *cols(*columns, rule_set=literal(rules.version))
    )
    return Warehouse(spark, out_dir).publish("customer_labels", labels).drop("rule_set")


def rule_labels_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every label that a customer matches or that is undecided because of a null value, ignoring priority."""
    lake = Lake(spark, data_dir)
    rules = load_customer_rules(lake.settings)
    labels = rules.possible_labels(
        build_customer_features(lake.customers, lake.orders, rules), TOPICS
    )
    return labels.select("customer_id", "topic", "label", "is_match", "rule_id")


def unmapped_label_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report group codes with gaps in rule coverage, ranked by revenue to help prioritise new rules."""
    lake = Lake(spark, data_dir).with_orders_at_hand()
    problem_conditions = {
        "unknown": f"label = '{UNKNOWN_LABEL}'",
        "unmapped": f"label = '{UNMAPPED_LABEL}'",
        "no_standard": f"label_std = '{UNMAPPED_LABEL}'",
        "defaulted": "is_default",
    }
    customer_spend = (
        lake.orders.filter("is_purchase")
        .groupBy("customer_id")
        .agg(*cols(lifetime_value="sum(total)"))
    )
    groups = (
        _first_labels(lake, load_customer_rules(lake.settings))
        .join(customer_spend, "customer_id", "left")
        .groupBy(
            *cols(
                "topic",
                problem=first_label(problem_conditions),
                group_code="coalesce(group_code, '(null)')",
            )
        )
        .agg(*cols(customers="count(*)", revenue=money_total("lifetime_value")))
        .filter("problem IS NOT NULL")
    )
    ranked = with_rank(
        groups, ["revenue DESC", "customers DESC", "problem", "group_code"], ["topic"]
    )
    return ranked.select(*cols(*groups.columns, survey_rank="int(rank)"))


def compute_daily_parity(parity_log: DataFrame) -> DataFrame:
    """Aggregate the parity log by day. A day passes if its runs found no differences and used the same rule set."""
    return parity_log.groupBy("run_date").agg(
        *cols(
            differences=total("customers", "is_different"),
            rule_sets="count(DISTINCT rule_set)",
            passed="differences = 0 AND rule_sets = 1",
        )
    )


def label_parity_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Compare rule-based customer types with the hard-coded definition they are meant to replace.

    Publishes the mismatched customers, appends the counts to the parity log, and derives a daily pass/fail from it.
    """
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    rules = load_customer_rules(lake.settings)
    parity_log = warehouse.table("label_parity_log")
    labels = _first_labels(lake, rules).filter("topic = 'customer_type'")
    comparison = stage(
        labels.selectExpr(
            "customer_id", "customer_type AS old_label", "label_std AS new_label"
        )
    )
    agg_exprs = cols(customers="count(*)", first_customer_id="min(customer_id)")
    pair_counts = comparison.groupBy("old_label", "new_label").agg(*agg_exprs)
    pair_counts = with_scalar_aggregates(
        pair_counts, comparison, everyone="count(*)"
    ).select(
        *cols("old_label", "new_label", "customers"),
        *cols(
            share=ratio("customers", "everyone"), is_different="old_label <> new_label"
        ),
        "first_customer_id",
    )
    run_concurrently(
        spark,
        lambda: warehouse.publish(
            "label_differences", comparison.filter("old_label <> new_label")
        ),
        lambda: parity_log.append(
            pair_counts.select(
                *cols("*", run_date=literal(today), rule_set=literal(rules.version))
            )
        ),
    )
    warehouse.publish("label_parity_daily", compute_daily_parity(parity_log.read()))
    return pair_counts
