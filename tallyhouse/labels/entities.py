"""All warehouse labels in one long-format table, so that shared reports depend only on standard codes."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import any_of, cols, literal, map_lookup, is_in
from tallyhouse.model.lake import Lake
from tallyhouse.model.orders import NON_SALES_FORMATS
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.tables import Warehouse
from tallyhouse.star.channels import CATEGORY_FORMATS

from .customers import TOPICS, build_customer_features, load_customer_rules
from .rules import TENANT_LAYER, UNKNOWN_LABEL, UNMAPPED_LABEL, RuleSet

STANDARD_FORMATS = (
    *(name for formats in CATEGORY_FORMATS.values() for name in formats),
    *NON_SALES_FORMATS,
)


def standard_code(
    label: str, declared_codes: Collection[str], mapping: Mapping[str, str | None]
) -> str:
    """Build a SQL expression that maps a label to its standard code.

    Declared codes pass through unchanged. A null label gives UNKNOWN, and a label with no mapping gives UNMAPPED.
    """
    mapped_code = (
        f"IF({is_in(label, declared_codes)}, {label}, {map_lookup(label, mapping)})"
    )
    return f"IF({label} IS NULL, '{UNKNOWN_LABEL}', coalesce({mapped_code}, '{UNMAPPED_LABEL}'))"


def get_standard_codes(rules: RuleSet) -> dict[str, Collection[str]]:
    """Return the standard codes by topic. For a rule-based topic, these are the labels of its product-layer rules."""
    product_rules = [rule for rule in rules.rules if rule.layer != TENANT_LAYER]
    codes_by_topic = {
        topic: sorted({rule.label for rule in product_rules if rule.topic == topic})
        for topic in TOPICS
    }
    return {**codes_by_topic, "channel_format": STANDARD_FORMATS}


def entity_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all customer and order labels with their standard codes, flagging whether each code is declared."""
    lake = Lake(spark, data_dir)
    rules = load_customer_rules(lake.settings)
    customers = rules.first_labels(
        build_customer_features(lake.customers, lake.orders, rules), TOPICS
    )
    format_code = standard_code(
        "channel_format", STANDARD_FORMATS, rules.standard_codes
    )
    labels = union_by_name(
        customers.selectExpr(
            "'customer' AS entity_type",
            "customer_id AS entity_id",
            "topic",
            "label",
            "label_std",
        ),
        lake.channel_orders.select(
            *cols(
                entity_type="'order'", entity_id="order_id", topic="'channel_format'"
            ),
            *cols(label="channel_format", label_std=format_code),
        ),
    )
    is_declared = any_of(
        f"topic = {literal(topic)} AND {is_in('label_std', codes)}"
        for topic, codes in get_standard_codes(rules).items()
    )
    return Warehouse(spark, out_dir).publish(
        "entity_labels", labels.select(*cols("*", is_declared=is_declared))
    )
