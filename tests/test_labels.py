from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import Row

from tallyhouse.labels.customers import label_parity_check, rule_labels_first
from tallyhouse.labels.rules import Condition, RuleSet
from tallyhouse.labels.tags import order_tag_categories

from .shop import listed, order, tuples


def rule(
    rule_id: str,
    label: str | None,
    *condition: str | None,
    layer: str = "product",
    **fields,
) -> dict:
    condition_fields = dict(
        zip(
            ("feature", "op", "operand", "operand_to"),
            (*condition, None, None, None, None),
        )
    )
    defaults = {"topic": "customer_type", "priority": 1, "enabled": True}
    return {
        "layer": layer,
        "rule_id": rule_id,
        "label": label,
        **condition_fields,
        **defaults,
        **fields,
    }


def rule_set(*rules: dict) -> RuleSet:
    return RuleSet.from_rows((Row(**fields) for fields in rules), {})


@pytest.fixture
def features(spark):
    return spark.sql(
        """SELECT * FROM VALUES (1, 'Abc', 10, array('x', NULL)), (2, 'abd', 20, array(NULL)), (3, NULL, NULL, NULL)
        AS things(id, word, points, tags)"""
    )


def test_operators_use_three_valued_logic(features):
    conditions = [
        ("word", "like", "A_%"),
        ("word", "eq", "Abc"),
        ("points", "eq", "10.0"),
        ("word", "in", "x|Abc"),
        ("word", "not_in", "abd|x"),
        ("points", "between", "10", "20"),
        ("points", "between", None, "20"),
        ("word", "starts_with", "A"),
        ("word", "contains", "bc"),
        ("word", "regex", "c$"),
        ("tags", "has", "x"),
    ]
    rules = rule_set(
        *(rule(str(n), str(n), *condition) for n, condition in enumerate(conditions))
    )
    match_counts_df = (
        rules.possible_labels(features, {"customer_type": ()})
        .groupBy("id", "is_match")
        .count()
    )
    assert tuples(match_counts_df) == [
        (1, True, len(conditions)),
        (3, None, len(conditions)),
    ]


def test_tenant_rules_take_precedence_and_can_disable_product_rules(features):
    rules = rule_set(
        rule("always", "DEFAULT"),
        rule("always", None, layer="tenant", enabled=False),
        rule("any", "SOME", "points", "between", "0", "15", priority=1),
        rule("own", "OURS", "word", "eq", "Abc", layer="tenant", priority=99),
    )
    labelled_df = rules.first_labels(features, {"customer_type": ["points"]})
    assert tuples(labelled_df, "id", "label", "label_std", "hit_count") == [
        (1, "OURS", "UNMAPPED", 2),
        (2, "UNMAPPED", "UNMAPPED", 0),
        (3, "UNKNOWN", "UNKNOWN", 0),
    ]


@pytest.mark.parametrize(
    "condition",
    [("height", "eq"), ("word", "sounds_like"), ("word", "has"), ("tags", "eq")],
)
def test_rejects_unknown_features_and_operators(features, condition):
    with pytest.raises(ValueError, match="unknown"):
        Condition(*condition, "x", None).expression(
            {field.name: field.dataType for field in features.schema}
        )


def test_rule_set_version_depends_on_content_not_order():
    rules = [
        rule("a", "A", "word", "eq", "x"),
        rule("a", "A", "points", "eq", "1"),
        rule("b", "B"),
    ]
    assert (
        rule_set(*rules).version
        == rule_set(*reversed(rules)).version
        != rule_set(*rules[1:]).version
    )


def test_records_rule_set_version_and_logs_unmapped_labels(shop, caplog):
    tenant_rule = rule("own", "OURS", layer="tenant")
    shop.deliver("config_rows", {"label_rule": tenant_rule})
    shop.deliver("customer_versions", {"customer_id": 1})
    shop.run(rule_labels_first)
    assert set(shop.stored("customer_labels", "rule_set")) == {
        (rule_set(tenant_rule).version,)
    }
    assert "OURS has no standard code" in caplog.text


def test_daily_parity_requires_no_differences_and_single_rule_set(shop):
    monday = date(2026, 6, 15)
    tuesday = date(2026, 6, 16)
    shop.deliver(
        "customer_versions", {"customer_id": 1}, {"customer_id": 2, "group_code": "KOL"}
    )
    shop.deliver("config_rows", {"label_rule": rule("rest", "RETAIL", priority=9)})
    shop.run(label_parity_check, today=monday)
    assert shop.stored("label_differences") == [(2, "KOL", "RETAIL")]
    shop.deliver(
        "config_rows", {"label_rule": rule("kol", "KOL", "group_code", "eq", "KOL")}
    )
    shop.run(label_parity_check, today=monday)
    shop.run(label_parity_check, today=tuesday)
    assert shop.stored("label_parity_daily") == [
        (monday, 1, 2, False),
        (tuesday, 0, 1, True),
    ]


def test_counts_orders_per_uncategorized_tag(shop):
    shop.deliver("config_rows", *listed("tag_category", {"ship:%": "delivery"}))
    shop.deliver(
        "order_versions",
        order(1, tags=["ship:fast", "odd", ' "odd"']),
        order(2, tags=["odd"]),
    )
    shop.run(order_tag_categories)
    assert shop.stored("uncategorized_tags", "tag", "tag_orders") == [("odd", 2)]
