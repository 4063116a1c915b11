"""Compile layered labelling rules to Spark SQL expressions.

Rules use three-valued logic: true, false, or null (undecided) when a value they need is null. All rules are
evaluated row by row, so labelling needs no join or shuffle.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import ArrayType, DataType, NumericType

from tallyhouse.functions.expressions import (
    all_of,
    any_of,
    array_of,
    case_when,
    is_true,
    literal,
    named_struct,
)
from tallyhouse.functions.text import matches_pattern

UNKNOWN_LABEL = "UNKNOWN"
UNMAPPED_LABEL = "UNMAPPED"
TENANT_LAYER = "tenant"

_VERDICT_TYPE = """STRUCT<topic: STRING, hit_count: INT,
    chosen: STRUCT<label: STRING, label_std: STRING, rule_id: STRING, layer: STRING, is_default: BOOLEAN>>"""
_MATCH_TYPE = "STRUCT<topic: STRING, label: STRING, is_match: BOOLEAN, rule_id: STRING>"


class Condition(NamedTuple):
    """A predicate on one feature. `between` includes `operand` and excludes `operand_to`; lists are `|`-delimited."""

    feature: str
    op: str
    operand: str | None
    operand_to: str | None

    def expression(self, feature_types: Mapping[str, DataType]) -> str:
        if self.feature not in feature_types:
            raise ValueError(
                f"unknown feature {self.feature!r}; rules can use {sorted(feature_types)}"
            )
        data_type = feature_types[self.feature]
        column = f"`{self.feature}`"
        column_str = f"string({column})"
        operand_str = f"string({literal(self.operand)})"

        def cast_operand(operand: str | None) -> str:
            return f"try_cast({literal(operand)} AS {'DOUBLE' if isinstance(data_type, NumericType) else 'STRING'})"

        match self.op, isinstance(data_type, ArrayType):
            case "is_null", _:
                return f"({column} IS NULL) = try_cast({operand_str} AS BOOLEAN)"
            case "has", True:
                return f"array_contains(array_compact({column}), {operand_str})"
            case "eq", False:
                return f"{column} = {cast_operand(self.operand)}"
            case "in" | "not_in", False:
                operands = [None] if self.operand is None else self.operand.split("|")
                return f"{column} {'IN' if self.op == 'in' else 'NOT IN'} ({', '.join(map(cast_operand, operands))})"
            case "between", False:
                bounds = ((">=", self.operand), ("<", self.operand_to))
                predicates = [
                    f"{column} {comparison} {cast_operand(bound)}"
                    for comparison, bound in bounds
                    if bound
                ]
                return all_of(predicates or [f"{column} = {column}"])
            case "like", False:
                return (
                    "boolean(NULL)"
                    if self.operand is None
                    else matches_pattern(column_str, self.operand)
                )
            case "starts_with", False:
                return f"startswith({column_str}, {operand_str})"
            case "contains", False:
                return f"contains({column_str}, {operand_str})"
            case "regex", False:
                return f"{column_str} RLIKE {operand_str}"
        raise ValueError(
            f"unknown op {self.op!r} for the {data_type.simpleString()} feature {self.feature!r}"
        )


class Rule(NamedTuple):
    """A label and the conditions that must all hold for it. A rule without conditions is a default."""

    topic: str
    layer: str
    priority: int | None
    rule_id: str
    label: str
    conditions: tuple[Condition, ...]

    @property
    def precedence(self) -> tuple:
        """Sort key: tenant rules first, then ascending priority and rule id, with nulls last."""
        return self.layer != TENANT_LAYER, *(
            (key is None, key) for key in (self.priority, self.rule_id, self.layer)
        )


@dataclass(frozen=True)
class RuleSet:
    """The enabled rules in order of precedence, and the mapping from tenant labels to standard codes."""

    rules: tuple[Rule, ...]
    standard_codes: Mapping[str, str | None]

    @classmethod
    def from_rows(
        cls, rows: Iterable[Row], standard_codes: Mapping[str, str | None]
    ) -> RuleSet:
        """Group rule rows into rules. A disabled row disables its rule id in both layers."""
        rows = list(rows)
        disabled_keys = {
            (row.topic, row.rule_id) for row in rows if row.enabled is False
        }
        rows_by_rule = defaultdict(list)
        for row in rows:
            if row.label is not None and (row.topic, row.rule_id) not in disabled_keys:
                rows_by_rule[row.topic, row.layer, row.rule_id].append(row)
        rules = []
        for (topic, layer, rule_id), group in rows_by_rule.items():
            conditions = {
                Condition(r.feature, r.op, r.operand, r.operand_to)
                for r in group
                if r.feature is not None
            }
            rules.append(
                Rule(
                    topic,
                    layer,
                    group[0].priority,
                    rule_id,
                    group[0].label,
                    tuple(sorted(conditions, key=repr)),
                )
            )
        return cls(
            tuple(sorted(rules, key=lambda rule: rule.precedence)), standard_codes
        )

    @property
    def version(self) -> str:
        """A short content hash of the rules and standard codes, independent of row order."""
        content = sorted(map(repr, [*self.rules, *self.standard_codes.items()]))
        return hashlib.sha256("\n".join(content).encode()).hexdigest()[:12]

    def standard_code(self, rule: Rule) -> str:
        """Return a rule's standard code. Product labels already are standard codes; tenant labels must be mapped."""
        return (
            (self.standard_codes.get(rule.label) or UNMAPPED_LABEL)
            if rule.layer == TENANT_LAYER
            else rule.label
        )

    def labels_without_standard(self) -> list[tuple[str, str]]:
        """Return the (topic, label) pairs of tenant rules that have no standard code for shared reports."""
        return sorted(
            {
                (r.topic, r.label)
                for r in self.rules
                if self.standard_code(r) == UNMAPPED_LABEL
            },
            key=repr,
        )

    def operands_of(self, feature: str) -> list[str]:
        """Return the distinct non-null operands of all conditions on a feature."""
        return sorted(
            {
                c.operand
                for r in self.rules
                for c in r.conditions
                if c.feature == feature
            }
            - {None}
        )

    def first_labels(
        self, features: DataFrame, topics: Mapping[str, Iterable[str]]
    ) -> DataFrame:
        """Return one row per input row and topic, with the first matching rule and the match count (`hit_count`).

        `topics` maps each topic to its required features; a null in any of them gives UNKNOWN.
        """
        topic_results = []
        for topic, required in topics.items():
            is_decidable = all_of(f"`{feature}` IS NOT NULL" for feature in required)
            predicates = self._tests(topic, features)
            branches = [(f"NOT {is_decidable}", self._outcome(UNKNOWN_LABEL))]
            branches += [
                (predicate, self._outcome(rule.label, rule))
                for rule, predicate in predicates
            ]
            hit_count = " + ".join(
                ["0", *(f"int({is_true(predicate)})" for _, predicate in predicates)]
            )
            chosen = case_when(branches, self._outcome(UNMAPPED_LABEL))
            topic_results.append(
                named_struct(
                    topic=literal(topic),
                    hit_count=f"IF({is_decidable}, {hit_count}, 0)",
                    chosen=chosen,
                )
            )
        labelled = features.selectExpr(
            "*", f"inline({array_of(topic_results, _VERDICT_TYPE)})"
        )
        return labelled.selectExpr("* EXCEPT (chosen)", "chosen.*")

    def possible_labels(
        self, features: DataFrame, topics: Mapping[str, Iterable[str]]
    ) -> DataFrame:
        """Return one row per input row, topic and matching or undecided label. `is_match` is null if undecided."""
        matches = []
        for topic, required in topics.items():
            is_decidable = all_of(f"`{feature}` IS NOT NULL" for feature in required)
            branches_by_label = defaultdict(list)
            for rule, predicate in self._tests(topic, features):
                branches_by_label[rule.label].append((predicate, literal(rule.rule_id)))
            for label, branches in branches_by_label.items():
                is_match = f"{is_decidable} AND {any_of(predicate for predicate, _ in branches)}"
                key_fields = {"topic": literal(topic), "label": literal(label)}
                matches.append(
                    named_struct(
                        **key_fields, is_match=is_match, rule_id=case_when(branches)
                    )
                )
        return features.selectExpr(
            "*", f"inline({array_of(matches, _MATCH_TYPE)})"
        ).filter("is_match IS NOT FALSE")

    def _tests(self, topic: str, features: DataFrame) -> list[tuple[Rule, str]]:
        feature_types = {field.name: field.dataType for field in features.schema}
        return [
            (r, all_of(c.expression(feature_types) for c in r.conditions))
            for r in self.rules
            if r.topic == topic
        ]

    def _outcome(self, label: str, rule: Rule | None = None) -> str:
        return named_struct(
            label=literal(label),
            label_std=literal(self.standard_code(rule) if rule else label),
            rule_id=literal(rule and rule.rule_id),
            layer=literal(rule and rule.layer),
            is_default=literal(rule is not None and not rule.conditions),
        )
