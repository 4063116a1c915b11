"""Compile a campaign's targeting rules into a SQL predicate on the customer profile."""

from __future__ import annotations

import json
import logging
from decimal import Decimal
from typing import Any

from tallyhouse.functions.expressions import all_of, any_of, is_true, literal

logger = logging.getLogger(__name__)

_NUMBER = "DECIMAL(38,8)"
ATTRIBUTE_TYPES = {
    "customer_type": "STRING",
    "group_code": "STRING",
    "order_count": _NUMBER,
    "lifetime_value": _NUMBER,
    "recency_days": _NUMBER,
}
RANGE_OPERATORS = {"gte": ">=", "gt": ">", "lte": "<=", "lt": "<"}


def _rule_predicate(attribute: str, rule: Any) -> str:
    column = attribute if attribute in ATTRIBUTE_TYPES else "NULL"

    def compare(operator: str, operand: Any) -> str:
        scalar = None if isinstance(operand, list | dict) else operand
        return is_true(
            f"{column} {operator} try_cast({literal(scalar)} AS {ATTRIBUTE_TYPES.get(attribute, 'STRING')})"
        )

    def equals_any(operands: Any) -> str:
        return any_of(
            compare("=", operand)
            for operand in (operands if isinstance(operands, list) else [operands])
        )

    if not isinstance(rule, dict):
        return equals_any(rule)
    predicates = [
        compare(operator, rule[bound])
        for bound, operator in RANGE_OPERATORS.items()
        if bound in rule
    ]
    if "not_in" in rule:
        predicates.append(f"NOT {equals_any(rule['not_in'])}")
    return all_of(predicates or [f"{column} IS NOT NULL"])


def meets(targeting: str | None) -> str:
    """Build a null-safe SQL predicate requiring every rule in a JSON object such as `{"recency_days": {"gt": 90}}`.

    A rule is a value, a list of values, `{"not_in": [...]}` or a set of bounds. A null or unknown attribute
    satisfies only `not_in`. Targeting with no rules matches every customer.
    """
    try:
        rules = json.loads(targeting or "{}", parse_float=Decimal)
    except json.JSONDecodeError:
        rules = None
    if not isinstance(rules, dict):
        logger.warning(
            "the targeting %r is not a JSON object, so it restricts nothing", targeting
        )
        rules = {}
    return all_of(_rule_predicate(attribute, rule) for attribute, rule in rules.items())
