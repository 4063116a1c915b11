"""Row validation for manually entered sheets. Invalid rows are quarantined with their errors for the author to fix."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import array_of, is_true, literal, named_struct
from tallyhouse.operators.nested import with_columns_evaluated_once

from .grid import SHEET_ROW_KEY

IS_VALID = "size(problems) = 0"


class CellRule(NamedTuple):
    """A SQL predicate that a field must satisfy, and the error message to report when it fails."""

    field: str
    must_hold: str
    problem: str


def with_validation_errors(df: DataFrame, rules: Sequence[CellRule]) -> DataFrame:
    """Add a `problems` array with the field and error message of every failed rule, sorted by field."""
    error_exprs = (
        f"IF({is_true(rule.must_hold)}, NULL, {named_struct(field=literal(rule.field), problem=literal(rule.problem))})"
        for rule in sorted(rules)
    )
    problems_expr = f"array_compact({array_of(error_exprs, 'STRUCT<field: STRING, problem: STRING>')})"
    return with_columns_evaluated_once(df, problems=problems_expr)


def build_quarantine_rows(validated_df: DataFrame) -> DataFrame:
    """Explode `problems` into one row per sheet row and validation error."""
    return validated_df.selectExpr(*SHEET_ROW_KEY, "inline(problems)")
