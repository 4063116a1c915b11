"""Data quality assertions that block a table from being published when they fail."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import all_labels, cols
from tallyhouse.operators.sequences import apply_skew_aware_window

MAX_VIOLATION_EXAMPLES = 5


class DataCheckError(RuntimeError):
    """Raised when data violates a constraint that downstream consumers rely on."""


def require_no_violations(violations: DataFrame, rule: str) -> None:
    """Raise `DataCheckError` with sample rows if `violations` is not empty."""
    examples = violations.take(MAX_VIOLATION_EXAMPLES)
    if examples:
        raise DataCheckError(
            f"expected {rule}, but found {[row.asDict() for row in examples]}"
        )


def unique_key_check(*keys: str) -> Callable[[DataFrame], None]:
    """Return a uniqueness check on `keys` for use with `Table.replace` and `Warehouse.publish`."""
    return lambda df: require_no_violations(
        df.groupBy(*keys).count().filter("count > 1"), f"one row per {keys}"
    )


def find_interval_violations(
    intervals: DataFrame,
    keys: Sequence[str],
    slice_by: str,
    hot_key_predicate: str | None = None,
) -> DataFrame:
    """Check each half-open interval against the key's next one for 'overlap', 'gap' or 'not_last' (left unclosed)."""
    order_by = ["valid_from", "coalesce(valid_to, valid_from)"]
    with_next = apply_skew_aware_window(
        intervals,
        keys,
        order_by,
        slice_by,
        following={"next_from": "valid_from"},
        is_hot=hot_key_predicate,
    )
    violation_conditions = {
        "overlap": "valid_to > next_from",
        "gap": "valid_to < next_from",
        "not_last": "valid_to IS NULL AND next_from IS NOT NULL",
    }
    return with_next.select(
        *cols(
            *keys, "valid_from", problem=f"explode({all_labels(violation_conditions)})"
        )
    )
