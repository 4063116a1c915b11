"""Declarative data quality checks and the check suite for orders."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.arithmetic import total
from tallyhouse.functions.expressions import (
    all_labels,
    all_of,
    cols,
    non_null_elements,
    first_label,
    is_true,
    is_in,
)
from tallyhouse.model.lake import Lake
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.sources.constants import create_names_df
from tallyhouse.sources.tables import Warehouse

VALID_ORDER_STATUSES = ("draft", "finalized", "completed", "archived", "cancelled")
# One root cause usually triggers several of these rules, so only the first match is reported per order.
ORDER_ANOMALIES = {
    "fully_discounted": "total = 0 AND total_discount > 0",
    "negative_revenue": "net < 0",
    "discount_above_gross": "total_discount > gross",
    "completed_unpaid": "status = 'completed' AND payment_status IS DISTINCT FROM 'paid'",
    "refunded": "payment_status = 'refunded'",
}


class RowCheck(NamedTuple):
    """Flags rows where `condition` is true, e.g. for null, range or accepted-value checks."""

    condition: str


class UniqueCheck(NamedTuple):
    """Flags all rows with duplicate values in `columns`. Keys containing nulls are ignored."""

    columns: Sequence[str]


class ForeignKeyCheck(NamedTuple):
    """Flags rows whose non-null `column` value has no match in the same column of `table`."""

    column: str
    table: DataFrame


def find_check_failures(
    df: DataFrame,
    keys: Sequence[str],
    checks: Mapping[str, RowCheck | UniqueCheck | ForeignKeyCheck],
) -> DataFrame:
    """Run `checks` and return one row per failing input row and `check_name`."""
    flagged_df, failure_conditions = df, {}
    for index, (name, check) in enumerate(checks.items()):
        flag_col = f"_mark_{index}"
        match check:
            case RowCheck(condition):
                failure_conditions[name] = condition
            case UniqueCheck(columns):
                duplicate_keys = (
                    df.groupBy(*columns)
                    .agg(*cols(**{flag_col: "count(*) > 1"}))
                    .filter(flag_col)
                )
                flagged_df, failure_conditions[name] = (
                    lookup_join(flagged_df, duplicate_keys, columns),
                    flag_col,
                )
            case ForeignKeyCheck(column, parent_df):
                parent_keys = parent_df.selectExpr(
                    column, f"true AS {flag_col}"
                ).distinct()
                flagged_df = lookup_join(flagged_df, parent_keys, column)
                failure_conditions[name] = all_of(
                    [f"{column} IS NOT NULL", f"{flag_col} IS NULL"]
                )
    return flagged_df.selectExpr(
        *keys, f"explode({all_labels(failure_conditions)}) AS check_name"
    )


def count_check_failures(failures: DataFrame, check_names: Iterable[str]) -> DataFrame:
    """Count failures per check, including checks with zero failures."""
    all_checks = create_names_df(failures.sparkSession, "check_name", check_names)
    per_check = union_by_name(
        all_checks, failures.selectExpr("check_name", "1 AS failed")
    ).groupBy("check_name")
    return per_check.agg(*cols(failures=total("failed")))


def build_order_checks(
    lake: Lake,
) -> dict[str, RowCheck | UniqueCheck | ForeignKeyCheck]:
    """Return the data quality checks and anomaly rules for orders, keyed by check name."""
    line_ids = non_null_elements("line_items.line_id")
    return {
        "missing_code": RowCheck("order_code IS NULL"),
        "missing_date": RowCheck("created_on IS NULL"),
        "missing_total": RowCheck("total IS NULL"),
        "duplicate_code": UniqueCheck(["order_code"]),
        "bad_status": RowCheck(f"NOT {is_true(is_in('status', VALID_ORDER_STATUSES))}"),
        "unknown_customer": ForeignKeyCheck(
            "customer_id", lake.raw("customer_versions")
        ),
        "unknown_source": RowCheck(
            f"NOT {is_in('source_code', lake.settings.sources)}"
        ),
        "unknown_branch": RowCheck(
            f"NOT {is_in('branch_code', lake.settings.branch_names)}"
        ),
        "duplicate_line": RowCheck(
            f"size(array_distinct({line_ids})) < size({line_ids})"
        ),
        **{
            name: RowCheck(f"{first_label(ORDER_ANOMALIES)} = '{name}'")
            for name in ORDER_ANOMALIES
        },
    }


def order_constraint_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the data quality checks and anomaly rules on all orders, and publish the failures and a count per check."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    checks = build_order_checks(lake)
    failures = warehouse.publish(
        "order_check_failures", find_check_failures(lake.orders, ["order_id"], checks)
    )
    warehouse.publish("order_check_counts", count_check_failures(failures, checks))
    return failures
