"""Schema validation and enforcement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    IntegralType,
    NullType,
    NumericType,
    StructType,
)

from tallyhouse.functions.arithmetic import array_sum, total
from tallyhouse.functions.expressions import array_of, cols, named_struct

from .assertions import DataCheckError

# Schema drift categories; the first matching condition takes precedence.
DRIFT_CONDITIONS = {
    "missing": "actual_position IS NULL",
    "extra": "expected_position IS NULL",
    "retyped": "lost_values > 0",
    "moved": "actual_position <> expected_position",
}


def diff_columns(df: DataFrame, schema_ddl: str) -> dict[str, list[str]]:
    """Return the missing, extra, moved and retyped columns relative to `schema_ddl`; empty if the schemas match."""
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema_ddl)
    }
    actual = dict(df.dtypes)
    common_columns = [name for name in expected if name in actual]
    differences = {
        "missing": [name for name in expected if name not in actual],
        "extra": [name for name in actual if name not in expected],
        "moved": [
            name
            for name, actual_name in zip(
                common_columns, (n for n in actual if n in expected)
            )
            if name != actual_name
        ],
        "retyped": [name for name in common_columns if actual[name] != expected[name]],
    }
    return {kind: names for kind, names in differences.items() if names}


def require_columns(df: DataFrame, schema_ddl: str, table_name: str) -> None:
    """Raise `DataCheckError` unless the column names, order and types match `schema_ddl`."""
    if differences := diff_columns(df, schema_ddl):
        raise DataCheckError(
            f"{table_name} differs from its declared columns: {differences}"
        )


def _conform_fields(
    prefix: str, source_schema: StructType, target_schema: StructType
) -> dict[str, tuple[str, str]]:
    source_fields = {
        field.name: (f"{prefix}`{field.name}`", field.dataType)
        for field in source_schema
    }
    return {
        field.name: _conform_value(
            *source_fields.get(field.name, ("NULL", NullType())), field.dataType
        )
        for field in target_schema
    }


def _conform_value(
    value: str, source_type: DataType, target_type: DataType
) -> tuple[str, str]:
    """Return SQL expressions to cast `value` and count the values lost. Struct fields match by name, not position."""
    target_ddl = target_type.simpleString()
    match source_type, target_type:
        case _ if source_type.simpleString() == target_ddl:
            return value, "0"
        case StructType(), StructType():
            cast_sql, lost_sql = zip(
                *_conform_fields(f"{value}.", source_type, target_type).values()
            )
            return (
                f"IF({value} IS NULL, NULL, {named_struct(**dict(zip(target_type.names, cast_sql)))})",
                " + ".join(lost_sql),
            )
        case ArrayType(), ArrayType():
            element_exprs = _conform_value(
                "element", source_type.elementType, target_type.elementType
            )
            cast_sql, lost_sql = (
                f"transform({value}, element -> {expr})" for expr in element_exprs
            )
            return cast_sql, array_sum(lost_sql, "INT")
        case NumericType(), IntegralType():
            cast_sql = f"IF(try_cast({value} AS {target_ddl}) = {value}, try_cast({value} AS {target_ddl}), NULL)"
        case AtomicType(), AtomicType():
            cast_sql = f"try_cast(string({value}) AS {target_ddl})"
        case _:
            cast_sql = f"CAST(NULL AS {target_ddl})"
    return cast_sql, f"int({value} IS NOT NULL AND {cast_sql} IS NULL)"


def conform_columns(
    df: DataFrame, schema_ddl: str, observation: Observation | None = None
) -> DataFrame:
    """Cast `df` to `schema_ddl`. Missing columns and values that cannot be cast become null; no rows are dropped.

    Running an action on the result populates `observation` with two lists: `filled`, the non-null count per input
    column, and `lost`, the number of values lost in casting per target column.
    """
    column_exprs = _conform_fields("", df.schema, StructType.fromDDL(schema_ddl))
    if observation:
        non_null_counts = (f"count(`{name}`)" for name in df.columns)
        lost_counts = (total(lost_sql) for _, lost_sql in column_exprs.values())
        df = df.observe(
            observation,
            *cols(
                filled=array_of(non_null_counts, "BIGINT"),
                lost=array_of(lost_counts, "BIGINT"),
            ),
        )
    return df.select(
        *cols(**{name: cast_sql for name, (cast_sql, _) in column_exprs.items()})
    )
