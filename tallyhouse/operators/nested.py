"""Helpers for parsing JSON strings and exploding arrays."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import literal, named_struct

# Generated randomly per process so that input data cannot spoof it.
_END_SENTINEL = uuid4().hex


def with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns through a generator, as Spark would inline a plain projection into every later filter."""
    return df.selectExpr("*", f"inline(array({named_struct(**expressions)}))")


def parse_json_object(
    df: DataFrame, json_expr: str, fields: str, output_col: str = "doc"
) -> DataFrame:
    """Parse a JSON string into a struct of `fields`, which is null unless the string is exactly one valid JSON object.

    A field that does not match its declared type becomes null without affecting other fields. For duplicate keys the
    last value is used, which requires a session config that this function sets. The parser ignores trailing content
    after the first value, so the string is wrapped in an array whose second element must be the end sentinel.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = with_columns_evaluated_once(
        df, _json=f"""try_parse_json(concat('[', {json_expr}, ',"{_END_SENTINEL}"]'))"""
    )
    is_fully_parsed = f"try_variant_get(_json, '$[1]', 'STRING') = '{_END_SENTINEL}'"
    struct_expr = f"try_variant_get(_json, '$[0]', {literal(f'STRUCT<{fields}>')})"
    return with_columns_evaluated_once(
        parsed, **{output_col: f"IF({is_fully_parsed}, {struct_expr}, NULL)"}
    ).drop("_json")


def unnest(
    df: DataFrame, array_col: str, element_col: str, position_col: str
) -> DataFrame:
    """Explode an array into one row per non-null element, with its 1-based position."""
    exploded = df.selectExpr(
        "*", f"posexplode({array_col}) AS (_index, {element_col})"
    ).filter(f"{element_col} IS NOT NULL")
    return exploded.selectExpr("* EXCEPT (_index)", f"_index + 1 AS {position_col}")


def unnest_distinct_by_key(
    df: DataFrame, array_col: str, key: str, element_col: str
) -> DataFrame:
    """Explode an array, keeping the first element per key within each array. Elements with a null key are dropped."""
    exploded = unnest(df, array_col, element_col, "_position")
    return exploded.filter(
        f"array_position({array_col}.{key}, {element_col}.{key}) = _position"
    ).drop("_position")
