"""Helpers for building small DataFrames from Python values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few settings or log rows without starting Python workers. Missing fields are null."""
    rows_json = json.dumps(list(rows), default=lambda value: value.isoformat())
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), f"ARRAY<STRUCT<{schema_ddl}>>"))
    )


def create_empty_df(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return create_small_df(spark, [], schema_ddl).limit(0)


def create_names_df(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with one row per name. Union it with a report's rows to preserve empty groups."""
    return create_small_df(
        spark, ({column: name} for name in names), f"{column} STRING"
    )
