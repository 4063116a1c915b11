"""Load settings from CSV seed files, stored one per section for easy review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import union_by_name

from .constants import create_empty_df
from .files import Folder
from .schemas import SETTING_SECTION_SCHEMAS


def read_seed(
    spark: SparkSession, seed_dirs: Sequence[str], name: str, schema_ddl: str
) -> DataFrame:
    """Read a CSV from the first directory that has it, or return an empty DataFrame. Fails on a bad header or value."""
    for seed_dir in seed_dirs:
        if Folder(spark, seed_dir).exists(f"{name}.csv"):
            options = {
                "header": True,
                "enforceSchema": False,
                "mode": "FAILFAST",
                "escape": '"',
            }
            return spark.read.csv(f"{seed_dir}/{name}.csv", schema_ddl, **options)
    return create_empty_df(spark, schema_ddl)


def load_config_rows_from_seeds(
    spark: SparkSession, seed_dirs: Sequence[str]
) -> DataFrame:
    """Build the `config_rows` feed from seed files such as `branch.csv`, whose first column is `config_no`.

    List a shop's directory before the defaults directory, so that it only needs the files it overrides.
    """
    section_dfs = (
        read_seed(
            spark, seed_dirs, section, f"config_no BIGINT, {schema_ddl}"
        ).selectExpr("config_no", f"struct(* EXCEPT (config_no)) AS {section}")
        for section, schema_ddl in SETTING_SECTION_SCHEMAS.items()
    )
    return union_by_name(*section_dfs)
