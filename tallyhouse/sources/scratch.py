"""Materialize intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local, run_concurrently

from .files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory that is deleted when the Spark application exits, and return its path."""
    folder = ManagedFolder(spark, get_checkpoint_folder(spark))
    folder.remove_at_exit()
    return folder.path


def _materialize_to_parquet(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(f"{path}/rows", compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows")


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet and return a DataFrame that reads it back.

    This truncates the lineage, enables column pruning downstream, and gives the planner the compressed size.
    """
    return _materialize_to_parquet(df, create_scratch_folder(df.sparkSession))


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, *(partial(stage, df) for df in dfs))


@contextmanager
def staged(df: DataFrame, compression: str | None = None) -> Iterator[DataFrame]:
    """Like `stage`, but delete the files when the block exits, so that long-running streams do not accumulate them."""
    folder = ManagedFolder(df.sparkSession, get_checkpoint_folder(df.sparkSession))
    try:
        yield _materialize_to_parquet(df, folder.path, compression)
    finally:
        folder.remove()


@contextmanager
def staged_by(df: DataFrame, column: str) -> Iterator[DataFrame]:
    """Like `staged`, but partitioned by a low-cardinality column, so that filters on it use partition pruning."""
    folder = ManagedFolder(df.sparkSession, get_checkpoint_folder(df.sparkSession))
    try:
        df.write.partitionBy(column).parquet(f"{folder.path}/rows")
        yield df.sparkSession.read.schema(df.schema).parquet(f"{folder.path}/rows")
    finally:
        folder.remove()
