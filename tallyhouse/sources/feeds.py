"""Batch and streaming readers for the raw feed directory."""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from .constants import create_empty_df
from .files import Folder
from .schemas import FEED_SCHEMAS, REQUIRED_FEEDS
from .seeds import load_config_rows_from_seeds
from .settings import Settings


def read_file_stream(
    spark: SparkSession, path: str, schema_ddl: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive at a path. `files_per_batch` limits the micro-batch size."""
    # By default Spark skips files over a week older than the newest one seen, but late-arriving data must be processed.
    reader = spark.readStream.schema(schema_ddl).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


class Feeds:
    """Reader for feeds at `<root>/<name>.parquet`, each a single Parquet file or a directory that receives new files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        if not self._folder.exists():
            raise FileNotFoundError(f"there is no feed folder at {root}")

    @cached_property
    def settings(self) -> Settings:
        """Settings from the `config_rows` feed, falling back to the CSV files in `seeds` and `seeds/default`."""
        if self._folder.exists("seeds") and not self.has("config_rows"):
            seeds_dir = f"{self._folder.path}/seeds"
            return Settings(
                load_config_rows_from_seeds(
                    self.spark, [seeds_dir, f"{seeds_dir}/default"]
                )
            )
        return Settings(self.read("config_rows"))

    def has(self, name: str) -> bool:
        return self._folder.exists(f"{name}.parquet")

    def path(self, name: str) -> str:
        return f"{self._folder.path}/{name}.parquet"

    def read(self, name: str, **nested_fields: Collection[str]) -> DataFrame:
        """Read all rows of a feed. Each keyword argument prunes an array-of-structs column to the given fields."""
        schema = StructType.fromDDL(FEED_SCHEMAS[name])
        for column in nested_fields.keys() & set(schema.names):
            selected_fields = [
                field
                for field in schema[column].dataType.elementType
                if field.name in nested_fields[column]
            ]
            schema[column].dataType = ArrayType(StructType(selected_fields))
        if name in REQUIRED_FEEDS:
            return self.spark.read.schema(schema).parquet(self.path(name))
        return self.read_optional(name, schema.toDDL())

    def read_optional(self, name: str, schema_ddl: str) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it does not exist."""
        if not self.has(name):
            return create_empty_df(self.spark, schema_ddl)
        return self.spark.read.schema(schema_ddl).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a feed as a stream using `read_file_stream`."""
        relative_path = f"{name}.parquet"
        # The file source requires a directory or a glob, so use a glob for a single file or a feed not yet created.
        if not self.has(name) or self._folder.is_file(relative_path):
            relative_path = f"{{{relative_path}}}"
        return read_file_stream(
            self.spark,
            f"{self._folder.path}/{relative_path}",
            FEED_SCHEMAS[name],
            files_per_batch,
        )
