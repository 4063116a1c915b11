"""Detect Parquet schema drift: feed files that differ from their declared schema, and changes to stored tables."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import arrow_udf, md5
from pyspark.sql.types import StructType

from tallyhouse.functions.expressions import cols, first_label
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources.constants import create_small_df
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.schemas import FEED_SCHEMAS
from tallyhouse.sources.tables import Warehouse

from .columns import DRIFT_CONDITIONS, conform_columns

logger = logging.getLogger(__name__)

_FINDING_SCHEMA = """
    feed STRING, first_file STRING, files INT, column_name STRING, declared_type STRING, actual_type STRING,
    expected_position INT, actual_position INT, filled BIGINT, lost_values BIGINT"""
_METADATA_TABLES = ("table_columns", "table_changes")


def warn_on_drift(report: DataFrame, table: str) -> None:
    for drift, count in sorted(
        report.filter("drift <> 'ok'").groupBy("drift").count().collect()
    ):
        logger.warning("%d columns are %s; see %s", count, drift, table)


def group_files_by_schema(spark: SparkSession, path: str) -> list[list[str]]:
    """Group the Parquet files under `path` by schema. Tasks read only the file footers."""

    @arrow_udf("STRING")
    def read_file_schema(uris: pa.Array) -> pa.Array:
        locations = (
            FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
            for uri in uris.to_pylist()
        )
        schemas = (
            pq.read_schema(file_path, filesystem=fs) for fs, file_path in locations
        )
        return pa.array([str(pa.struct(schema)) for schema in schemas], pa.string())

    files_df = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    groups = defaultdict(list)
    for uri, schema_hash in sorted(
        files_df.select("file_path", md5(read_file_schema("file_path"))).collect()
    ):
        groups[schema_hash].append(unquote(uri))
    return list(groups.values())


def _build_findings(
    actual: StructType, declared: StructType, metrics: dict
) -> list[dict]:
    columns = defaultdict(dict)
    schemas = (declared, "declared_type", "expected_position"), (
        actual,
        "actual_type",
        "actual_position",
    )
    for schema, type_key, pos_key in schemas:
        for position, field in enumerate(schema, 1):
            columns[field.name] |= {
                "column_name": field.name,
                type_key: field.dataType.simpleString(),
                pos_key: position,
            }
    non_null = dict(zip(actual.names, metrics["filled"]))
    lost = dict(zip(declared.names, metrics["lost"]))
    return [
        row | {"filled": non_null.get(name, 0), "lost_values": lost.get(name, 0)}
        for name, row in columns.items()
    ]


def conform_files(
    spark: SparkSession, source_path: str, schema_ddl: str, target_path: str
) -> list[dict]:
    """Write a copy of the Parquet files conformed to the declared schema; return a finding per schema and column.

    Each file is read with its own schema. Value counts are observed during the write, so the data is scanned once.
    """
    groups = [
        (files, spark.read.parquet(*files), Observation())
        for files in group_files_by_schema(spark, source_path)
    ]
    conformed_dfs = [
        conform_columns(df, schema_ddl, observation) for _, df, observation in groups
    ]
    union_by_name(
        *conformed_dfs or [spark.read.schema(schema_ddl).parquet(source_path)]
    ).write.parquet(target_path)
    return [
        {"first_file": files[0].rpartition("/")[2], "files": len(files), **finding}
        for files, df, observation in groups
        for finding in _build_findings(
            df.schema, StructType.fromDDL(schema_ddl), observation.get
        )
    ]


def feed_schema_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feeds: Sequence[str] = tuple(FEED_SCHEMAS),
) -> DataFrame:
    """Report missing, extra, retyped and reordered columns in the feed files, and write conformed copies.

    Returns one row per feed, column and group of files sharing a schema. The copies are exported as `conformed_feeds`,
    which other jobs can use as their `data_dir` when an upstream system changes a type. Drift only logs a warning.
    """
    source_feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    findings = []

    def conform(export_dir: str, feed: str) -> None:
        feed_findings = conform_files(
            spark,
            source_feeds.path(feed),
            FEED_SCHEMAS[feed],
            f"{export_dir}/{feed}.parquet",
        )
        findings.extend([{"feed": feed, **finding} for finding in feed_findings])

    available = list(filter(source_feeds.has, feeds))
    warehouse.export(
        "conformed_feeds",
        lambda path: run_concurrently(
            spark, *(partial(conform, path, feed) for feed in available)
        ),
    )
    drift = first_label(
        DRIFT_CONDITIONS | {"retyped": "actual_type <> declared_type"}, "ok"
    )
    report = warehouse.publish(
        "feed_drift",
        create_small_df(spark, findings, _FINDING_SCHEMA).select(
            *cols("*", drift=drift)
        ),
    )
    warn_on_drift(report, "feed_drift")
    return report


def table_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Diff two schema snapshots, labelling each changed column as 'new_table', 'added', 'dropped' or 'retyped'."""
    joined = current.join(
        previous.withColumnRenamed("data_type", "earlier_type"),
        ["table_name", "column_name"],
        "full",
    )
    known_tables = previous.selectExpr("table_name", "true AS was_known").distinct()
    conditions = {
        "new_table": "was_known IS NULL",
        "added": "earlier_type IS NULL",
        "dropped": "data_type IS NULL",
        "retyped": "data_type <> earlier_type",
    }
    labelled = lookup_join(joined, known_tables, "table_name").select(
        *cols(*joined.columns, change=first_label(conditions))
    )
    return labelled.filter("change IS NOT NULL")


def record_schema_changes(warehouse: Warehouse) -> DataFrame:
    """Publish the schema changes of warehouse tables since the last call, then save the current schema snapshot."""
    columns = (
        {
            "table_name": name,
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
        }
        for name in warehouse.table_names()
        if name not in _METADATA_TABLES
        for field in warehouse.table(name).schema
    )
    current = create_small_df(
        warehouse.spark,
        columns,
        "table_name STRING, column_name STRING, data_type STRING",
    )
    changes = warehouse.publish(
        "table_changes",
        table_changes(warehouse.table("table_columns").read(like=current), current),
    )
    if retyped_count := changes.filter("change = 'retyped'").count():
        logger.warning(
            "%d columns of stored tables have changed their type; see table_changes",
            retyped_count,
        )
    warehouse.publish("table_columns", current)
    return changes
