"""Helpers for running vectorised NumPy and Arrow code in Spark tasks, on blocks of bounded size."""

from __future__ import annotations

import ctypes
import gc
import io
import re
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import create_scratch_folder

Columns = Mapping[str, Any]

BLOCK_BYTES = 4 << 20
_operator_caches: list = []


@lru_cache(maxsize=1)
def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so that executors can import it even if it is not installed on them."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = Folder(spark, create_scratch_folder(spark))
    archive_name = f"tallyhouse-{uuid4().hex}.zip"
    folder.create(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{archive_name}")


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size fits within `budget`. An oversized item gets its own slice."""
    cumulative_sizes, start = np.cumsum(sizes), 0
    while start < len(sizes):
        end = max(
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + budget,
                    "right",
                )
            ),
            start + 1,
        )
        yield slice(start, end)
        start = end


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str, budget: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks holding about `budget` bytes of a string, binary or integer-list column."""
    for batch in batches:
        values = batch[column]
        is_list = pa.types.is_nested(values.type)
        lengths = (
            (pc.list_value_length if is_list else pc.binary_length)(values)
            .fill_null(0)
            .to_numpy()
        )
        for row_slice in slice_by_budget(
            lengths.astype(np.int64) * (4 if is_list else 1), budget
        ):
            yield batch[row_slice]


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused, and Arrow and malloc would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def operator_cache[T](build: Callable[..., T]) -> Callable[..., T]:
    """Cache a large model across tasks, evicting it when the worker switches to a different operator."""
    cached = lru_cache(maxsize=1)(build)
    _operator_caches.append(cached)
    return cached


@lru_cache(maxsize=1)
def _switch_operator(operator: str) -> None:
    """Clear the operator caches. Runs only when the operator, identified by its output schema, has changed."""
    for cached in _operator_caches:
        if cached.cache_info().currsize:
            cached.cache_clear()
            gc.collect()
            release_memory()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. It yields any number of mappings of column name to array or list."""
    spark = df.sparkSession
    schema = StructType.fromDDL(schema_ddl)
    ship_package(spark)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _switch_operator(schema_ddl)
        for result in func(batches):
            yield pa.RecordBatch.from_pydict(dict(result), arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Columns],
    schema_ddl: str,
    budget: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace a large column with the columns that `func` derives from each block, one output row per input row."""
    passthrough_schema = df.drop(column).schema

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches, column, budget):
            yield {
                **{name: block[name] for name in passthrough_schema.names},
                **func(block[column]),
            }

    return map_partitions(
        df,
        process_partition,
        ", ".join(filter(None, [passthrough_schema.toDDL(), schema_ddl])),
    )


def sum_count_vectors(
    df: DataFrame,
    count_func: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum fixed-size count vectors over all rows, first within each partition and then with a Spark aggregation."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = sum(count_func(batches), np.zeros(size, np.int64))
        yield {"slot": np.flatnonzero(counts), "n": counts[counts != 0]}

    sparse_totals = (
        map_partitions(df, sum_partition, "slot BIGINT, n BIGINT")
        .groupBy("slot")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[sparse_totals[0].to_numpy()] = sparse_totals[1].to_numpy()
    return totals


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Reserve an empty folder for task output files. Raises `FileExistsError` rather than overwriting anything."""
    folder = Folder(spark, path)
    if folder.matching("*", last=1):
        raise FileExistsError(f"{path} is not empty")
    folder.create_text("_STARTED", "")
    return folder


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI, mapping the s3a and s3n schemes to s3."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


@contextmanager
def task_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary path, so that a failed task can be retried safely."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)
