"""Test task retries for jobs whose tasks write files directly, using a separate session with injected failures."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from tallyhouse.llm.token_files import token_file_export
from tallyhouse.llm.warc import page_archive_export
from tallyhouse.session import build_session

from .samples import collect_row_counts

EXPORT_JOBS = (page_archive_export, token_file_export)


def export_with_lost_tasks(data_dir: str, out_dir: str) -> list[Counter]:
    """Run the exports with each Python task failing once mid-processing and once after it, then succeeding."""
    spark = build_session("local[2,3]", {"spark.sql.shuffle.partitions": "2"})
    spark.sparkContext.setLogLevel("OFF")
    map_in_arrow = DataFrame.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_after(batches, attempt):
            yield from batches
            if TaskContext.get().attemptNumber() == attempt:
                raise OSError("the task was lost")

        return map_in_arrow(
            df, lambda batches: fail_after(func(fail_after(batches, 0)), 1), schema
        )

    with spark, patch.object(DataFrame, "mapInArrow", flaky_map_in_arrow):
        return [
            collect_row_counts(export(spark, data_dir, out_dir))
            for export in EXPORT_JOBS
        ]


def test_orphaned_files_from_failed_tasks_do_not_drop_or_duplicate_rows(
    spark, sample_dir, tmp_path
):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        flaky_run = pool.submit(export_with_lost_tasks, sample_dir, str(tmp_path))
        assert [
            collect_row_counts(export(spark, sample_dir)) for export in EXPORT_JOBS
        ] == flaky_run.result()
    assert all(
        any(directory.rglob("_draft-*"))
        for directory in (tmp_path / "page_archives", tmp_path / "token_files")
    )
