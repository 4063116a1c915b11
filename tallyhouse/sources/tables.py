"""Versioned output tables on plain Parquet, with atomic commits.

Each write puts its files in a new folder and then adds a small numbered commit file listing that version's folders.
Readers use the latest commit, so they never see a partial write, and an interrupted run leaves the table unchanged.
Updates are copy-on-write: they replace the affected files or partitions. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import partial
from pathlib import PurePosixPath
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import semi_join, union_by_name, anti_join
from tallyhouse.operators.picking import first_per_key
from tallyhouse.session import run_concurrently

from .files import Folder
from .keyed_files import (
    BLOOM_FILTER_OPTIONS,
    KEY_HASH,
    find_conflicting_files,
    find_files_with_keys,
    repartition_by_key_range,
    key_hash,
)
from .scratch import create_scratch_folder, staged

# Maximum rows per file in a keyed table, which bounds how much a single-row update rewrites.
ROWS_PER_FILE_SETTING = "spark.tallyhouse.rowsPerFile"
ROWS_PER_FILE = 1_000_000
# Compact a size tier once it holds this many writes. Writes above the largest tier are never compacted.
COMPACTION_FAN_IN = 8
SIZE_TIER_BYTES = (2 << 20, 16 << 20, 128 << 20, 1 << 30)

Check = Callable[[DataFrame], None] | None


class CommitLog:
    """Sequentially numbered JSON commit records in a folder. Version 0 is the empty record before the first commit."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def _is_free(self, version: int) -> bool:
        return not self._folder.exists(f"_commits/{version:012d}.json")

    @property
    def version(self) -> int:
        """The latest version. Versions are contiguous, so a binary search finds it without listing the folder."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )

    def read(self, version: int | None = None) -> dict[str, Any]:
        version = self.version if version is None else version
        return (
            json.loads(self._folder.read_text(f"_commits/{version:012d}.json"))
            if version
            else {}
        )

    def add(self, record: dict[str, Any], after: int | None = None) -> None:
        """Append a commit record. Raise `FileExistsError` if another commit already follows version `after`."""
        version = (self.version if after is None else after) + 1
        self._folder.create_text(f"_commits/{version:012d}.json", json.dumps(record))


class _TableVersion(NamedTuple):
    """Version metadata. `paths` lists write folders or their remaining partitions or files; `sizes` is per write."""

    number: int
    keys: list[str]
    partition_by: list[str]
    schema: dict[str, Any]
    paths: list[str]
    sizes: dict[str, int]
    state: dict[str, Any]

    def schema_with(self, rows: DataFrame) -> StructType:
        stored_schema = StructType.fromJson(self.schema)
        return StructType(
            [
                *stored_schema,
                *(
                    field
                    for field in rows.schema
                    if field.name not in stored_schema.names
                ),
            ]
        )

    def path_of(self, uri: str) -> str:
        """Convert a full file URI to a path relative to the table root."""
        return "/".join(uri.split("/")[-len(self.partition_by) - 2 :])


def _get_write_id(path: str) -> str:
    return path.partition("/")[0]


class Table:
    """A versioned output table. Extra keyword arguments to a write are stored in the commit and exposed as `state`.

    For a table with `keys`, a batch reads and rewrites only the files containing its keys, so new keys rewrite nothing.
    A write fails if it conflicts with a concurrent commit, except for `append`, which retries on the latest version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self._folder = Folder(spark, path)
        self._commits = CommitLog(self._folder)

    @property
    def version(self) -> int:
        return self._commits.version

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def state(self) -> dict[str, Any]:
        return self._commits.read().get("state", {})

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._stored().schema)

    def read(
        self, like: DataFrame | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the latest or a given version. An unwritten table reads as empty, with the schema of `like`."""
        metadata = self._stored(version)
        if metadata.number:
            return self._scan(metadata, metadata.paths)
        if like is None:
            raise FileNotFoundError(f"nothing has been written to {self._folder.path}")
        return like.limit(0)

    def read_keys_of(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Read the stored rows whose key is in `rows`. An unwritten table reads as empty, with the schema of `rows`."""
        metadata = self._stored(version)
        if not metadata.number:
            return rows.limit(0)
        return semi_join(
            self._scan(metadata, self._files_with(metadata, rows)), rows, self.keys
        )

    def unused_paths(self, since_version: int | None = None) -> list[str]:
        """Return the folders and files not referenced by `since_version` (default: the latest) or any later version.

        The result includes in-progress writes, so only call this between runs.
        """
        versions = range(since_version or self.version, self.version + 1)
        referenced = {
            path for version in versions for path in self._stored(version).paths
        }
        return [
            f"{self._folder.path}/{path}"
            for path in self._except(self._folder.matching("write_id=*"), referenced)
        ]

    def replace(self, rows: DataFrame, check: Check = None, **state: Any) -> DataFrame:
        """Replace the table's contents and return the rows as written. If `check` raises, nothing is committed."""
        metadata = self._stored()
        layout = {
            "keys": self.keys or metadata.keys,
            "partition_by": self.partition_by or metadata.partition_by,
        }
        truncated = self._stored(0)._replace(
            number=metadata.number, state=metadata.state, **layout
        )
        return self._commit(
            truncated, rows, [self._write(truncated, rows)], [], state, check
        )

    def append(self, rows: DataFrame, **state: Any) -> DataFrame:
        """Append rows and return the full table. New columns are null for existing rows."""
        new_paths = [self._write(self._stored(), rows)]
        while True:
            metadata = self._stored()
            try:
                return self._commit(metadata, rows, new_paths, metadata.paths, state)
            except FileExistsError:
                if self.version == metadata.number:
                    raise

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions_to_clear: Collection[str] = (),
        check: Check = None,
        grouped: bool = False,
        **state: Any,
    ) -> DataFrame:
        """Replace the partitions in `rows` and any `partitions_to_clear` (e.g. `month=5`); return the full table.

        Set `grouped` to skip the shuffle when the rows are already clustered so that each task holds few partitions.
        """
        metadata = self._stored()
        new_paths = [self._write(metadata, rows, grouped)]
        existing_partitions = self._partitions(metadata, metadata.paths)
        replaced_partitions = (
            {*partitions_to_clear, *self._partitions(metadata, new_paths).values()}
            if existing_partitions
            else ()
        )
        retained_paths = [
            path
            for path, partition in existing_partitions.items()
            if partition not in replaced_partitions
        ]
        return self._commit(
            metadata, rows, new_paths, retained_paths, state, check, merge=False
        )

    def insert_new(self, rows: DataFrame, **state: Any) -> DataFrame:
        """Insert the rows whose key does not exist yet (first write wins) and return the full table."""
        metadata = self._stored()
        if not metadata.number:
            return self.replace(rows, **state)
        with staged(rows) as incoming:
            new_rows = anti_join(
                incoming,
                self._scan(metadata, self._files_with(metadata, incoming)),
                self.keys,
            )
            return self._commit(
                metadata,
                new_rows,
                [self._write(metadata, new_rows)],
                metadata.paths,
                state,
            )

    def upsert(
        self,
        rows: DataFrame,
        touched: DataFrame | None = None,
        onto: int | None = None,
        **state: Any,
    ) -> DataFrame:
        """Upsert `rows` by key. If a superset of keys is passed as `touched`, those absent from `rows` are deleted.

        With `onto`, the upsert is applied to that version, and any later writes are rolled back in the same commit.
        """
        latest = self._stored()
        if not latest.number or onto == 0:
            return self.replace(rows, **state)
        base = self._stored(onto)._replace(number=latest.number) if onto else latest
        with staged(
            rows if touched is None else touched.select(*self.keys).distinct()
        ) as keys_df:
            new_rows = keys_df if touched is None else rows
            files = self._files_with(base, keys_df)
            return self._rewrite(
                base,
                files,
                union_by_name(
                    anti_join(self._scan(base, files), keys_df, self.keys), new_rows
                ),
                state,
            )

    def merge_first(
        self,
        rows: DataFrame,
        order: Sequence[str],
        per: Sequence[str] = (),
        **state: Any,
    ) -> DataFrame:
        """Merge `rows` into the table, keeping the first row by `order` for each key and any `per` columns.

        The merge is idempotent and independent of how rows are batched. A file is rewritten only if one of its rows
        is superseded, so duplicates and stale versions cause no rewrites.
        """
        metadata = self._stored()
        dedup_keys = [*self.keys, *per]
        deduplicate = partial(first_per_key, keys=dedup_keys, order=order)
        if not metadata.number:
            return self.replace(deduplicate(rows), **state)
        with staged(deduplicate(rows)) as incoming:
            stale_files, unchanged_files = self._beaten_and_upheld_files(
                metadata, incoming, per, order
            )
            if unchanged_files:
                incoming = anti_join(
                    incoming,
                    semi_join(
                        self._scan(metadata, unchanged_files), incoming, dedup_keys
                    ),
                    dedup_keys,
                )
            merged = union_by_name(self._scan(metadata, stale_files), incoming)
            return self._rewrite(
                metadata,
                stale_files,
                deduplicate(merged) if stale_files else merged,
                state,
            )

    def _stored(self, version: int | None = None) -> _TableVersion:
        if record := self._commits.read(version):
            return _TableVersion(**record)
        return _TableVersion(
            0, self.keys, self.partition_by, StructType().jsonValue(), [], {}, {}
        )

    def _partitions(self, metadata: _TableVersion, paths: list[str]) -> dict[str, str]:
        """Expand `paths` until each is within a single partition, and map each one to its partition name."""
        depth = len(metadata.partition_by)
        for level in range(depth):
            expanded = (
                [path] if path.count("/") > level else self._folder.children(path)
                for path in paths
            )
            paths = [child for children in expanded for child in children]
        return {path: "/".join(path.split("/")[1 : depth + 1]) for path in paths}

    def _except(self, paths: Iterable[str], excluded: Collection[str]) -> list[str]:
        """Return `paths` minus any `excluded` paths at or below them. Only ancestors of excluded paths are listed."""
        ancestors, excluded = {
            str(folder) for path in excluded for folder in PurePosixPath(path).parents
        }, set(excluded)
        remaining, pending = [], list(paths)
        while pending := [path for path in pending if path not in excluded]:
            remaining += [path for path in pending if path not in ancestors]
            pending = [
                child
                for path in pending
                if path in ancestors
                for child in self._folder.children(path)
            ]
        return remaining

    def _keyed_files(self, metadata: _TableVersion) -> DataFrame:
        if not self.keys or metadata.keys != self.keys:
            raise ValueError(
                f"{self._folder.path} is stored by the keys {metadata.keys}, not {self.keys}"
            )
        return self._files(metadata, metadata.paths)

    def _files_with(self, metadata: _TableVersion, rows: DataFrame) -> list[str]:
        stored_df = self._keyed_files(metadata)
        return (
            list(
                map(metadata.path_of, find_files_with_keys(stored_df, rows, self.keys))
            )
            if metadata.paths
            else []
        )

    def _beaten_and_upheld_files(
        self,
        metadata: _TableVersion,
        incoming: DataFrame,
        per: Sequence[str],
        order: Sequence[str],
    ) -> tuple[list[str], list[str]]:
        stored_df = self._keyed_files(metadata)
        conflicts = (
            find_conflicting_files(stored_df, incoming, self.keys, per, order).items()
            if metadata.paths
            else ()
        )
        return (
            [metadata.path_of(uri) for uri, is_stale in conflicts if is_stale],
            [metadata.path_of(uri) for uri, is_stale in conflicts if not is_stale],
        )

    def _rewrite(
        self,
        metadata: _TableVersion,
        files: list[str],
        rows: DataFrame,
        state: dict[str, Any],
    ) -> DataFrame:
        """Commit a new version in which `rows` replace the given files."""
        return self._commit(
            metadata,
            rows,
            [self._write(metadata, rows)],
            self._except(metadata.paths, files),
            state,
        )

    def _write(
        self, metadata: _TableVersion, rows: DataFrame, grouped: bool = False
    ) -> str:
        folder, options = f"write_id=w{uuid4().hex}", {}
        if metadata.partition_by:
            # Rebalancing keeps the file count per partition low while splitting partitions too large for one task.
            rows = rows if grouped else rows.hint("rebalance", *metadata.partition_by)
            rows = rows.sortWithinPartitions(*metadata.partition_by, *metadata.keys)
        elif metadata.keys:
            rows = repartition_by_key_range(rows, metadata.keys)
        if metadata.keys:
            rows = rows.selectExpr(
                "*",
                f"{key_hash(metadata.keys, metadata.schema_with(rows))} AS {KEY_HASH}",
            )
            rows_per_file = self.spark.conf.get(
                ROWS_PER_FILE_SETTING, str(ROWS_PER_FILE)
            )
            options = BLOOM_FILTER_OPTIONS | {"maxRecordsPerFile": rows_per_file}
        rows.write.options(**options).partitionBy(*metadata.partition_by).parquet(
            f"{self._folder.path}/{folder}"
        )
        return folder

    def _files(self, metadata: _TableVersion, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(metadata.schema).add(KEY_HASH, "long")
        )
        return reader.option("basePath", self._folder.path).parquet(
            *(f"{self._folder.path}/{path}" for path in paths)
        )

    def _scan(self, metadata: _TableVersion, paths: list[str]) -> DataFrame:
        return self._files(metadata, paths).selectExpr(
            *(f"`{field['name']}`" for field in metadata.schema["fields"])
        )

    def _with_small_writes_merged(
        self, metadata: _TableVersion, paths: list[str]
    ) -> list[str]:
        """Compact small writes by size tier, so commits and file listings stay small as batches accumulate."""
        paths_by_tier = defaultdict(list)
        for path in paths:
            paths_by_tier[
                bisect_left(SIZE_TIER_BYTES, metadata.sizes[_get_write_id(path)])
            ].append(path)
        for tier, tier_paths in paths_by_tier.items():
            if (
                tier < len(SIZE_TIER_BYTES)
                and len(set(map(_get_write_id, tier_paths))) >= COMPACTION_FAN_IN
            ):
                tier_paths[:] = [
                    self._write(
                        metadata, self._scan(metadata, tier_paths).hint("rebalance")
                    )
                ]
        return [path for tier_paths in paths_by_tier.values() for path in tier_paths]

    def _commit(
        self,
        base: _TableVersion,
        rows: DataFrame,
        new_paths: list[str],
        retained_paths: list[str],
        state: dict[str, Any],
        check: Check = None,
        merge: bool = True,
    ) -> DataFrame:
        paths = (
            self._with_small_writes_merged(base, retained_paths)
            if merge
            else retained_paths
        ) + new_paths
        sizes = {
            write_id: base.sizes.get(write_id) or self._folder.size(write_id)
            for write_id in set(map(_get_write_id, paths))
        }
        updates = {
            "schema": base.schema_with(rows).jsonValue(),
            "state": base.state | state,
        }
        new_version = base._replace(
            number=base.number + 1, paths=paths, sizes=sizes, **updates
        )
        if check:
            check(self._scan(new_version, new_paths))
        self._commits.add(new_version._asdict(), after=base.number)
        return self._scan(new_version, new_version.paths)


class Warehouse:
    """A job's output folder. Without a `root`, tables go to scratch space and last for the application's lifetime."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else create_scratch_folder(spark)

    def table(
        self, name: str, keys: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", keys, partition_by)

    def table_names(self) -> list[str]:
        """List the committed tables. Snapshot tables include their folder, e.g. `star/fact_orders`."""
        folder = Folder(self.spark, self.root)
        names = (
            path.rpartition("/")[0]
            for depth in (1, 2)
            for path in folder.matching("*/" * depth + "_commits")
        )
        return [
            name
            for name in names
            if "schema" in CommitLog(Folder(self.spark, f"{self.root}/{name}")).read()
        ]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def publish(self, name: str, rows: DataFrame, check: Check = None) -> DataFrame:
        """Replace a table and return its rows as written."""
        return self.table(name).replace(rows, check)

    def publish_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Replace several independent tables concurrently."""
        return run_concurrently(
            self.spark,
            *(partial(self.publish, name, rows) for name, rows in tables.items()),
        )

    def export(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` to save e.g. a model or CSV to a new folder, then commit it as the latest `name` export."""
        folder = Folder(self.spark, f"{self.root}/{name}")
        export_dir = f"export-{uuid4().hex}"
        write_fn(f"{folder.path}/{export_dir}")
        CommitLog(folder).add({"folder": export_dir})
        return f"{folder.path}/{export_dir}"

    def export_csv(self, name: str, rows: DataFrame) -> str:
        """Export rows as spreadsheet-friendly CSV. Sort order is preserved across the numbered part files."""
        return self.export(
            name, lambda path: rows.write.csv(path, header=True, escape='"')
        )

    def latest_export(self, name: str) -> str:
        folder = Folder(self.spark, f"{self.root}/{name}")
        return f"{folder.path}/{CommitLog(folder).read()['folder']}"

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/_progress/{stream_name}"
