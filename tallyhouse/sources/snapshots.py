"""Multi-table snapshots that are published atomically."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from .files import Folder
from .tables import CommitLog, Warehouse

MAX_RETAINED_SNAPSHOTS = 3


class SnapshotStore:
    """Snapshots of the `tables` in a warehouse folder. Each pins one version per table; the latest three are readable."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.tables = Warehouse(warehouse.spark, f"{warehouse.root}/{name}")
        self._commits = CommitLog(Folder(warehouse.spark, self.tables.root))

    def kept(self) -> list[dict]:
        """Return the as-of date and table versions of each retained snapshot, newest first."""
        latest = self._commits.version
        return [
            self._commits.read(version)
            for version in range(latest, max(latest - MAX_RETAINED_SNAPSHOTS, 0), -1)
        ]

    @property
    def state(self) -> dict[str, Any]:
        """The state metadata stored with the latest snapshot."""
        return self._commits.read().get("state", {})

    def read(self, table: str, builds_ago: int = 0) -> DataFrame:
        snapshots = self.kept()
        if not 0 <= builds_ago < len(snapshots):
            raise LookupError(
                f"{len(snapshots)} snapshots are kept, so there is none from {builds_ago} builds ago"
            )
        return self.tables.table(table).read(
            version=snapshots[builds_ago]["versions"][table]
        )

    def unused_paths(self) -> list[str]:
        """Return the table folders and files not referenced by any retained snapshot or later table version."""
        oldest_versions = {
            table: version
            for snapshot in self.kept()
            for table, version in snapshot["versions"].items()
        }
        return [
            path
            for table, version in oldest_versions.items()
            for path in self.tables.table(table).unused_paths(version)
        ]

    def publish(self, as_of: date, table_names: Iterable[str], **state: Any) -> None:
        versions = {name: self.tables.table(name).version for name in table_names}
        self._commits.add(
            {"as_of": as_of.isoformat(), "versions": versions, "state": state}
        )
