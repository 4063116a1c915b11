"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file but the local file system overwrites it, so serialize renames.
_RENAME_LOCK = Lock()


class Folder:
    """A directory on a Hadoop file system. All `name` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, which resolves the same way on every node."""
        return (
            self._files.makeQualified(self._new_path(self.path)).toUri().toASCIIString()
        )

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._files.getFileStatus(self._at(name)).isFile()

    def matching(self, pattern: str, last: int | None = None) -> list[str]:
        """Return the sorted relative paths that match a glob, limited to the final `last` entries if given."""
        statuses = self._files.globStatus(self._at(pattern)) or []
        depth = pattern.count("/") + 1
        count = len(statuses)
        indices = range(0 if last is None else max(count - last, 0), count)
        return [
            "/".join(statuses[i].getPath().toString().split("/")[-depth:])
            for i in indices
        ]

    def children(self, name: str) -> list[str]:
        """List the direct children of a path, excluding the hidden and metadata files that Spark ignores."""
        child_names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )
        return sorted(
            f"{name}/{child}"
            for child in child_names
            if not child.startswith(("_", "."))
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files at or under a path."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. If it already exists, raise `FileExistsError` and leave it unchanged."""
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        target_path = self._at(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        with _RENAME_LOCK:
            if self._files.exists(target_path) or not self._files.rename(
                temp_path, target_path
            ):
                raise FileExistsError(f"{self.path}/{name} was written by another run")


class ManagedFolder(Folder):
    """A newly created directory with a random name. This is the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tallyhouse-{uuid4().hex}")
        self._files.mkdirs(self._at(""))

    def remove(self) -> None:
        self._files.delete(self._at(""), True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._at(""))
