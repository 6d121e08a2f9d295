"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import AbstractContextManager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tickmart.session import configured


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Limit file listing to one task per core. By default Spark starts one per directory."""
    num_cores = spark.sparkContext.defaultParallelism
    return configured(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores}
    )


def get_modification_time(spark: SparkSession, uri: str) -> datetime:
    """Return the modification time of the file at a percent-encoded URI."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        spark._jvm.java.net.URI(uri)
    )
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return datetime.fromtimestamp(status.getModificationTime() / 1000, UTC)


class HadoopFolder:
    """A folder on a Hadoop-compatible file system. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def resolve(self) -> str:
        """Return the fully qualified path. Raises ``FileNotFoundError`` if it does not exist."""
        if not self._system.exists(self._root):
            raise FileNotFoundError(self._root.toString())
        return self._system.makeQualified(self._root).toString()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or ``None``."""
        statuses = self._system.globStatus(self._child(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def names(self, pattern: str) -> list[str]:
        """List the names matching a glob pattern."""
        statuses = self._system.globStatus(self._child(pattern))
        return [status.getPath().getName() for status in statuses or []]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _child(self, name: str):
        return self._new_path(self._root, name)
