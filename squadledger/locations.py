"""Directory utilities for any file system Spark supports: local disk, HDFS or object storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from itertools import product

from pyspark.sql import SparkSession


class OutputOverlapsInputError(ValueError):
    """Raised when overwriting an output would delete an input before it is read."""


class Folder:
    """A directory handle for inspecting entries and writing marker files, e.g. for completed batches.

    Data always goes through Spark's readers and writers. They have no API for listing directories
    or writing markers, so those operations use the Hadoop file system Spark is configured with.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        self._hadoop_path = hadoop_fs.Path
        self._name_filter = hadoop_fs.GlobFilter
        self._path = self._hadoop_path(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._path.getFileSystem(hadoop_conf)

    def uri(self) -> str:
        """Return the normalized, fully qualified URI with a trailing slash."""
        return self._file_system.makeQualified(self._path).toString().rstrip("/") + "/"

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix``; empty if the directory is missing."""
        if not self._file_system.exists(self._path):
            return []
        entries = self._file_system.listStatus(
            self._path, self._name_filter(f"{prefix}*")
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._file_system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._file_system.exists(self._hadoop_path(self._path, name))

    def mark(self, name: str) -> None:
        """Atomically create an empty marker file."""
        self._file_system.create(self._hadoop_path(self._path, name), True).close()


class ScratchFolder(Folder):
    """A newly created temporary directory with a random name, so the only kind safe to delete."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = make_unique_path(parent, "scratch")
        super().__init__(spark, self.path)
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._path, True)


def require_no_path_overlap(
    spark: SparkSession, inputs: Iterable[str], outputs: Iterable[str]
) -> None:
    """Raise ``OutputOverlapsInputError`` if an input path equals or is nested under an output."""
    sources, targets = (
        [Folder(spark, path).uri() for path in paths] for paths in (inputs, outputs)
    )
    for source, target in product(sources, targets):
        if source.startswith(target):
            raise OutputOverlapsInputError(
                f"Writing to {target} would destroy the input {source}"
            )


def make_unique_path(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent``."""
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"
