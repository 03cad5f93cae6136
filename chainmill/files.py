"""File utilities for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Hadoop and Spark treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Files:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_folders: set[str] = set()
        self.root: str = self._system.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matching(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``directory`` that match a glob pattern."""
        statuses = self._system.globStatus(
            self._path(f"{escape_glob(directory)}/{pattern}")
        )
        return [status.getPath().toString() for status in statuses or ()]

    def size(self, path: str) -> int:
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_bytes(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        if not self._system.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self.exists(parent := target.rpartition("/")[0]):
            self.make_folder(parent)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def new_folder(self, prefix: str) -> str:
        """Return a unique directory path under the root and track it for cleanup."""
        path = f"{self.root}/{prefix}-{uuid.uuid4().hex}"
        self._own_folders.add(path)
        return path

    def discard(self, path: str) -> None:
        """Delete a directory returned by :meth:`new_folder`. Other paths raise ``ValueError``."""
        if path not in self._own_folders:
            raise ValueError(f"{path} was not made by this run")
        self._system.delete(self._path(path), True)
        self._own_folders.remove(path)

    def discard_all(self) -> None:
        for path in list(self._own_folders):
            self.discard(path)
