"""File operations built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Files:
    """Wrapper for the file system containing `root`. Handles paths and small JSON records, never table data."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden, or [] if the directory is missing."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def count_files(self, directory: str) -> int:
        """Recursively count the files under the non-hidden entries of `directory`."""
        child_paths = (
            self._path(f"{directory}/{name}") for name in self.names(directory)
        )
        return sum(
            self._system.getContentSummary(path).getFileCount() for path in child_paths
        )

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def new_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the Spark application exits."""
        directory = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self.make_folder(directory)
        self._system.deleteOnExit(self._path(directory))
        return directory

    def write_json(self, path: str, record: dict[str, Any]) -> None:
        """Write a record to a new JSON file."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(json.dumps(record, ensure_ascii=False).encode() + b"\n")
        finally:
            stream.close()

    def read_json(self, path: str) -> dict[str, Any]:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
