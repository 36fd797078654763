"""Helpers for folders and JSON marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet. JSON marker files ("notes") in it persist job progress."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_class(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    @property
    def uri_stem(self) -> str:
        """The percent-encoded URI prefix of all files in the folder, without the scheme."""
        uri = self._files.makeQualified(self._location).toUri()
        return f"{uri.getRawAuthority() or ''}{uri.getRawPath().rstrip('/')}/"

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the direct children that match a glob pattern."""
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        entries = self._files.listStatus(self._location, glob_filter)
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> dict[str, int]:
        """Return the recursive file count (``files``) and total size (``bytes``) of this path."""
        summary = self._files.getContentSummary(self._location)
        return {"files": summary.getFileCount(), "bytes": summary.getLength()}

    def has_note(self, name: str) -> bool:
        return self._files.exists(self._note(name))

    def read_note(self, name: str) -> dict[str, Any]:
        stream = self._files.open(self._note(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, **content: Any) -> None:
        """Write a marker file atomically, unless it already exists."""
        if self.has_note(name):
            return
        temp_path = self._note(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._note(name)):
            raise OSError(f"Could not write note {name} in {self.path}")

    def _note(self, name: str):
        return self._path_class(f"{self.path}/{name}.json")


class WorkFolder(Folder):
    """A new, uniquely named folder. Only work folders can be deleted, and only by their own run."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "work-") -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}")
        self.create()

    def hand_over(self, name: str, target: Folder) -> None:
        """Move the file or subfolder ``name`` to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(
            (self / name)._location, target._location
        ):
            raise OSError(f"Could not move {self.path}/{name} to {target.path}")

    def discard(self) -> None:
        """Delete the folder, removing markers first so that none refers to deleted data."""
        for name in self.names():
            if name.endswith(".json"):
                self._files.delete(self._note(name.removesuffix(".json")), False)
        self._files.delete(self._location, True)

    def discard_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)
