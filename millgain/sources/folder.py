"""File system operations not provided by Spark's readers and writers."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Paths created by this process. No other paths are ever deleted.
_own_paths: set[str] = set()


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._root)

    def names(self) -> list[str]:
        """List the folder's entry names in sorted order, excluding those Spark treats as hidden."""
        if not self._files.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """List the paths under the folder that match a glob pattern, including hidden ones."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._child(pattern)) or ()
        ]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def modified_at(self, name: str) -> float:
        """Return the modification time of a file or folder, in seconds since the epoch."""
        return self._files.getFileStatus(self._child(name)).getModificationTime() / 1000

    def reserve(self, name: str) -> str:
        """Register and return a path that this process is about to create, allowing it to be deleted later."""
        if self._files.exists(self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")
        _own_paths.add(f"{self.path}/{name}")
        return f"{self.path}/{name}"

    def is_own(self, name: str) -> bool:
        """Return whether this process created the path or its parent folder."""
        path = f"{self.path}/{name}"
        return path in _own_paths or path.rpartition("/")[0] in _own_paths

    def remove_own(self, name: str) -> bool:
        """Delete a path and return True if this process owns it (see ``is_own``); otherwise return False."""
        if not self.is_own(name):
            return False
        if not self._files.delete(self._child(name), True) and self._files.exists(
            self._child(name)
        ):
            raise OSError(f"cannot remove {self.path}/{name}")
        _own_paths.discard(f"{self.path}/{name}")
        return True

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_new_json(self, name: str, content: Any) -> None:
        """Write a new JSON file atomically. Raises FileExistsError if the path already exists."""
        temp_path = self._child(f"_{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")
        _own_paths.add(f"{self.path}/{name}")

    def hand_over(self, name: str, destination: Folder) -> None:
        """Atomically move a fully written file into another folder."""
        if not self._files.rename(self._child(name), destination._child(name)):
            raise OSError(f"cannot move {self.path}/{name} to {destination.path}")
