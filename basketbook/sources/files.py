"""File system utilities for any Hadoop-compatible storage that Spark can write to."""

from __future__ import annotations

import json
import posixpath
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory, including the file system scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Return whether the relative path `name` exists."""
        return self._files.exists(self._below(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if `subdir` is missing."""
        return sorted(self._entries(subdir))

    def files(self, subdir: str = "") -> list[str]:
        """Recursively list non-hidden files, as paths relative to `subdir`."""
        paths = []
        for name, is_dir in self._entries(subdir).items():
            children = self.files(posixpath.join(subdir, name)) if is_dir else None
            paths += (
                [name] if children is None else [f"{name}/{path}" for path in children]
            )
        return paths

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._as_path(self._path, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file. The file must not already exist."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._as_path(self._path, temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not already exist."""
        src = self._as_path(self._path, name)
        dst = self._as_path(self._path, new_name)
        if self._files.exists(dst) or not self._files.rename(src, dst):
            raise FileExistsError(f"{dst.toString()} was written by another run")

    def move(self, name: str, new_name: str) -> None:
        """Move an entry to an unused path, tolerating a concurrent move or delete of the source."""
        src = self._below(name)
        dst = self._below(new_name)
        cause = None
        try:
            if not self._files.exists(dst.getParent()):
                self._files.mkdirs(dst.getParent())
            if self._files.rename(src, dst):
                return
        except Py4JJavaError as error:
            cause = error
        if self._files.exists(src):
            raise OSError(
                f"cannot move {src.toString()} to {dst.toString()}"
            ) from cause

    def remove_own(self, name: str) -> None:
        """Recursively delete a path. Use only for paths that the caller created in this run."""
        self._files.delete(self._as_path(self._path, name), True)

    def _below(self, name: str) -> Any:
        return self._as_path(self._path, name) if name else self._path

    def _entries(self, subdir: str) -> dict[str, bool]:
        """Map each non-hidden entry name to whether it is a directory."""
        try:
            statuses = (
                self._files.listStatus(self._below(subdir)) if self.has(subdir) else []
            )
        except Py4JJavaError:
            if self.has(subdir):
                raise
            return {}
        entries = {status.getPath().getName(): status for status in statuses}
        return {
            name: e.isDirectory() for name, e in entries.items() if name[0] not in "_."
        }


class ScratchFolder(Folder):
    """A unique temporary directory under `parent`, deleted on Spark shutdown at the latest."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.location = f"{parent}/scratch-{uuid.uuid4().hex}"
        super().__init__(spark, self.location)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
