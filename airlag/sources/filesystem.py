"""Basic file operations on any file system that Spark can access."""

from __future__ import annotations

import re
import uuid
from contextlib import ExitStack

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in a literal path, since Spark readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for a location, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def paths(self, pattern: str) -> list[str]:
        """Return all paths that match a glob pattern."""
        matches = self._hadoop.globStatus(self._path(pattern)) or ()
        return [match.getPath().toString() for match in matches]

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the lexicographically last file matching a glob pattern, or None."""
        matches = self._hadoop.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_bytes(self, path: str, num_bytes: int) -> bytes:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. The path must not already exist."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._hadoop.mkdirs(self._path(target).getParent())
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot rename {source} to {target}")

    def new_temporary_folder(self, parent: str, scope: ExitStack | None = None) -> str:
        """Create a unique folder, deleted when `scope` exits or, without a scope, on JVM exit."""
        folder = self._hadoop.makeQualified(
            self._path(parent, f"airlag-{uuid.uuid4().hex}")
        )
        self._hadoop.mkdirs(folder)
        if scope is None:
            self._hadoop.deleteOnExit(folder)
        else:
            scope.callback(self._hadoop.delete, folder, True)
        return folder.toString()
