"""File utilities for any file system that Spark is configured to use."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession

from regsnap.functions.text import quoted


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def parquet_table_sql(path: str) -> str:
    """Return a SQL table reference to a Parquet file or directory, re-listed on every query."""
    return f"parquet.{quoted(literal_path(path))}"


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_empty(self, path: str) -> bool:
        """Return whether the path is an existing zero-byte file."""
        return (
            self.exists(path)
            and self._system.getFileStatus(self._path(path)).getLen() == 0
        )

    def children(self, path: str) -> list[str]:
        """List the names of a directory's direct children; empty if it does not exist."""
        if not self.exists(path):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(path))
        ]

    def stamp(self, path: str) -> str | None:
        """Return a directory's fingerprint, or None if it does not exist.

        The fingerprint changes when the directory is replaced or one of its files is deleted.
        """
        if not self.exists(path):
            return None
        modified_at = self._system.getFileStatus(self._path(path)).getModificationTime()
        return f"{modified_at}:{self._system.getContentSummary(self._path(path)).getLength()}"

    def move(self, source: str, target: str) -> None:
        """Move a directory or resume an interrupted move. Existing files are never overwritten."""
        if not self.exists(source):
            return
        if not self.exists(target):
            self._system.mkdirs(self._path(target).getParent())
            if not self._system.rename(self._path(source), self._path(target)):
                raise OSError(f"cannot move {source} to {target}")
        elif self._system.getFileStatus(self._path(source)).isDirectory():
            # Object stores move directories file by file, so an earlier move may be incomplete.
            for name in self.children(source):
                self.move(f"{source}/{name}", f"{target}/{name}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Use only on directories the caller wrote in this run."""
        self._system.delete(self._path(path), True)
