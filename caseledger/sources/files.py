"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Paths created by this process. Only these are ever deleted.
_made_here: set[str] = set()


class Folder:
    """A folder on any Hadoop-compatible file system (local, HDFS or an object store)."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def _resolve(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def _matching(self, pattern: str):
        """Return the file statuses matching a glob pattern. Hadoop sorts them by name."""
        return self._fs.globStatus(self._resolve(pattern)) or []

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names matching a glob pattern; empty if the folder does not exist."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name, if any, without fetching every match from the JVM."""
        matches = self._matching(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._fs.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_unless_taken(self, name: str, new_name: str) -> bool:
        """Rename a file unless the target exists, and return whether the rename succeeded."""
        target = self._resolve(new_name)
        self._fs.mkdirs(target.getParent())
        return not self._fs.exists(target) and self._fs.rename(
            self._resolve(name), target
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def claim(self, name: str) -> str:
        """Register a uniquely named file or folder as owned by this process and return its path."""
        _made_here.add(path := f"{self.path}/{name}")
        return path

    def is_own(self, name: str) -> bool:
        return f"{self.path}/{name}" in _made_here

    def remove_own(self, name: str) -> bool:
        """Delete a file or folder only if this process owns it, and return whether it was owned."""
        if is_owned := self.is_own(name):
            self._fs.delete(self._resolve(name), True)
            _made_here.discard(f"{self.path}/{name}")
        return is_owned
