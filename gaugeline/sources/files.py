"""File utilities for any file system that Spark can read (HDFS, object stores, local)."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

_made_in_this_run: set[str] = set()


class Folder:
    """A path on a Hadoop-compatible file system. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._at("")).isFile()

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List the direct children of the folder or a subfolder; empty if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        )

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of the path or a child entry, including subfolders."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def hidden_files(self) -> Iterator[str]:
        """Recursively yield files that Spark ignores because of a ``_`` or ``.`` name prefix."""
        glob_prefix = ""
        while self._fs.globStatus(self._at(f"{glob_prefix}*")):
            for entry in self._fs.globStatus(self._at(f"{glob_prefix}[_.]*")):
                files = self._fs.listFiles(entry.getPath(), True)
                while files.hasNext():
                    yield files.next().getPath().toString()
            glob_prefix += "*/"

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        staging_name = self.new_name("_draft")
        stream = self._fs.create(self._at(staging_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.publish(staging_name, name)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or folder to its final name, which must not already exist."""
        if self.exists(name) or not self._fs.rename(
            self._at(staging_name), self._at(name)
        ):
            raise FileExistsError(
                f"Could not create {self.path}/{name}; is another job writing?"
            )

    def new_name(self, prefix: str) -> str:
        """Generate and register a unique name. Only registered entries can be discarded later."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        _made_in_this_run.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete an entry only if this run created it under a name from ``new_name``."""
        if name.split("/")[0] in _made_in_this_run:
            self._fs.delete(self._at(name), True)

    def new_scratch(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted on application exit, and return its path."""
        name = self.new_name(prefix)
        self.create(name)
        self._fs.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"


def require_input(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileNotFoundError`` if it does not exist."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"Input not found: {path}")
    return str(path)
