"""Helpers for folders and small files on any file system configured for the Spark session."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed via the Hadoop FileSystem API, so paths resolve as in Spark's readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.uri}/{name}")

    def create(self) -> Folder:
        self._fs.mkdirs(self._path)
        return self

    def new_child(self, prefix: str) -> ManagedFolder:
        """Create a uniquely named subfolder."""
        child = ManagedFolder(
            self._spark, f"{self.uri}/{prefix}-{uuid.uuid4().hex[:16]}"
        )
        child.create()
        return child

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self._path, name))

    def size(self) -> int:
        """Return the total size in bytes of all files in this folder and its subfolders."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a text file atomically, raising ``FileExistsError`` if it already exists."""
        target_path = self._hadoop_path(self._path, name)
        temp_path = self._hadoop_path(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name} was written by another job")


class ManagedFolder(Folder):
    """A folder created by ``Folder.new_child`` in this run. Only these folders are ever deleted."""

    def hand_over(self, name: str, target: Folder) -> None:
        """Move a completed file or subfolder into ``target``, failing if it already exists."""
        paths = (self._hadoop_path(folder._path, name) for folder in (self, target))
        if target.contains(name) or not self._fs.rename(*paths):
            raise FileExistsError(f"{target.uri}/{name} was written by another job")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def get_task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``Folder.uri`` with PyArrow for use in Python tasks, which cannot access Hadoop."""
    scheme, path = uri.split(":", 1)
    if scheme == "file":
        return LocalFileSystem(), "/" + path.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat a path like ``run [1]`` literally."""
    return re.sub(r"([][{}*?\\])", r"\\\1", str(path))
