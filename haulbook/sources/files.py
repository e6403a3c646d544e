"""File operations that Spark's reader and writer lack, using the same Hadoop file system as Spark."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system. Methods take names relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._as_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = self._system.makeQualified(self._as_path(path)).toString()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """List a subfolder's entries, sorted, excluding those Spark treats as hidden. Empty if it does not exist."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._child(name))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def total_size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._system.getContentSummary(self._as_path(self.path)).getLength()

    def file_sizes(self) -> Iterator[int]:
        """Yield the size in bytes of each file at or under the path. Folders are listed lazily."""
        return self._sizes(self._system.getFileStatus(self._as_path(self.path)))

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file. Raises if the file already exists."""
        with closing(self._system.create(self._child(name), False)) as stream:
            stream.write(text.encode())

    def make_folder(self, name: str) -> str:
        self._system.mkdirs(self._child(name))
        return f"{self.path}/{name}"

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Raises `FileExistsError` if the target already exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._system.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def _sizes(self, status: JavaObject) -> Iterator[int]:
        if status.isFile():
            yield status.getLen()
            return
        children = self._system.listStatusIterator(status.getPath())
        while children.hasNext():
            yield from self._sizes(children.next())

    def _child(self, name: str) -> JavaObject:
        return self._as_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, randomly named folder that is deleted when its `with` block exits, or otherwise on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self._own_path = self._as_path(self.path)
        self._system.mkdirs(self._own_path)
        self._system.deleteOnExit(self._own_path)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete(self._own_path, True)
        self._system.cancelDeleteOnExit(self._own_path)
