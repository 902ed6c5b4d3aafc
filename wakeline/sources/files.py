"""Small-file operations on any file system that Spark can write to."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def absolute(self) -> StoragePath:
        fs, path = self._resolve()
        return StoragePath(self.spark, fs.makeQualified(path).toString())

    def bare_path(self) -> str:
        """Return the absolute path without the scheme and host."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().getPath()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def _visible_names(self) -> Iterator[str]:
        fs, path = self._resolve()
        names = (
            (status.getPath().getName() for status in fs.listStatus(path))
            if fs.exists(path)
            else ()
        )
        return (name for name in names if not name.startswith((".", "_")))

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden. Empty if the folder does not exist."""
        return sorted(self._visible_names())

    def has_content(self) -> bool:
        """Return whether this is a file visible to Spark, or a folder with at least one visible entry."""
        return any(self._visible_names())

    def is_folder(self) -> bool:
        fs, path = self._resolve()
        return fs.isDirectory(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def make_folder(self) -> StoragePath:
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Return a unique subfolder path without creating it."""
        return ManagedFolder(self.spark, (self / f"{prefix}-{uuid4().hex}").path)

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[StoragePath]:
        """Create a uniquely named subfolder and delete it when the context exits."""
        folder = self.new_folder(prefix)
        try:
            yield folder.make_folder()
        finally:
            folder.remove()

    @contextmanager
    def folder_shown_when_done(self, prefix: str) -> Iterator[StoragePath]:
        """Yield a staging subfolder path hidden from Spark readers, and rename it to a visible name on success."""
        folder = self.new_folder(f"_{prefix}")
        yield folder
        fs, staging_path = folder._resolve()
        if not fs.rename(
            staging_path, (self / staging_path.getName()[1:])._resolve()[1]
        ):
            raise OSError(f"Could not complete {folder.path}")

    def folder_until_exit(self, prefix: str) -> StoragePath:
        """Create a uniquely named subfolder that is deleted when Spark shuts down."""
        folder = self.new_folder(prefix).make_folder()
        fs, path = folder._resolve()
        fs.deleteOnExit(path)
        return folder

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return getattr(self.spark._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. It must not already exist."""
        fs, path = self._resolve()
        _, staging_path = (
            StoragePath(self.spark, path.getParent().toString()) / f"_{uuid4().hex}"
        )._resolve()
        stream = fs.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(staging_path, path):
            raise FileExistsError(self.path)


class ManagedFolder(StoragePath):
    """A folder created and written by the current run. Only these folders are ever deleted."""

    def parts(self) -> list[ManagedFolder]:
        return [ManagedFolder(self.spark, (self / name).path) for name in self.names()]

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)
