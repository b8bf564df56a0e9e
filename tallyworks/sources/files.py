"""Path utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyworks.errors import InputError


@dataclass(frozen=True)
class StoredPath:
    """A file or directory accessed through the Hadoop FileSystem API."""

    spark: SparkSession
    location: str

    def __truediv__(self, name: str) -> "StoredPath":
        return StoredPath(self.spark, f"{self.location.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists or, for a glob, has any matches."""
        fs, path = self._resolve()
        return bool(fs.globStatus(path))

    def children(self) -> list["StoredPath"]:
        """List the directory's immediate children, or return an empty list if it does not exist."""
        fs, path = self._resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return [self / entry.getPath().getName() for entry in entries]

    def matching(self, pattern: str) -> list["StoredPath"]:
        """List paths in this directory matching the glob ``pattern``, in one file system call."""
        fs, path = (self / pattern)._resolve()
        entries = fs.globStatus(path) or ()
        return [StoredPath(self.spark, entry.getPath().toString()) for entry in entries]

    def require_only_output(self, extension: str) -> None:
        """Guard an overwrite: raise if the path has data other than ``extension`` part files."""
        fs, path = self._resolve()

        def count_matches(pattern: str) -> int:
            return len(fs.globStatus((self / pattern)._resolve()[1]) or ())

        if fs.isFile(path) or count_matches("[^_.]*") > count_matches(
            f"part-*.{extension}"
        ):
            raise InputError(f"{self.location} holds other files than earlier output.")

    def touch(self) -> None:
        """Create an empty marker file."""
        fs, path = self._resolve()
        fs.createNewFile(path)

    @contextmanager
    def work_folder(self) -> Iterator["StoredPath"]:
        """Yield a unique subdirectory path that is deleted on success and kept on failure."""
        temp_dir = self / uuid.uuid4().hex
        yield temp_dir
        fs, path = temp_dir._resolve()
        fs.delete(path, True)

    def _resolve(self):
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.location)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``InputError`` if the input path does not exist."""
    if not StoredPath(spark, path).exists():
        raise InputError(f"{path} does not exist.")
