"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Fully qualified paths of the directories this process created in ``new_folder`` blocks.
_made_here: set[str] = set()


class Location:
    """A file or directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM, since one Py4J call per entry is slow for large directories.
        jvm = self._spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path)
        )
        joined_paths = jvm.scala.runtime.ScalaRunTime.genericWrapArray(paths).mkString(
            "\0"
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
        tmp_file = Location(self._spark, f"{self}.{uuid.uuid4().hex}")
        stream = self._fs.create(tmp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        tmp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this file to ``target``, raising ``FileExistsError`` rather than overwriting."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


class ManagedFolder(Location):
    """A new, uniquely named directory that the library owns and can safely delete.

    As a context manager, it returns its path and deletes the directory on exit.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)

    def __enter__(self) -> str:
        return str(self)

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._path)


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield ``path``, which must not exist, and mark it as owned by this process on success."""
    location = Location(spark, path)
    if location.exists():
        raise FileExistsError(path)
    yield path
    _made_here.add(str(location))


def remove_if_managed(spark: SparkSession, path: str) -> bool:
    """Delete a directory only if it or its parent was created in a ``new_folder`` block."""
    location = Location(spark, path)
    is_managed = not _made_here.isdisjoint(
        [str(location), str(location).rpartition("/")[0]]
    )
    return is_managed and location._fs.delete(location._path, True)
