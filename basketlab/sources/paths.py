"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Patterns for every file and folder name in a table or model written by this library.
_PART_FILE_PATTERN = re.compile(r"part-\d{5,}-[0-9a-f-]{36}[.-]c\d{3}[.\w]*")
_MODEL_FOLDER_PATTERN = re.compile(
    r"metadata|stages|\d+_[A-Za-z]+_[0-9a-f]{12}|data|treesMetadata"
)
_MANAGED_ENTRY_PATTERN = re.compile(
    r"_SUCCESS|_FINISHED|_RECIPE|_temporary|_batches|\w+_of_\d+=\d+"
)


class StoragePath:
    """A path on any Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.name = path
        self._spark = spark
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._path)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Concatenate in the JVM; fetching thousands of entries one by one over Py4J takes seconds.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(line.rpartition("/")[2] for line in listing.splitlines())

    def touch(self) -> None:
        """Create an empty marker file, failing if it exists."""
        self._files.create(self._path, False).close()

    def write_text(self, text: str) -> None:
        """Create a small text file, failing if it exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def require_replaceable(self) -> None:
        """Raise unless the path is unused or holds previous output, so a typo cannot erase data."""
        for name in self.children():
            is_model_part = _MODEL_FOLDER_PATTERN.fullmatch(name)
            if is_model_part and self._files.isDirectory(self._path.suffix(f"/{name}")):
                StoragePath(self._spark, f"{self.name}/{name}").require_replaceable()
            elif not (
                _PART_FILE_PATTERN.fullmatch(name)
                or _MANAGED_ENTRY_PATTERN.fullmatch(name)
            ):
                raise FileExistsError(
                    f"{self.name} is not an earlier output: it holds {name}"
                )

    def new_subfolder(self, prefix: str) -> ManagedFolder:
        """Return a unique subfolder path without creating it."""
        return ManagedFolder(self._spark, f"{self.name}/{prefix}-{uuid.uuid4().hex}")

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a temporary subfolder and delete it recursively on exit."""
        folder = self.new_subfolder("scratch")
        self._files.mkdirs(folder._path)
        try:
            yield folder.name
        finally:
            folder.remove()


class ManagedFolder(StoragePath):
    """A folder created by the current process, the only kind that this library deletes."""

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)
