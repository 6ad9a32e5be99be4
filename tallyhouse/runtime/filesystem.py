"""Minimal Hadoop FileSystem wrappers that work on any file system Spark can read."""

from __future__ import annotations

import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._entry = self._files.makeQualified(hadoop_path)
        self.path: str = self._entry.toString()

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> Location:
        """Create a location from a percent-encoded URI, the format Spark uses for input files."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    def exists(self) -> bool:
        return self._files.exists(self._entry)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._entry).getLength()

    def names(self) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._entry)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._entry)

    def make_marker(self) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._files.create(self._entry, False).close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._files.create(self._entry, False)) as stream:
            stream.write(content)

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        with closing(self._files.open(self._entry)) as stream:
            return bytes(stream.readAllBytes())


class TemporaryFolder(Location):
    """A new, uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, parent: Location) -> None:
        super().__init__(parent.spark, f"{parent.path}/tallyhouse-{uuid.uuid4().hex}")
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._files.deleteOnExit(self._entry)

    def remove(self) -> None:
        self._files.delete(self._entry, True)
        self._files.cancelDeleteOnExit(self._entry)


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df``, avoiding the Py4J call per file that ``inputFiles`` makes."""
    return len(df._jdf.inputFiles())
