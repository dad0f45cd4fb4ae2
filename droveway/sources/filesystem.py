"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import re
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from droveway.frames.scratch import new_folder
from droveway.session import run_concurrently


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder at any location Spark accepts: a local path or an ``hdfs://``, ``s3a://``, ... URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    @property
    def resolved_uri(self) -> str:
        """The URI resolved through any mount table, percent-encoded for non-Hadoop readers."""
        return (
            self._file_system.resolvePath(self._hadoop_path(self.path))
            .toUri()
            .toString()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry exists, or the folder itself if no name is given."""
        return self._file_system.exists(self._hadoop_path(f"{self.path}/{name}"))

    def size(self, name: str) -> int:
        """Return the size in bytes of the named file or subfolder."""
        return self._file_system.getContentSummary(
            self._hadoop_path(f"{self.path}/{name}")
        ).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = (
            self._file_system.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in matches
        )

    def files(self, subfolder: str) -> dict[str, int]:
        """List the subfolder recursively and return each file's size, keyed by its path relative to the subfolder."""
        sizes = {}
        pending = [("", self._hadoop_path(f"{self.path}/{subfolder}"))]
        while pending:
            prefix, folder = pending.pop()
            for status in self._file_system.listStatus(folder):
                path = status.getPath()
                if status.isDirectory():
                    pending.append((f"{prefix}{path.getName()}/", path))
                else:
                    sizes[prefix + path.getName()] = status.getLen()
        return sizes

    def read(self, name: str) -> str:
        """Read a small file as text."""
        with closing(
            self._file_system.open(self._hadoop_path(f"{self.path}/{name}"))
        ) as file:
            return bytes(file.readAllBytes()).decode()

    def write(self, name: str, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        with closing(
            self._file_system.create(self._hadoop_path(f"{self.path}/{name}"), False)
        ) as file:
            file.write(text.encode())

    def touch(self, name: str) -> None:
        """Create an empty file. Fails if the file already exists."""
        self._file_system.create(
            self._hadoop_path(f"{self.path}/{name}"), False
        ).close()


class StagingFolder(Folder):
    """A newly allocated scratch folder that stages one batch of tables at a time."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_folder(spark))
        self._spark = spark
        self._written: list[str] = []

    def deliver(self, tables: dict[str, DataFrame]) -> None:
        """Delete the previously staged tables, then write each given table as ``<name>.parquet``."""
        for path in self._written:
            self._file_system.delete(self._hadoop_path(path), True)
        self._written = [f"{self.path}/{name}.parquet" for name in tables]
        writes = (
            partial(df.write.parquet, path)
            for df, path in zip(tables.values(), self._written)
        )
        run_concurrently(self._spark, *writes)
