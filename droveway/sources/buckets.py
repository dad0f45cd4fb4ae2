"""Parquet tables hash-bucketed by a key, so that joins on that key can read them without a shuffle.

Spark supports bucketing only through its catalog, so a folder is temporarily registered as an external table for each
read or write. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from droveway.functions.sql import literal, quoted


class Buckets(NamedTuple):
    """A bucketing layout with one file per bucket, sorted by ``key``."""

    key: str
    count: int

    @property
    def of_row(self) -> str:
        """SQL expression for a row's bucket ID."""
        return f"pmod(hash({self.key}), {self.count})"

    def write(self, df: DataFrame, uri: str) -> None:
        """Write a DataFrame to a new folder. Its partitioning must already match the buckets."""
        with _temp_table_name(df.sparkSession) as table_name:
            df.write.bucketBy(self.count, self.key).sortBy(self.key).saveAsTable(
                table_name, "parquet", path=uri
            )

    def read(self, spark: SparkSession, pattern: str, schema: StructType) -> DataFrame:
        """Read the folders and files that match a glob pattern as one bucketed table."""
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        with _temp_table_name(spark) as table_name:
            bucket_clause = f"CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS"
            spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {bucket_clause} LOCATION {literal(pattern)}"
            )
            return spark.table(table_name)


def parse_bucket_id(file_name: str) -> int:
    """Extract the bucket ID from a Spark output file name such as ``part-00003-<job>_00003.c000.parquet``."""
    return int(file_name.split(".")[0].split("_")[-1])


def files_of_buckets(bucket_ids: Iterable[int]) -> str:
    """Return a glob pattern matching the files of the given buckets."""
    return f"part-*_{{{','.join(f'{bucket_id:05d}' for bucket_id in bucket_ids)}}}.*"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"droveway_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
