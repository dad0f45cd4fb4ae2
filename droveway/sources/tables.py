"""Readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from droveway import schemas
from droveway.frames.columns import conform_to_schema, empty_table
from droveway.sources.filesystem import Folder

# Typical Parquet row group size (the smallest unit a task reads), and the minimum table size worth a shuffle.
_ROW_GROUP_BYTES = 32 * 2**20
_MIN_REPARTITION_BYTES = 2**19


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_site_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an optional farm or enterprise feed, returning an empty DataFrame if it is missing."""
    if Folder(spark, data_dir).exists(f"{name}.parquet"):
        return read_repartitioned(spark, data_dir, name)
    return empty_table(spark, schemas.TABLES[name])


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it across all cores if it has few row groups."""
    return _on_all_cores(read_table(spark, data_dir, name), data_dir, name)


def read_movement_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually edited movement feed, normalizing column names and keeping extra count columns."""
    feed_df = conform_to_schema(
        spark.read.parquet(f"{data_dir}/movement_feed.parquet"), schemas.MOVEMENT_FIELDS
    )
    return _on_all_cores(feed_df, data_dir, "movement_feed")


def read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the locality boundaries. Requires a municipality code column: ``adm2``, or ``cod_mpio`` in map layers."""
    layer_df = spark.read.parquet(f"{data_dir}/boundaries.parquet")
    columns_by_lower_name = {column.lower(): column for column in layer_df.columns}
    code_column = columns_by_lower_name.get("adm2") or columns_by_lower_name.get(
        "cod_mpio"
    )
    if code_column is None:
        raise ValueError(
            f"The boundary layer has no municipality code column; it has {layer_df.columns}."
        )
    boundaries_df = conform_to_schema(
        layer_df.withColumnRenamed(code_column, "adm2"), schemas.BOUNDARIES
    )
    return _on_all_cores(boundaries_df, data_dir, "boundaries")


def _on_all_cores(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if (
        _MIN_REPARTITION_BYTES
        <= Folder(spark, data_dir).size(f"{name}.parquet")
        < num_cores * _ROW_GROUP_BYTES
    ):
        return df.repartition(num_cores, df.columns[0])
    return df
