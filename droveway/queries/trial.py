"""Scratch storage for jobs that must not modify their input data directory."""

from pyspark.sql import DataFrame, SparkSession

from droveway.frames.scratch import new_folder
from droveway.plans.load import Loader
from droveway.sources.registry import Registry
from droveway.sources.store import Output, Store


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in a scratch directory."""
    return Store(spark, new_folder(spark))


def create_scratch_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Create a registry that reads from ``data_dir`` and writes changes to a scratch directory."""
    return Registry(spark, data_dir, new_folder(spark))


def create_scratch_loader(spark: SparkSession, data_dir: str) -> Loader:
    """Create a loader backed by a scratch registry and store."""
    return Loader(create_scratch_registry(spark, data_dir), create_scratch_store(spark))


def save_and_reload(name: str, output: DataFrame | Output) -> DataFrame:
    """Write a table to a scratch store and read it back."""
    df = output.table if isinstance(output, Output) else output
    return create_scratch_store(df.sparkSession).save({name: output})[name]
