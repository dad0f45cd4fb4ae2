"""Materialise intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="droveway-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/droveway-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that it can be reused without recomputation."""
    _get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def checkpoint_and_measure(table: DataFrame, *aggregates: str) -> tuple:
    """Return the checkpointed DataFrame followed by the value of each aggregate, computed in the same pass."""
    observation = Observation()
    metrics = (
        F.expr(f"{aggregate} AS measure{i}") for i, aggregate in enumerate(aggregates)
    )
    checkpointed_df = checkpoint(table.observe(observation, *metrics))
    return checkpointed_df, *(
        observation.get[f"measure{i}"] for i in range(len(aggregates))
    )


def as_parquet(table: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet, which unlike ``checkpoint`` gives column pruning and true size statistics.

    Iterative self-joins need this: a checkpoint inherits the plan's size estimates, which would multiply on
    every iteration and grow without bound.
    """
    spark = table.sparkSession
    path = new_folder(spark)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
