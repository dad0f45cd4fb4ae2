"""Backfill a streaming job by replaying a stored table in manageable micro-batches."""

from pyspark.sql import DataFrame

from droveway.frames.grouping import summarize
from droveway.frames.joins import checkpoint_and_lookup
from droveway.frames.ordering import consecutive_ranges
from droveway.streaming.job import StreamJob


def backfill(
    job: StreamJob, df: DataFrame, order_column: str, batches: int = 3
) -> None:
    """Write all of ``df`` to ``<job folder>/inbox`` in consecutive ranges of ``order_column``.

    After each write the job resumes from its checkpoint, processes the new files as one micro-batch, and stops.
    Each batch is written and read in parallel by as many tasks as it needs.
    """
    inbox_dir = f"{job.folder}/inbox"
    for batch_df in consecutive_ranges(df, order_column, batches):
        batch_df.write.mode("append").parquet(inbox_dir)
        job.start(
            job.spark.readStream.schema(df.schema).parquet(inbox_dir)
        ).awaitTermination()


def backfill_files(job: StreamJob, lines_df: DataFrame, batches: int = 3) -> None:
    """Run ``backfill`` on the lines of an archive, without splitting any file across batches."""
    file_order_df = summarize(lines_df, ["file_name"], arrival="min(line_id)")
    backfill(
        job,
        checkpoint_and_lookup(lines_df, file_order_df, ["file_name"]),
        "arrival",
        batches,
    )
