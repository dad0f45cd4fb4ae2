"""Base class for streaming jobs, with exactly-once writes across failures and restarts."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from droveway.frames.grouping import summarize
from droveway.frames.joins import sort_merge_join
from droveway.sources.store import Output, Store


class StreamJob(ABC):
    """A streaming job that checkpoints to ``<folder>/checkpoint`` and stores its tables in ``<folder>/tables``.

    Spark replays the last micro-batch after a failure. To keep writes idempotent, each batch's results are
    committed atomically under a unique label, and a batch whose label already exists is skipped.
    """

    output_mode = "append"
    # Compact upserted tables after this many batches to limit the number of revisions merged on read.
    compact_every = 32

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir
        self.store = Store(spark, f"{base_dir}/tables")
        self.name = uuid.uuid5(uuid.NAMESPACE_URL, self.store.folder.uri).hex[:12]

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running given a trigger interval such as ``"5 minutes"``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.process)
            .start()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Save a micro-batch unless it has already been committed."""
        if not self.progress.has_saved(self.label(batch_id)):
            self.save(batch_df, batch_id)
        elif self.output_mode != "append":
            # Force evaluation: Spark commits a batch's state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    def label(self, batch_id: int) -> str:
        return f"{self.name}-{batch_id}"

    @property
    def progress(self) -> Store:
        """The store in which ``save`` commits each batch's label."""
        return self.store

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch's results under its label."""

    def revision(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        batch_id: int,
        split_by: Sequence[str] = (),
    ) -> dict[str, Output]:
        """Build the output that upserts ``df`` by ``keys``. Most batches append; some also compact the table."""
        df = df.selectExpr("*", f"{batch_id}L AS batch_no")
        if (batch_id + 1) % self.compact_every:
            return {name: Output(df, split_by)}
        compacted_df = get_latest_revisions(
            self.store.appended(name, df.schema).union(df), keys
        )
        return {
            name: Output(
                compacted_df.selectExpr("*", f"{batch_id}L AS batch_no"),
                split_by,
                replaces_earlier=True,
            )
        }


def get_latest_revisions(revisions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest revision for each key. Keys must not be null."""
    latest_batch_df = summarize(revisions_df, keys, batch_no="max(batch_no)")
    return sort_merge_join(
        revisions_df, latest_batch_df, [*keys, "batch_no"], "left_semi"
    ).selectExpr(*(column for column in revisions_df.columns if column != "batch_no"))
