"""Streaming jobs, each backfilled from a full stored table in several micro-batches, restarting before each batch."""

from pyspark.sql import DataFrame, SparkSession

from droveway.frames.scratch import new_folder
from droveway.functions.livestock import site_id_for_side, total_heads
from droveway.operators.enterprise_upsert import VALUE_EXPRS
from droveway.operators.identifiers import IDENTIFIERS_AS_TEXT
from droveway.operators.upsert import site_reference_exprs
from droveway.queries.trial import create_scratch_registry
from droveway.sources.lines import archived_lines
from droveway.sources.tables import read_repartitioned, read_table
from droveway.streaming.backfill import backfill, backfill_files
from droveway.streaming.movements import QuickResaleStream, WeeklyArrivalStream
from droveway.streaming.permits import (
    CurationStream,
    IngestStream,
    QualityCountStream,
    PipelineStream,
)
from droveway.streaming.registry import EnterpriseStream, FarmStream, MovementStream


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each permit file once as it arrives and return the ingested permits."""
    stream = IngestStream(spark, new_folder(spark))
    backfill_files(stream, archived_lines(read_table(spark, data_dir, "permit_lines")))
    return stream.permits().select(
        "file_name",
        "record_no",
        "file_year",
        "permit_id",
        "move_date",
        "origin_type",
        "dest_type",
        "species",
    )


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running monthly counts of valid and dropped permits."""
    stream = QualityCountStream(spark, new_folder(spark))
    backfill(stream, read_repartitioned(spark, data_dir, "permits"), "row_id")
    return stream.counts()


def stream_curate_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct permit version, marked as a movement or, if the permit has other versions, a conflict."""
    stream = CurationStream(spark, new_folder(spark))
    backfill(stream, read_repartitioned(spark, data_dir, "permits"), "row_id")
    return stream.versions().select(
        "row_id", "source_file", "permit_id", "copies", "status"
    )


def stream_load_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movements inserted by a streaming load, deduplicated by permit ID."""
    stream = MovementStream(
        spark, new_folder(spark), create_scratch_registry(spark, data_dir)
    )
    backfill(stream, read_repartitioned(spark, data_dir, "movement_feed"), "row_id")
    return stream.movements().selectExpr(
        "permit_id",
        "row_id",
        "move_date",
        f"{site_id_for_side('origin')} AS origin_site",
        f"{site_id_for_side('dest')} AS dest_site",
        f"{total_heads()} AS heads",
    )


def stream_upsert_farms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of farm rows and return the resulting farm registry."""
    stream = FarmStream(
        spark, new_folder(spark), create_scratch_registry(spark, data_dir)
    )
    backfill(stream, read_table(spark, data_dir, "farm_feed"), "row_id")
    return stream.farms().selectExpr(
        *site_reference_exprs("farm_id"), "adm3_id", IDENTIFIERS_AS_TEXT
    )


def stream_upsert_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of enterprise rows and return the resulting enterprise registry."""
    stream = EnterpriseStream(
        spark, new_folder(spark), create_scratch_registry(spark, data_dir)
    )
    backfill(stream, read_table(spark, data_dir, "enterprise_feed"), "row_id")
    return stream.enterprises().selectExpr(
        *site_reference_exprs("enterprise_id"), *VALUE_EXPRS.values(), "last_row_id"
    )


def stream_weekly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly totals of animals arriving at each enterprise, updated for late-arriving movements."""
    stream = WeeklyArrivalStream(spark, new_folder(spark))
    backfill(stream, read_table(spark, data_dir, "movements"), "movement_id")
    return stream.totals(read_table(spark, data_dir, "enterprises"))


def stream_quick_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag movements that leave a farm within a week after another movement arrived there."""
    stream = QuickResaleStream(spark, new_folder(spark))
    backfill(stream, read_table(spark, data_dir, "movements"), "movement_id")
    return stream.flags()


def stream_permits_to_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five stages on each batch of incoming files and return the load summary per batch, file and year."""
    stream = PipelineStream(
        spark,
        new_folder(spark),
        create_scratch_registry(spark, data_dir),
        input_dir=data_dir,
    )
    backfill_files(
        stream, archived_lines(read_table(spark, data_dir, "permit_lines")), batches=2
    )
    return stream.summary()
