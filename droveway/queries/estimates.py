"""Jobs for data profiling, approximate aggregation and machine learning."""

import logging

from pyspark.sql import DataFrame, SparkSession

from droveway.analytics import destination_type, farm_segments, profiles, suppliers
from droveway.analytics.outflow_forecast import forecast_outflow
from droveway.analytics.unusual_movements import score_movements
from droveway.frames.scratch import checkpoint
from droveway.queries.trial import save_and_reload
from droveway.sources.tables import read_repartitioned, read_table, read_tables

logger = logging.getLogger(__name__)


def profile_permit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each input file to detect empty, shifted or reformatted columns."""
    return profiles.profile_columns(read_repartitioned(spark, data_dir, "permits"))


def heavy_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destinations that receive at least 0.5% of permits."""
    return profiles.heavy_destinations(read_table(spark, data_dir, "permits"))


def approx_supplier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sites that supply each enterprise, per year and overall."""
    return suppliers.supplier_counts(read_table(spark, data_dir, "movements"))


def approx_lot_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the number of animals per movement, by movement type."""
    return profiles.lot_size_quantiles(read_table(spark, data_dir, "movements"))


def predict_destination_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the destination type of permits that are unlabelled or from 2024 onward, and report holdout accuracy."""
    predictions = checkpoint(
        destination_type.predict_destination_type(
            read_repartitioned(spark, data_dir, "permits")
        )
    )
    metrics = save_and_reload(
        "accuracy", destination_type.accuracy(predictions)
    ).first()
    logger.info(
        "Destination type: accuracy %s on %d held-out permits",
        metrics.accuracy,
        metrics.labelled,
    )
    return predictions


def segment_farms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster farms into four segments by trading behaviour."""
    return farm_segments.segment_farms(read_table(spark, data_dir, "movements"))


def forecast_department_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's actual and forecast monthly movements from farms in the latest year."""
    return forecast_outflow(
        *read_tables(spark, data_dir, "movements", "farms", "admin_units")
    )


def score_unusual_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each movement's size, herd composition, partner and season are for its sender."""
    return score_movements(read_repartitioned(spark, data_dir, "movements"))
