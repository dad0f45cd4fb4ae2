"""Geospatial jobs on locality boundaries."""

from pyspark.sql import DataFrame, SparkSession

from droveway.analytics import flows, registry_audits
from droveway.analytics.places import with_municipalities
from droveway.operators import boundaries
from droveway.queries.trial import create_scratch_store
from droveway.sources.tables import read_boundaries, read_tables


def check_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each locality shape and report the reason for any failure."""
    return boundaries.check_shapes(read_boundaries(spark, data_dir)).drop("polygons")


def check_shape_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ring topology of each usable shape and count the other valid shapes that it overlaps."""
    return boundaries.validate_topology(read_boundaries(spark, data_dir))


def dissolve_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve localities into municipalities, save them, and return each one's parts, holes, area and perimeter."""
    tables = boundaries.dissolve(read_boundaries(spark, data_dir))
    return create_scratch_store(spark).save(tables)["municipalities"].drop("polygons")


def project_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every vertex of the usable shapes to EPSG:3116 coordinates, in metres."""
    return boundaries.project_points(
        boundaries.usable_shapes(read_boundaries(spark, data_dir))
    ).drop("adm2")


def municipality_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's area and centroid."""
    return boundaries.municipality_centroids(read_boundaries(spark, data_dir))


def enterprise_location_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each enterprise's coordinates fall inside its registered municipality."""
    enterprises, admin_units = read_tables(
        spark, data_dir, "enterprises", "admin_units"
    )
    return registry_audits.check_enterprise_locations(
        enterprises, read_boundaries(spark, data_dir), admin_units
    )


def haul_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute animal transport distances by destination type and year."""
    movements, farms, enterprises, admin_units = read_tables(
        spark, data_dir, "movements", "farms", "enterprises", "admin_units"
    )
    enriched_movements = with_municipalities(
        flows.with_heads(movements), farms, enterprises, admin_units
    )
    return flows.haul_distances(
        enriched_movements, municipality_centroids(spark, data_dir), admin_units
    )
