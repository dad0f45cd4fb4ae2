"""Add names and coordinates to the enterprises that permits mention only by type and unit id."""

from pyspark.sql import DataFrame

from droveway.frames.columns import clean_columns, with_columns
from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup, sort_merge_join
from droveway.frames.ordering import deduplicate_by_key
from droveway.frames.scratch import checkpoint
from droveway.functions.livestock import normalize_site_type
from droveway.functions.numbers import clean_id, parse_integer_code
from droveway.functions.sql import first_that_applies, literals, matches
from droveway.vocabulary import DIRECTORY_TYPES

_KEY = ["site_type", "unit_id"]


def enrich_mentions(mentions: DataFrame, directory: DataFrame) -> DataFrame:
    """Return one row per mentioned type and unit id, with the name and coordinates from that type's directory.

    The municipality comes from the first mention and the other fields from the first directory record. ``named``
    is false if the name is missing or consists only of hyphens.
    """
    normalized = mentions.selectExpr(
        f"{normalize_site_type('site_type')} AS site_type",
        "unit_id",
        "row_id AS first_row_id",
        "source_file",
        "adm2",
    )
    valid_mentions = clean_columns(normalized, ["unit_id"], clean_id).dropna(
        subset=_KEY
    )
    # A few slaughterhouses appear on most permits, so deduplicate mentions before the directory join to avoid skew.
    enterprises = deduplicate_by_key(
        valid_mentions, ["unit_id", "site_type"], "first_row_id"
    )
    directory_entries = deduplicate_by_key(directory, _KEY, "record_no").drop(
        "record_no"
    )
    return with_columns(
        sort_merge_join(enterprises, directory_entries, _KEY, "left"),
        adm2=parse_integer_code("adm2"),
        named=f"coalesce({matches('site_name', '[^-]')}, false)",
    )


def fill_coordinates(enriched: DataFrame, centroids: DataFrame) -> DataFrame:
    """Fill in missing coordinates for named enterprises and record their source in ``located_by``.

    A missing latitude or longitude is taken from the municipality's centroid. If there is no centroid, both are
    taken from the municipality's first located enterprise. ``located_by`` is null for an enterprise that is
    unnamed or cannot be located.
    """
    centroid_coords = centroids.selectExpr(
        "adm2", "lat AS centre_lat", "lon AS centre_lon"
    )
    source_conditions = {
        "directory": "lat IS NOT NULL AND lon IS NOT NULL",
        "centroid": "centre_lat IS NOT NULL",
    }
    centroid_filled = checkpoint(
        with_columns(
            lookup(enriched, centroid_coords, ["adm2"], unique="first_row_id"),
            lat="coalesce(lat, centre_lat)",
            lon="coalesce(lon, centre_lon)",
            located_by=f"IF(named, {first_that_applies(source_conditions)}, NULL)",
        ).selectExpr(*enriched.columns, "located_by")
    )
    precedence = f"struct(array_position(array({literals(DIRECTORY_TYPES)}), site_type), first_row_id)"
    neighbour_coords = summarize(
        centroid_filled.filter("located_by IS NOT NULL"),
        ["adm2"],
        neighbour=f"min_by(struct(lat, lon), {precedence})",
    )
    use_neighbour = "named AND located_by IS NULL AND neighbour IS NOT NULL"
    return with_columns(
        lookup(centroid_filled, neighbour_coords, ["adm2"], unique="first_row_id"),
        lat=f"IF({use_neighbour}, neighbour.lat, lat)",
        lon=f"IF({use_neighbour}, neighbour.lon, lon)",
        located_by=f"IF({use_neighbour}, 'neighbour', located_by)",
    ).selectExpr(*centroid_filled.columns)


def usable(located: DataFrame) -> DataFrame:
    """Return the enterprises that have a name and coordinates and can therefore be registered."""
    return located.filter("located_by IS NOT NULL").drop("named")


def dropped(located: DataFrame) -> DataFrame:
    """Return the enterprises that cannot be registered, with a ``reason`` of ``unnamed`` or ``unlocated``."""
    return located.filter("located_by IS NULL").selectExpr(
        *_KEY,
        "first_row_id",
        "adm2",
        "site_name",
        "IF(named, 'unlocated', 'unnamed') AS reason",
    )


def build_location_report(located: DataFrame) -> DataFrame:
    """Count enterprises per site type by coordinate source and by drop reason."""
    source_counts = {
        source: f"count_if(located_by = '{source}')"
        for source in ("directory", "centroid", "neighbour")
    }
    return summarize(
        located,
        ["site_type"],
        **source_counts,
        unnamed="count_if(NOT named)",
        unlocated="count_if(named AND located_by IS NULL)",
    )
