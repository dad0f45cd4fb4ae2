"""Extract mentions: the sites referenced by curated movements, one per side."""

from pyspark.sql import DataFrame

from droveway.frames.ordering import deduplicate_by_key
from droveway.functions.livestock import both_sides


def movement_sides(movements: DataFrame) -> DataFrame:
    """Return two rows per curated movement, each with the site type and codes of one side."""
    sides = both_sides(
        site_type="{side}_type",
        sit_code="{side}_sit",
        producer_id="{side}_producer",
        adm2="{side}_adm2",
        adm3="{side}_adm3",
    )
    return movements.selectExpr("row_id", "source_file", "file_year", sides)


def farm_mentions(movements: DataFrame) -> DataFrame:
    """Return the first mention of each farm in each file, ordering origins before destinations.

    Farms are deduplicated by SIT code, falling back to producer id. Mentions with neither are all kept.
    """
    mentions = (
        movement_sides(movements)
        .filter("site_type = 'FARM'")
        .selectExpr(
            "row_id",
            "side",
            "source_file",
            "file_year",
            "sit_code",
            "producer_id",
            "adm3",
        )
    )
    sort_key = "struct(side = 'dest', row_id)"
    farm_keys = [
        "sit_code",
        "IF(sit_code IS NULL, producer_id, NULL)",
        f"IF(sit_code IS NULL AND producer_id IS NULL, {sort_key}, NULL)",
    ]
    return deduplicate_by_key(mentions, [*farm_keys, "source_file"], sort_key)


def enterprise_mentions(movements: DataFrame) -> DataFrame:
    """Return every non-farm side, using its producer code as the enterprise's unit id."""
    return (
        movement_sides(movements)
        .filter("site_type != 'FARM'")
        .selectExpr(
            "row_id",
            "side",
            "source_file",
            "file_year",
            "site_type",
            "producer_id AS unit_id",
            "adm2",
        )
    )
