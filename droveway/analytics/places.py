"""Resolve stored sites to the administrative hierarchy of locality, municipality and department."""

from pyspark.sql import DataFrame

from droveway.frames.joins import checkpoint_and_size, lookup
from droveway.functions.livestock import site_id_for_side
from droveway.vocabulary import SIDES


def farm_places(farms: DataFrame, admin_units: DataFrame) -> DataFrame:
    """Return each ``farm_id`` with its ``adm3_id``, ``adm2_id`` and ``adm1_id``; unresolved levels are null."""
    locations = farms.selectExpr("farm_id", "adm3_id")
    for child, parent in (("adm3_id", "adm2_id"), ("adm2_id", "adm1_id")):
        parents = admin_units.selectExpr(
            f"admin_id AS {child}", f"parent_id AS {parent}"
        )
        locations = lookup(locations, parents, [child], unique="farm_id")
    return locations


def with_municipalities(
    movements: DataFrame,
    farms: DataFrame,
    enterprises: DataFrame,
    admin_units: DataFrame,
) -> DataFrame:
    """Add ``origin_adm2_id`` and ``dest_adm2_id`` to stored movements."""
    sites, site_bytes = checkpoint_and_size(
        farm_places(farms, admin_units)
        .selectExpr("true AS is_farm", "farm_id", "adm2_id")
        .union(enterprises.selectExpr("false", "enterprise_id", "adm2_id"))
    )
    join_keys = ["is_farm", "site_id"]
    for side in SIDES:
        keyed = movements.selectExpr(
            "*",
            f"{side}_farm_id IS NOT NULL AS is_farm",
            f"{site_id_for_side(side)} AS site_id",
        )
        locations = sites.toDF(*join_keys, f"{side}_adm2_id")
        movements = lookup(
            keyed, locations, join_keys, table_bytes=site_bytes, unique="movement_id"
        ).drop(*join_keys)
    return movements
