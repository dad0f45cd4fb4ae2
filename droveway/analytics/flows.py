"""Aggregate stored movements by movement class, location, farm and animal category."""

from pyspark.sql import DataFrame

from droveway.analytics.places import farm_places
from droveway.frames.grouping import summarize
from droveway.frames.joins import checkpoint_and_size, lookup
from droveway.functions.livestock import (
    both_sides,
    site_id_for_side,
    sum_of_heads,
    total_heads,
)
from droveway.functions.numbers import parse_integer_code
from droveway.functions.projection import great_circle_km
from droveway.vocabulary import SIDES


def with_heads(movements: DataFrame) -> DataFrame:
    """Replace the ``herd`` array with its total, ``heads``, to reduce the size of later shuffles."""
    return movements.selectExpr("* EXCEPT (herd)", f"{total_heads()} AS heads")


def class_totals(movements: DataFrame) -> DataFrame:
    """Count movements, animals and distinct sites by month, origin type, destination type and species."""
    return summarize(
        with_heads(movements),
        [
            "trunc(move_date, 'month') AS month_start",
            "origin_type",
            "dest_type",
            "species",
        ],
        movement_class="concat(origin_type, ' - ', dest_type)",
        movements="count(*)",
        heads=sum_of_heads(),
        senders=f"count(DISTINCT {site_id_for_side('origin')})",
        receivers=f"count(DISTINCT {site_id_for_side('dest')})",
    )


def municipality_flows(located_movements: DataFrame) -> DataFrame:
    """Build the yearly origin-destination matrix from movements that have ``heads`` and municipality id columns."""
    flows = summarize(
        located_movements,
        ["year(move_date) AS move_year", "origin_adm2_id", "dest_adm2_id"],
        movements="count(*)",
        heads=sum_of_heads(),
    )
    outflow = sum_of_heads(over="OVER (PARTITION BY move_year, origin_adm2_id)")
    return flows.selectExpr("*", f"try_divide(heads, {outflow}) AS outflow_share")


def haul_distances(
    located_movements: DataFrame, centroids: DataFrame, admin_units: DataFrame
) -> DataFrame:
    """Aggregate transport distances between municipality centroids by year and destination type."""
    group_cols = ["move_year", "dest_type"]
    routes = summarize(
        located_movements,
        ["year(move_date) AS move_year", "dest_type", "origin_adm2_id", "dest_adm2_id"],
        trips="count(*)",
        heads=sum_of_heads(),
    )
    codes = admin_units.selectExpr("admin_id", f"{parse_integer_code('code')} AS adm2")
    coords, size_bytes = checkpoint_and_size(
        codes.join(centroids, "adm2").selectExpr("admin_id", "lat", "lon")
    )
    for side in SIDES:
        key = f"{side}_adm2_id"
        routes = lookup(
            routes,
            coords.toDF(key, f"{side}_lat", f"{side}_lon"),
            [key],
            table_bytes=size_bytes,
        )
    distance = great_circle_km("origin_lat", "origin_lon", "dest_lat", "dest_lon")
    return summarize(
        routes.selectExpr(*group_cols, "trips", "heads", f"{distance} AS km"),
        group_cols,
        movements="sum(trips)",
        located="sum(IF(km IS NULL, 0, trips))",
        mean_km="sum(km * trips) / sum(IF(km IS NULL, NULL, trips))",
        max_km="max(km)",
        head_km="sum(km * heads)",
    )


def outflow_by_admin_level(
    movements: DataFrame, farms: DataFrame, admin_units: DataFrame
) -> DataFrame:
    """Roll up yearly farm outflow to the locality, municipality, department and country levels."""
    farm_outflow = summarize(
        with_heads(movements).filter(
            "move_date IS NOT NULL AND origin_farm_id IS NOT NULL"
        ),
        ["year(move_date) AS move_year", "origin_farm_id AS farm_id"],
        movements="count(*)",
        heads=sum_of_heads(),
        slaughter_heads=sum_of_heads("IF(dest_type = 'SLAUGHTERHOUSE', heads, 0)"),
    )
    levels = """stack(4, 'locality', adm3_id, 'municipality', adm2_id, 'department', adm1_id, 'country', NULL)
                AS (level, admin_id)"""
    return summarize(
        farm_outflow.join(
            farm_places(farms, admin_units), "farm_id", "left"
        ).selectExpr("*", levels),
        ["move_year", "level", "admin_id"],
        movements="sum(movements)",
        heads=sum_of_heads(),
        slaughter_heads=sum_of_heads("slaughter_heads"),
        farms="count(*)",
    )


def farm_head_balance(movements: DataFrame) -> DataFrame:
    """Return each farm's inflow, outflow and running balance of animals for every month in which it has movements."""
    sides = (
        with_heads(movements)
        .filter("move_date IS NOT NULL")
        .selectExpr("move_date", "heads", both_sides(farm_id="{side}_farm_id"))
    )
    monthly_totals = summarize(
        sides.filter("farm_id IS NOT NULL"),
        ["farm_id", "trunc(move_date, 'month') AS month_start"],
        heads_in=sum_of_heads("IF(side = 'dest', heads, 0)"),
        heads_out=sum_of_heads("IF(side = 'origin', heads, 0)"),
    )
    balance = sum_of_heads(
        "(heads_in - heads_out)",
        over="OVER (PARTITION BY farm_id ORDER BY month_start)",
    )
    return monthly_totals.selectExpr("*", f"{balance} AS balance")


def herd_mix(movements: DataFrame) -> DataFrame:
    """Return the share of each sex and age class by year, destination type and species."""
    # Count a movement only at each label's first occurrence, which avoids a distinct count over movement ids.
    entries = (
        movements.selectExpr("*", "filter(herd, entry -> entry.amount > 0) AS present")
        .selectExpr(
            "move_date", "dest_type", "species", "present.label AS labels", "present"
        )
        .selectExpr("* EXCEPT (present)", "posexplode(present) AS (position, entry)")
    )
    is_first = "NOT exists(slice(labels, 1, position), label -> label <=> entry.label) AS is_first"
    label_totals = summarize(
        entries.selectExpr(
            "year(move_date) AS move_year", "dest_type", "species", "entry.*", is_first
        ),
        ["move_year", "dest_type", "species", "label"],
        heads=sum_of_heads("amount"),
        movements="count_if(is_first)",
    )
    species_total = sum_of_heads(
        over="OVER (PARTITION BY move_year, dest_type, species)"
    )
    return label_totals.selectExpr("*", f"heads / {species_total} AS share")
