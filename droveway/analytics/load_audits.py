"""Audit a movement feed against the registry for rows that a load skips silently or in bulk."""

from pyspark.sql import DataFrame

from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup
from droveway.functions.livestock import site_id_for_side, sum_of_heads, total_heads
from droveway.functions.sql import all_matching_labels, literals
from droveway.vocabulary import SIDES, SITE_TYPES

_COMPARED_COLUMNS = {
    "date": "move_date",
    "species": "species",
    "origin": "origin_site",
    "dest": "dest_site",
    "heads": "heads",
}


def resent_permit_drift(resolved: DataFrame, movements: DataFrame) -> DataFrame:
    """Return feed rows that differ from the latest stored movement with the same permit id, with the changed fields."""
    stored = movements.selectExpr(
        "*",
        *(f"{site_id_for_side(side)} AS {side}_site" for side in SIDES),
        f"{total_heads()} AS heads",
    )
    latest = summarize(
        stored,
        ["permit_id"],
        stored=f"max(struct(movement_id, {', '.join(_COMPARED_COLUMNS.values())}))",
    )
    differences = all_matching_labels(
        {
            label: f"NOT {column} <=> stored.{column}"
            for label, column in _COMPARED_COLUMNS.items()
        }
    )
    return (
        lookup(resolved, latest, ["permit_id"], "inner")
        .selectExpr(
            "row_id", "permit_id", "stored.movement_id", f"{differences} AS differences"
        )
        .filter("differences != ''")
    )


def unresolved_site_backlog(resolved: DataFrame) -> DataFrame:
    """For each unresolved site code, count the rows and animals blocked until the site is registered."""

    def build_unresolved_site_expr(side: str) -> str:
        uses_sit_code = f"{side}_type = 'FARM' AND {side}_sit IS NOT NULL"
        site = f"""struct({side}_type AS site_type,
                          IF({uses_sit_code}, 'sit', 'producer') AS code_kind,
                          IF({uses_sit_code}, {side}_sit, {side}_producer) AS code)"""
        return f"IF({side}_site IS NULL AND {side}_type IN ({literals(SITE_TYPES)}), {site}, NULL)"

    unresolved_sites = f"inline(array_distinct(array({', '.join(map(build_unresolved_site_expr, SIDES))})))"
    return summarize(
        resolved.selectExpr("heads", "move_date", unresolved_sites).filter(
            "code IS NOT NULL"
        ),
        ["site_type", "code_kind", "code"],
        blocked_rows="count(*)",
        heads=sum_of_heads(),
        first_date="min(move_date)",
        last_date="max(move_date)",
    )
