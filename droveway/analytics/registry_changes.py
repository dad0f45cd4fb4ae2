"""Detect changes between two snapshots of the registry."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from droveway.frames.joins import sort_merge_join
from droveway.functions.sql import all_matching_labels
from droveway.operators.enterprise_upsert import VALUE_EXPRS
from droveway.operators.identifiers import held_identifiers

_COMPARED_COLUMNS = {"farm": {"adm3_id": "adm3_id"}, "enterprise": VALUE_EXPRS}


class SiteSnapshot(NamedTuple):
    """A snapshot of farms or enterprises. Data files are immutable, so it stays valid after later registry writes."""

    sites: DataFrame
    holdings: DataFrame


def site_changes(entity: str, before: SiteSnapshot, after: SiteSnapshot) -> DataFrame:
    """Return ``site_id`` and ``change`` for each ``added`` or ``updated`` site, plus the changed ``fields`` of updates.

    Only the two snapshots are compared, so a change that was reverted produces no row. Identifiers are compared as
    sets, and null and NaN coordinates are treated as equal.
    """
    id_column = f"{entity}_id"
    value_exprs = _COMPARED_COLUMNS[entity]
    old, new = (
        held_identifiers(snapshot.holdings, id_column).selectExpr("*", "true AS held")
        for snapshot in (before, after)
    )
    all_ids = sort_merge_join(
        old.withColumnRenamed("held", "was_held"),
        new,
        [id_column, "kind", "code"],
        "full",
    )
    id_changes = (
        all_ids.filter("was_held IS NULL OR held IS NULL")
        .selectExpr(id_column, "true AS renamed")
        .distinct()
    )

    old, new = (
        snapshot.sites.selectExpr(
            id_column, f"struct({', '.join(value_exprs.values())}) AS {alias}"
        )
        for alias, snapshot in (("old", before), ("new", after))
    )
    changed_fields = all_matching_labels(
        {
            "identifiers": "renamed",
            **{name: f"NOT old.{name} <=> new.{name}" for name in value_exprs},
        }
    )
    diff = sort_merge_join(
        sort_merge_join(new, old, [id_column], "left"), id_changes, [id_column], "left"
    ).selectExpr(
        f"{id_column} AS site_id",
        "IF(old IS NULL, 'added', 'updated') AS change",
        f"IF(old IS NULL, NULL, {changed_fields}) AS fields",
    )
    return diff.filter("NOT fields <=> ''")
