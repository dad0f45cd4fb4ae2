"""Registry deduplication and compaction. Run these repairs between loads, while no stream is writing to the registry.

Each repair is committed atomically, so an interrupted one changes nothing. If there is nothing to repair, nothing is
written. Only the affected year partitions of the movements table are rewritten.
"""

from pyspark.sql import DataFrame

from droveway.frames.joins import checkpoint_and_lookup, checkpoint_and_size, lookup
from droveway.frames.scratch import checkpoint
from droveway.operators.movement_copies import later_copies
from droveway.operators.site_merge import (
    duplicate_sites,
    inherited_identifiers,
    remap_site_ids,
)
from droveway.sources.registry import Registry, Years
from droveway.vocabulary import SIDES


def merge_duplicate_farms(registry: Registry) -> DataFrame:
    """Merge farms that share a SIT code, and save the ``farm_id`` to ``merged_into`` mapping as ``farm_merges``."""
    return _merge_duplicates(registry, "farm")


def merge_duplicate_enterprises(registry: Registry) -> DataFrame:
    """Merge enterprises of the same type that share a unit id, and save the mapping as ``enterprise_merges``."""
    return _merge_duplicates(registry, "enterprise")


def compact_movements(registry: Registry) -> DataFrame:
    """Deduplicate movements and compact the year partitions that contain duplicates or many small files.

    The removed rows are returned and appended to ``removed_movements``, with the surviving row's id in ``copy_of``.
    """
    duplicates = checkpoint(later_copies(registry.movements))
    if not (years := {*_collect_years(duplicates), *registry.scattered_years()}):
        return duplicates
    deduplicated = checkpoint_and_lookup(
        registry.movements_of(years),
        duplicates.select("movement_id"),
        ["movement_id"],
        "left_anti",
    )
    tables = {
        **registry.year_replacement(years, deduplicated),
        "removed_movements": duplicates,
    }
    return registry.changes.save(tables)["removed_movements"]


def _merge_duplicates(registry: Registry, entity: str) -> DataFrame:
    identifiers = registry.holdings(entity)
    id_column = f"{entity}_id"
    merges, size_bytes = checkpoint_and_size(duplicate_sites(identifiers, entity))
    if not size_bytes:
        return merges
    survivors = lookup(
        registry.sites(entity), merges, [id_column], "left_anti", table_bytes=size_bytes
    )
    # Later loads and resumed streams look up sites in the index, so remap it to the surviving sites too.
    index = (
        remap_site_ids(registry.identifiers(entity), id_column, merges, size_bytes)
        if registry.is_indexed
        else None
    )
    tables = registry.site_replacement(
        entity,
        survivors,
        inherited_identifiers(survivors, identifiers, merges, size_bytes),
        index,
    )

    foreign_keys = [f"{side}_{id_column}" for side in SIDES]
    site_refs = registry.movements.selectExpr(
        "move_date", f"explode(array({', '.join(foreign_keys)})) AS {id_column}"
    )
    if years := _collect_years(
        lookup(site_refs, merges, [id_column], "left_semi", table_bytes=size_bytes)
    ):
        movements = registry.movements_of(years)
        for foreign_key in foreign_keys:
            movements = remap_site_ids(
                movements, foreign_key, merges, size_bytes, unique="movement_id"
            )
        tables |= registry.year_replacement(years, movements)
    return registry.changes.save({**tables, f"{entity}_merges": merges})[
        f"{entity}_merges"
    ]


def _collect_years(movements: DataFrame) -> Years:
    return [
        year
        for (year,) in movements.selectExpr("string(year(move_date))")
        .distinct()
        .collect()
    ]
