"""Merge duplicate farms or enterprises so that each site has a single history."""

from pyspark.sql import DataFrame

from droveway.frames.columns import with_columns
from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup, sort_merge_join
from droveway.functions.sql import literal
from droveway.operators.components import connected_components
from droveway.operators.identifiers import held_identifiers
from droveway.vocabulary import UNIT_ID_KIND

# Deduplication key per entity: an identifier kind, plus the columns that must also match. Other kinds are ignored,
# since a producer may run several farms and a licence may cover several plants.
_DEDUP_KEYS = {"farm": ("SIT_CODE", ()), "enterprise": (UNIT_ID_KIND, ("site_type",))}


def duplicate_sites(site_identifiers: DataFrame, entity: str) -> DataFrame:
    """Return the id of each duplicate site, with the id of the surviving site as ``merged_into``.

    Farms that share a SIT code are duplicates, as are enterprises of the same type that share a unit id. Matching is
    transitive, and the newest site in each group survives.
    """
    id_column, (kind, scope) = f"{entity}_id", _DEDUP_KEYS[entity]
    codes = (
        held_identifiers(site_identifiers, id_column, *scope)
        .filter(f"kind = {literal(kind)}")
        .dropna()
    )
    join_keys = [*scope, "code"]
    shared_codes = summarize(
        codes, join_keys, oldest=f"min({id_column})", newest=f"max({id_column})"
    ).filter("oldest < newest")
    # Link the sites that share a code to the newest one, which needs one edge per site instead of one per pair.
    components = connected_components(
        lookup(codes, shared_codes, join_keys, "inner").select(id_column, "newest")
    )
    survivors = summarize(components, ["component"], merged_into="max(node)")
    duplicates = lookup(components, survivors, ["component"]).filter(
        "node != merged_into"
    )
    return duplicates.selectExpr(f"node AS {id_column}", "merged_into")


def remap_site_ids(
    df: DataFrame,
    column: str,
    merges: DataFrame,
    merges_bytes: int,
    unique: str = "row_id",
) -> DataFrame:
    """Replace each merged site id in ``column`` with the surviving id, leaving all other values unchanged."""
    joined = lookup(
        df,
        merges.toDF(column, "merged_into"),
        [column],
        table_bytes=merges_bytes,
        unique=unique,
    )
    return with_columns(joined, **{column: f"coalesce(merged_into, {column})"}).select(
        df.columns
    )


def inherited_identifiers(
    survivors: DataFrame,
    site_identifiers: DataFrame,
    merges: DataFrame,
    merges_bytes: int,
) -> DataFrame:
    """Return site id, ``kind`` and ``code`` for each post-merge identifier that is not in its site's ``ext_ids``."""
    id_column = merges.columns[0]
    remapped = remap_site_ids(
        held_identifiers(site_identifiers, id_column), id_column, merges, merges_bytes
    ).distinct()
    return sort_merge_join(
        remapped, held_identifiers(survivors, id_column), remapped.columns, "left_anti"
    )
