"""Lookup indexes from external identifiers and place codes to registry ids. Each index has one row per key."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from droveway.frames.columns import clean_columns, normalize_column_name, with_columns
from droveway.frames.grouping import summarize
from droveway.functions.numbers import clean_id, parse_integer_code
from droveway.functions.sql import literal, text_array
from droveway.vocabulary import ENTERPRISE_TYPES


def fed_identifiers(columns: Mapping[str, str]) -> str:
    """Return SQL for an ``ext_ids`` array built from one column per kind. Missing identifiers have a null code."""
    entries = (
        f"struct({literal(kind)} AS kind, {column} AS code)"
        for kind, column in columns.items()
    )
    return f"array({', '.join(entries)})"


def fed_codes(feed: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the feed's index lookup keys: every cleaned ``code`` in the given columns. Missing columns are skipped."""
    code_columns = set(columns)
    codes_expr = text_array(
        column
        for column in feed.columns
        if normalize_column_name(column) in code_columns
    )
    return clean_columns(
        feed.selectExpr(f"explode({codes_expr}) AS code"), ["code"], clean_id
    )


def identifier_list_expr(ext_ids: str = "ext_ids") -> str:
    """Return SQL for a stored site's distinct identifiers as a sorted array of ``KIND:code`` strings."""
    formatted = f"transform({ext_ids}, entry -> concat(entry.kind, ':', {clean_id('entry.code')}))"
    return f"coalesce(sort_array(array_distinct(array_compact({formatted}))), array())"


IDENTIFIERS_AS_TEXT = f"array_join({identifier_list_expr()}, ',') AS identifiers"


def append_gained_identifiers(sites: DataFrame, gained: DataFrame | None) -> DataFrame:
    """Append each site's ``gained`` identifiers to ``ext_ids``. Needed only for output, not for loading."""
    if gained is None:
        return sites
    id_column = gained.columns[0]
    gained_by_site = summarize(
        gained, [id_column], _gained="sort_array(collect_list(struct(kind, code)))"
    )
    ext_ids = (
        "IF(_gained IS NULL, ext_ids, concat(coalesce(ext_ids, array()), _gained))"
    )
    return with_columns(
        sites.join(gained_by_site, id_column, "left"), ext_ids=ext_ids
    ).drop("_gained")


def held_identifiers(sites: DataFrame, *columns: str) -> DataFrame:
    """Return one row per valid ``ext_ids`` entry, with the given site columns, ``kind`` and the cleaned ``code``."""
    entries = sites.selectExpr(*columns, "inline(ext_ids)")
    return clean_columns(entries, ["code"], clean_id).filter(
        "kind IS NOT NULL AND code IS NOT NULL"
    )


def as_holdings(identifiers: DataFrame, id_column: str) -> DataFrame:
    """Convert rows with a ``kind`` and a ``code`` to site rows with a single-element ``ext_ids`` array."""
    return identifiers.selectExpr(id_column, "array(struct(kind, code)) AS ext_ids")


def build_farm_index(farms: DataFrame) -> DataFrame:
    """Map each identifier to the newest farm that has it, and count the farms that do."""
    identifiers = held_identifiers(farms, "farm_id")
    return summarize(
        identifiers,
        ["kind", "code"],
        farm_id="max(farm_id)",
        holders="count(DISTINCT farm_id)",
    )


def build_enterprise_index(enterprises: DataFrame) -> DataFrame:
    """Map each identifier to an enterprise, for every site type that a permit may declare.

    Unit ids are reused across types and a site's type can change, so an enterprise of the declared type is
    preferred, with a fallback to any type. Ties go to the newest enterprise.
    """
    map_entries = ", ".join(
        f"{literal(name)}, max(IF(site_type = {literal(name)}, enterprise_id, NULL))"
        for name in ENTERPRISE_TYPES
    )
    identifiers = held_identifiers(enterprises, "enterprise_id", "site_type")
    return (
        summarize(
            identifiers,
            ["kind", "code"],
            of_any_type="max(enterprise_id)",
            by_type=f"map({map_entries})",
        )
        .selectExpr(
            "kind",
            "code",
            "of_any_type",
            "explode(by_type) AS (lookup_type, of_own_type)",
        )
        .selectExpr(
            "lookup_type",
            "kind",
            "code",
            "coalesce(of_own_type, of_any_type) AS enterprise_id",
            "of_own_type IS NOT NULL AS own_type",
        )
    )


def build_admin_unit_index(admin_units: DataFrame, level: int) -> DataFrame:
    """Build the index for one admin level, e.g. an integer ``adm2_code``, ``adm2_id`` and ``adm2_parent`` for level 2.

    Codes are compared as integers because zero padding is inconsistent. Duplicate codes resolve to the newest entry.
    """
    level_units = admin_units.filter(f"admin_level = {level}")
    index = summarize(
        clean_columns(level_units, ["code"], parse_integer_code).filter(
            "code IS NOT NULL"
        ),
        ["code"],
        id="max(admin_id)",
        parent="max_by(parent_id, admin_id)",
    )
    return index.toDF(*(f"adm{level}_{column}" for column in index.columns))
