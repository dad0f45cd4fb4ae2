"""Upsert incoming farms into the registry, matching on any of their identifiers.

The result is equivalent to applying the rows sequentially in ``row_id`` order. Each row overwrites the locality of the
farm it matches (see ``matching``) and adds any missing identifiers.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from droveway.frames.columns import clean_columns, conform_to_schema
from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup
from droveway.frames.ordering import with_previous
from droveway.frames.scratch import checkpoint
from droveway.functions.numbers import clean_id, parse_integer_code
from droveway.functions.sql import first_that_applies, column_list, literal
from droveway.operators.identifiers import build_farm_index, build_admin_unit_index
from droveway.operators.matching import (
    SiteKeys,
    gained_identifiers,
    place_rows,
    with_gains,
)
from droveway.operators.upsert import (
    SITE_HISTORY_AGGS,
    UpsertResult,
    updated_audit_expr,
    with_stored_values,
)
from droveway.schemas import FARM_FEED
from droveway.vocabulary import FARM_ID_COLUMNS, VALUE_CHAIN

FARM_KEYS = SiteKeys("farm_id", FARM_ID_COLUMNS)

_CODE_COLUMNS = tuple(FARM_ID_COLUMNS.values())


def upsert_farms(
    feed: DataFrame,
    farms: DataFrame,
    holdings: DataFrame,
    admin_units: DataFrame,
    *,
    first_id: int,
    source: str,
    now: datetime,
    findable: DataFrame | None = None,
) -> UpsertResult:
    """Upsert the feed into ``farms``, whose stored identifiers are in ``holdings``.

    New farms are assigned ids in creation order, starting at ``first_id``. When a run spans several batches, pass the
    holdings to match on as ``findable``, excluding identifiers that earlier batches only appended to existing farms.
    """
    farm_index = build_farm_index(holdings if findable is None else findable).drop(
        "holders"
    )
    matched, rejected, all_created = place_rows(
        _checked_rows(feed, admin_units), farm_index, FARM_KEYS, first_id
    )
    if all_created:
        # Fast path, typical after reconciliation: every row inserts a new farm, so change detection can be skipped.
        applied = with_gains(matched, matched, None, FARM_KEYS).selectExpr(
            "*", "'created' AS outcome"
        )
    else:
        applied = checkpoint(_add_outcome(matched, farms, holdings))
    return UpsertResult(
        outcomes=applied.unionByName(rejected, allowMissingColumns=True),
        sites=_next_farms(farms, applied, source, now),
        gained=None if all_created else gained_identifiers(applied, FARM_KEYS),
    )


def _checked_rows(feed: DataFrame, admin_units: DataFrame) -> DataFrame:
    rows = conform_to_schema(feed, FARM_FEED).selectExpr(
        "row_id",
        "source_file",
        *_CODE_COLUMNS,
        f"{parse_integer_code('adm3')} AS adm3_code",
    )
    with_locality = lookup(
        clean_columns(rows, _CODE_COLUMNS, clean_id),
        build_admin_unit_index(admin_units, 3),
        ["adm3_code"],
    )
    rejection = first_that_applies(
        {
            "unknown_adm3": "adm3_id IS NULL",
            "no_identifier": f"coalesce({column_list(_CODE_COLUMNS)}) IS NULL",
        }
    )
    return with_locality.selectExpr(
        "row_id", "source_file", *_CODE_COLUMNS, "adm3_id", f"{rejection} AS rejection"
    )


def _add_outcome(
    matched: DataFrame, farms: DataFrame, holdings: DataFrame
) -> DataFrame:
    stored = farms.selectExpr("farm_id", "adm3_id AS stored_adm3_id").hint("merge")
    compared = lookup(
        with_previous(matched, "farm_id", ["adm3_id"]), stored, ["farm_id"]
    )
    outcome = first_that_applies(
        {
            "created": "row_id = created_by",
            "updated": "gained IS NOT NULL OR NOT adm3_id <=> coalesce(previous.adm3_id, stored_adm3_id)",
        },
        otherwise="unchanged",
    )
    return with_gains(compared, matched, holdings, FARM_KEYS).selectExpr(
        *matched.columns, "gained", f"{outcome} AS outcome"
    )


def _next_farms(
    farms: DataFrame, applied: DataFrame, source: str, now: datetime
) -> DataFrame:
    updates = summarize(
        applied,
        ["farm_id"],
        last_adm3_id="max_by(adm3_id, row_id)",
        **SITE_HISTORY_AGGS,
    )
    return with_stored_values(updates, farms, "farm_id").selectExpr(
        "farm_id",
        "coalesce(last_adm3_id, adm3_id) AS adm3_id",
        "coalesce(first_identifiers, ext_ids) AS ext_ids",
        f"IF(created_by IS NULL, farm_source, {literal(source)}) AS farm_source",
        f"IF(created_by IS NULL, value_chain, {literal(VALUE_CHAIN)}) AS value_chain",
        f"{updated_audit_expr(now)} AS log",
        "created_by",
        "changed",
    )
