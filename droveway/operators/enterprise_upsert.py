"""Upsert incoming enterprises into the registry, matching on any of their identifiers.

The result is equivalent to applying the rows sequentially in ``row_id`` order (see ``matching``). Each row overwrites
its enterprise's type, name, municipality and coordinates and adds any missing identifiers. A stored enterprise matches
under any type, preferring its own, so that its type can be updated. An enterprise created in this run matches only
under the type it was created with.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from droveway.frames.columns import clean_columns, conform_to_schema
from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup
from droveway.frames.ordering import with_previous
from droveway.frames.scratch import checkpoint
from droveway.functions.livestock import normalize_site_type
from droveway.functions.numbers import clean_id, parse_coordinate, parse_integer_code
from droveway.functions.sql import (
    all_matching_labels,
    first_that_applies,
    column_list,
    literal,
    literals,
)
from droveway.functions.text import clean_text
from droveway.operators.identifiers import (
    build_enterprise_index,
    build_admin_unit_index,
)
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
from droveway.schemas import ENTERPRISE_FEED
from droveway.vocabulary import DIRECTORY_TYPES, ENTERPRISE_ID_COLUMNS, VALUE_CHAIN

# The columns a row overwrites, with expressions to read them from a stored enterprise. NaN coordinates become null.
VALUE_EXPRS = {
    "site_type": "site_type",
    "site_name": "site_name",
    "adm2_id": "adm2_id",
    "lat": "nanvl(lat, NULL) AS lat",
    "lon": "nanvl(lon, NULL) AS lon",
}


def upsert_enterprises(
    feed: DataFrame,
    enterprises: DataFrame,
    holdings: DataFrame,
    admin_units: DataFrame,
    *,
    first_id: int,
    now: datetime,
) -> UpsertResult:
    """Upsert the feed into ``enterprises``, whose stored identifiers are in ``holdings``.

    New enterprises are assigned ids in creation order, starting at ``first_id``.
    """
    keys = site_keys(feed)
    matched, rejected, _ = place_rows(
        checked_rows(feed, admin_units), build_stored_index(holdings), keys, first_id
    )
    # A row with a single identifier can only match an enterprise that already has it, so it never adds one.
    can_add_identifiers = len(keys.columns) > 1
    applied = checkpoint(
        add_outcome(
            matched, enterprises, holdings if can_add_identifiers else None, keys
        )
    )
    return UpsertResult(
        outcomes=applied.unionByName(rejected, allowMissingColumns=True),
        sites=next_enterprises(enterprises, applied, now),
        gained=gained_identifiers(applied, keys) if can_add_identifiers else None,
    )


def site_keys(feed: DataFrame) -> SiteKeys:
    """Return the match keys: the unit id and any other identifier kinds that the feed has columns for."""
    feed_columns = conform_to_schema(feed, ENTERPRISE_FEED).columns
    id_columns = {
        kind: column
        for kind, column in ENTERPRISE_ID_COLUMNS.items()
        if column in feed_columns
    }
    return SiteKeys("enterprise_id", id_columns, scope=("site_type",))


def build_stored_index(holdings: DataFrame) -> DataFrame:
    """Build the lookup table from site type and identifier to stored enterprise."""
    return build_enterprise_index(holdings).selectExpr(
        "lookup_type AS site_type", "kind", "code", "enterprise_id"
    )


def checked_rows(feed: DataFrame, admin_units: DataFrame) -> DataFrame:
    """Clean the feed's values and add a ``rejection`` reason to the rows that cannot be applied."""
    id_columns = list(site_keys(feed).columns.values())
    rows = conform_to_schema(feed, ENTERPRISE_FEED).selectExpr(
        "row_id",
        "source_file",
        f"{normalize_site_type('site_type')} AS site_type",
        *id_columns,
        f"{parse_integer_code('adm2')} AS adm2_code",
        f"{clean_text('site_name')} AS site_name",
        "lat",
        "lon",
    )
    cleaned = clean_columns(
        clean_columns(rows, id_columns, clean_id), ["lat", "lon"], parse_coordinate
    )
    rejection = first_that_applies(
        {
            "unknown_adm2": "adm2_id IS NULL",
            "no_identifier": f"coalesce({column_list(id_columns)}) IS NULL",
            "no_name": "site_name IS NULL",
            "no_type": "site_type IS NULL",
        }
    )
    return lookup(
        cleaned, build_admin_unit_index(admin_units, 2), ["adm2_code"]
    ).selectExpr(
        "row_id",
        "source_file",
        f"IF(site_type IN ({literals(DIRECTORY_TYPES)}), site_type, 'ENTERPRISE') AS site_type",
        *id_columns,
        "site_name",
        "adm2_id",
        "lat",
        "lon",
        f"{rejection} AS rejection",
    )


def add_outcome(
    matched: DataFrame,
    enterprises: DataFrame,
    holdings: DataFrame | None,
    keys: SiteKeys,
) -> DataFrame:
    """Add ``outcome``, ``changed_fields`` and ``gained`` by comparing each row with its enterprise's prior state."""
    stored = enterprises.selectExpr(
        "enterprise_id", f"struct({', '.join(VALUE_EXPRS.values())}) AS stored"
    ).hint("merge")
    changed_fields = all_matching_labels(
        {name: f"NOT {name} <=> before.{name}" for name in VALUE_EXPRS}
    )
    outcome = first_that_applies(
        {
            "created": "row_id = created_by",
            "updated": "changed_fields IS NOT NULL OR gained IS NOT NULL",
        },
        otherwise="unchanged",
    )
    compared = (
        lookup(
            with_previous(matched, "enterprise_id", list(VALUE_EXPRS)),
            stored,
            ["enterprise_id"],
        )
        .selectExpr(*matched.columns, "coalesce(previous, stored) AS before")
        .selectExpr(
            *matched.columns,
            f"IF(before IS NULL, NULL, nullif({changed_fields}, '')) AS changed_fields",
        )
    )
    return with_gains(compared, matched, holdings, keys).selectExpr(
        "*", f"{outcome} AS outcome"
    )


def next_enterprises(
    enterprises: DataFrame, applied: DataFrame, now: datetime
) -> DataFrame:
    """Return the enterprises that the feed created or matched, each with the values from its latest row."""
    updates = summarize(
        applied,
        ["enterprise_id"],
        latest=f"max_by(struct({column_list(VALUE_EXPRS)}), row_id)",
        **SITE_HISTORY_AGGS,
    )
    value_columns = (column for column in enterprises.columns if column in VALUE_EXPRS)
    return with_stored_values(updates, enterprises, "enterprise_id").selectExpr(
        "enterprise_id",
        *(
            f"IF(latest IS NULL, {column}, latest.{column}) AS {column}"
            for column in value_columns
        ),
        "coalesce(first_identifiers, ext_ids) AS ext_ids",
        f"IF(created_by IS NULL, value_chain, {literal(VALUE_CHAIN)}) AS value_chain",
        f"{updated_audit_expr(now)} AS log",
        "created_by",
        "changed",
    )
