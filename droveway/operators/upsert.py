"""Shared helpers for the farm and enterprise upserts."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from droveway.frames.grouping import summarize
from droveway.frames.joins import sort_merge_join

IS_REJECTED = "outcome NOT IN ('created', 'updated', 'unchanged')"

# Aggregations that summarize the changes made to a site by its matched rows.
SITE_HISTORY_AGGS = {
    "created_by": "min(created_by)",
    "first_identifiers": "max(IF(outcome = 'created', sort_array(gained), NULL))",
    "changed": "bool_or(outcome = 'updated')",
}


class UpsertResult(NamedTuple):
    """The result of upserting a feed into a registry table.

    ``outcomes`` has one row per feed row. ``sites`` has the matched and created sites, with two extra columns:
    ``created_by``, the ``row_id`` that created the site if it is new, and ``changed``. ``gained`` has one row per
    identifier added by an update, which ``sites`` does not include; it is None if the feed could not add any.
    """

    outcomes: DataFrame
    sites: DataFrame
    gained: DataFrame | None


def with_stored_values(
    site_history: DataFrame, sites: DataFrame, id_column: str
) -> DataFrame:
    """Join each site's history to its stored values. The query fails if a site is neither new nor stored."""
    error_expr = f"raise_error(concat('The index names the site ', {id_column}, ', which is not registered.'))"
    joined = sort_merge_join(
        site_history, sites.selectExpr("*", "true AS is_stored"), [id_column], "left"
    )
    return joined.filter(f"IF(is_stored OR created_by IS NOT NULL, true, {error_expr})")


def created_audit_expr(now: datetime) -> str:
    """Return SQL for the audit struct of a row created at ``now``."""
    return f"struct(true AS enable, {_timestamp_literal(now)} AS created, {_timestamp_literal(now)} AS updated)"


def updated_audit_expr(now: datetime) -> str:
    """Return SQL for a site's audit struct after an upsert. ``updated`` advances only if the site ``changed``."""
    updated_audit = f"struct(log.enable AS enable, log.created AS created, {_timestamp_literal(now)} AS updated)"
    return f"CASE WHEN created_by IS NOT NULL THEN {created_audit_expr(now)} WHEN changed THEN {updated_audit} ELSE log END"


def _timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP '{timestamp.isoformat()}'"


def site_reference_exprs(id_column: str) -> tuple[str, str]:
    """Return SQL for ``is_new`` and ``ref_id``: the creating ``row_id`` for a new site, or the id of a stored one."""
    return (
        f"IF({id_column} IS NULL, NULL, created_by IS NOT NULL) AS is_new",
        f"coalesce(created_by, {id_column}) AS ref_id",
    )


def build_upsert_report(outcomes: DataFrame, entity: str) -> DataFrame:
    """Count the rows in each file that created a site, updated one, changed nothing or failed."""
    return summarize(
        outcomes,
        ["source_file"],
        created="count_if(outcome = 'created')",
        updated="count_if(outcome = 'updated')",
        unchanged="count_if(outcome = 'unchanged')",
        failed=f"count_if({IS_REJECTED})",
    ).selectExpr(f"'{entity}' AS entity", "*")
