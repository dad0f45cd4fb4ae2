"""Match feed rows to sites on any of their identifiers. Shared by the farm and enterprise upserts.

The result is equivalent to processing rows sequentially in ``row_id`` order. A row is matched on its highest-priority
identifier found in the index; an unmatched row creates a site. The index contains the stored identifiers and those of
rows that create sites. Identifiers added by an update are not used to match later rows, so a single bad row cannot
link two sites together.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from droveway.frames.grouping import summarize
from droveway.frames.joins import (
    checkpoint_and_size,
    lookup,
    sort_merge_join,
    size_in_bytes,
)
from droveway.frames.ordering import deduplicate_by_key, number_rows
from droveway.frames.scratch import checkpoint, checkpoint_and_measure
from droveway.functions.sql import literal
from droveway.operators.first_claims import winning_rows
from droveway.operators.identifiers import fed_identifiers, held_identifiers


class SiteKeys(NamedTuple):
    """A feed's match keys: one column per identifier kind, in priority order, valid within ``scope``."""

    site_id: str
    columns: Mapping[str, str]
    scope: tuple[str, ...] = ()

    @property
    def given(self) -> str:
        """SQL for a row's non-null identifiers, in ``ext_ids`` format."""
        return (
            f"filter({fed_identifiers(self.columns)}, entry -> entry.code IS NOT NULL)"
        )


class MatchResult(NamedTuple):
    """Accepted and rejected rows. Accepted rows have a site id, plus ``created_by`` if this feed creates the site."""

    placed: DataFrame
    rejected: DataFrame
    all_created: bool


def place_rows(
    validated: DataFrame, index: DataFrame, keys: SiteKeys, first_id: int
) -> MatchResult:
    """Match the rows whose ``rejection`` is null. New sites get ids starting at ``first_id``, in creation order.

    ``index`` must have the scope columns, ``kind``, ``code`` and the site id.
    """
    code_columns = list(keys.columns.values())
    scope = list(keys.scope)
    rows, (index, index_bytes) = validated, checkpoint_and_size(index)
    for kind, column in keys.columns.items():
        entries = index.filter(f"kind = {literal(kind)}")
        entries = entries.selectExpr(
            *scope,
            f"code AS {column}",
            f"{_site(keys, 'bigint(NULL)')} AS stored_by_{column}",
        )
        rows = lookup(rows, entries, [*scope, column], table_bytes=index_bytes)
    is_unmatched = " AND ".join(
        f"stored_by_{column} IS NULL" for column in code_columns
    )
    rows, accepted_count, feed_bytes = checkpoint_and_measure(
        rows, "count_if(rejection IS NULL)", size_in_bytes(validated)
    )
    accepted = rows.filter("rejection IS NULL")
    value_columns = [column for column in validated.columns if column != "rejection"]
    rejected = rows.filter("rejection IS NOT NULL").selectExpr(
        "row_id", "source_file", "rejection AS outcome"
    )

    # Among rows with the same identifiers, only the first can create a site.
    new_sites = deduplicate_by_key(
        accepted.filter(is_unmatched).select(value_columns), [*scope, *code_columns]
    )
    if len(code_columns) > 1:
        keys_expr = f"transform({keys.given}, entry -> concat_ws(':', {', '.join([*scope, 'entry.kind'])}, entry.code))"
        new_sites = winning_rows(
            checkpoint(new_sites.selectExpr("*", f"{keys_expr} AS keys"))
        ).drop("keys")
    created, created_count = number_rows(new_sites, keys.site_id, first_id)
    if created_count == accepted_count:
        return MatchResult(
            created.selectExpr("*", "row_id AS created_by"), rejected, all_created=True
        )

    match_exprs = []
    for column in code_columns:
        entries = created.selectExpr(
            *scope, column, f"{_site(keys, 'row_id')} AS new_by_{column}"
        )
        accepted = lookup(accepted, entries, [*scope, column], table_bytes=feed_bytes)
        match_exprs += [
            f"stored_by_{column}",
            f"IF(new_by_{column}.created_by <= row_id, new_by_{column}, NULL)",
        ]
    matched = accepted.selectExpr(
        *value_columns, f"coalesce({', '.join(match_exprs)}) AS site"
    ).selectExpr(*value_columns, "site.*")
    return MatchResult(checkpoint(matched), rejected, all_created=False)


def with_gains(
    rows: DataFrame,
    matched: DataFrame,
    site_identifiers: DataFrame | None,
    keys: SiteKeys,
) -> DataFrame:
    """Add ``gained`` to rows derived from ``matched``: the identifiers each row is first to add to its site, or null.

    Pass ``None`` for ``site_identifiers`` to skip the comparison when only rows that create a site can add identifiers.
    """
    if site_identifiers is None:
        return rows.selectExpr(
            "*", f"IF(row_id = created_by, {keys.given}, NULL) AS gained"
        )
    join_keys = [keys.site_id, "kind", "code"]
    first_seen = summarize(
        matched.selectExpr("*", f"inline({keys.given})"),
        join_keys,
        row_id="min(row_id)",
    )
    new_identifiers = sort_merge_join(
        first_seen,
        held_identifiers(site_identifiers, keys.site_id),
        join_keys,
        "left_anti",
    )
    gained_by_row = summarize(
        new_identifiers, ["row_id"], gained="collect_list(struct(kind, code))"
    )
    return sort_merge_join(rows, gained_by_row, ["row_id"], "left")


def gained_identifiers(applied: DataFrame, keys: SiteKeys) -> DataFrame:
    """Return one row per identifier added to a site by an update, rather than by the row that created it."""
    return applied.filter("outcome = 'updated'").selectExpr(
        keys.site_id, "inline(gained)"
    )


def _site(keys: SiteKeys, created_by: str) -> str:
    return f"struct({keys.site_id}, {created_by} AS created_by)"
