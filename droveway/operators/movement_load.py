"""Classify incoming movements as inserted, already existing or invalid."""

import json

from pyspark.sql import DataFrame

from droveway.frames.columns import clean_columns
from droveway.frames.grouping import summarize
from droveway.frames.joins import (
    BROADCAST_BYTES,
    checkpoint_and_lookup,
    lookup,
    sort_merge_join,
    size_in_bytes,
)
from droveway.frames.ordering import number_rows
from droveway.frames.scratch import checkpoint, checkpoint_and_measure
from droveway.functions.numbers import clean_id
from droveway.functions.sql import first_that_applies, literals, quoted
from droveway.operators.endpoints import resolve_sites
from droveway.operators.movement_feed import MOVE_DATE, feed_herd_expr, parse_feed
from droveway.vocabulary import SIDES, SITE_TYPES, SPECIES

IS_ERROR = "outcome NOT IN ('inserted', 'existing')"

# Rejection reasons and their predicates, in evaluation order.
_ERROR_CONDITIONS = {
    "missing_permit_id": "permit_id IS NULL",
    "missing_origin_type": "origin_type IS NULL",
    "invalid_origin_type": f"origin_type NOT IN ({literals(SITE_TYPES)})",
    "missing_dest_type": "dest_type IS NULL",
    "invalid_dest_type": f"dest_type NOT IN ({literals(SITE_TYPES)})",
    "missing_species": "species IS NULL",
    "invalid_species": f"species NOT IN ({literals(SPECIES)})",
    "origin_farm_not_found": "origin_site IS NULL AND origin_type = 'FARM'",
    "origin_enterprise_not_found": "origin_site IS NULL",
    "dest_farm_not_found": "dest_site IS NULL AND dest_type = 'FARM'",
    "dest_enterprise_not_found": "dest_site IS NULL",
    "no_valid_counts": "NOT has_counts",
    "invalid_date": "move_date IS NULL",
}

# Periods are in days since the Unix epoch. Undated movements get a sentinel day that only an unbounded period includes.
_FIRST_DAY, _LAST_DAY = -(2**31) + 1, 2**31 - 1
_EPOCH_DAY = f"coalesce(unix_date(move_date), {_FIRST_DAY})"
_DEDUP_KEYS = ["permit_id", "first_day", "last_day"]
_VALUE_COLUMNS = (
    "permit_id",
    "move_date",
    "species",
    "origin_type",
    "dest_type",
    "origin_site",
    "dest_site",
)


def judge_movements(
    feed: DataFrame,
    farms: DataFrame,
    enterprises: DataFrame,
    stored: DataFrame,
    any_date: bool = False,
) -> DataFrame:
    """Return each feed row's cleaned values, sites and ``outcome``, as if loaded sequentially by ``row_id``.

    A row is ``existing`` if its permit id is stored, or was inserted by an earlier row, with a date in the
    period covered by the row's file, since permit numbers are reused over the years. With ``any_date``, rows
    are matched on the id alone. Any other row is labelled with the first check it fails, or as ``inserted``.
    """
    return validate_parsed_movements(
        parse_feed(feed), farms, enterprises, stored, any_date
    )


def validate_parsed_movements(
    parsed: DataFrame,
    farms: DataFrame,
    enterprises: DataFrame,
    stored: DataFrame,
    any_date: bool = False,
) -> DataFrame:
    """Classify rows as ``judge_movements`` does, for a feed that is already parsed."""
    error_expr = f"{first_that_applies(_ERROR_CONDITIONS)} AS problem"
    resolved = resolve_sites(parsed, farms, enterprises)
    validated = resolved.selectExpr(
        "row_id", "source_file", *_VALUE_COLUMNS, error_expr
    )
    validated, id_bytes = checkpoint_and_measure(
        validated, size_in_bytes(validated.select("permit_id"))
    )
    if id_bytes <= BROADCAST_BYTES:
        # For a small feed, broadcast its ids to filter the stored movements during the scan, without a shuffle.
        stored = lookup(
            stored,
            validated.select("permit_id"),
            ["permit_id"],
            "left_semi",
            table_bytes=id_bytes,
        )
    rows, stored_days = _with_periods(validated, stored, any_date)
    outcome = "IF(taken_by_store OR taken_by_row < row_id, 'existing', coalesce(problem, 'inserted'))"
    return lookup(
        rows, _taken_ids(rows, stored_days).hint("merge"), _DEDUP_KEYS
    ).selectExpr("row_id", "source_file", *_VALUE_COLUMNS, f"{outcome} AS outcome")


def _with_periods(
    rows: DataFrame, stored: DataFrame, any_date: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their file's ``first_day`` and ``last_day``, and the relevant stored ids and days.

    Stored movements are read only for the months that the files cover. Other months are searched only for ids from
    files that have no dates.
    """
    stored_exprs = ("permit_id", f"{_EPOCH_DAY} AS day")
    if any_date:
        unbounded = rows.selectExpr(
            "*", f"{_FIRST_DAY} AS first_day", f"{_LAST_DAY} AS last_day"
        )
        return unbounded, stored.selectExpr(*stored_exprs)
    month_bounds = "array(unix_date(trunc(first, 'month')), unix_date(last_day(last)))"
    periods, periods_bytes, has_undated, ranges_json = checkpoint_and_measure(
        summarize(rows, ["source_file"], first="min(move_date)", last="max(move_date)"),
        size_in_bytes(rows.select("source_file")),
        "count_if(first IS NULL) > 0",
        f"to_json(collect_set(IF(first IS NULL, NULL, {month_bounds})))",
    )
    periods = periods.selectExpr(
        "source_file",
        f"coalesce(unix_date(first), {_FIRST_DAY}) AS first_day",
        f"coalesce(unix_date(last), {_LAST_DAY}) AS last_day",
    )
    rows = lookup(rows, periods, ["source_file"], table_bytes=periods_bytes)
    in_range = _date_range_predicate(
        json.loads(ranges_json), by_year="move_year" in stored.columns
    )
    relevant = stored.filter(in_range).selectExpr(*stored_exprs)
    if has_undated:
        undated_ids = (
            rows.filter(f"first_day = {_FIRST_DAY}").select("permit_id").distinct()
        )
        out_of_range = stored.filter(f"NOT coalesce({in_range}, false)").selectExpr(
            *stored_exprs
        )
        relevant = relevant.union(
            checkpoint_and_lookup(out_of_range, undated_ids, ["permit_id"], "left_semi")
        )
    return rows, relevant


def _date_range_predicate(day_ranges: list[list[int]], by_year: bool) -> str:
    """Build a predicate for ``move_date`` in any day range, using literals for file skipping and partition pruning."""
    merged: list[list[int]] = []
    for first, last in sorted(day_ranges):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    dates = [
        (f"date_from_unix_date({first})", f"date_from_unix_date({last})")
        for first, last in merged
    ]
    date_filter = " OR ".join(
        ["false", *(f"move_date BETWEEN {first} AND {last}" for first, last in dates)]
    )
    year_filter = " OR ".join(
        [
            "false",
            *(
                f"move_year BETWEEN year({first}) AND year({last})"
                for first, last in dates
            ),
        ]
    )
    return f"(({date_filter}) AND ({year_filter if by_year else 'true'}))"


def _taken_ids(rows: DataFrame, stored_days: DataFrame) -> DataFrame:
    """Per permit id and period, find whether the id is already stored, or else the first row that inserts it.

    Among rows that share an id and a period, only the first valid one can be inserted, because its own date
    falls in that period. Each id therefore reduces to its stored days and one candidate per distinct period,
    however many rows have it, and those few candidates are resolved in order.
    """
    valid_row_id = "IF(problem IS NULL, row_id, NULL)"
    candidates = summarize(
        rows.filter("permit_id IS NOT NULL"),
        _DEDUP_KEYS,
        row_id=f"min({valid_row_id})",
        day=f"min_by({_EPOCH_DAY}, {valid_row_id})",
    )
    sorted_candidates = (
        "sort_array(collect_list(struct(row_id, day, first_day, last_day)))"
    )
    stored = summarize(stored_days, ["permit_id"], stored="collect_set(day)")
    by_id = sort_merge_join(
        summarize(candidates, ["permit_id"], claims=sorted_candidates),
        stored,
        ["permit_id"],
        "left",
    )

    in_store = "coalesce(exists(stored, day -> day >= claim.first_day AND day <= claim.last_day), false)"
    in_period = (
        "earlier -> earlier.day >= claim.first_day AND earlier.day <= claim.last_day"
    )
    inserted_expr = f"""aggregate(
        filter(claims, claim -> claim.row_id IS NOT NULL AND NOT {in_store}),
        slice(claims, 1, 0),
        (granted, claim) -> IF(exists(granted, {in_period}), granted, array_append(granted, claim)))"""
    matches_expr = f"""transform(claims, claim -> struct(
        claim.first_day,
        claim.last_day,
        {in_store} AS taken_by_store,
        get(filter(inserted, {in_period}), 0).row_id AS taken_by_row))"""
    return (
        by_id.selectExpr("*", f"explode(array({inserted_expr})) AS inserted")
        .selectExpr("permit_id", f"inline({matches_expr})")
        .filter("taken_by_store OR taken_by_row IS NOT NULL")
    )


def find_already_loaded(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the feed rows whose permit id is stored within their file's period, with the number of stored matches."""
    dated = feed.selectExpr("row_id", "source_file", "permit_id", MOVE_DATE)
    rows, stored_days = _with_periods(
        checkpoint(clean_columns(dated, ["permit_id"], clean_id)), stored
    )
    daily_counts = summarize(stored_days, ["permit_id", "day"], copies="count(*)")
    joined = sort_merge_join(
        rows.selectExpr(*_DEDUP_KEYS).distinct(), daily_counts, ["permit_id"]
    )
    period_counts = summarize(
        joined.filter("day BETWEEN first_day AND last_day"),
        _DEDUP_KEYS,
        stored_copies="sum(copies)",
    )
    return lookup(rows, period_counts, _DEDUP_KEYS, "inner").selectExpr(
        "row_id", "source_file", "permit_id", "stored_copies"
    )


def movement_records(
    feed: DataFrame, outcomes: DataFrame, source_id: int, first_id: int
) -> DataFrame:
    """Convert inserted rows to the stored movement schema plus ``row_id``, with sequential ids from ``first_id``."""
    inserted, inserted_count = number_rows(
        outcomes.filter("outcome = 'inserted'"), "movement_id", first_id
    )
    # Rerunning a load inserts nothing; the constant filter then avoids rescanning the feed.
    herds = feed.filter(f"{inserted_count} > 0").selectExpr(
        "row_id", f"{feed_herd_expr(feed)} AS herd"
    )
    site_id_exprs = (
        f"IF({side}_type {comparison} 'FARM', {side}_site, NULL) AS {side}_{entity}_id"
        for side in SIDES
        for entity, comparison in (("farm", "="), ("enterprise", "!="))
    )
    return sort_merge_join(inserted, herds, ["row_id"]).selectExpr(
        "row_id",
        "movement_id",
        "permit_id",
        "move_date",
        "species",
        f"{source_id}L AS source_id",
        "origin_type",
        "dest_type",
        *site_id_exprs,
        "herd",
    )


def rejected_rows(feed: DataFrame, failures: DataFrame) -> DataFrame:
    """Return the failed rows of any feed with their original values, and the rejection reason as ``outcome``."""
    return sort_merge_join(
        feed, failures.selectExpr("row_id", "outcome AS _reason"), ["row_id"]
    ).selectExpr(
        *(quoted(column) for column in feed.columns if column != "outcome"),
        "_reason AS outcome",
    )


def load_summary(outcomes: DataFrame) -> DataFrame:
    """Count outcomes per file and year. ``position`` orders a file's years, with undated rows last."""
    counts = summarize(
        outcomes,
        ["source_file", "year(move_date) AS move_year"],
        total="count(*)",
        matched="count_if(outcome IN ('inserted', 'invalid_date'))",
        inserted="count_if(outcome = 'inserted')",
        existing="count_if(outcome = 'existing')",
        errors=f"count_if({IS_ERROR})",
    )
    position = "row_number() OVER (PARTITION BY source_file ORDER BY move_year NULLS LAST) AS position"
    return counts.selectExpr(
        "source_file", "move_year", position, "* EXCEPT (source_file, move_year)"
    )
