"""Data quality audits of a permit delivery: dropped permits, conflicts, and invalid codes and dates."""

from pyspark.sql import DataFrame

from droveway.frames.columns import clean_columns
from droveway.frames.grouping import summarize
from droveway.frames.joins import checkpoint_and_lookup, lookup
from droveway.functions.dates import date_from_parts, file_year
from droveway.functions.livestock import (
    both_sides,
    head_counts,
    sum_of_heads,
    total_heads,
)
from droveway.functions.numbers import parse_integer_code
from droveway.functions.sql import first_that_applies, literals, text_array
from droveway.functions.text import is_blank
from droveway.operators.identifiers import build_admin_unit_index
from droveway.operators.mentions import movement_sides
from droveway.operators.standardize import coerce_codes
from droveway.vocabulary import (
    CODE_COLUMNS,
    COUNT_COLUMNS,
    PERMIT_VALUE_COLUMNS,
    UNKNOWN_ADM3,
)

_CONTENT_COLUMNS = tuple(
    column for column in PERMIT_VALUE_COLUMNS if column != "permit_id"
)


def lost_codes(permits: DataFrame) -> DataFrame:
    """Cast each permit's codes to integers and count the non-blank codes that fail to parse."""
    is_unparsable = (
        f"cell -> NOT {is_blank('cell')} AND {parse_integer_code('cell')} IS NULL"
    )
    unparsable_count = (
        f"size(filter({text_array(CODE_COLUMNS)}, {is_unparsable})) AS lost_codes"
    )
    return coerce_codes(permits.selectExpr("row_id", *CODE_COLUMNS, unparsable_count))


def loss_by_department(validated: DataFrame, curated: DataFrame) -> DataFrame:
    """Count permits and animals per origin department and outcome (``fate``), with each outcome's share of permits.

    ``validated`` holds all permits with their quality verdict, and ``curated`` is derived from those that were kept.
    """
    heads = total_heads(head_counts(COUNT_COLUMNS))
    dropped = validated.filter("verdict != 'kept'").selectExpr(
        parse_integer_code("origin_adm1"), "verdict", "1L", heads
    )
    first_and_duplicates = (
        "stack(2, status, 1L, IF(status = 'other_species', status, 'copy'), copies - 1)"
    )
    retained = (
        curated.selectExpr("origin_adm1", "status", "copies", f"{heads} AS heads")
        .selectExpr(
            "origin_adm1", "heads", f"{first_and_duplicates} AS (fate, permits)"
        )
        .filter("permits > 0")
        .selectExpr(
            "origin_adm1", "fate", "permits", "try_multiply(heads, permits) AS heads"
        )
    )
    outcomes = summarize(
        retained.union(dropped),
        ["origin_adm1", "fate"],
        permits="sum(permits)",
        heads=sum_of_heads(),
    )
    return outcomes.selectExpr(
        "*", "permits / sum(permits) OVER (PARTITION BY origin_adm1) AS share"
    )


def conflict_fields(conflicts: DataFrame) -> DataFrame:
    """Per file and field, count the permit ids that conflict on that field, and those that conflict only on it."""
    permit_keys = ["source_file", "permit_id"]
    values = conflicts.selectExpr(
        *permit_keys, f"posexplode({text_array(_CONTENT_COLUMNS)}) AS (position, value)"
    )
    differing_fields = summarize(
        values,
        [*permit_keys, "position"],
        differs="min(value) != max(value) OR count(value) NOT IN (0, count(*))",
    ).filter("differs")
    return summarize(
        differing_fields.selectExpr(
            "*", "count(*) OVER (PARTITION BY source_file, permit_id) AS fields"
        ),
        ["source_file", f"array({literals(_CONTENT_COLUMNS)})[position] AS field"],
        conflicts="count(*)",
        sole_cause="count_if(fields = 1)",
    )


def cross_file_repeats(movements: DataFrame) -> DataFrame:
    """Return the curated permit ids that occur in multiple files, with their number of distinct versions."""
    # Count ids first, so that only the few duplicated permits are shuffled with their contents.
    id_counts = summarize(
        movements.filter("permit_id IS NOT NULL"), ["permit_id"], files="count(*)"
    )
    versions = summarize(
        checkpoint_and_lookup(
            movements, id_counts.filter("files > 1"), ["permit_id"], "inner"
        ),
        ["permit_id", "files", text_array(_CONTENT_COLUMNS)],
        first_row_id="min(row_id)",
        last_row_id="max(row_id)",
    )
    return summarize(
        versions,
        ["permit_id", "files"],
        versions="count(*)",
        first_row_id="min(first_row_id)",
        last_row_id="max(last_row_id)",
    )


def late_permits(permits: DataFrame) -> DataFrame:
    """Per file, count the raw permits dated before, in and after the file's year."""
    date_columns = ["move_year", "move_month", "move_day"]
    daily_counts = summarize(
        permits, ["source_file", *date_columns], permits="count(*)"
    ).selectExpr(
        "source_file",
        "permits",
        f"{date_from_parts(*date_columns)} AS move_date",
        f"try_cast({file_year('source_file')} AS INT) AS file_year",
    )
    timing = first_that_applies(
        {
            "undated": "move_date IS NULL",
            "no_file_year": "file_year IS NULL",
            "late": "year(move_date) < file_year",
            "ahead": "year(move_date) > file_year",
        },
        otherwise="in_year",
    )
    return summarize(
        daily_counts,
        ["source_file", f"{timing} AS timing"],
        permits="sum(permits)",
        earliest="min(move_date)",
        latest="max(move_date)",
    )


def check_admin_codes(permits: DataFrame, admin_units: DataFrame) -> DataFrame:
    """Validate admin codes against the admin unit hierarchy and count permits per file, side and verdict."""
    code_columns = {f"adm{level}_code": f"{{side}}_adm{level}" for level in (1, 2, 3)}
    sides = permits.selectExpr("source_file", both_sides(**code_columns))
    code_counts = summarize(
        sides, ["source_file", "side", *code_columns], permits="count(*)"
    )
    code_counts = clean_columns(code_counts, list(code_columns), parse_integer_code)
    for level in (1, 2, 3):
        code_counts = lookup(
            code_counts,
            build_admin_unit_index(admin_units, level),
            [f"adm{level}_code"],
        )
    verdict = first_that_applies(
        {
            "unknown_adm1": "adm1_id IS NULL",
            "unknown_adm2": "adm2_id IS NULL",
            "adm2_outside_adm1": "NOT adm2_parent <=> adm1_id",
            "missing_adm3": "adm3_code IS NULL",
            "unknown_adm3": "adm3_id IS NULL",
            "adm3_outside_adm2": "NOT adm3_parent <=> adm2_id",
        },
        otherwise="consistent",
    )
    return summarize(
        code_counts,
        ["source_file", "side", f"{verdict} AS verdict"],
        permits="sum(permits)",
    )


def suggest_localities(movements: DataFrame, admin_units: DataFrame) -> DataFrame:
    """For each farm side without a locality, suggest the most frequent catalogued locality for its SIT code."""
    sides = movement_sides(movements).filter(
        "site_type = 'FARM' AND sit_code IS NOT NULL"
    )
    counts = summarize(
        sides.filter(f"adm3 != {UNKNOWN_ADM3}"),
        ["sit_code", "adm3 AS adm3_code"],
        n="count(*)",
    )
    suggestions = summarize(
        lookup(
            counts, build_admin_unit_index(admin_units, 3), ["adm3_code"], "left_semi"
        ),
        ["sit_code"],
        suggested_adm3="min_by(adm3_code, struct(-n, adm3_code))",
        votes="max(n)",
        all_votes="sum(n)",
    )
    return lookup(
        sides.filter(f"adm3 = {UNKNOWN_ADM3}"), suggestions, ["sit_code"]
    ).selectExpr(
        "row_id",
        "side",
        "sit_code",
        "suggested_adm3",
        "coalesce(votes, 0) AS votes",
        "coalesce(all_votes, 0) AS all_votes",
    )
