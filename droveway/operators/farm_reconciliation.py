"""Find the farms that are mentioned in permits but missing from the registry."""

from pyspark.sql import DataFrame

from droveway.frames.columns import clean_columns
from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup
from droveway.frames.ordering import deduplicate_by_code
from droveway.functions.numbers import clean_id, parse_integer_code
from droveway.functions.sql import literal
from droveway.operators.identifiers import held_identifiers, build_admin_unit_index
from droveway.vocabulary import FARM_ID_COLUMNS, UNKNOWN_ADM3

_CODE_COLUMNS = ("sit_code", "producer_id", "adm3")
_MENTION_COLUMNS = ("row_id", "source_file", *_CODE_COLUMNS)
_HAS_UNKNOWN_ADM3 = f"adm3 = '{UNKNOWN_ADM3}'"


def match_mentions(mentions: DataFrame, farms: DataFrame) -> DataFrame:
    """Clean the mentions' codes and add ``known``, which is true if the SIT code or producer id is registered."""
    matched = clean_columns(
        mentions.selectExpr(*_MENTION_COLUMNS), _CODE_COLUMNS, clean_id
    )
    for kind in ("SIT_CODE", "PRODUCER_ID"):
        column = FARM_ID_COLUMNS[kind]
        registered_codes = (
            held_identifiers(farms)
            .filter(f"kind = {literal(kind)}")
            .distinct()
            .hint("merge")
        )
        matched = lookup(
            matched,
            registered_codes.selectExpr(f"code AS {column}", f"true AS {column}_held"),
            [column],
        )
    return matched.selectExpr(
        *_MENTION_COLUMNS, "coalesce(sit_code_held, producer_id_held, false) AS known"
    )


def new_farms(matched: DataFrame) -> DataFrame:
    """Deduplicate unmatched mentions by SIT code and then by producer id, keeping the first row each time."""
    unmatched = matched.filter("NOT known").drop("known")
    return deduplicate_by_code(
        deduplicate_by_code(unmatched, "sit_code"), "producer_id"
    )


def find_farms_outside_catalog(farms: DataFrame, admin_units: DataFrame) -> DataFrame:
    """Return the new farms whose locality is set but missing from the catalog. A load would reject these."""
    with_locality = farms.filter("adm3 IS NOT NULL").selectExpr(
        "*", f"{parse_integer_code('adm3')} AS adm3_code"
    )
    return lookup(
        with_locality,
        build_admin_unit_index(admin_units, 3),
        ["adm3_code"],
        "left_anti",
    ).selectExpr(*farms.columns)


def unknown_localities(mentions: DataFrame) -> DataFrame:
    """Return the mentions, whether matched or not, whose permit has no usable locality."""
    without_locality = clean_columns(
        mentions.selectExpr(*_MENTION_COLUMNS), ["adm3"], clean_id
    ).filter(_HAS_UNKNOWN_ADM3)
    return clean_columns(
        without_locality.drop("adm3"), ["sit_code", "producer_id"], clean_id
    )


def build_match_report(matched: DataFrame, farms: DataFrame) -> DataFrame:
    """Return a single-row summary of how many mentions matched the registry and how many new farms remain."""
    combined = matched.selectExpr("known", "adm3").unionByName(
        farms.selectExpr("true AS new_farm"), allowMissingColumns=True
    )
    return summarize(
        combined,
        [],
        mentions="count(known)",
        matched="count_if(known)",
        percent_matched="coalesce(try_divide(100 * count_if(known), count(known)), 0)",
        new_mentions="count_if(NOT known)",
        new_farms="count(new_farm)",
        unknown_adm3=f"count_if({_HAS_UNKNOWN_ADM3})",
    )
