"""Normalize raw permit fields to a canonical format."""

from pyspark.sql import DataFrame

from droveway.frames.columns import clean_columns, add_missing_columns, with_columns
from droveway.functions.dates import date_from_parts, file_year
from droveway.functions.livestock import normalize_species
from droveway.functions.numbers import parse_integer_code
from droveway.functions.text import fold, clean_and_fold_text
from droveway.vocabulary import (
    CODE_COLUMNS,
    COUNT_COLUMNS,
    RAW_PERMIT_COLUMNS,
    PERMIT_VALUE_COLUMNS,
    SIDES,
    UNKNOWN_ADM3,
)

_BATCH_NORMALIZED_COLUMNS = ("origin_type", "dest_type", *CODE_COLUMNS)


def standardize(permits: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Normalize text and species names, build the date from its parts and add the file's year. No rows are dropped.

    Blank values and missing permit columns become null. Codes and counts remain untrimmed strings. Columns that
    are not permit fields are passed through and come first in the output.
    """
    passthrough_columns = [
        column for column in permits.columns if column not in RAW_PERMIT_COLUMNS
    ]
    normalized = add_missing_columns(permits, RAW_PERMIT_COLUMNS)
    for columns in (_BATCH_NORMALIZED_COLUMNS, COUNT_COLUMNS):
        normalized = clean_columns(
            normalized, columns, clean_and_fold_text, filtered_later=False
        )
    derived = {
        "permit_id": clean_and_fold_text("permit_id"),
        "move_date": date_from_parts("move_year", "move_month", "move_day"),
        "species": normalize_species(fold("species")),
    }
    return normalized.selectExpr(
        *passthrough_columns,
        f"{file_year(file_column)} AS file_year",
        *(
            f"{derived.get(column, column)} AS {column}"
            for column in PERMIT_VALUE_COLUMNS
        ),
    )


def coerce_codes(permits: DataFrame) -> DataFrame:
    """Cast site and place codes to integers, defaulting missing locality codes to ``UNKNOWN_ADM3``."""
    adm3_exprs = {
        f"{side}_adm3": f"coalesce({side}_adm3, {UNKNOWN_ADM3})" for side in SIDES
    }
    return with_columns(
        clean_columns(permits, CODE_COLUMNS, parse_integer_code, filtered_later=False),
        **adm3_exprs,
    )
