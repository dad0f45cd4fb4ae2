"""Spark SQL expression helpers shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern`` in the text, treating null as the empty string."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters A to Z and leave all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def uniform(*values: Column | str) -> Column:
    """Hash the values to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / 2.0**52


def search_steps(sorted_array: Column) -> Column:
    """Return the step sizes for a binary search of the array, for use with ``count_below``."""
    return F.filter(
        F.lit([2**power for power in range(29, -1, -1)]),
        lambda step: step <= F.size(sorted_array),
    )


def count_below(sorted_array: Column, steps: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, using binary search."""
    return F.aggregate(
        steps,
        F.lit(0),
        lambda pos, step: F.when(
            F.get(sorted_array, pos + step - 1) < value, pos + step
        ).otherwise(pos),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_as_struct() -> Column:
    """Pack all columns into a struct named ``row`` so they cannot collide with temporary columns."""
    return F.struct("*").alias("row")
