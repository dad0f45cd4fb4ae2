"""Parse the fields of a movement feed: ids, date, site types, species and head counts."""

from pyspark.sql import DataFrame

from droveway.frames.columns import clean_columns
from droveway.frames.grouping import summarize
from droveway.functions.dates import date_from_text
from droveway.functions.livestock import (
    has_head_count,
    head_counts,
    herd,
    build_labelled_herd,
    total_heads,
    normalize_site_type,
)
from droveway.functions.numbers import clean_id, is_number
from droveway.functions.sql import literals, text_array
from droveway.functions.text import clean_text, is_blank
from droveway.schemas import MOVEMENT_FIELDS
from droveway.vocabulary import (
    ENTERPRISE_ID_COLUMNS,
    ID_COLUMNS,
    PLACE_CODE_COLUMNS,
    SIDES,
)

MOVE_DATE = f"{date_from_text('string(move_date)')} AS move_date"

# Most feeds put an enterprise's identifier in the producer id column, but some have one column per kind.
_ENTERPRISE_ID_FIELDS = tuple(
    f"{side}_{column}" for column in ENTERPRISE_ID_COLUMNS.values() for side in SIDES
)

# Columns other than head counts that may appear in a feed, a curated table or a table of rejected rows,
# and the suffixes of additional columns that describe one side.
_NON_COUNT_COLUMNS = {
    *MOVEMENT_FIELDS.names,
    *PLACE_CODE_COLUMNS,
    *_ENTERPRISE_ID_FIELDS,
    *("file_year", "record_no", "outcome", "numero_guia", "site_name"),
}
_SIDE_SUFFIXES = ("_origen", "_destino")


def count_columns(feed: DataFrame) -> list[str]:
    """Return the candidate head count columns, found by exclusion because each source names its own animal classes."""
    return [
        name
        for name in feed.columns
        if name not in _NON_COUNT_COLUMNS and not name.endswith(_SIDE_SUFFIXES)
    ]


def feed_herd_expr(feed: DataFrame) -> str:
    """Return SQL for a row's valid counts as a herd, from ``own_counts`` if present or else from the count columns."""
    return (
        build_labelled_herd("own_counts")
        if "own_counts" in feed.columns
        else herd(count_columns(feed))
    )


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse and normalize the feed's values for comparison.

    ``heads`` is the sum of the valid head counts, and ``has_counts`` is true if there is at least one.
    """
    id_columns = [
        *ID_COLUMNS,
        *(column for column in _ENTERPRISE_ID_FIELDS if column in feed.columns),
    ]
    if "own_counts" in feed.columns:
        has_counts = f"size({feed_herd_expr(feed)}) > 0"
        amounts = f"{feed_herd_expr(feed)}.amount"
    else:
        has_counts = has_head_count(count_columns(feed))
        amounts = head_counts(count_columns(feed))
    parsed = feed.selectExpr(
        "row_id",
        "source_file",
        *id_columns,
        MOVE_DATE,
        f"{normalize_site_type('origin_type')} AS origin_type",
        f"{normalize_site_type('dest_type')} AS dest_type",
        f"lower({clean_text('species')}) AS species",
        f"{has_counts} AS has_counts",
        f"{total_heads(amounts)} AS heads",
    )
    return clean_columns(parsed, id_columns, clean_id)


def herd_entries(feed: DataFrame) -> DataFrame:
    """Return one row per valid head count: ``row_id``, its ``position`` in the herd, ``label`` and ``amount``."""
    entries = feed.selectExpr(
        "row_id", f"posexplode({feed_herd_expr(feed)}) AS (position, entry)"
    )
    return entries.selectExpr("row_id", "position + 1 AS position", "entry.*")


def profile_count_columns(feed: DataFrame) -> DataFrame:
    """Count the numeric and the non-blank, non-numeric values per file and candidate column."""
    candidates = count_columns(feed)
    names_expr = f"CAST(array({literals(candidates)}) AS ARRAY<STRING>)"
    # Head counts have low cardinality, so aggregate first and check each distinct value instead of every cell.
    value_counts = summarize(
        feed.selectExpr(
            "source_file", f"posexplode({text_array(candidates)}) AS (position, cell)"
        ),
        ["source_file", "position", "cell"],
        cells="count(*)",
    ).selectExpr("*", f"{is_number('cell')} AS is_number")
    return summarize(
        value_counts,
        ["source_file", f"get({names_expr}, position) AS column_name"],
        numeric_cells="sum(IF(is_number, cells, 0))",
        other_cells=f"sum(IF(is_number OR {is_blank('cell')}, 0, cells))",
        holds_counts="bool_or(is_number)",
    )
