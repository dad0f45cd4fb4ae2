"""Parse CSV files with multiline quoted fields in parallel, using each file's own header.

Whether a line starts inside quotes depends on all preceding lines, which is why Spark's reader processes such a file
in a single task. Here each line, and therefore each block of lines, computes its final quote state for both possible
initial states. Composing the block results in file order then determines which record each line belongs to.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from droveway.frames.grouping import summarize
from droveway.frames.joins import checkpoint_and_lookup, checkpoint_and_size, lookup
from droveway.frames.scratch import as_parquet, checkpoint
from droveway.functions.sql import literals, matches
from droveway.sources.delimited import IS_NON_BLANK, QUOTED_TEXT_PATTERN, split_fields
from droveway.sources.lines import with_line_id, fail_on_read_error

_OPEN_QUOTE_PATTERN = (
    rf'^(?:(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT_PATTERN}\z'
)
_BLOCK_KEY = ["file_name", "block"]


class CsvFiles:
    """Parses a DataFrame of UTF-8 lines into CSV headers and records.

    ``files`` has one row per file: ``file_name``, ``header`` (an array), the number of ``records`` and ``readable``,
    which is false for a read error, invalid bytes, a missing header, an unclosed quote or a record with more fields
    than the header. ``records`` has ``file_name``, a 1-based ``record_no`` and ``fields``. Blank lines outside quotes
    are skipped. Line breaks inside quotes are normalised to line feeds unless ``exact_line_breaks`` is set.
    """

    def __init__(
        self,
        lines: DataFrame,
        file_filter: str = "true",
        exact_line_breaks: bool = False,
    ):
        lines = with_line_id(lines).selectExpr(
            *_BLOCK_KEY, "line_id", "error", "CAST(line_bytes AS STRING) AS line"
        )
        is_valid = "bool_and(error IS NULL AND is_valid_utf8(line))"
        all_files, size_bytes = checkpoint_and_size(
            summarize(
                lines,
                ["file_name"],
                start="min(struct(block, line_id))",
                valid=is_valid,
            )
        )
        line_without_bom = "IF(struct(block, line_id) = start, regexp_replace(line, '^\N{BYTE ORDER MARK}', ''), line)"
        line_expr = f"{fail_on_read_error(line_without_bom)} AS line"
        lines = lookup(
            lines,
            all_files.filter(f"valid AND {file_filter}"),
            ["file_name"],
            "inner",
            table_bytes=size_bytes,
        )
        records = as_parquet(
            _assemble_records(
                _assign_record_numbers(
                    lines.selectExpr(*_BLOCK_KEY, "line_id", line_expr)
                ),
                exact_line_breaks,
            )
        )

        record_stats = summarize(
            records, ["file_name"], records="max(record_no)", widest="max(width)"
        )
        headers = records.filter("record_no = 0").selectExpr(
            "file_name", "fields AS header"
        )
        file_metadata = all_files.join(
            record_stats.join(headers, "file_name"), "file_name", "left"
        )
        is_readable = "coalesce(widest <= size(header), false) AS readable"
        self.files = checkpoint(
            file_metadata.selectExpr("file_name", "header", "records", is_readable)
        )
        self.records = records.filter("record_no > 0").drop("width")


def header_positions(names: Iterable[str], header: str = "header") -> str:
    """Return a SQL expression for the 0-based index of each name's first occurrence in the header, or -1 if missing."""
    return f"transform(array({literals(names)}), name -> int(array_position({header}, name)) - 1)"


def _assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Add ``record_no`` to each line, and whether it starts (``continues``) or ends (``goes_on``) inside quotes.

    Files with an unclosed quote are dropped. Two-element arrays hold one value per initial quote state: outside quotes
    at index 0 and inside quotes at index 1.
    """
    end_states = (
        matches(line, _OPEN_QUOTE_PATTERN) for line in ("line", """concat('"', line)""")
    )
    ends_inside = f"""IF(contains(line, '"'), array({", ".join(end_states)}), array(false, true)) AS ends_inside"""
    block_window = "PARTITION BY file_name, block ORDER BY line_id"
    record_counts = (
        f"count_if(filled AND NOT starts_inside[{state}]) OVER ({block_window})"
        for state in (0, 1)
    )
    lines = checkpoint(
        _with_starts(
            lines.selectExpr("*", ends_inside, f"{IS_NON_BLANK} AS filled"),
            block_window,
        ).selectExpr(
            "* EXCEPT (ends_inside)",
            "transform(starts_inside, inside -> ends_inside[int(inside)]) AS ends_inside",
            f"array({', '.join(record_counts)}) AS started",
        )
    )

    file_window = "PARTITION BY file_name ORDER BY block"
    blocks = summarize(
        lines,
        _BLOCK_KEY,
        ends_inside="max_by(ends_inside, line_id)",
        started="max_by(started, line_id)",
    )
    blocks = (
        _with_starts(blocks, file_window)
        .selectExpr("*", "int(starts_inside[0]) AS entry")
        .selectExpr(
            *_BLOCK_KEY,
            "entry",
            f"sum(started[entry]) OVER ({file_window}) - started[entry] AS started_before",
            "max_by(ends_inside[entry], block) OVER (PARTITION BY file_name) AS unclosed",
        )
    )
    lines_with_offsets = checkpoint_and_lookup(
        lines, blocks.filter("NOT unclosed"), _BLOCK_KEY, "inner"
    )
    return lines_with_offsets.filter("filled OR starts_inside[entry]").selectExpr(
        *_BLOCK_KEY,
        "line_id",
        "line",
        "started_before + started[entry] - 1 AS record_no",
        "starts_inside[entry] AS continues",
        "ends_inside[entry] AS goes_on",
    )


def _with_starts(df: DataFrame, window: str) -> DataFrame:
    """Add ``starts_inside`` to consecutive lines or blocks, for both possible quote states at the start of the window.

    Each row preserves the state, toggles it, or resets it to a fixed value. A row therefore starts in the state set by
    the most recent reset, toggled once for each toggling row since.
    """
    toggles_state = "(ends_inside[0] AND NOT ends_inside[1])"
    reset_state = (
        "IF(ends_inside[0] = ends_inside[1], ends_inside[0] != odd_flips, NULL)"
    )
    last_reset_state = f"last({reset_state}, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    start_states = (
        f"coalesce(decided, {initial_state}) != (odd_flips != {toggles_state})"
        for initial_state in ("false", "true")
    )
    return (
        df.selectExpr(
            "*", f"count_if({toggles_state}) OVER ({window}) % 2 = 1 AS odd_flips"
        )
        .selectExpr("*", f"{last_reset_state} AS decided")
        .selectExpr(*df.columns, f"array({', '.join(start_states)}) AS starts_inside")
    )


def _assemble_records(lines: DataFrame, exact_line_breaks: bool) -> DataFrame:
    """Combine lines into records and split them into ``fields``. Only multiline records are shuffled."""
    should_strip_cr = r"endswith(line, '\r')" + (
        " AND NOT goes_on" if exact_line_breaks else ""
    )
    lines = lines.selectExpr(
        "* EXCEPT (line)",
        f"IF({should_strip_cr}, left(line, length(line) - 1), line) AS line",
    )
    record_key = ["file_name", "record_no"]
    multiline_text = (
        r"array_join(sort_array(collect_list(struct(block, line_id, line))).line, '\n')"
    )
    single_line_records = lines.filter("NOT (continues OR goes_on)").select(
        *record_key, "line"
    )
    return (
        single_line_records.union(
            summarize(
                lines.filter("continues OR goes_on"), record_key, line=multiline_text
            )
        )
        .selectExpr(*record_key, f"{split_fields('line', ',')} AS fields")
        .selectExpr("*", "size(fields) AS width")
    )
