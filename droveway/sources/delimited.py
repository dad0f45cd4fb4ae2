"""Parse delimited files with per-file headers and one record per line.

Spark's CSV reader maps columns by position for every file in a scan, so it would silently swap the columns of a file
that orders them differently. Here the first pass aggregates each block of lines to get every file's header and record
count, and the second pass maps each record's fields using its own file's header. Neither pass depends on the number
of distinct headers. Lines read from a folder are numbered during the scan and never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from droveway.frames.digest import aggregate_digest, digest_term
from droveway.frames.grouping import summarize
from droveway.frames.joins import (
    checkpoint_and_lookup,
    checkpoint_and_size,
    lookup,
    sort_merge_join,
)
from droveway.frames.ordering import ROW_OFFSET_MASK
from droveway.frames.scratch import checkpoint
from droveway.functions.sql import first_that_applies, literal, matches, quoted
from droveway.sources.lines import with_line_id, fail_on_read_error

# A field that starts with a quote may contain separators and escaped (doubled) quotes.
QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD_PATTERN = rf'(?s)^"({QUOTED_TEXT_PATTERN})"?(.*)'

IS_NON_BLANK = matches("line", r"(?U)\S")


def split_fields(line: str, separator: str) -> str:
    """Return a SQL expression that splits a line into an array of unquoted fields."""
    quoted_text, trailing_text = (
        f"regexp_extract(field, {literal(_QUOTED_FIELD_PATTERN)}, {group})"
        for group in (1, 2)
    )
    unquoted = f"""IF(startswith(field, '"'), concat(replace({quoted_text}, '""', '"'), {trailing_text}), field)"""
    escaped_separator = literal("\\" + separator)
    fields = f"transform({_raw_fields(line, separator)}, field -> {unquoted})"
    return (
        f"""IF(contains({line}, '"'), {fields}, split({line}, {escaped_separator}))"""
    )


def _raw_fields(line: str, separator: str) -> str:
    field_pattern = literal(
        rf'[{separator}]((?:"{QUOTED_TEXT_PATTERN})?[^{separator}]*+)'
    )
    return f"regexp_extract_all(concat({literal(separator)}, {line}), {field_pattern})"


def _field_count(line: str, separator: str) -> str:
    separator_count = f"octet_length({line}) - octet_length(replace({line}, {literal(separator)}, ''))"
    return f"""IF(contains({line}, '"'), size({_raw_fields(line, separator)}), {separator_count} + 1)"""


class DelimitedFiles:
    """Parses a DataFrame of lines into headers and records.

    ``files`` has one row per file: ``file_name``, ``header`` (an array), ``records``, a ``digest`` of its lines, and a
    ``problem`` if it is unreadable: a read ``error``, undecodable bytes, or a record with more fields than the header,
    which means its fields may be misaligned.
    """

    def __init__(self, lines: DataFrame, encoding: str = "UTF-8", separator: str = "|"):
        self._lines = _decode_lines(lines, encoding)
        self._fields = split_fields("line", separator)
        blocks = summarize(
            with_line_id(self._lines),
            ["file_name", "block"],
            first_id="min(line_id)",
            first_line="min_by(line, line_id)",
            first_filled="min_by(filled, line_id)",
            filled="count_if(filled)",
            hashes=f"sum({digest_term('line')}) FILTER (WHERE filled)",
            error="min(error)",
            decodable="bool_and(is_valid_utf8(line))",
            widest=f"max({_field_count('line', separator)})",
        )
        self._blocks = checkpoint(blocks)
        bom_pattern = f"concat('^', decode(X'EFBBBF', {literal(encoding)}))"
        parse_error = first_that_applies(
            {
                f"It is not valid {encoding}.": "NOT decodable",
                "A record has surplus fields.": "widest > size(header)",
            }
        )
        self.files = (
            summarize(
                self._blocks,
                ["file_name"],
                line=f"regexp_replace(min_by(first_line, block), {bom_pattern}, '')",
                records="sum(filled) - int(min_by(first_filled, block))",
                digest=aggregate_digest("hashes"),
                error="min(error)",
                decodable="bool_and(decodable)",
                widest="max(widest)",
            )
            .selectExpr("*", f"{self._fields} AS header")
            .selectExpr(
                "file_name",
                "header",
                "records",
                "digest",
                "error",
                f"coalesce(error, {parse_error}) AS problem",
            )
        )

    def records(self, layouts: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return ``file_name``, ``record_no`` and ``columns``, as strings, for each record of the files in ``layouts``.

        ``layouts`` has ``file_name`` and ``positions``, the 1-based position of each column in that file. A column is
        null if its position is 0, null, or past the end of a short record. Blank lines are skipped.
        """
        # A non-blank header gets record number 0.
        file_window = "OVER (PARTITION BY file_name ORDER BY block)"
        records_before = f"sum(filled) {file_window} - filled - int(first(first_filled) {file_window}) AS records_before"
        blocks = self._blocks.selectExpr("*", records_before)
        lines = self._lines.filter("filled OR error IS NOT NULL")
        layouts = layouts.selectExpr("file_name", "CAST(positions AS ARRAY<INT>)")
        number_lines = (
            _number_archived_lines
            if "line_id" in lines.columns
            else _number_scanned_lines
        )
        fields = (
            f"get(fields, positions[{i}] - 1) AS {quoted(column)}"
            for i, column in enumerate(columns)
        )
        return (
            number_lines(lines, blocks, layouts)
            .selectExpr(
                "file_name", "positions", "record_no", f"{self._fields} AS fields"
            )
            .filter("record_no > 0")
            .selectExpr("file_name", "record_no", *fields)
        )


def _number_scanned_lines(
    lines: DataFrame, blocks: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Add ``record_no`` from each line's offset in its partition, which works because each task reads one block."""
    offsets = blocks.filter(f"first_id & {ROW_OFFSET_MASK} = 0").select(
        "file_name", "block", "records_before"
    )
    records_before = "coalesce(records_before, raise_error('The files were split differently when they were read again.'))"
    lines_with_offsets = checkpoint_and_lookup(
        checkpoint_and_lookup(with_line_id(lines), layouts, ["file_name"], "inner"),
        offsets,
        ["file_name", "block"],
    )
    record_no = fail_on_read_error(
        f"{records_before} + 1 + (line_id & {ROW_OFFSET_MASK})"
    )
    return lines_with_offsets.selectExpr("*", f"{record_no} AS record_no")


def _number_archived_lines(
    lines: DataFrame, blocks: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Add ``record_no`` to archived lines. This needs a sort within each block, so filter to the requested files first."""
    block_key = ["file_name", "block"]
    layouts, size_bytes = checkpoint_and_size(layouts)
    selected_lines = lookup(
        lines, layouts, ["file_name"], "left_semi", table_bytes=size_bytes
    )
    block_row_number = (
        "row_number() OVER (PARTITION BY file_name, block ORDER BY line_id) AS in_block"
    )
    blocks = blocks.select(*block_key, "records_before").join(layouts, "file_name")
    lines_with_offsets = sort_merge_join(
        selected_lines.selectExpr(*block_key, "line", block_row_number),
        blocks,
        block_key,
    )
    return lines_with_offsets.selectExpr("*", "records_before + in_block AS record_no")


def _decode_lines(lines: DataFrame, encoding: str) -> DataFrame:
    stripped_bytes = "IF(endswith(line_bytes, X'0D'), substring(line_bytes, 1, length(line_bytes) - 1), line_bytes)"
    text = (
        f"CAST({stripped_bytes} AS STRING)"
        if encoding.upper() == "UTF-8"
        else f"decode({stripped_bytes}, {literal(encoding)})"
    )
    return lines.selectExpr("* EXCEPT (line_bytes)", f"{text} AS line").selectExpr(
        "*", f"{IS_NON_BLANK} AS filled"
    )
