"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

Such repetition is common in generated and scraped text. Documents in a batch are integer-encoded and concatenated so
that ``maximal_pairs`` can find all their runs in one call. No shuffle is required.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droveway.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    split_words,
    text_ranges,
    use_small_batches,
)
from droveway.llm.expressions import text_or_empty, unique_column_name
from droveway.llm.maximal_pairs import find_periodic_runs

_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def find_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Add or replace the ``runs`` and ``collapsed`` columns, computed from ``text``.

    A run is a maximal span of words with a smallest ``period``, whose ``length`` is at least two periods and at least
    ``min_words``. Words are split on ASCII whitespace, compared exactly and indexed from 0. Runs may overlap and
    nest; they are sorted by ``start`` and then by period. ``collapsed`` drops every word that falls in a run after
    that run's first period, and joins the rest with single spaces.

    Rows are processed independently, so duplicate rows and null IDs need no special handling. Null or blank text has
    no runs and collapses to an empty string. Long texts are never truncated, and memory use is linear in the word
    count. Empty input returns no rows.
    """

    @F.arrow_udf(_RESULT_SCHEMA)
    def detect(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _detect_runs(texts[row_slice], min_words)
                for row_slice in text_ranges(texts)
            ]
        )

    use_small_batches(docs.sparkSession)
    result_column = unique_column_name(docs, "found")
    detected = docs.withColumn(result_column, detect(text_or_empty("text")))
    return detected.withColumns(
        {name: F.col(result_column)[name] for name in ("runs", "collapsed")}
    ).drop(result_column)


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Return the run count, longest run, and digests of the runs and collapsed text for each row of ``find_runs``.

    Ties for the longest run go to the first. ``exponent_milli`` is that run's number of periods in thousandths. The
    longest-run columns are null if there are no runs.
    """
    run_lines_expr = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    longest_run_expr = (
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    return runs_df.selectExpr(
        "doc_id", "runs", "collapsed", f"{longest_run_expr} AS longest"
    ).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def _detect_runs(texts: pa.Array, min_words: int) -> pa.StructArray:
    words = split_words(texts)
    text_indices = np.arange(len(texts))
    # Give each text a disjoint symbol range and a trailing sentinel so that no pair spans two texts.
    alphabet_size = len(words.distinct) + 1
    word_positions = np.arange(len(words.rows)) + words.rows
    sizes = np.bincount(words.rows, minlength=len(texts)) + 1
    symbol_rows = np.repeat(text_indices, sizes)
    symbols = symbol_rows * alphabet_size
    symbols[word_positions] += words.codes + 1

    starts, lengths, periods = (
        np.array(find_periodic_runs(symbols, min_words), np.int64).reshape(-1, 3).T
    )
    relative_starts = starts - sizes_to_offsets(sizes)[symbol_rows[starts]]
    runs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], ["start", "length", "period"]
    )

    start_counts, end_counts = (
        np.bincount(starts + offset, minlength=len(symbols))
        for offset in (periods, lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[word_positions] == 0
    kept_words = pa.array(words.distinct, pa.string()).take(words.codes[keep_mask])
    columns = [
        to_list_array(runs, np.bincount(symbol_rows[starts], minlength=len(texts))),
        pc.binary_join(
            to_list_array(
                kept_words, np.bincount(words.rows[keep_mask], minlength=len(texts))
            ),
            " ",
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])
