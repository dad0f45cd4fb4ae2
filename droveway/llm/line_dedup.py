"""Corpus-wide line deduplication in pure Spark SQL.

Only line hashes are shuffled. They are range-partitioned and sorted by hash, document and position, so a task sees
each line's first occurrence first and can flag the duplicates in a streaming pass. The result is a run-length encoded
bitmap per document, which can be stored or applied to the texts with a single join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from droveway.frames.scratch import as_parquet, checkpoint
from droveway.llm.expressions import (
    ascii_lower,
    count_below,
    let,
    search_steps,
    text_or_empty,
    unique_column_name,
)

# Approximate limit on salt buckets across all skewed lines; also caps the number of skewed lines that are broadcast.
MAX_SALT_BUCKETS = 2**16
# Bucket counts are estimated from a sample with this many occurrences per full salt bucket.
_SAMPLES_PER_SALT_BUCKET = 32

_WHITE_SPACE = " \t\n\v\f\r"


def keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 1,
    keep_first: bool = True,
    lane_rows: int = 1024,
) -> DataFrame:
    """Return ``document`` and ``flips`` for each document with lines to drop; omitted documents keep every line.

    Texts are split on line feeds. Lines are compared by a 128-bit hash after trimming ASCII whitespace and
    lowercasing A to Z. A line found in at least ``min_documents`` documents is dropped everywhere or, with
    ``keep_first``, everywhere except its first occurrence in the lowest ``doc_id``.
    Blank lines are always kept.

    ``flips`` is the run-length encoded bitmap: it starts as keep at line 0 and toggles at each listed line number.
    ``document`` is the ``doc_id`` plus a hash of the text, so duplicate rows count as one document and different texts
    with the same id count separately. A null id sorts first, a null text is one blank line, and empty input gives no rows.

    A line with more than about ``lane_rows`` occurrences is salted across several tasks; this does not affect results.
    """
    occurrences_df = as_parquet(_occurrences(docs))
    location = F.struct("document", "position")
    partition_cols = ["line_hash", "lane"]
    sorted_df = (
        occurrences_df.join(
            F.broadcast(_crowded_lines(occurrences_df, lane_rows)), "line_hash", "left"
        )
        .withColumn(
            "lane",
            F.pmod(F.xxhash64("position", "document"), F.coalesce("lanes", F.lit(1))),
        )
        .repartitionByRange(*partition_cols)
        .sortWithinPartitions(*partition_cols, "document", "position")
    )
    window = Window.partitionBy(partition_cols).orderBy("document", "position")
    bucket_doc_count = F.count_if(
        ~F.col("previous").eqNullSafe(F.col("document"))
    ).over(Window.partitionBy(partition_cols))
    flagged_df = sorted_df.withColumn(
        "previous", F.lag("document").over(window)
    ).select(
        "document",
        "position",
        F.coalesce("documents", bucket_doc_count).alias("documents"),
        (F.coalesce("first", F.first(location).over(window)) == location).alias(
            "is_first"
        ),
    )
    dropped_df = flagged_df.filter(
        (F.col("documents") >= min_documents) & ~(F.col("is_first") & F.lit(keep_first))
    )
    positions_df = dropped_df.groupBy("document").agg(
        F.sort_array(F.collect_set("position")).alias("positions")
    )
    return positions_df.select(
        "document", _run_borders(F.col("positions")).alias("flips")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each ``text`` to its kept lines and add ``n_lines`` and ``n_dropped``, replacing columns of those names.

    A null text stays null, and a text with all its lines dropped becomes empty. A bitmap is applied only to the exact
    text it was built from.
    """
    key_col, flips_col, lines_col, kept_col = (
        unique_column_name(docs, name)
        for name in ("document", "flips", "lines", "kept")
    )
    joined_df = docs.withColumn(key_col, _document_key()).join(
        bitmaps.select("document", "flips")
        .toDF(key_col, flips_col)
        .hint("shuffle_hash"),
        key_col,
        "left",
    )
    kept_lines = let(
        search_steps(F.col(flips_col)),
        lambda steps: F.filter(
            lines_col,
            lambda _, position: count_below(F.col(flips_col), steps, position + 1) % 2
            == 0,
        ),
    )
    is_unchanged = F.col(flips_col).isNull()
    output_cols = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(
            F.array_join(kept_col, "\n")
        ),
        "n_lines": F.size(lines_col).cast("bigint"),
        "n_dropped": (F.size(lines_col) - F.size(kept_col)).cast("bigint"),
    }
    return (
        joined_df.withColumn(lines_col, _lines())
        .withColumn(
            kept_col, F.when(is_unchanged, F.col(lines_col)).otherwise(kept_lines)
        )
        .withColumns(output_cols)
        .drop(key_col, flips_col, lines_col, kept_col)
    )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 1, keep_first: bool = True
) -> DataFrame:
    """Remove duplicate lines from the documents by running ``keep_bitmaps`` and then ``apply_bitmaps``."""
    return apply_bitmaps(docs, keep_bitmaps(docs, min_documents, keep_first))


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _lines() -> Column:
    return F.split(text_or_empty("text"), "\n")


def _occurrences(docs: DataFrame) -> DataFrame:
    """Return ``line_hash``, ``document`` and ``position`` for every non-blank line."""
    lines_df = docs.select(_document_key().alias("document"), "text").select(
        "document", F.posexplode(_lines()).alias("position", "line")
    )
    non_blank_df = lines_df.filter(F.col("line").rlike(f"[^{_WHITE_SPACE}]"))
    trimmed_df = non_blank_df.withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE)))
    return trimmed_df.select(
        F.unhex(F.md5(ascii_lower("line"))).alias("line_hash"), "document", "position"
    )


def _crowded_lines(occurrences_df: DataFrame, lane_rows: int) -> DataFrame:
    """Return lines that need several salt buckets (``lanes``), with their ``documents`` count and ``first`` occurrence.

    No single bucket can compute these aggregates. Sampling only selects the lines; the aggregates are exact.
    """
    stride = (
        max(
            lane_rows,
            occurrences_df.count() // MAX_SALT_BUCKETS,
            _SAMPLES_PER_SALT_BUCKET,
        )
        // _SAMPLES_PER_SALT_BUCKET
    )
    sample_df = occurrences_df.filter(
        F.pmod(F.xxhash64("document", "position"), F.lit(stride)) == 0
    )
    bucket_counts_df = sample_df.groupBy("line_hash").agg(
        F.ceil(F.count("*") / _SAMPLES_PER_SALT_BUCKET).alias("lanes")
    )
    skewed_df = (
        bucket_counts_df.filter("lanes > 1")
        .orderBy(F.desc("lanes"), "line_hash")
        .limit(MAX_SALT_BUCKETS)
    )
    aggregates = F.count_distinct("document").alias("documents"), F.min(
        F.struct("document", "position")
    ).alias("first")
    return checkpoint(
        occurrences_df.join(F.broadcast(skewed_df), "line_hash")
        .groupBy("line_hash", "lanes")
        .agg(*aggregates)
    )


def _run_borders(sorted_values: Column) -> Column:
    """Return the start and exclusive end of each run of consecutive integers as a flat, sorted array."""
    run_starts = F.filter(
        sorted_values, lambda x, i: ~F.get(sorted_values, i - 1).eqNullSafe(x - 1)
    )
    run_ends = F.filter(
        sorted_values, lambda x, i: ~F.get(sorted_values, i + 1).eqNullSafe(x + 1)
    )
    return F.flatten(
        F.zip_with(run_starts, run_ends, lambda start, end: F.array(start, end + 1))
    )
