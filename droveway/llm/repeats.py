"""Exact substring deduplication of a corpus using suffix arrays.

A suffix array of the whole corpus does not fit on one machine. Identical windows have identical anchors (see
``anchors``), so the corpus is partitioned by anchor, and each partition gets its own suffix array, in which identical
windows are adjacent:

1. Count the anchors. Windows whose anchor occurs once are unique and need no sorting, which rules out most text.
2. Extract the remaining segments and shuffle them by anchor. An anchor too frequent for one task is salted across
   several buckets (the ``lane`` column). Duplicate segments are collapsed into one row with a count.
3. Suffix-sort the distinct segments of each bucket, encoding the anchor as a single symbol.
4. For salted anchors, aggregate the counts of the distinct windows across buckets.

Every step emits the unique windows, and all other windows are repeats. A unique window has exactly one location,
which avoids skewed joins on keys shared by millions of documents. Anchors are identified by 128 bits of hash.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droveway.frames.joins import checkpoint_and_lookup
from droveway.frames.scratch import as_parquet
from droveway.llm.anchors import (
    MAX_WINDOW,
    Segmenter,
    Segments,
    TextChunk,
    anchor_length,
)
from droveway.llm.batches import (
    sizes_to_offsets,
    find_true_runs,
    expand_ranges,
    use_small_batches,
)
from droveway.llm.expressions import let, row_as_struct
from droveway.llm.suffix_array import build_suffix_array

_DOCUMENT_KEY_COLUMNS = ["doc", "checksum"]
_LOCATION_COLUMNS = [*_DOCUMENT_KEY_COLUMNS, "first", "windows"]
_ANCHOR_LOCATION_SCHEMA = (
    "anchor bigint, doc bigint, checksum int, first int, windows int"
)
_SALTED_KEY_COLUMNS = ["anchor", "lane", "anchor_check", "lanes"]
_ANCHOR_SYMBOL = 256
_BUFFERS_PER_BATCH = 8
_ROWS_PER_BATCH = 10_000


def find_repeats(
    docs: DataFrame, window: int = 200, segments_per_bucket: int = 2048
) -> DataFrame:
    """Add or replace ``spans`` and ``kept`` on a DataFrame with an integer ``doc_id`` and a ``text`` column.

    A byte of the UTF-8 text is removed if it is part of a ``window``-byte substring that also occurs at another
    position, in the same row or another, including overlapping positions. All occurrences are removed. ``spans``
    lists the maximal removed byte ranges as ``start`` and exclusive ``end``; ``kept`` holds the remaining bytes.
    ``segments_per_bucket`` is the approximate maximum number of segments per suffix array and does not affect
    the result.

    Nothing is removed from null or short texts, and ``kept`` is empty for null. Long texts are not truncated.
    Rows with null or duplicate IDs are included, so every window of a duplicate row is a repeat. Empty input
    produces empty output.
    """
    kept_bytes = let(_bytes(), lambda data: _remove_spans(data, F.col("spans")))
    annotated_row = (
        F.col("row").withField("spans", F.col("spans")).withField("kept", kept_bytes)
    )
    return (
        _with_spans(docs, window, segments_per_bucket)
        .select(annotated_row.alias("row"))
        .select("row.*")
    )


def remove_repeats(
    docs: DataFrame, window: int = 200, segments_per_bucket: int = 2048
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, keeping the same columns.

    A character is removed entirely if any of its bytes is in a span. Rows left empty or with only whitespace
    after removal are dropped. Rows without repeats, including those with null text, are returned unchanged.
    """

    def strip_repeats(data: Column) -> Column:
        def align_span(span: Column) -> Column:
            return _range_struct(
                _align_to_char_boundary(data, span["start"], -1),
                _align_to_char_boundary(data, span["end"], 1),
            )

        return let(
            F.transform("spans", align_span), lambda spans: _remove_spans(data, spans)
        ).cast("string")

    has_no_repeats = F.size("spans") == 0
    text = F.when(has_no_repeats, F.col("row.text")).otherwise(
        let(_bytes(), strip_repeats)
    )
    remaining_text = F.explode(
        F.filter(F.array(text), lambda value: has_no_repeats | value.rlike(r"\S"))
    ).alias("text")
    cleaned_df = _with_spans(docs, window, segments_per_bucket).select(
        "row", remaining_text
    )
    return cleaned_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _with_spans(docs: DataFrame, window: int, segments_per_bucket: int) -> DataFrame:
    """Return each input row as a ``row`` struct, along with its repeated byte ``spans``."""
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"The window must be from 1 to {MAX_WINDOW} bytes.")
    use_small_batches(docs.sparkSession)
    keyed_df = docs.select(
        F.coalesce("doc_id", F.xxhash64("text")), F.hash("text"), row_as_struct()
    ).toDF(*_DOCUMENT_KEY_COLUMNS, "row")
    num_windows = F.octet_length(_bytes()) - window + 1
    singletons_df, hot_anchors_df = _count_anchors(
        keyed_df.select(*_DOCUMENT_KEY_COLUMNS, _bytes().alias("data")),
        window,
        segments_per_bucket,
    )

    # Both joins use the full rows so that Spark shuffles the texts once and reuses the exchange.
    candidates_df = keyed_df.join(
        singletons_df.hint("shuffle_hash"), _DOCUMENT_KEY_COLUMNS, "left"
    )
    segments_df = candidates_df.select(
        *keyed_df.columns, _gaps(F.col("unique"), num_windows).alias("ranges")
    ).mapInArrow(
        partial(_cut_segments, window=window),
        f"{_ANCHOR_LOCATION_SCHEMA}, anchor_check bigint, before binary, after binary",
    )
    ranges_df = _unique_windows(segments_df, hot_anchors_df, window).union(
        singletons_df.select(*_DOCUMENT_KEY_COLUMNS, F.explode("unique"))
    )
    unique_df = ranges_df.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list("range")).alias("unique")
    )
    spans = let(
        _gaps(F.col("unique"), num_windows),
        lambda repeated: _covered_byte_ranges(repeated, window),
    )
    return keyed_df.join(
        unique_df.hint("shuffle_hash"), _DOCUMENT_KEY_COLUMNS, "left"
    ).select("row", spans.alias("spans"))


def _count_anchors(
    texts_df: DataFrame, window: int, segments_per_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Count anchor occurrences and return two DataFrames.

    The first has each document's ``unique`` ranges of windows whose anchor occurs once. The second has the number
    of salt buckets (``lanes``) for each hot anchor.
    """
    anchors_df = texts_df.mapInArrow(
        partial(_list_anchors, window=window), _ANCHOR_LOCATION_SCHEMA
    )
    counts_df = _merge_copies(anchors_df.withColumn("copies", F.lit(1)), "anchor")
    is_singleton = F.col("copies") == 1
    is_hot = F.col("copies") > segments_per_bucket
    # Aggregate singleton and hot anchors into one table so that the anchor counts are computed only once.
    group_keys = [
        F.when(is_singleton, F.col(name)).alias(name) for name in _DOCUMENT_KEY_COLUMNS
    ]
    group_keys.append(F.when(is_hot, F.col("anchor")).alias("anchor"))
    grouped_df = (
        counts_df.filter(is_singleton | is_hot)
        .groupBy(group_keys)
        .agg(
            F.sort_array(F.collect_list(_window_range())).alias("unique"),
            F.max("copies").alias("copies"),
        )
    )
    materialized_df = as_parquet(
        grouped_df.withColumn("unique", _covered_byte_ranges(F.col("unique"), 1))
    )
    hot_anchors_df = materialized_df.filter(is_hot).select(
        "anchor", F.ceil(F.col("copies") / segments_per_bucket).alias("lanes")
    )
    return (
        materialized_df.filter(is_singleton).select(*_DOCUMENT_KEY_COLUMNS, "unique"),
        hot_anchors_df,
    )


def _merge_copies(locations_df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``copies`` per key. The location columns are meaningful only when the total is 1."""
    return locations_df.groupBy(*keys).agg(
        F.sum("copies").alias("copies"),
        *(F.min(name).alias(name) for name in _LOCATION_COLUMNS),
    )


def _unique_windows(
    segments_df: DataFrame, hot_anchors_df: DataFrame, window: int
) -> DataFrame:
    """Return the document key and ``range`` of each run of windows that occur only once in the segments."""
    salted_df = checkpoint_and_lookup(segments_df, hot_anchors_df, ["anchor"]).fillna(
        {"lanes": 1}
    )
    salted_df = salted_df.withColumns(
        {"lane": F.pmod(F.xxhash64("doc", "first"), "lanes"), "copies": F.lit(1)}
    )
    distinct_df = _merge_copies(
        salted_df.repartition("anchor", "lane"), *_SALTED_KEY_COLUMNS, "before", "after"
    ).sortWithinPartitions(_SALTED_KEY_COLUMNS)
    find_runs = partial(_sort_suffixes, window=window)
    runs_df = distinct_df.mapInArrow(
        find_runs, f"{_ANCHOR_LOCATION_SCHEMA}, content bigint, copies int"
    )
    unique_df = _merge_copies(runs_df, "anchor", "content").filter("copies = 1")
    return unique_df.select(*_DOCUMENT_KEY_COLUMNS, _window_range().alias("range"))


def _list_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    segmenter = Segmenter(window)
    for batch in batches:
        chunks = (
            TextChunk(row, 0, data.as_py()) for row, data in enumerate(batch["data"])
        )
        for segment_groups in batched(segmenter.cut(chunks), _BUFFERS_PER_BATCH):
            yield pa.record_batch(_anchored_places(batch, segment_groups))


def _cut_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the segments covering the windows in ``ranges``, with the bytes before and after each anchor."""
    segmenter = Segmenter(window)
    anchor_size = anchor_length(window)

    def iter_chunks(batch: pa.RecordBatch) -> Iterator[TextChunk]:
        texts = batch["row"].field("text")
        for row, ranges in enumerate(batch["ranges"].to_pylist()):
            data = texts[row].as_buffer().to_pybytes() if ranges else b""
            yield from (
                TextChunk(
                    row,
                    bounds["start"],
                    data[bounds["start"] : bounds["end"] + window - 1],
                )
                for bounds in ranges
            )

    for batch in batches:
        for segment_groups in batched(
            segmenter.cut(iter_chunks(batch)), _BUFFERS_PER_BATCH
        ):
            anchor_checksums, before, after = [], [], []
            for segments in segment_groups:
                ends = segments.start + segments.windows + window - 1
                for start, anchor_start, end in zip(
                    segments.start.tolist(),
                    segments.anchor_start.tolist(),
                    ends.tolist(),
                ):
                    anchor_checksums.append(
                        _hash_bytes(
                            segments.buffer[anchor_start : anchor_start + anchor_size]
                        )
                    )
                    before.append(segments.buffer[start:anchor_start])
                    after.append(segments.buffer[anchor_start + anchor_size : end])
            content_columns = {
                "anchor_check": anchor_checksums,
                "before": before,
                "after": after,
            }
            yield pa.record_batch(
                _anchored_places(batch, segment_groups) | content_columns
            )


def _anchored_places(
    batch: pa.RecordBatch, segment_groups: tuple[Segments, ...]
) -> dict:
    row_indices = np.concatenate([segments.row for segments in segment_groups])
    return {
        "anchor": np.concatenate([segments.anchor for segments in segment_groups]),
        "doc": batch["doc"].take(row_indices),
        "checksum": batch["checksum"].take(row_indices),
        "first": np.concatenate([segments.first for segments in segment_groups]).astype(
            np.int32
        ),
        "windows": np.concatenate(
            [segments.windows for segments in segment_groups]
        ).astype(np.int32),
    }


def _sort_suffixes(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Apply ``_report_windows`` to each salt bucket. Segments must be distinct and sorted by salted key."""
    segments = (row for batch in batches for row in batch.to_pylist())
    buckets = (
        list(bucket)
        for _, bucket in groupby(segments, itemgetter(*_SALTED_KEY_COLUMNS))
    )
    runs = (
        run
        for bucket in buckets
        for run in _report_windows(bucket, window - anchor_length(window) + 1)
    )
    types = [
        pa.int64(),
        pa.int64(),
        pa.int32(),
        pa.int32(),
        pa.int32(),
        pa.int64(),
        pa.int32(),
    ]
    schema = pa.schema(zip(["anchor", *_LOCATION_COLUMNS, "content", "copies"], types))
    for rows in batched(runs, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _report_windows(segments: list[dict], width: int) -> Iterator[tuple]:
    """Yield the anchor, location, first-window hash and copy count for runs of windows in one salt bucket.

    Each window is ``width`` symbols long. If the anchor has a single bucket, only unique runs are emitted.
    Otherwise each distinct window is emitted separately so that it can be counted across buckets.
    """
    is_single_bucket = segments[0]["lanes"] == 1
    if is_single_bucket and all(segment["copies"] > 1 for segment in segments):
        return
    symbols = []
    for segment in segments:
        symbols += [*segment["before"], _ANCHOR_SYMBOL, *segment["after"]]
    window_counts = np.array([segment["windows"] for segment in segments])
    segment_starts = sizes_to_offsets(window_counts + width - 1)[:-1]
    copies = np.zeros(len(symbols), np.int64)
    copies[expand_ranges(segment_starts, window_counts)] = np.repeat(
        [min(segment["copies"], 2) for segment in segments], window_counts
    )

    suffix_order = np.array(build_suffix_array(symbols))
    suffix_order = suffix_order[copies[suffix_order] > 0]
    windows = sliding_window_view(np.array(symbols, np.uint16), width)
    sorted_windows = windows[suffix_order]
    same_as_next = (sorted_windows[1:] == sorted_windows[:-1]).all(axis=1)
    copies[suffix_order[:-1][same_as_next]] = 2
    copies[suffix_order[1:][same_as_next]] = 0

    run_starts, run_ends = (
        find_true_runs(copies == 1)
        if is_single_bucket
        else (np.flatnonzero(copies), np.flatnonzero(copies) + 1)
    )
    segment_indices = np.searchsorted(segment_starts, run_starts, side="right") - 1
    runs = np.column_stack(
        [
            segment_indices,
            run_starts,
            run_starts - segment_starts[segment_indices],
            run_ends - run_starts,
            copies[run_starts],
        ]
    )
    for segment_index, run_start, offset, run_length, num_copies in runs.tolist():
        segment = segments[segment_index]
        content_hash = _hash_bytes(windows[run_start]) ^ segment["anchor_check"]
        yield segment["anchor"], segment["doc"], segment["checksum"], segment[
            "first"
        ] + offset, run_length, content_hash, num_copies


def _hash_bytes(data) -> int:
    return xxhash.xxh3_64_intdigest(data) - 2**63


def _bytes() -> Column:
    return F.coalesce("row.text", F.lit("")).cast("binary")


def _range_struct(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _window_range() -> Column:
    return _range_struct(F.col("first"), F.col("first") + F.col("windows"))


def _gaps(ranges: Column, length: Column) -> Column:
    """Return the gaps in ``[0, length)`` not covered by the sorted ``ranges``. Null is treated as no ranges."""
    gap_starts, gap_ends = (
        F.coalesce(ranges[field], F.array()) for field in ("end", "start")
    )
    gaps = F.zip_with(
        F.array_prepend(gap_starts, 0), F.array_append(gap_ends, length), _range_struct
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def _covered_byte_ranges(ranges: Column, window: int) -> Column:
    """Merge sorted ranges of windows into the maximal byte ranges they cover."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(right["start"] - left["end"] >= window, F.lit(True))

    first_ranges = F.filter(
        ranges, lambda current, i: has_gap(F.get(ranges, i - 1), current)
    )
    last_ranges = F.filter(
        ranges, lambda current, i: has_gap(current, F.get(ranges, i + 1))
    )
    return F.zip_with(
        first_ranges,
        last_ranges,
        lambda first, last: _range_struct(first["start"], last["end"] + window - 1),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def extract_gap(gap: Column) -> Column:
        return F.substring(data, gap["start"] + 1, gap["end"] - gap["start"]).cast(
            "string"
        )

    return F.array_join(
        F.transform(_gaps(spans, F.length(data)), extract_gap), ""
    ).cast("binary")


def _align_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary, searching from ``offset`` in the given direction."""
    candidates = F.sequence(offset, offset + 3 * direction)
    boundaries = F.filter(
        candidates,
        lambda position: ~F.substring(data, position + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        ),
    )
    return F.coalesce(F.get(boundaries, 0), offset)
