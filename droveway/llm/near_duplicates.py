"""Near-duplicate detection using SuperMinHash LSH banding, exact verification and union-find.

1. Documents with identical shingle sets are deduplicated into one node, represented by a single row.
2. Nodes whose signatures match in a band share a bucket. Each node is verified against one pivot (a bucket's most
   central node): the one it collides with most often. The verified edges are merged into connected components. This
   resolves a near-duplicate cluster of any size with about one comparison per member.
3. A bucket that still spans several components may contain more edges. Instead of comparing all pairs, its nodes go
   through an exact filter (see ``prefix_filter``): similar sets share some of their rarest shingles. This step
   separates documents that share only boilerplate or a template.

Buckets are never capped or collected into one task, and every edge is verified on full sets of 64-bit shingle hashes.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droveway.frames.grouping import summarize
from droveway.frames.joins import checkpoint_and_lookup, lookup
from droveway.frames.scratch import as_parquet
from droveway.llm import prefix_filter, superminhash
from droveway.llm.batches import to_list_array, text_ranges, use_small_batches
from droveway.llm.expressions import text_or_empty, row_as_struct
from droveway.operators.components import connected_components

# IDs are not guaranteed to be unique, so the join key also includes a hash of the text.
_TEXT_KEY_COLUMNS = ["doc_id", "checksum"]
_SKETCH_SCHEMA = "doc_id bigint, checksum bigint, n_shingles bigint, digest binary, bands array<bigint>"
_SHINGLE_SET_SCHEMA = "node bigint, set array<bigint>, " + ", ".join(
    f"{name} bigint" for name in prefix_filter.BITMAP_COLUMNS
)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return the integer ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents are linked if the Jaccard similarity of the word shingles of their full ``text`` is at least
    ``similarity``. Bands are sized so that the false negative rate at that threshold is at most ``miss_rate``.
    ``component_id`` is the minimum ``doc_id`` in the connected component, and ``kept`` is true if it is the row's own.

    Texts that are null or have no words are never linked. Neither are rows with a null ID, which are kept and have no
    component. Duplicate rows get identical results, and rows that share only an ID are each evaluated on their own
    text. Other columns are ignored, and empty input returns no rows.
    """
    return _verdicts(docs, shingle_words, similarity, miss_rate).drop("checksum")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return the rows kept by ``group_near_duplicates`` with all columns, retaining one copy of duplicate rows."""
    keep_flags = summarize(
        _verdicts(docs, shingle_words, similarity, miss_rate),
        [*_TEXT_KEY_COLUMNS, "kept"],
        copies="count(*)",
    )
    rows = checkpoint_and_lookup(
        docs.select(*_text_key(), row_as_struct()),
        keep_flags.filter("NOT kept OR copies > 1"),
        _TEXT_KEY_COLUMNS,
    )
    deduplicated = (
        rows.filter("kept").groupBy(_TEXT_KEY_COLUMNS).agg(F.first("row").alias("row"))
    )
    return (
        rows.filter("kept IS NULL")
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )


def _text_key() -> list[Column]:
    return [
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text", F.isnull("text")).alias("checksum"),
    ]


def _verdicts(
    docs: DataFrame, shingle_words: int, similarity: float, miss_rate: float
) -> DataFrame:
    """Compute the result of ``group_near_duplicates``, including each row's ``checksum``."""
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be above 0 and at most 1."
        )
    use_small_batches(docs.sparkSession)
    texts = docs.select(*_text_key(), text_or_empty("text").alias("text"))
    sketch_fn = partial(
        _compute_sketches,
        words=shingle_words,
        band_slots=superminhash.choose_band_size(similarity, miss_rate),
    )
    # Materialize the generated node IDs so they stay stable regardless of task retries.
    sketches = as_parquet(
        texts.mapInArrow(sketch_fn, _SKETCH_SCHEMA).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )

    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    nodes = as_parquet(_distinct_sets(sketches.filter(is_linkable)))
    members = as_parquet(_shared_buckets(nodes))
    shingle_sets = as_parquet(
        _build_shingle_sets(
            nodes.join(members.select("node").distinct(), "node"), texts, shingle_words
        )
    )
    components = _components(
        members, shingle_sets, Fraction(similarity).limit_denominator(10_000)
    )

    rows = sketches.select(*_TEXT_KEY_COLUMNS, "n_shingles", "digest")
    singletons = rows.filter(~is_linkable).withColumn("component_id", F.col("doc_id"))
    rows = lookup(
        rows.filter(is_linkable), _least_ids(nodes, components), ["digest"]
    ).unionByName(singletons)
    return rows.selectExpr(
        *_TEXT_KEY_COLUMNS,
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
    )


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Return the ``bands`` and first row of each ``digest``, with ``repeated`` set if that row's text key recurs."""
    aggregated = summarize(
        sketches,
        ["digest"],
        bands="first(bands)",
        first_copy="min(struct(doc_id, checksum, node))",
        last_copy="-min(struct(doc_id, checksum, -node AS node)).node",
    )
    return aggregated.selectExpr(
        "digest", "bands", "first_copy.*", "first_copy.node != last_copy AS repeated"
    )


def _build_shingle_sets(
    nodes: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Build exactly one ``set`` per ``node``, so duplicate rows do not fan out the pair verification joins."""
    rows = checkpoint_and_lookup(
        texts,
        nodes.select(*_TEXT_KEY_COLUMNS, "node", "repeated"),
        _TEXT_KEY_COLUMNS,
        "inner",
    )
    unique_rows, duplicate_rows = (
        rows.filter(condition).select("node", "text")
        for condition in ("NOT repeated", "repeated")
    )
    shingle_fn = partial(_list_sets, words=shingle_words)
    return unique_rows.union(duplicate_rows.distinct()).mapInArrow(
        shingle_fn, _SHINGLE_SET_SCHEMA
    )


def _least_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each ``digest`` to a ``component_id``, the minimum ``doc_id`` in its component."""
    min_ids = summarize(
        components.join(nodes, "node"), ["component"], least_id="min(doc_id)"
    )
    labelled = nodes.join(lookup(components, min_ids, ["component"]), "node", "left")
    return labelled.selectExpr("digest", "coalesce(least_id, doc_id) AS component_id")


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and the bucket's ``size`` for buckets with more than one node."""
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    return lookup(
        members,
        summarize(members, ["bucket"], size="count(*)").filter("size > 1"),
        ["bucket"],
        "inner",
    )


def _likeliest_pairs(members: DataFrame) -> DataFrame:
    """Pair each node with at most one pivot: the one it collides with in the most buckets.

    A bucket's pivot is the member with the largest total bucket size. That member has the least unique content, so
    it is the most likely to match the others.
    """
    scored_members = members.join(
        summarize(members, ["node"], company="sum(size)"), "node"
    )
    pivots = summarize(
        scored_members, ["bucket"], pivot="min(struct(-company, node)).node"
    )
    collision_counts = summarize(
        lookup(members, pivots, ["bucket"]).filter("node != pivot"),
        ["node", "pivot"],
        n="count(*)",
    )
    return summarize(
        collision_counts, ["node"], pivot="min(struct(-n, pivot)).pivot"
    ).toDF("a", "b")


def _components(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``node`` and ``component`` for each node with at least one verified edge."""
    edges = as_parquet(
        _verify_pairs(_likeliest_pairs(members), shingle_sets, threshold)
    )
    components = as_parquet(connected_components(edges))

    labelled = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    bucket_flags = summarize(
        labelled, ["bucket"], divided="min(component) != max(component)"
    )
    unresolved = lookup(
        labelled, bucket_flags.filter("divided"), ["bucket"], "left_semi"
    ).select("node", "component")
    pairs = prefix_filter.candidate_pairs(
        checkpoint_and_lookup(shingle_sets, unresolved.distinct(), ["node"], "inner"),
        threshold,
    )
    extra_edges = as_parquet(_verify_pairs(pairs, shingle_sets, threshold))
    return (
        components
        if extra_edges.isEmpty()
        else as_parquet(connected_components(edges.union(extra_edges)))
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the node pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""
    for side in "ab":
        pairs = lookup(
            pairs,
            shingle_sets.select("node", "set").toDF(side, f"set_{side}").hint("merge"),
            [side],
            "inner",
        )
    overlap = F.size(F.array_intersect("set_a", "set_b")).cast("bigint")
    total_size = (F.size("set_a") + F.size("set_b")).cast("bigint")
    numerator, denominator = threshold.as_integer_ratio()
    return pairs.filter(
        overlap * (numerator + denominator) >= total_size * numerator
    ).select("a", "b")


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], words: int, band_slots: int
) -> Iterator[pa.RecordBatch]:
    for columns, shingle_sets in _shingle_batches(batches, words):
        band_keys = superminhash.band_keys(
            superminhash.signatures(shingle_sets), band_slots
        )
        bands = to_list_array(band_keys.ravel(), np.full(*band_keys.shape))
        yield pa.record_batch(
            columns
            | {
                "n_shingles": shingle_sets.sizes,
                "digest": shingle_sets.digests(),
                "bands": bands,
            }
        )


def _list_sets(
    batches: Iterable[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for columns, shingle_sets in _shingle_batches(batches, words):
        shingle_lists = to_list_array(
            shingle_sets.values.view(np.int64), shingle_sets.sizes
        )
        yield pa.record_batch(
            columns
            | {"set": shingle_lists}
            | prefix_filter.parity_bitmaps(shingle_sets)
        )


def _shingle_batches(
    batches: Iterable[pa.RecordBatch], words: int
) -> Iterator[tuple[dict, superminhash.ShingleSets]]:
    """Yield the columns other than ``text`` and the shingle sets for each slice of rows."""
    for batch in batches:
        for row_slice in text_ranges(batch["text"]):
            columns = {
                name: batch[name][row_slice]
                for name in batch.column_names
                if name != "text"
            }
            yield columns, superminhash.shingle_sets(batch["text"][row_slice], words)
