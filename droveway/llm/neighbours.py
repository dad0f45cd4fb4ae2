"""Approximate nearest neighbour search by inner product, using multi-probe LSH and exact reranking.

One hash family (see ``multiprobe``) covers the whole dataset. Each vector is routed to its bucket in every hash table,
and each query only to the non-empty buckets it probes. Skewed buckets are split into tiles, and tiles are packed into
cells of roughly equal size. Each task scores the tiles of one cell exactly and emits the top k per query, which are
then merged across all hash tables. The most likely buckets are probed first and their scores set a lower bound for
later rounds, so a query returns few candidates no matter how many cells it probes.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup
from droveway.frames.scratch import as_parquet
from droveway.llm.batches import to_list_array, row_ranges
from droveway.llm.multiprobe import MAX_TABLES, HashFamily, IndexOptions
from droveway.llm.tiles import tile_members, tile_visitors

_MATCHES = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_BUCKET = ["dimensions", "bucket"]
_CELL = ["dimensions", "hash_table", "cell"]
# Approximate limit on the total number of vector and query components per cell.
_CELL_VALUES = 2**22
_HASHED_AT_ONCE = 512
_WAVE_GROWTH = 12
_WIDENING = 4


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    index: IndexOptions | None = IndexOptions(),
    tile_rows: int = 2_048,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for the top ``k`` vectors found per query.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. The score is the exact
    inner product in double precision, with ties broken by the smaller ID. A query never matches its own ID. Queries
    with too few candidates are retried with wider slots, so each gets ``k`` rows whenever that many exist. With
    ``index=None`` all rows share one bucket, which gives the exact ground truth for measuring ``recall``.

    Rows are skipped if the ID is null or the vector is null, empty, zero or has a null or non-finite component. Only
    vectors of the same dimension are compared. Duplicate rows count once, and a duplicate ID uses its highest score.
    If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")
    vectors = as_parquet(_merge_copies(_filter_valid_vectors(vectors), k))
    queries = as_parquet(
        _filter_valid_vectors(queries).withColumn(
            "asker", F.monotonically_increasing_id()
        )
    )
    if index is None:
        return _multiprobe_search(vectors, queries, None, k, tile_rows)

    family, dimensions = _fit(vectors, queries, index, k, tile_rows)
    neighbours = _multiprobe_search(vectors, queries, family, k, tile_rows)
    while (
        family.separates(dimensions)
        and not (
            queries := as_parquet(
                _find_incomplete_queries(queries, neighbours, vectors, k)
            )
        ).isEmpty()
    ):
        family = replace(family, slot_width=_WIDENING * family.slot_width)
        neighbours = as_parquet(
            _best(
                neighbours.union(
                    _multiprobe_search(vectors, queries, family, k, tile_rows)
                ),
                k,
            )
        )
    return neighbours


def recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were found, or 1 if there are none."""
    hits = found.select("query_id", "vec_id", F.lit(1).alias("hit"))
    n_expected, n_hits = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.count("*"), F.count("hit"))
        .first()
    )
    return n_hits / n_expected if n_expected else 1.0


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    rows = df.select(
        F.col("vec_id").cast("bigint"),
        "embedding",
        F.array_size("embedding").alias("dimensions"),
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    ).distinct()


def _merge_copies(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest IDs per embedding. Identical vectors always tie, and one may be the query itself."""
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("place", row_number)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )


def _fit(
    vectors: DataFrame, queries: DataFrame, index: IndexOptions, k: int, tile_rows: int
) -> tuple[HashFamily, int]:
    """Return a hash family tuned to the 90th percentile ``k``-th neighbour distance, and the maximum dimension."""
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, value: F.hypot(acc, value))
    radius, dimensions = vectors.agg(F.max(norm), F.max("dimensions")).first()
    sample = as_parquet(
        queries.orderBy(F.xxhash64("vec_id", "embedding")).limit(index.sample_queries)
    )
    kth_scores = summarize(
        _multiprobe_search(vectors, sample, None, k, tile_rows),
        ["query_id"],
        score="min(score)",
    )
    cosine = F.col("score") / norm / (radius or 1.0)
    (p10_cosine,) = (
        kth_scores.join(sample, F.col("query_id") == F.col("vec_id"))
        .agg(F.percentile_approx(cosine, 0.1))
        .first()
    )
    distance = (
        math.sqrt(max(2 - 2 * p10_cosine, 1e-6))
        if p10_cosine is not None and math.isfinite(p10_cosine)
        else 2.0
    )
    return HashFamily(index, radius or 1.0, index.width * distance), dimensions or 0


def _find_incomplete_queries(
    queries: DataFrame, found: DataFrame, vectors: DataFrame, k: int
) -> DataFrame:
    """Return the queries that have fewer than ``k`` matches even though more candidates exist."""
    vector_ids = vectors.select("dimensions", "vec_id").distinct()
    match_counts = summarize(found, ["query_id"], n="count(*)").toDF(
        "vec_id", "n_found"
    )
    incomplete = (
        queries.join(match_counts, "vec_id", "left")
        .fillna({"n_found": 0})
        .filter(F.col("n_found") < k)
    )
    incomplete = incomplete.join(
        vector_ids.withColumn("own", F.lit(1)), ["dimensions", "vec_id"], "left"
    )
    incomplete = lookup(
        incomplete,
        summarize(vector_ids, ["dimensions"], n_ids="count(*)"),
        ["dimensions"],
        "inner",
    )
    return incomplete.filter("n_found < n_ids - coalesce(own, 0)").select(
        queries.columns
    )


def _multiprobe_search(
    vectors: DataFrame,
    queries: DataFrame,
    family: HashFamily | None,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Probe in rounds, using each query's current ``k``-th score as the lower bound (``floor``) for later rounds."""

    def search(members: pa.Table, visitors: pa.Table) -> pa.Table:
        return (
            _search_cell(members, visitors, k)
            if len(members) and len(visitors)
            else _MATCHES.empty_table()
        )

    entries = _in_buckets(vectors, family and family.buckets)
    probes = _in_buckets(queries, family and family.probes)
    n_tables, n_probes = (
        (family.options.tables, family.options.probes) if family else (1, 1)
    )
    neighbours, bounded_queries = None, queries.withColumn("floor", F.lit(-math.inf))
    for probe_range in _waves(n_tables, n_probes):
        round_probes = probes.filter(
            F.col("turn").between(probe_range[0], probe_range[-1])
        ).select("asker", *_BUCKET)
        vector_groups, query_groups = (
            df.groupBy(_CELL)
            for df in _route(
                entries, round_probes, bounded_queries, n_tables, tile_rows
            )
        )
        matches = vector_groups.cogroup(query_groups).applyInArrow(
            search, "query_id bigint, vec_id bigint, score double"
        )
        neighbours = as_parquet(
            _best(
                (
                    matches
                    if neighbours is None
                    else matches.union(neighbours.drop("rank"))
                ),
                k,
            )
        )
        lower_bounds = neighbours.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        bounded_queries = queries.join(lower_bounds, "vec_id", "left").withColumn(
            "floor", F.coalesce("floor", F.lit(-math.inf))
        )
    return neighbours


def _waves(tables: int, probes: int) -> Iterator[range]:
    """Yield geometrically growing ranges of the probe sequence, starting with the query's own bucket in each table."""
    start, end = 0, tables
    while start < probes:
        yield range(start, end)
        start, end = end, _WAVE_GROWTH * end


def _best(matches: DataFrame, k: int) -> DataFrame:
    max_scores = summarize(
        matches.repartition("query_id"), ["query_id", "vec_id"], score="max(score)"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return max_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _route(
    entries: DataFrame,
    probes: DataFrame,
    queries: DataFrame,
    tables: int,
    tile_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Return one row per vector and ``tile``, and one row per query and cell with the ``tiles`` it probes there."""
    bucket_sizes = summarize(entries, _BUCKET, members="count(*)").join(
        summarize(probes, _BUCKET, visits="count(*)"), _BUCKET
    )
    split_columns = {
        "lanes": F.ceil(F.col("members") / tile_rows),
        "blocks": F.ceil(F.col("visits") / tile_rows),
    }
    buckets = as_parquet(bucket_sizes.withColumns(split_columns))
    (n_values,) = buckets.selectExpr(
        "coalesce(sum((members * blocks + visits * lanes) * dimensions), 1)"
    ).first()
    n_cells = math.ceil(n_values / _CELL_VALUES / tables)

    tile = F.xxhash64("bucket", "lane", "block")
    partition_columns = {
        "tile": tile,
        "hash_table": F.pmod("bucket", F.lit(MAX_TABLES)),
        "cell": F.pmod(tile, F.lit(n_cells)),
    }
    buckets = buckets.select(*_BUCKET, *split_columns)
    routed_vectors = tile_members(
        lookup(entries, buckets, _BUCKET, "inner"), "vec_id"
    ).withColumns(partition_columns)
    routed_probes = tile_visitors(
        lookup(probes, buckets, _BUCKET, "inner"), "asker"
    ).withColumns(partition_columns)
    routed_queries = summarize(
        routed_probes, ["asker", "hash_table", "cell"], tiles="collect_list(tile)"
    ).join(queries, "asker")
    return routed_vectors.select(
        *_CELL, "vec_id", "embedding", "tile"
    ), routed_queries.drop("asker")


def _in_buckets(
    rows: DataFrame, keys_of: Callable[[np.ndarray], np.ndarray] | None
) -> DataFrame:
    """Explode rows by ``bucket``, with ``turn`` as its index. Keys are materialized so counting and routing agree."""
    if keys_of is None:
        return rows.withColumns({"turn": F.lit(0), "bucket": F.xxhash64("dimensions")})
    schema = rows.withColumn("buckets", F.lit(None).cast("array<bigint>")).schema
    keyed = as_parquet(
        rows.mapInArrow(partial(_compute_bucket_keys, keys_of=keys_of), schema)
    )
    return keyed.select(*rows.columns, F.posexplode("buckets").alias("turn", "bucket"))


def _compute_bucket_keys(
    batches: Iterable[pa.RecordBatch], keys_of: Callable[[np.ndarray], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dimensions in batch["dimensions"].unique():
            dimension_batch = batch.filter(pc.equal(batch["dimensions"], dimensions))
            for row_slice in row_ranges(
                np.ones(len(dimension_batch), np.int64), _HASHED_AT_ONCE
            ):
                keys = keys_of(_to_embedding_matrix(dimension_batch[row_slice]))
                yield dimension_batch[row_slice].append_column(
                    "buckets", to_list_array(keys.ravel(), np.full(*keys.shape))
                )


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _search_cell(members: pa.Table, visitors: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` matches, scoring one tile at a time and pruning against the running top ``k``."""
    members = members.sort_by([("tile", "ascending"), ("vec_id", "ascending")])
    vector_ids = members["vec_id"].to_numpy()
    query_ids = visitors["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(members)
    queries = _to_embedding_matrix(visitors)
    top_scores = np.repeat(visitors["floor"].to_numpy()[:, None], k, axis=1)
    matches = []
    for vector_rows, query_rows in _tiles(members, visitors):
        # Unlike matmul, einsum sums every pair in the same order, so identical vectors get exactly equal scores.
        scores = np.einsum("qd,vd->qv", queries[query_rows], vectors[vector_rows])
        unique_ids, id_offsets = np.unique(vector_ids[vector_rows], return_index=True)
        if len(unique_ids) < scores.shape[1]:
            scores = np.maximum.reduceat(scores, id_offsets, axis=1)
        not_self = query_ids[query_rows, None] != unique_ids
        top_scores[query_rows] = np.partition(
            np.hstack([top_scores[query_rows], np.where(not_self, scores, -np.inf)]), -k
        )[:, -k:]
        query_idx, vector_idx = np.nonzero(
            not_self & (scores >= top_scores[query_rows, :1])
        )
        matches.append(
            (
                query_rows[query_idx],
                unique_ids[vector_idx],
                scores[query_idx, vector_idx],
            )
        )
    if not matches:
        return _MATCHES.empty_table()

    query_rows, match_ids, scores = map(np.concatenate, zip(*matches))
    order = np.flatnonzero(scores >= top_scores[query_rows, 0])
    order = order[np.lexsort((match_ids[order], -scores[order], query_rows[order]))]
    top_k_idx = order[
        np.arange(len(order)) - np.searchsorted(query_rows[order], query_rows[order])
        < k
    ]
    return pa.table(
        [query_ids[query_rows[top_k_idx]], match_ids[top_k_idx], scores[top_k_idx]],
        schema=_MATCHES,
    )


def _tiles(members: pa.Table, visitors: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice of sorted vectors and the query row indices for each tile that has both."""
    tile_lists = visitors["tiles"].combine_chunks()
    vector_tiles = members["tile"].to_numpy()
    query_tiles = tile_lists.flatten().to_numpy()
    query_rows = pc.list_parent_indices(tile_lists).to_numpy()
    order = np.argsort(query_tiles)
    probed_tiles, tile_offsets = np.unique(query_tiles[order], return_index=True)
    starts, ends = (
        np.searchsorted(vector_tiles, probed_tiles, side) for side in ("left", "right")
    )
    for start, end, tile_query_rows in zip(
        starts, ends, np.split(query_rows[order], tile_offsets[1:])
    ):
        if start < end:
            yield slice(start, end), tile_query_rows
