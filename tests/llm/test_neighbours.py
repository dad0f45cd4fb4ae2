import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from droveway.llm import neighbours, queries
from droveway.llm.multiprobe import HashFamily, IndexOptions, perturbation_sets
from droveway.llm.neighbours import nearest_neighbours, recall
from tests.support import assert_rows, read_rows


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def test_perturbation_sets_start_unperturbed_and_exclude_opposing_shifts():
    perturbations = perturbation_sets(3, 1000)
    assert len(perturbations) == len(np.unique(perturbations, axis=0)) == 3**3
    assert perturbations[:3].tolist() == [
        [0] * 6,
        [1, 0, 0, 0, 0, 0],
        [0, 1, 0, 0, 0, 0],
    ]
    assert not (perturbations & perturbations[:, ::-1]).any()


@pytest.mark.parametrize(
    "noise, norms, most_scanned", [(0.3, 0, 0.05), (100, 0, 0.85), (0.3, 0.5, 1)]
)
def test_probes_reach_high_recall_within_scan_limit(noise, norms, most_scanned):
    rng = np.random.default_rng(0)
    points = np.repeat(
        rng.standard_normal((200, 64)), 50, axis=0
    ) + noise * rng.standard_normal((10_000, 64))
    points *= rng.lognormal(0, norms, (10_000, 1)) / np.linalg.norm(
        points, axis=1, keepdims=True
    )
    query_points = points[::50]
    radius = np.linalg.norm(points, axis=1).max()
    options = IndexOptions()
    cosines = (
        np.sort(query_points @ points.T)[:, -20]
        / np.linalg.norm(query_points, axis=1)
        / radius
    )
    family = HashFamily(
        options, radius, options.width * math.sqrt(2 - 2 * np.quantile(cosines, 0.1))
    )
    buckets = family.buckets(points)
    candidates = [
        np.flatnonzero(np.isin(buckets, probes).any(axis=1))
        for probes in family.probes(query_points)
    ]
    assert (
        np.mean(
            [
                np.isin(np.argsort(points @ q)[-20:], ids)
                for q, ids in zip(query_points, candidates)
            ]
        )
        > 0.93
    )
    assert np.mean([len(ids) for ids in candidates]) <= most_scanned * len(points)


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    valid = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (2, [2.0, -5.0]),
        (4, [-1.0, 0.0]),
        (5, [9.0]),
    ]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    df = vectors(
        spark, [*valid, *enumerate(invalid, 10), (None, [9.0, 9.0])]
    ).withColumn("bucket", F.lit("own"))
    result = nearest_neighbours(df, df.filter("vec_id = 1 OR vec_id >= 5"), tile_rows=2)
    assert_rows(result, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    df = vectors(spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(300)])
    result = nearest_neighbours(df, df.filter("vec_id IN (1, 200)"), k=2, tile_rows=1)
    assert_rows(result.drop("score"), [(1, 1, 0), (1, 2, 2), (200, 1, 0), (200, 2, 1)])


def clusters(n_clusters: int, cluster_size: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(n_clusters)
    points = np.repeat(rng.standard_normal((n_clusters, 32)), cluster_size, axis=0)
    points += noise * rng.standard_normal(points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_routed_row_count_scales_linearly_on_clustered_vectors(spark, monkeypatch):
    routed, original_route = [], neighbours._route
    monkeypatch.setattr(neighbours, "_CELL_VALUES", 2**15)
    monkeypatch.setattr(
        neighbours,
        "_route",
        lambda *args: routed.append(original_route(*args)) or routed[-1],
    )
    row_counts = []
    for points in (clusters(100, 40, 0.1), clusters(400, 40, 0.1)):
        df = vectors(spark, list(enumerate(points.tolist())))
        rows = nearest_neighbours(df, df.filter("vec_id % 20 = 0")).collect()
        approx_pairs = {(row.query_id, row.vec_id) for row in rows}
        exact_pairs = {
            (i, j)
            for i in range(0, len(points), 20)
            for j in np.argsort(points @ points[i])[-21:-1]
        }
        assert len(approx_pairs) == len(exact_pairs) and len(
            approx_pairs & exact_pairs
        ) >= 0.9 * len(exact_pairs)
        row_counts.append(sum(side.count() for sides in routed for side in sides))
        routed.clear()
    assert row_counts[1] < 5 * row_counts[0]


def test_multi_pass_search_returns_top_k_across_all_probed_buckets(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_CELL_VALUES", 2**15)
    points = clusters(600, 1, 0)
    family = HashFamily(IndexOptions(), radius=1.0, slot_width=2.0)
    monkeypatch.setattr(neighbours, "_fit", lambda *args: (family, 32))
    buckets, expected = family.buckets(points), []
    for query_id, probes in zip(range(0, 600, 20), family.probes(points[::20])):
        candidates = set(
            np.flatnonzero(np.isin(buckets, probes).any(axis=1)).tolist()
        ) - {query_id}
        top_k = sorted(
            candidates, key=lambda vec_id: -points[vec_id] @ points[query_id]
        )[:3]
        expected += [(query_id, rank, vec_id) for rank, vec_id in enumerate(top_k, 1)]
    df = vectors(spark, list(enumerate(points.tolist())))
    assert_rows(
        nearest_neighbours(df, df.filter("vec_id % 20 = 0"), k=3, tile_rows=4).drop(
            "score"
        ),
        expected,
    )


def test_outlier_query_falls_back_to_wider_slots(spark):
    points = clusters(2, 30, 0.02)
    df = vectors(spark, list(enumerate([*points.tolist(), (-points[0]).tolist()])))
    counts = nearest_neighbours(df, df, k=3).groupBy("query_id").count()
    assert_rows(counts, [(query_id, 3) for query_id in range(61)])


def test_deduplicates_ids_by_highest_score(spark):
    df = vectors(spark, [(1, [5.0]), (1, [4.0]), (1, [3.0]), (2, [2.0]), (3, [1.0])])
    result = nearest_neighbours(df, vectors(spark, [(9, [1.0])]), k=2, index=None)
    assert_rows(result, [(9, 1, 1, 5.0), (9, 2, 2, 2.0)])


def test_handles_empty_input(spark):
    empty_df = vectors(spark, [])
    single_df = vectors(spark, [(1, [1.0])])
    assert (
        nearest_neighbours(empty_df, single_df).collect()
        == nearest_neighbours(single_df, empty_df).collect()
        == []
    )


def test_recall_and_exact_scores_on_embeddings_dataset(spark, large_data_dir):
    points = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_rows(large_data_dir, "embeddings")
    }
    expected = []
    for query_id in (vec_id for vec_id in points if vec_id % 20 == 0):
        top_k = sorted(
            (-float(point @ points[query_id]), i)
            for i, point in points.items()
            if i != query_id
        )[:20]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    df = queries.read_corpus(spark, large_data_dir, "embeddings")
    exact_df = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), index=None, tile_rows=70
    )
    assert_rows(exact_df, expected)

    approx_df = queries.embedding_neighbours(spark, large_data_dir)
    rows = approx_df.collect()
    assert len(rows) == len(expected) and recall(approx_df, exact_df) >= 0.93
    assert all(
        math.isclose(
            row.score, points[row.query_id] @ points[row.vec_id], rel_tol=1e-12
        )
        for row in rows
    )
