"""Trade graph analysis: connected components of farms and PageRank of sites."""

from pyspark.sql import DataFrame

from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup
from droveway.frames.scratch import checkpoint, checkpoint_and_measure, new_folder
from droveway.functions.livestock import site_id_for_side
from droveway.operators.components import connected_components
from droveway.sources.buckets import Buckets
from droveway.sources.filesystem import Folder, escape_glob

_STEPS_PER_CHECKPOINT = 8
_LINKS_PER_BUCKET = 2_000_000


def trade_links(movements: DataFrame) -> DataFrame:
    """Return the total ``heads`` sent from each ``origin`` to each ``dest``, excluding self-loops and empty movements.

    Totals are doubles, which sum exactly below 2**53 and do not overflow on extreme amounts.
    """
    heads = "aggregate(herd.amount, 0D, (total, amount) -> total + coalesce(amount, 0))"
    edges = movements.selectExpr(
        f"{site_id_for_side('origin')} AS origin",
        f"{site_id_for_side('dest')} AS dest",
        f"{heads} AS heads",
    )
    return summarize(
        edges.filter("origin != dest AND heads > 0"),
        ["origin", "dest"],
        heads="sum(heads)",
    )


def farm_networks(movements: DataFrame) -> DataFrame:
    """Assign each trading farm to a network: its connected component in that year's farm-to-farm movement graph."""
    edges = checkpoint(
        movements.selectExpr(
            "year(move_date) AS move_year", "origin_farm_id", "dest_farm_id"
        )
        .dropna()
        .distinct()
    )
    nodes = checkpoint(
        edges.selectExpr(
            "move_year", "explode(array(origin_farm_id, dest_farm_id)) AS farm_id"
        )
        .distinct()
        .selectExpr("*", "monotonically_increasing_id() AS node")
    )
    for side in ("origin", "dest"):
        join_keys = ["move_year", f"{side}_farm_id"]
        edges = lookup(
            edges, nodes.toDF(*join_keys, f"{side}_node"), join_keys, "inner"
        )
    members = nodes.join(
        connected_components(edges.selectExpr("origin_node", "dest_node")), "node"
    )
    networks = summarize(
        members, ["component"], network_id="min(farm_id)", network_size="count(*)"
    )
    return lookup(members, networks, ["component"]).selectExpr(
        "move_year", "farm_id", "network_id", "network_size"
    )


def site_rank(
    movements: DataFrame, damping: float = 0.85, tolerance: float = 2e-6
) -> DataFrame:
    """Compute each trading site's PageRank, weighted by head count. Scores sum to the number of sites.

    Redistributing the rank of dangling nodes (sites that send nothing) only rescales the result. The iteration
    therefore solves ``score = 1 + inflow``, which needs no global sum per step, and normalizes once at the end. It
    stops when no score's relative change over a batch of steps exceeds ``tolerance``.

    The edges are written once, bucketed by origin, so each step shuffles only the scores.
    """
    edges, edge_count = checkpoint_and_measure(trade_links(movements), "count(*)")
    buckets = Buckets(
        "site_id",
        max(
            edges.sparkSession.sparkContext.defaultParallelism,
            edge_count // _LINKS_PER_BUCKET,
        ),
    )
    edges_with_totals = lookup(
        edges, summarize(edges, ["origin"], sent="sum(heads)").hint("merge"), ["origin"]
    )
    share_expr = f"{damping}D * heads / sent AS share"
    transitions = _in_buckets(
        edges_with_totals.selectExpr("origin AS site_id", "dest", share_expr), buckets
    )
    base_scores = checkpoint(
        edges.selectExpr(
            "explode(array(origin, dest)) AS site_id", "1D AS score"
        ).distinct()
    )

    def compute_contributions(scores: DataFrame) -> DataFrame:
        joined = transitions.join(
            scores.repartition(buckets.count, buckets.key).hint("shuffle_hash"),
            buckets.key,
        )
        return base_scores.union(joined.selectExpr("dest", "score * share"))

    scores, max_change = base_scores, 1.0
    while max_change > tolerance:
        previous_scores = scores.selectExpr("site_id", "0D AS score", "score AS before")
        for _ in range(_STEPS_PER_CHECKPOINT - 1):
            scores = summarize(
                compute_contributions(scores), ["site_id"], score="sum(score)"
            )
        combined = previous_scores.unionByName(
            compute_contributions(scores), allowMissingColumns=True
        )
        scores, max_change, mean_score = checkpoint_and_measure(
            summarize(combined, ["site_id"], score="sum(score)", before="sum(before)"),
            "coalesce(max(abs(score - before) / score), 0D)",
            "coalesce(avg(score), 1D)",
        )
    return scores.selectExpr("site_id", f"score / {mean_score}D AS score")


def _in_buckets(rows: DataFrame, buckets: Buckets) -> DataFrame:
    spark = rows.sparkSession
    uri = Folder(spark, new_folder(spark)).uri
    buckets.write(rows.repartition(buckets.count, buckets.key), uri)
    return buckets.read(spark, escape_glob(uri), rows.schema)
