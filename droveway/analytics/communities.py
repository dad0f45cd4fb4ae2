"""Community detection: find groups of sites that trade animals mostly with each other.

Implements the Louvain method (Blondel, Guillaume, Lambiotte and Lefebvre, 2008) with synchronous updates. Each
site moves to the neighbouring community with the highest modularity gain, each community is then contracted to a
single node, and the process repeats while modularity improves. Unlike label propagation, it does not collapse into
one community around a hub such as a large slaughterhouse, because modularity discounts trade expected from size alone.
"""

from pyspark.sql import DataFrame

from droveway.analytics.networks import trade_links
from droveway.frames.grouping import summarize
from droveway.frames.joins import ROW_BYTES, lookup
from droveway.frames.scratch import as_parquet, checkpoint_and_measure

# Approximate number of joins against node-level tables while processing one graph.
_JOINS_PER_GRAPH = 16


def trade_communities(
    movements: DataFrame, sweeps: int = 3, min_gain: float = 0.01
) -> DataFrame:
    """Return each trading site's ``community_id`` (the lowest site id in the community) and community size.

    ``heads`` is the total the site sent and received, or null on bigint overflow. ``inside_share`` is the fraction
    of that total traded within the community. Coarsening stops when the modularity gain falls below ``min_gain``.
    """
    symmetric_edges_expr = "stack(2, origin, dest, dest, origin) AS (node, neighbour)"
    site_graph = _Graph(
        trade_links(movements).selectExpr(symmetric_edges_expr, "heads AS weight")
    )

    graph = site_graph
    membership = site_graph.singletons()
    while True:
        partition = graph.improve(graph.join_heavier_neighbours(), sweeps - 1)
        contracted = graph.contract(partition)
        gain = contracted.modularity - graph.modularity
        if gain > 0:
            mapping = partition.selectExpr("node AS community", "community AS merged")
            membership = graph.join(membership, mapping, "community").selectExpr(
                "node", "degree", "merged AS community"
            )
            graph = contracted
        if gain < min_gain:
            break

    # Refine at site level, since early merges can leave individual sites in the wrong community.
    membership = as_parquet(membership)
    refined = site_graph.improve(membership, sweeps)
    return _summarize_communities(
        site_graph,
        (
            refined
            if site_graph.contract(refined).modularity > graph.modularity
            else membership
        ),
    )


class _Graph:
    """An undirected graph stored as ``node``, ``neighbour``, ``weight`` rows, with each edge in both directions.

    A partition (community assignment) is a DataFrame of ``node``, ``degree`` and ``community``. Weights are whole
    numbers, so sums are exact and results are deterministic.
    """

    def __init__(self, edges: DataFrame):
        self.edges = as_parquet(
            summarize(edges, ["node", "neighbour"], weight="sum(weight)")
        )
        self.nodes, self.size, self.total, self.modularity = checkpoint_and_measure(
            summarize(
                self.edges,
                ["node"],
                degree="sum(weight)",
                inside="sum(IF(node = neighbour, weight, 0))",
            ),
            "count(*)",
            "coalesce(sum(degree), 1)",
            "coalesce(round(sum(inside) / sum(degree) - sum(pow(degree, 2)) / pow(sum(degree), 2), 9), 0D)",
        )

    def join(self, df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
        """Inner join ``df`` to a lookup table with at most one row per node.

        Broadcasts go through the driver, so these tables are broadcast only if their combined size is small.
        """
        return lookup(
            df,
            lookup_df,
            [key],
            "inner",
            table_bytes=self.size * ROW_BYTES * _JOINS_PER_GRAPH,
        )

    def singletons(self) -> DataFrame:
        return self.nodes.selectExpr("node", "degree", "node AS community")

    def join_heavier_neighbours(self) -> DataFrame:
        """Run the first sweep. Nodes move only to a higher-degree neighbour (ties by id), so pairs cannot swap."""
        return self._sweep(
            self.singletons(), "(best.mass, best.candidate) > (degree, node)"
        )

    def improve(self, partition: DataFrame, sweeps: int) -> DataFrame:
        """Run further sweeps. Each skips a different pseudo-random quarter of the nodes to prevent oscillation."""
        for sweep in range(sweeps):
            partition = self._sweep(
                partition, f"xxhash64(node, {sweep}, {self.size}) & 3 != 0"
            )
        return partition

    def labelled_edges(self, partition: DataFrame) -> DataFrame:
        """Return the edges with the node's community in ``community`` and the neighbour's in ``other``."""
        edges = self.join(self.edges, partition.selectExpr("node", "community"), "node")
        return self.join(
            edges,
            partition.selectExpr("node AS neighbour", "community AS other"),
            "neighbour",
        )

    def contract(self, partition: DataFrame) -> "_Graph":
        """Contract each community to a single node. The new graph's ``modularity`` equals that of the partition."""
        edges = self.labelled_edges(partition)
        return _Graph(
            edges.selectExpr("community AS node", "other AS neighbour", "weight")
        )

    def _sweep(self, partition: DataFrame, move_condition: str) -> DataFrame:
        non_loop_edges = self.edges.filter("node != neighbour")
        neighbours = self.join(
            non_loop_edges,
            partition.selectExpr("node AS neighbour", "community"),
            "neighbour",
        )
        current = partition.selectExpr("node", "community AS candidate", "0D AS weight")
        link_weights = summarize(
            current.union(neighbours.selectExpr("node", "community", "weight")),
            ["node", "candidate"],
            tie="sum(weight)",
        )
        community_degrees = summarize(
            partition, ["community AS candidate"], mass="sum(degree)"
        )
        candidates = self.join(
            self.join(link_weights, community_degrees, "candidate"), partition, "node"
        )
        gain_expr = f"tie - degree / {self.total}D * (mass - IF(candidate = community, degree, 0))"
        best_moves = summarize(
            candidates,
            ["node", "degree", "community"],
            best=f"max(struct({gain_expr} AS gain, candidate = community AS stays, candidate, mass))",
        )
        return as_parquet(
            best_moves.selectExpr(
                "node",
                "degree",
                f"IF({move_condition}, best.candidate, community) AS community",
            )
        )


def _summarize_communities(site_graph: _Graph, partition: DataFrame) -> DataFrame:
    site_totals = summarize(
        site_graph.labelled_edges(partition),
        ["node", "community"],
        heads="try_cast(sum(weight) AS bigint)",
        inside_share="sum(IF(community = other, weight, 0)) / sum(weight)",
    )
    communities = summarize(
        partition, ["community"], community_id="min(node)", community_size="count(*)"
    )
    return site_graph.join(site_totals, communities, "community").selectExpr(
        "node AS site_id", "community_id", "community_size", "heads", "inside_share"
    )
