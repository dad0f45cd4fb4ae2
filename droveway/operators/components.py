"""Connected components by iterative graph contraction.

In each iteration every node merges into the member of its neighbourhood with the lowest hash, as in Bögeholz,
Brand and Todor, "In-database connected component analysis" (ICDE 2020). This shrinks any graph by a constant
factor, including long chains. It uses only aggregations and joins, so high-degree nodes are not a bottleneck.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup
from droveway.frames.scratch import as_parquet, checkpoint

# Contraction stops once at most this many edges (under 2 MB) remain; a single task then processes the rest.
MAX_LOCAL_EDGES = 100_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return the ``component`` of each ``node`` in the two bigint columns of ``edges``.

    A component's id is that of an arbitrary member node.
    """
    edges = checkpoint(edges.toDF("a", "b"))
    merge_history = []
    for seed in count():
        adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        min_hash_node = (
            f"IF(xxhash64(node, {seed}) < xxhash64(neighbour, {seed}), node, neighbour)"
        )
        merges = checkpoint(
            summarize(
                adjacency,
                ["node"],
                target=f"min_by({min_hash_node}, xxhash64({min_hash_node}, {seed}))",
            )
        )
        merge_history.append(merges)
        for endpoint in "ab":
            edges = lookup(
                edges, merges.toDF(endpoint, f"new_{endpoint}"), [endpoint], "inner"
            )
        edges = as_parquet(
            edges.filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )
        if edges.count() <= max_local_edges:
            break

    components = _local_components(edges)
    for merges in reversed(merge_history):
        components = lookup(
            merges, components.toDF("target", "component"), ["target"]
        ).selectExpr("node", "coalesce(component, target) AS component")
    return checkpoint(components)


def _local_components(edges: DataFrame) -> DataFrame:
    """Compute the components of a small graph in a single task, using union-find with path compression."""

    def label_components(batches):
        edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
        if not edge_arrays:
            return
        nodes, endpoints = np.unique(np.concatenate(edge_arrays), return_inverse=True)
        endpoints = endpoints.reshape(-1, 2)
        parent = np.arange(len(nodes))
        while len(endpoints):
            np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
        yield pa.record_batch({"node": nodes, "component": nodes[parent]})

    return edges.coalesce(1).mapInArrow(
        label_components, "node bigint, component bigint"
    )
