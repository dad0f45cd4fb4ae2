"""Tests that community detection broadcasts node tables only for small graphs."""

import pytest

from droveway.analytics.communities import _Graph


@pytest.mark.parametrize(("nodes", "is_broadcast"), [(100, True), (40_000, False)])
def test_broadcasts_nodes_only_for_small_graphs(spark, capsys, nodes, is_broadcast):
    graph = _Graph(
        spark.range(nodes).selectExpr(
            "id AS node", "id ^ 1 AS neighbour", "1D AS weight"
        )
    )
    labelled_df = graph.labelled_edges(graph.singletons())
    assert len(labelled_df.collect()) == nodes
    labelled_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
