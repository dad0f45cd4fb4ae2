"""Compare tracing and network jobs with brute-force results on the datasets and on small edge-case graphs."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from droveway import schemas
from droveway.analytics import networks, tracing
from droveway.analytics.communities import trade_communities
from droveway.analytics.networks import site_rank
from droveway.queries import sites, trade
from droveway.vocabulary import FARM_ID_COLUMNS
from tests import examples
from tests.model import data, graphs, values
from tests.support import assert_rows, dicts, table

START_DATE = date(2024, 1, 1)

# Covers a long same-day path with an earlier shortcut edge, a cycle, a resale by a slaughterhouse, an edge
# dated too late to be traversed, a self-loop, and rows with a null date, a null site or a zero head count.
EDGE_CASE_MOVEMENTS = examples.movements(
    *((farm_id, farm_id + 1, START_DATE + timedelta(5), 3) for farm_id in range(1, 12)),
    (12, 9000, START_DATE + timedelta(6), 4),
    (1, 12, START_DATE, 1),
    (20, 21, START_DATE, 2),
    (21, 20, date(2023, 1, 1), 2),
    (22, 20, START_DATE, 2),
    (9000, 30, START_DATE + timedelta(9), 1),
    (31, 12, START_DATE + timedelta(7), 1),
    (40, 40, START_DATE, 1),
    (41, 1, None, 1),
    (None, 1, START_DATE, 1),
    (42, 43, START_DATE, 0),
)


@pytest.fixture(scope="module", params=["data set", "awkward"])
def folder(request, tmp_path_factory, data_dir):
    if request.param == "awkward":
        return examples.create_data_dir(
            tmp_path_factory.mktemp("graph"), movements=EDGE_CASE_MOVEMENTS
        )
    return data_dir


def test_forward_trace(spark, folder):
    parent_ids = {
        unit["admin_id"]: unit["parent_id"] for unit in data.rows(folder, "admin_units")
    }
    adm2_by_farm = {
        farm["farm_id"]: parent_ids.get(farm["adm3_id"])
        for farm in data.rows(folder, "farms")
    }
    farm_counts = Counter(filter(None, adm2_by_farm.values()))
    seeds = {
        farm_id
        for farm_id, adm2_id in adm2_by_farm.items()
        if adm2_id == max(sorted(farm_counts), key=farm_counts.get)
    }
    movements = [row for row in data.rows(folder, "movements") if row["move_date"]]
    reached = dict.fromkeys(
        seeds, max(row["move_date"] for row in movements) - timedelta(365)
    )
    edges = graphs.dated_links(
        row for row in movements if row["origin_type"] != "SLAUGHTERHOUSE"
    )
    while updates := {
        dst: day
        for src, dst, day in edges
        if reached.get(src, date.max) <= day < reached.get(dst, date.max)
    }:
        reached |= updates
    assert_rows(
        trade.trace_forward(spark, folder),
        [(site, day, site in seeds) for site, day in reached.items()],
    )


def test_backward_trace(spark, folder):
    movements = data.rows(folder, "movements")
    slaughter_movements = (
        row for row in movements if row["dest_type"] == "SLAUGHTERHOUSE"
    )
    arrival_counts = Counter(
        dest for row in slaughter_movements for _, dest, _ in graphs.dated_links([row])
    )
    target = max(sorted(arrival_counts), key=arrival_counts.get)
    unvisited_edges, frontier, suppliers, tier = (
        graphs.dated_links(movements),
        {target: date.max},
        {},
        0,
    )
    while tier_edges := sorted(
        (day, src, dst)
        for src, dst, day in unvisited_edges
        if day <= frontier.get(dst, date.min)
    ):
        tier += 1
        unvisited_edges -= {(src, dst, day) for day, src, dst in tier_edges}
        frontier = {src: day for day, src, _ in tier_edges}
        for site, day in frontier.items():
            first_tier, latest_day = suppliers.get(site, (tier, day))
            suppliers[site] = first_tier, max(day, latest_day)
    assert_rows(
        trade.trace_back_tiers(spark, folder),
        [(site, *suppliers[site]) for site in suppliers.keys() - {target}],
    )


def test_each_hop_prunes_edge_scan_to_frontier_buckets(spark, monkeypatch, capsys):
    edge_counts, original_lookup = [], tracing.lookup

    def lookup_spy(edges_df, *args, **kwargs):
        edges_df.explain("formatted")
        edge_counts.append(edges_df.count())
        return original_lookup(edges_df, *args, **kwargs)

    monkeypatch.setattr(tracing, "lookup", lookup_spy)
    chains_df = (
        spark.range(20_000)
        .filter("id % 11 != 10")
        .selectExpr("id AS origin", "id + 1 AS dest", "0 AS day")
    )
    reached_df = tracing.earliest_arrivals(
        chains_df, spark.sql("SELECT 0L AS site_id, 0 AS day")
    )
    assert_rows(reached_df, [(site, 0, site) for site in range(11)])
    assert max(edge_counts) < 50 and "EqualTo(bucket," in capsys.readouterr().out


def test_farm_networks(spark, folder):
    edges = [
        [(row["move_date"].year, row[f"{side}_farm_id"]) for side in ("origin", "dest")]
        for row in data.rows(folder, "movements")
        if None not in (row["move_date"], row["origin_farm_id"], row["dest_farm_id"])
    ]
    expected = [
        (*node, min(component)[1], len(component))
        for node, component in graphs.components(edges).items()
    ]
    assert_rows(trade.farm_trade_networks(spark, folder), expected)


def test_identity_clusters(spark, data_dir):
    registry_ids = [values.identifiers(farm) for farm in data.rows(data_dir, "farms")]
    feed_ids = [
        values.identifiers(
            {
                "ext_ids": [
                    {"kind": kind, "code": row[name]}
                    for kind, name in FARM_ID_COLUMNS.items()
                ]
            }
        )
        for row in data.rows(data_dir, "farm_feed")
    ]
    clusters = graphs.components(registry_ids + feed_ids)
    farm_counts = Counter(clusters[min(ext_ids)] for ext_ids in registry_ids if ext_ids)
    expected = [
        (*ext_id, min(map(":".join, cluster)), len(cluster), farm_counts[cluster])
        for ext_id, cluster in clusters.items()
    ]
    assert_rows(sites.farm_identity_clusters(spark, data_dir), expected)


def test_site_rank_matches_exact_pagerank_solution(spark, folder):
    flows = graphs.flows(data.rows(folder, "movements"))
    site_index = {
        site: i for i, site in enumerate({site for edge in flows for site in edge})
    }
    weights = np.zeros((len(site_index), len(site_index)))
    for (origin, dest), heads in flows.items():
        weights[site_index[dest], site_index[origin]] = heads
    weights[:, weights.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(site_index)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(site_index), 0.15),
    )
    assert_rows(
        trade.site_rank(spark, folder), zip(site_index, scores.tolist()), tolerance=1e-6
    )


def test_site_rank_iteration_does_not_shuffle_edges(spark, monkeypatch, capsys):
    original_measure = networks.checkpoint_and_measure

    def explain_and_measure(df, *aggregates):
        df.explain("formatted")
        return original_measure(df, *aggregates)

    monkeypatch.setattr(networks, "checkpoint_and_measure", explain_and_measure)
    movements_df = table(
        spark, schemas.MOVEMENTS, examples.movements((1, 2, START_DATE, 5))
    )
    assert_rows(site_rank(movements_df), [(1, 1 / 1.425), (2, 1.85 / 1.425)])
    plan_nodes = capsys.readouterr().out.split("\n\n")
    exchanges = [
        node
        for node in plan_nodes
        if node.strip().partition("\n")[0].endswith("Exchange")
    ]
    assert exchanges and not any("share#" in node for node in exchanges)


def test_communities_have_high_modularity_and_correct_metrics(spark, folder):
    flows = graphs.flows(data.rows(folder, "movements"))
    rows = dicts(trade.trade_communities(spark, folder))
    community = {row["site_id"]: row["community_id"] for row in rows}
    assert len(rows) == len({site for edge in flows for site in edge})
    assert graphs.modularity(flows, community) > 0.5
    for row in rows:
        members = [site for site in community if community[site] == row["community_id"]]
        site_flows = [
            (heads, community[src] == community[dst])
            for (src, dst), heads in flows.items()
            if row["site_id"] in (src, dst)
        ]
        assert (row["community_id"], row["community_size"]) == (
            min(members),
            len(members),
        )
        assert row["heads"] == sum(heads for heads, _ in site_flows)
        assert row["inside_share"] == pytest.approx(
            sum(heads for heads, is_internal in site_flows if is_internal)
            / row["heads"]
        )


def test_network_jobs_tolerate_head_count_overflow(spark):
    rows = examples.movements(
        *[(1, 2, START_DATE, 9 * 10**18)] * 2, (3, 4, START_DATE, 5)
    )
    movements_df = table(spark, schemas.MOVEMENTS, rows)
    assert_rows(
        site_rank(movements_df),
        [(site, (1.85, 1)[site % 2] / 1.425) for site in range(1, 5)],
        tolerance=1e-6,
    )
    assert_rows(
        trade_communities(movements_df).select("site_id", "heads"),
        [(1, None), (2, None), (3, 5), (4, 5)],
    )


def test_planted_communities_are_recovered_despite_a_shared_slaughterhouse(spark):
    rng = random.Random(1)
    farms_by_region = [[100 * region + i for i in range(15)] for region in range(5)]
    moves = [
        (*rng.sample(region, 2), START_DATE, 10)
        for region in farms_by_region
        for _ in range(120)
    ]
    moves += [
        (farm_id, 9000, START_DATE, 25)
        for region in farms_by_region
        for farm_id in region
    ]
    result = trade_communities(
        table(spark, schemas.MOVEMENTS, examples.movements(*moves))
    )
    expected = [
        (farm_id, region[0]) for region in farms_by_region for farm_id in region
    ]
    assert_rows(
        result.filter("site_id != 9000").select("site_id", "community_id"), expected
    )
