"""Tests for operators that avoid scaling bottlenecks, with thresholds lowered to exercise their large-scale code paths."""

import random
from collections import defaultdict

import pytest

from droveway.frames.grouping import summarize
from droveway.frames.joins import checkpoint_and_lookup, lookup
from droveway.frames.ordering import deduplicate_by_code, number_rows, with_previous
from droveway.operators import first_claims
from droveway.operators.components import connected_components
from droveway.operators.first_claims import winning_rows
from tests.model.graphs import components
from tests.support import assert_rows


def executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_lookup_uses_skew_join_against_aggregated_table(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id AS row_id", "IF(id % 3 = 0, 0, id) AS key", "uuid()"
    )
    grouped_df = summarize(
        spark.range(1000).selectExpr("id DIV 2 AS key"), ["key"], n="count(*)"
    )
    assert "skew=true" not in executed_plan(
        skewed_df.join(grouped_df, "key", "left"), capsys
    )
    assert "skew=true" in executed_plan(lookup(skewed_df, grouped_df, ["key"]), capsys)


def test_null_join_keys_are_spread_across_partitions_and_never_match(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(8000).selectExpr("id AS row_id", "IF(id = 0, id, NULL) AS key")
    joined_df = lookup(
        df,
        spark.createDataFrame([(0, "a"), (None, "b")], "key long, value string"),
        ["key"],
    )
    partition_sizes_df = summarize(
        joined_df.selectExpr("spark_partition_id() AS task"), ["task"], n="count(*)"
    )
    assert max(row.n for row in partition_sizes_df.collect()) < 2000
    assert_rows(
        joined_df.filter("value IS NOT NULL"), [{"row_id": 0, "key": 0, "value": "a"}]
    )


def test_join_keys_of_different_integer_types_match(spark):
    assert (
        lookup(
            spark.range(3), spark.range(2).selectExpr("int(id) AS id"), ["id"], "inner"
        ).count()
        == 2
    )


@pytest.mark.parametrize(
    ("count", "width", "is_broadcast"),
    [(40, 1, True), (10**6, 1, False), (40, 10**6, False)],
)
def test_broadcasts_lookup_table_only_when_measured_size_is_small(
    spark, configure, capsys, count, width, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = spark.range(count).selectExpr(
        "id", f"rpad(string(id), {width}, 'x') AS text"
    )
    plan = executed_plan(
        checkpoint_and_lookup(spark.range(2), lookup_df, ["id"]), capsys
    )
    assert ("Broadcast" in plan) == is_broadcast


def test_row_numbers_and_previous_rows_are_correct_across_blocks(spark, configure):
    rng = random.Random(1)
    row_ids = sorted(rng.sample(range(-500_000, 500_000), 300))
    rows = [(row_id, rng.randrange(4), rng.choice([None, 1, 2])) for row_id in row_ids]
    shuffled_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "row_id long, key long, value long"
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df, count = number_rows(shuffled_df, "n", first=2**40)
    assert (
        count == len(rows)
        and numbered_df.selectExpr("spark_partition_id()").distinct().count() == 8
    )
    assert_rows(numbered_df, [(*row, 2**40 + i) for i, row in enumerate(rows)])

    last_by_key, expected = {}, []
    for row_id, key, value in rows:
        expected.append((row_id, key in last_by_key, last_by_key.get(key)))
        last_by_key[key] = value
    result_df = with_previous(shuffled_df, "key", ["value"]).selectExpr(
        "row_id", "previous IS NOT NULL", "previous.value"
    )
    assert_rows(result_df, expected)


def test_deduplication_keeps_rows_with_null_code(spark):
    df = spark.createDataFrame(
        [(4, "a"), (3, None), (2, "a"), (1, None)], "row_id long, code string"
    )
    assert_rows(deduplicate_by_code(df, "code"), [(1, None), (2, "a"), (3, None)])


def sequential_winners(claims: list[tuple]) -> list[tuple]:
    claimed_keys, winners = set(), []
    for row_id, keys in claims:
        if claimed_keys.isdisjoint(keys):
            claimed_keys.update(keys)
            winners.append((row_id, keys))
    return winners


@pytest.mark.parametrize("rows_per_task", [25, 10_000])
def test_winning_rows_match_sequential_reference(spark, rows_per_task):
    rng = random.Random(2)
    chained_keys = [[f"c{i}", f"c{i + 1}"] for i in range(60)]
    skewed_keys = [["0", f"p{i}"] for i in range(80)]
    random_keys = [
        [f"{kind}{rng.randrange(50)}" for kind in rng.sample("cpt", 2)]
        for _ in range(80)
    ]
    claims = list(
        enumerate(
            chained_keys + rng.sample(skewed_keys + random_keys, 160) + [["alone"]]
        )
    )
    winners = sequential_winners(claims)
    assert_rows(
        winning_rows(
            spark.createDataFrame(claims, "row_id long, keys array<string>"),
            rows_per_task,
        ),
        winners,
    )


def irregular_tangles(row: int) -> list[str]:
    """Return two or three keys shared with nearby rows, forming three interleaved groups of conflicting rows."""
    keys = [
        f"{row % 3}{kind}{row // 3 // span}" for kind, span in zip("spg", (2, 3, 5))
    ]
    return random.Random(row).sample(keys, 2 + (row % 7 == 0))


@pytest.mark.parametrize(
    "keys_of",
    [
        lambda row: [str(row), str(row + 1)],
        lambda row: [f"s{row // 3}", f"p{(row + 1) // 3}"],
        irregular_tangles,
    ],
    ids=["chain", "tangle", "irregular"],
)
def test_resolves_64_dependent_runs_in_one_pass(spark, monkeypatch, keys_of):
    runs_per_pass = []
    original_settle_runs = first_claims._settle_runs
    monkeypatch.setattr(
        first_claims,
        "_settle_runs",
        lambda df, runs: runs_per_pass.append(runs) or original_settle_runs(df, runs),
    )
    claims = [(row, keys_of(row)) for row in range(640)]
    claims_df = spark.createDataFrame(claims, "row_id long, keys array<string>")
    assert_rows(winning_rows(claims_df, rows_per_task=10), sequential_winners(claims))
    assert runs_per_pass == [64]


@pytest.mark.parametrize("remaining_edges", [0, 40, 10_000])
def test_connected_components_handles_chains_hubs_and_loops(spark, remaining_edges):
    rng = random.Random(3)
    edges = (
        [(i, i + 1) for i in range(150)]
        + [(-1, 1000 + i) for i in range(100)]
        + [(500, 500), (7, 8), (8, 7)]
    )
    edges += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges), remaining_edges
    ).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == set(
        components(edges).values()
    )
