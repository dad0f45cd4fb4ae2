"""Exact prefix filtering for set similarity joins that stays selective even when no shingle is rare.

With shingles sorted by ascending frequency, two similar sets must have their first common shingle early in both
(Xiao, Wang, Lin and Yu, 2008). The same holds for each subsequent common shingle. Sets are therefore grouped by their
leading shingles, and large groups, such as those from templated text, are recursively split on the next shingle while
that reduces comparisons. Shingles that occur in exactly the same sets are merged into one weighted token. Within a
group, parity bitmaps prune most pairs without reading the full sets (Sandes, Teodoro and Melo, 2020).
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup
from droveway.frames.scratch import as_parquet
from droveway.llm.superminhash import ShingleSets
from droveway.llm.tiles import tile_members, tile_visitors

BITMAP_COLUMNS = [f"bits{word}" for word in range(8)]

# Approximate cost of shuffling one row, measured in bitmap comparisons.
_ROW_COST = 64
_TILE_ROWS = 2048


def parity_bitmaps(sets: ShingleSets) -> dict[str, np.ndarray]:
    """Compute the ``BITMAP_COLUMNS``. Each element flips one bit, so Hamming distance <= symmetric difference size."""
    bitmaps = np.zeros((len(BITMAP_COLUMNS), len(sets.sizes)), np.uint64)
    word_idx, bit_idx = np.divmod(
        sets.values % np.uint64(64 * len(bitmaps)), np.uint64(64)
    )
    set_idx = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    np.bitwise_xor.at(
        bitmaps.reshape(-1),
        word_idx.view(np.int64) * len(sets.sizes) + set_idx,
        np.uint64(1) << bit_idx,
    )
    return dict(zip(BITMAP_COLUMNS, bitmaps.view(np.int64)))


def candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate node pairs (``a``, ``b``) from different components, with no false negatives.

    ``sets`` has one row per ``node``, with its ``component``, its ``set`` and the ``BITMAP_COLUMNS``.
    """
    rows = reduce(
        DataFrame.unionByName, _final_groups(as_parquet(_tokens(sets)), threshold)
    )
    rows = rows.join(sets.select("node", *BITMAP_COLUMNS), "node").withColumns(
        {
            "lanes": F.ceil(F.col("members") / _TILE_ROWS),
            "blocks": F.ceil(F.col("visitors") / _TILE_ROWS),
        }
    )
    join_keys = ["prefix", "lane", "block"]
    node_columns = ["node", "component", "size", "reach", "visits", *BITMAP_COLUMNS]
    probe_rows = tile_visitors(rows.filter("visits"), "node").select(
        *join_keys, *node_columns
    )
    member_rows = tile_members(rows, "node").select(
        *join_keys, *(F.col(name).alias(f"other_{name}") for name in node_columns)
    )

    size = F.col("size")
    other_size = F.col("other_size")
    hamming_distance = sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))
        for name in BITMAP_COLUMNS
    )
    max_overlap = F.least(
        "reach", "other_reach", F.shiftright(size - hamming_distance + other_size, 1)
    )
    pairs = probe_rows.join(member_rows.hint("merge"), join_keys).filter(
        "component != other_component"
    )
    pairs = pairs.filter("node < other_node OR NOT other_visits").filter(
        _meets_threshold(max_overlap, other_size, threshold)
    )
    return pairs.selectExpr(
        "greatest(node, other_node) AS a", "least(node, other_node) AS b"
    ).distinct()


def _meets_threshold(
    overlap: Column, other_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator
        >= (F.col("size") - overlap + other_size) * threshold.numerator
    )


def _tokens(sets: DataFrame) -> DataFrame:
    """Return each node's shared tokens with their ``weight`` and ``remaining``, the suffix sum in frequency order.

    Every node ends with the same sentinel token (``remaining`` = 0), so sets with no further overlap still join.
    """
    nodes = sets.select(
        "node", "component", F.size("set").cast("bigint").alias("size"), "set"
    )
    shingles = nodes.select(
        "node", "component", "size", F.explode("set").alias("shingle")
    )
    frequencies = summarize(
        shingles, ["shingle"], holders="count(*)", token="bit_xor(xxhash64(node))"
    ).filter("holders > 1")
    shared_shingles = lookup(shingles, frequencies, ["shingle"], "inner")
    tokens = summarize(
        shared_shingles,
        ["node", "component", "size", "holders", "token"],
        weight="count(*)",
    )
    by_frequency_desc = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("token")
    )
    suffix_columns = {
        "remaining": F.sum("weight").over(by_frequency_desc),
        "following": F.row_number().over(by_frequency_desc),
    }
    sentinels = nodes.selectExpr(
        "* EXCEPT (set)",
        "0L AS token",
        "1L AS weight",
        "0L AS remaining",
        "0 AS following",
    )
    return tokens.withColumns(suffix_columns).drop("holders").unionByName(sentinels)


def _final_groups(tokens: DataFrame, threshold: Fraction) -> Iterator[DataFrame]:
    """Yield, for each prefix length, the rows of the groups that are not split further.

    Each row represents a node whose first tokens in common with another node are its ``prefix``. ``reach`` is then
    an upper bound on their overlap, and ``after`` is the part of that weight that follows the prefix.
    """
    node_columns = [
        "node",
        "component",
        "size",
        "following",
        "remaining - weight AS after",
    ]
    rows = _prune_and_group(
        tokens.selectExpr(
            *node_columns, "0L AS parent", "token AS prefix", "remaining AS reach"
        ),
        threshold,
    )
    while not (
        oversized := rows.filter(
            f"growth > 0 AND members * visitors > {_ROW_COST} * growth"
        )
    ).isEmpty():
        parents = oversized.selectExpr(
            "node", "prefix AS parent", "after AS open", "reach - after AS matched"
        )
        extended = parents.join(tokens, "node").filter("remaining <= open")
        extended = extended.selectExpr(
            *node_columns,
            "parent",
            "xxhash64(parent, token) AS prefix",
            "matched + remaining AS reach",
        )
        children = _prune_and_group(extended, threshold)

        parent_costs = summarize(oversized, ["prefix"], pairs="sum(visitors)").toDF(
            "parent", "pairs_before"
        )
        costs = parent_costs.join(
            summarize(children, ["parent"], pairs="sum(visitors)"), "parent", "left"
        )
        split_parents = as_parquet(
            costs.filter("coalesce(pairs, 0) < 0.75 * pairs_before").select("parent")
        )
        yield rows.join(split_parents.toDF("prefix"), "prefix", "left_anti")
        rows = children.join(split_parents, "parent", "left_semi")
    yield rows


def _prune_and_group(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep rows that may match within their group, adding its ``members``, ``visitors`` and ``growth`` if split.

    A node is pruned if it cannot meet the threshold even against the group's smallest set. Only nodes outside the
    group's largest component are on the probe side (``visits``), which avoids self-joining a large resolved cluster.
    """
    max_overlap = F.col("reach")
    rows = rows.filter(_meets_threshold(max_overlap, max_overlap, threshold))
    min_sizes = summarize(
        rows,
        ["prefix"],
        least_size="min(size)",
        mixed="min(component) != max(component)",
    )
    rows = lookup(rows, min_sizes.filter("mixed").drop("mixed"), ["prefix"], "inner")
    rows = rows.filter(
        _meets_threshold(max_overlap, F.greatest("least_size", "reach"), threshold)
    )

    numerator, denominator = threshold.as_integer_ratio()
    slack_expr = f"greatest(reach - (size + least_size) * {numerator} DIV {numerator + denominator}, 0)"
    component_stats = summarize(
        rows,
        ["prefix", "component"],
        nodes="count(*)",
        growth=f"sum(least(following, {slack_expr} + 1))",
    )
    group_stats = summarize(
        component_stats,
        ["prefix"],
        largest="max(struct(nodes, component)).component",
        members="sum(nodes)",
        visitors="sum(nodes) - max(nodes)",
        growth="sum(growth)",
    )
    rows = lookup(rows, group_stats.filter("visitors > 0"), ["prefix"], "inner")
    return as_parquet(
        rows.withColumn("visits", F.expr("component != largest")).drop(
            "largest", "least_size"
        )
    )
