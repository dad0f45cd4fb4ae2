import math
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from droveway.llm import queries
from droveway.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.llm.texts import documents
from tests.support import read_rows


def assert_gapless(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def moves(spark, old_weights, new_weights) -> Counter:
    return Counter(
        map(
            tuple,
            spark.range(20_000)
            .select(shard_for_key("id", old_weights), shard_for_key("id", new_weights))
            .collect(),
        )
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = [1, 2, 0, 5]
    counts = moves(spark, weights, weights)
    assert [counts[shard, shard] / 2500 for shard in range(4)] == pytest.approx(
        weights, rel=0.06
    )


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moved = {
        pair: n
        for pair, n in moves(spark, [1] * 9, [1] * 10).items()
        if pair[0] != pair[1]
    }
    assert {new_shard for _, new_shard in moved} == {9}
    assert sum(moved.values()) == pytest.approx(2000, rel=0.1)


def test_removing_shard_reassigns_only_its_records(spark):
    assert {
        old_shard
        for old_shard, new_shard in moves(spark, [1, 1, 1], [1, 0, 1])
        if old_shard != new_shard
    } == {1}


def test_handles_null_and_duplicate_keys_and_column_conflicts(spark):
    ids = [None, None, 5, 5, 5, *range(100, 150)]
    conflicting_columns = dict.fromkeys(
        ["block", "start", "count", "crowded", "slot"], ["own"] * len(ids)
    )
    docs = documents(spark, [None] * len(ids), ids, **conflicting_columns)
    rows = assign_shards(docs, [1, 1, 1]).collect()
    assert len(rows) == len(ids) and len(
        {(row.doc_id, row.shard) for row in rows}
    ) == len(set(ids))
    assert {(row.block, row.start, row["count"]) for row in rows} == {("own",) * 3}
    assert_gapless(rows)


@pytest.mark.parametrize("hot_key", ["NULL", "7"])
def test_hot_key_slot_assignment_is_spread_across_tasks(spark, configure, hot_key):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records = spark.range(45_000).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id + 10) AS doc_id"
    )
    rows = (
        assign_shards(records, [1] * 4)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    hot_key_rows = [row for row in rows if row.doc_id in (None, 7)]
    assert (
        len(rows) == 45_000
        and len(hot_key_rows) == 15_000
        and len({row.shard for row in hot_key_rows}) == 1
    )
    assert (
        max(Counter(row.task for row in hot_key_rows).values()) < len(hot_key_rows) / 6
    )
    assert_gapless(rows)


def test_slots_of_non_skewed_ids_are_independent_of_partitioning(spark):
    records = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 7, id + 10) AS doc_id", "0 AS identity", "0 AS room"
    )
    rows_2_partitions, rows_7_partitions = (
        assign_shards(records.repartition(n), [1] * 16, block_rows=100).collect()
        for n in (2, 7)
    )
    assert sorted(row for row in rows_2_partitions if row.doc_id != 7) == sorted(
        row for row in rows_7_partitions if row.doc_id != 7
    )
    assert len(rows_7_partitions) == 30_000
    assert_gapless(rows_7_partitions)


def test_records_are_colocated_by_key_and_written_in_slot_order(spark, tmp_path):
    records = spark.range(300).withColumn("family", F.expr("IF(id < 100, 0, id)"))
    write_shards(
        assign_shards(records, [1, 1], key="family", record_id="id"),
        str(tmp_path / "out"),
        rows_per_file=64,
    )
    rows = (
        spark.read.parquet(str(tmp_path / "out"))
        .withColumn("file", F.input_file_name())
        .collect()
    )
    assert len(rows) == 300 and len({row.shard for row in rows if row.family == 0}) == 1
    assert_gapless(rows)
    for file in {row.file for row in rows}:
        slots = [row.slot for row in rows if row.file == file]
        assert slots == sorted(slots) and len(slots) <= 64


def test_shards_match_reference_rendezvous_hashing(spark):
    weights = [1, 0, 2.5, 1, 7]

    def rendezvous_score(key: int, shard: int) -> float:
        key_hash = xxhash.xxh64_intdigest(
            struct.pack("<Q", xxhash.xxh64_intdigest(str(key).encode(), 42)), 42
        )
        return math.log(
            ((xxhash.xxh64_intdigest(struct.pack("<i", shard), key_hash) >> 12) + 0.5)
            / 2**52
        )

    expected = [
        max(
            (0, 2, 3, 4),
            key=lambda shard: rendezvous_score(key, shard) / weights[shard],
        )
        for key in range(2000)
    ]
    assert [
        shard
        for (shard,) in spark.range(2000).select(shard_for_key("id", weights)).collect()
    ] == expected


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), [1]).collect() == []


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key("doc_id", weights)


def test_document_shards_query(spark, data_dir):
    rows = queries.document_shards(spark, data_dir).collect()
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_rows(data_dir, "documents")
    }
    assert sorted(row[:3] for row in rows) == [
        (key, len(text) + 16, zlib.crc32(text)) for key, text in texts.items()
    ]
    assert {row.shard for row in rows} == set(range(40))
    assert all(row.grown_shard in (row.shard, 40) for row in rows)
    assert_gapless(rows)
