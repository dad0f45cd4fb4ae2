"""Weighted rendezvous hashing for shard assignment, implemented entirely in Spark SQL.

Each shard gets a score from the record's key, and the record is assigned to the highest-scoring shard (Schindelhauer
and Schomaker, "Weighted distributed hash tables", 2005). A score depends only on the key, the shard and its weight.
Adding a shard or increasing its weight therefore only moves records into that shard, and retiring a shard only
moves that shard's records.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from droveway.frames.scratch import checkpoint, checkpoint_and_measure
from droveway.llm.expressions import let, uniform, unique_column_name

# Maximum blocks across all shards, with as many again for hot IDs. Bounds the size of the broadcast offset table.
MAX_BLOCKS = 2**16
# A block is skewed if it exceeds this multiple of the mean block size in its shard.
_SKEW_FACTOR = 8


def shard_for_key(key: str, weights: Sequence[float]) -> Column:
    """Return the zero-based shard for the key column. Keys are distributed in proportion to the weights.

    A weight of 0 retires a shard without renumbering the others. Keys are hashed as strings, so 7 and "7" map to
    the same shard. Null is treated like any other key.
    """
    if (
        not 0 < len(weights) <= MAX_BLOCKS
        or not any(weights)
        or not all(0 <= w < math.inf for w in weights)
    ):
        raise ValueError(
            f"Give 1 to {MAX_BLOCKS} finite weights, none negative and at least one positive."
        )

    def select_shard(key_hash: Column) -> Column:
        scores = F.transform(
            F.lit([float(weight) for weight in weights]),
            lambda weight, shard: F.struct(
                F.try_divide(F.ln(uniform(key_hash, shard)), weight),
                shard.alias("shard"),
            ),
        )
        return F.array_max(scores)["shard"]

    return let(F.xxhash64(F.col(key).cast("string")), select_shard)


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    record_id: str | None = None,
    block_rows: int = 10_000,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the record's contiguous zero-based index within its shard.

    Slots follow a deterministic pseudo-random order. To avoid processing a whole shard in one task, each shard is
    split into blocks by a hash of ``record_id`` (the key by default), and each block is numbered from its own
    offset. If records share a key, for example to co-locate duplicates, pass a ``record_id`` that distinguishes them.

    Rows with the same ``record_id``, including null, get distinct slots in nondeterministic relative order. If
    they skew a block beyond ``block_rows``, they are salted across overflow blocks and take their shard's last
    slots. The slots of all other rows are independent of input partitioning. Empty input produces empty output.
    """
    record_id = record_id or key
    blocks_per_shard = MAX_BLOCKS // max(len(weights), 1)
    block_col = unique_column_name(records, "block")
    offset_col = unique_column_name(records, "start")
    assigned_df = records.withColumns(
        {
            "shard": shard_for_key(key, weights),
            block_col: F.pmod(F.xxhash64(record_id), F.lit(blocks_per_shard)),
        }
    )
    assigned_df, sizes_df = _even_blocks(
        assigned_df, record_id, block_col, blocks_per_shard, block_rows
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy(block_col)
    )
    offsets_df = sizes_df.withColumn(
        offset_col, cumulative_count - F.col("count")
    ).drop("count")
    index_in_block = (
        F.row_number().over(Window.partitionBy("shard", block_col).orderBy(record_id))
        - 1
    )
    return (
        assigned_df.join(F.broadcast(offsets_df), ["shard", block_col], "left")
        .withColumn("slot", F.col(offset_col) + index_in_block)
        .drop(block_col, offset_col)
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard with each file sorted by slot."""
    partitioned_df = sharded_df.repartition(
        "shard", F.floor(F.col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    partitioned_df.write.partitionBy("shard").option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(path)


def _even_blocks(
    assigned_df: DataFrame,
    record_id: str,
    block_col: str,
    blocks_per_shard: int,
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt the rows of hot IDs across overflow blocks. Return all rows and the ``count`` of each block."""
    block_keys = ["shard", block_col]
    id_hash_col = unique_column_name(assigned_df, "identity")
    skew_threshold = F.greatest(
        F.lit(block_rows),
        _SKEW_FACTOR
        * F.sum("count").over(Window.partitionBy("shard"))
        / blocks_per_shard,
    )
    sizes_df = (
        assigned_df.groupBy(block_keys).count().withColumn("room", skew_threshold)
    )
    sizes_df, has_skew = checkpoint_and_measure(sizes_df, "bool_or(count > room)")
    if not has_skew:
        return assigned_df, sizes_df.drop("room")

    # A hot ID has several blocks' worth of rows, so there are fewer hot IDs than blocks and they can be broadcast.
    assigned_df = assigned_df.withColumn(id_hash_col, F.xxhash64(record_id))
    record_keys = [*block_keys, id_hash_col]
    candidates_df = assigned_df.select(record_keys).join(
        F.broadcast(sizes_df.filter("count > room").drop("count")), block_keys
    )
    hot_id_counts_df = checkpoint(
        candidates_df.groupBy(*record_keys, "room").count().filter("count > room")
    )
    hot_ids_df = F.broadcast(hot_id_counts_df.select(record_keys))

    # Identical rows need a nondeterministic salt. Checkpoint it so that counting and numbering see the same blocks.
    overflow_block = blocks_per_shard + F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks_per_shard)
    )
    salted_df = checkpoint(
        assigned_df.join(hot_ids_df, record_keys, "left_semi").withColumn(
            block_col, overflow_block
        )
    )
    size_deltas_df = hot_id_counts_df.select(*block_keys, -F.col("count")).union(
        salted_df.select(*block_keys, F.lit(1))
    )
    rebalanced_df = (
        assigned_df.join(hot_ids_df, record_keys, "left_anti")
        .unionByName(salted_df)
        .drop(id_hash_col)
    )
    return rebalanced_df, sizes_df.drop("room").union(size_deltas_df).groupBy(
        block_keys
    ).agg(F.sum("count").alias("count"))
