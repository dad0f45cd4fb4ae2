"""Distribute the pairwise comparisons of a skewed group across tasks (fragment-and-replicate join).

A group's members are hashed into ``lanes`` buckets and its probe rows into ``blocks`` buckets; every row carries both
counts as columns. A tile is one (lane, block) pair, so each member is compared with each probe row in exactly one
tile, and tile size is bounded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tile_members(members_df: DataFrame, key: str) -> DataFrame:
    """Assign each row a ``lane`` by hashing ``key``, and replicate it to every ``block``."""
    return members_df.withColumn("lane", _hash_bucket(key, "lanes")).withColumn(
        "block", _explode_buckets("blocks")
    )


def tile_visitors(probes_df: DataFrame, key: str) -> DataFrame:
    """Assign each row a ``block`` by hashing ``key``, and replicate it to every ``lane``."""
    return probes_df.withColumn("block", _hash_bucket(key, "blocks")).withColumn(
        "lane", _explode_buckets("lanes")
    )


def _hash_bucket(key: str, num_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64(key), F.col(num_buckets_col))


def _explode_buckets(num_buckets_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_buckets_col).cast("bigint") - 1))
