"""Join helpers that handle skewed keys and avoid unintended broadcasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from droveway.frames.scratch import checkpoint_and_measure

BROADCAST_BYTES = 32 * 2**20

# Estimated size of a broadcast row with a few numeric columns. String sizes are added separately.
ROW_BYTES = 80


def size_in_bytes(table: DataFrame) -> str:
    """Build an aggregate that estimates a table's size in bytes, including variable-length strings and arrays."""
    string_sizes = (
        f"octet_length({name})" for name, dtype in table.dtypes if dtype == "string"
    )
    array_sizes = (
        f"4 * octet_length(string({name}))"
        for name, dtype in table.dtypes
        if dtype.startswith("array")
    )
    return f"coalesce(sum({' + '.join([f'{ROW_BYTES}L', *(f'coalesce({size}, 0)' for size in (*string_sizes, *array_sizes))])}), 0)"


def checkpoint_and_size(table: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a table and return it with its measured size in bytes, for use with ``lookup``."""
    return checkpoint_and_measure(table, size_in_bytes(table))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    table_bytes: int | None = None,
    unique: str = "row_id",
) -> DataFrame:
    """Join skewed ``rows`` to a lookup ``table`` on identically named key columns. Null keys never match.

    The table is broadcast if its measured size, ``table_bytes``, is within the threshold. Otherwise a hash of the
    keys is added as an extra join key, which helps the shuffle in two ways. Rows with a null key are salted by
    their ``unique`` column so that they do not all land in one partition. It also forces a new exchange for a table
    that was just grouped by the keys; without it, adaptive query execution cannot split a skewed partition.

    A measured size overrides the planner's estimate, which would broadcast much larger tables if they compress well.
    """
    if table_bytes is not None:
        if table_bytes <= BROADCAST_BYTES:
            return rows.join(table.hint("broadcast"), list(keys), how)
        table = table.hint("merge")
    # Cast the keys to the left side's types, because equal values of different types hash differently.
    left_types = dict(rows.dtypes)
    right_hash = (
        f"hash({', '.join(f'try_cast({key} AS {left_types[key]})' for key in keys)})"
    )
    left_hash = f"hash({', '.join(keys)})"
    if unique in left_types:
        left_hash = f"IF({' OR '.join(f'{key} IS NULL' for key in keys)}, hash({unique}), {left_hash})"
    return (
        rows.selectExpr("*", f"{left_hash} AS _lane")
        .join(table.selectExpr("*", f"{right_hash} AS _lane"), ["_lane", *keys], how)
        .drop("_lane")
    )


def checkpoint_and_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    unique: str = "row_id",
) -> DataFrame:
    """Run ``lookup`` against a table that is likely to be small, such as one with a row per file.

    The planner cannot tell that an aggregate is small until it has already shuffled ``rows``, so the
    table is checkpointed and measured first.
    """
    table, size_bytes = checkpoint_and_size(table)
    return lookup(rows, table, keys, how, table_bytes=size_bytes, unique=unique)


def sort_merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the input and have few rows per key.

    Without the hint, the planner underestimates a narrow projection of a compressed file and broadcasts it.
    """
    return left.join(right.hint("merge"), list(keys), how)
