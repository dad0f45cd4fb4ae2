"""Order-dependent transformations that avoid sorting an entire group in one task.

A window partitioned by file or site would send all rows of a hot key to a single task. These operators instead
split the ingestion order into ranges, process each range separately, and link them with one summary row per range.
Spark warns about the unpartitioned window in this module, but it only processes one small row per file.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from droveway.frames.grouping import summarize
from droveway.frames.joins import checkpoint_and_size, lookup, sort_merge_join
from droveway.frames.scratch import checkpoint_and_measure
from droveway.functions.sql import column_list

BLOCK_BITS = 16

# ``monotonically_increasing_id`` stores the row offset in the lower 33 bits and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33
ROW_OFFSET_MASK = 2**_ROW_OFFSET_BITS - 1


def extract_partition_id(generated_id: str) -> str:
    """Extract the partition ID from a ``monotonically_increasing_id`` value."""
    return f"int(shiftright({generated_id}, {_ROW_OFFSET_BITS}))"


def extract_block_id(position: str) -> str:
    """Return the ID of the block that contains a unique bigint position."""
    return f"shiftright({position}, {BLOCK_BITS})"


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "row_id"
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` value for each key. Null keys are grouped together."""
    first_row = f"min_by(struct({column_list(df.columns)}), {order_by})"
    return summarize(df, keys, _first=first_row).selectExpr("_first.*")


def deduplicate_by_code(df: DataFrame, code: str) -> DataFrame:
    """Keep the earliest row for each code. Rows with a null code are not duplicates and are all kept."""
    return deduplicate_by_key(df, [code, f"IF({code} IS NULL, row_id, NULL)"])


def number_rows(
    df: DataFrame, output_column: str, first: int = 1
) -> tuple[DataFrame, int]:
    """Number rows consecutively from ``first`` in ``row_id`` order and return the result with its row count.

    Range partitioning keeps partitions balanced even if IDs are sparse. Only one count per partition is collected.
    """
    sorted_df = df.repartitionByRange("row_id").sortWithinPartitions("row_id")
    partition_id = extract_partition_id("_place")
    indexed_df, row_count, max_partition_id = checkpoint_and_measure(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _place"),
        "count(*)",
        f"coalesce(max({partition_id}), 0)",
    )
    partition_sizes = (
        dict(summarize(indexed_df, [partition_id], rows="count(*)").collect())
        if max_partition_id
        else {}
    )
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max_partition_id)), initial=first
        )
    )
    row_number = f"from_json('{offsets}', 'array<bigint>')[{partition_id}] + (_place & {ROW_OFFSET_MASK})"
    return (
        indexed_df.selectExpr("* EXCEPT (_place)", f"{row_number} AS {output_column}"),
        row_count,
    )


def consecutive_ranges(
    df: DataFrame, order_by: str, max_ranges: int
) -> Iterator[DataFrame]:
    """Split a DataFrame into at most ``max_ranges`` ranges of similar size, in ascending ``order_by`` order."""
    quantiles = ", ".join(f"{i / max_ranges}D" for i in range(1, max_ranges + 1))
    upper_bounds = (
        df.selectExpr(f"percentile_approx({order_by}, array({quantiles}))").first()[0]
        or []
    )
    for upper_bound in sorted(set(upper_bounds))[:-1]:
        yield df.filter(f"{order_by} <= {upper_bound}")
        df = df.filter(f"{order_by} > {upper_bound}")
    yield df


def with_previous(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Add a ``previous`` struct of ``columns`` lagged per key in ``row_id`` order; null for a key's first row."""
    row_struct = f"struct({column_list(columns)})"
    blocks_df = df.selectExpr("*", f"{extract_block_id('row_id')} AS _block")
    boundary_df = summarize(
        blocks_df, [key, "_block"], _last=f"max_by({row_struct}, row_id)"
    ).selectExpr(
        key,
        "_block",
        f"lag(_last) OVER (PARTITION BY {key} ORDER BY _block) AS _carried",
    )
    previous_row = f"coalesce(lag({row_struct}) OVER (PARTITION BY {key}, _block ORDER BY row_id), _carried)"
    joined_df = sort_merge_join(blocks_df, boundary_df, [key, "_block"])
    return joined_df.selectExpr("*", f"{previous_row} AS previous").drop(
        "_block", "_carried"
    )


class FileOrder:
    """Assigns a global row order by file name and position within the file, without sorting the rows.

    A ``row_id`` packs the file number, a flag bit and the record number, which supports up to 8 million
    files of 500 billion records each.
    """

    _RECORD_BITS = 39

    def __init__(self, files: DataFrame):
        numbered_df = files.selectExpr(
            "source_file", "row_number() OVER (ORDER BY source_file) - 1 AS _file_no"
        )
        self._files, self._size = checkpoint_and_size(numbered_df)

    def number(self, df: DataFrame, sort_last: str = "false") -> DataFrame:
        """Add ``row_id`` from ``source_file`` and ``record_no``. Rows matching ``sort_last`` go last in their file."""
        row_id = f"(2L * _file_no + int({sort_last})) * {2**self._RECORD_BITS} + record_no AS row_id"
        return lookup(
            df, self._files, ["source_file"], table_bytes=self._size
        ).selectExpr(row_id, "* EXCEPT (_file_no)")
