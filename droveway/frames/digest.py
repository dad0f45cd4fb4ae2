"""Content digests that are independent of row order and partitioning.

Row hashes are summed with exact arithmetic, so partial sums can be merged in any order and duplicate rows affect
the result. The digests distinguish deliveries but are not cryptographically secure against tampering.
"""

from pyspark.sql import DataFrame

from droveway.frames.grouping import summarize
from droveway.functions.sql import column_list


def digest_term(value: str) -> str:
    """Hash a value to a decimal term that can be summed into a digest."""
    return f"CAST(xxhash64({value}) AS DECIMAL(20, 0))"


def aggregate_digest(terms: str) -> str:
    """Aggregate a group's digest terms, or partial sums of them, into a hexadecimal digest."""
    return f"lower(lpad(hex(xxhash64(string(coalesce(sum({terms}), 0)))), 16, '0'))"


def file_digests(df: DataFrame) -> DataFrame:
    """Compute a ``digest`` per ``source_file`` from the other columns' names and values, ignoring column order."""
    row_json = f"to_json(struct({column_list(sorted(df.drop('source_file').columns))}))"
    return summarize(
        df, ["source_file"], digest=aggregate_digest(digest_term(row_json))
    )
