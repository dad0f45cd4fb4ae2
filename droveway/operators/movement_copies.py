"""Detect duplicates among stored movements."""

from pyspark.sql import DataFrame

from droveway.frames.grouping import summarize
from droveway.frames.joins import checkpoint_and_lookup, lookup
from droveway.frames.scratch import checkpoint
from droveway.functions.sql import column_list
from droveway.schemas import MOVEMENTS

_DEDUP_COLUMNS = column_list(
    name for name in MOVEMENTS.names if name not in ("movement_id", "source_id")
)


def later_copies(movements: DataFrame) -> DataFrame:
    """Return duplicates of earlier movements, ignoring id and source, with the lowest matching id as ``copy_of``.

    The comparison is null-safe, and herds are compared element by element. Only hashes are shuffled for the whole
    table; the few rows that share a hash are then compared in full.
    """
    hashed = movements.selectExpr(
        *MOVEMENTS.names, f"xxhash64({_DEDUP_COLUMNS}) AS hash"
    )
    duplicate_hashes = (
        summarize(hashed, ["hash"], rows="count(*)").filter("rows > 1").select("hash")
    )
    candidates = checkpoint(
        checkpoint_and_lookup(hashed, duplicate_hashes, ["hash"], "left_semi")
    )
    candidates = candidates.selectExpr("*", f"struct({_DEDUP_COLUMNS}) AS contents")
    originals = summarize(
        candidates, ["hash", "contents AS first_contents"], copy_of="min(movement_id)"
    )
    duplicates = lookup(candidates, originals, ["hash"], "inner").filter(
        "contents <=> first_contents AND movement_id > copy_of"
    )
    return duplicates.select(*MOVEMENTS.names, "copy_of")
