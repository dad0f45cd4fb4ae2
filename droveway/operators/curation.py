"""Curate permits into one row per cattle or buffalo movement, removing duplicates and quarantining conflicts."""

from functools import reduce

from pyspark.sql import DataFrame

from droveway.frames.columns import with_columns
from droveway.frames.grouping import summarize
from droveway.frames.joins import checkpoint_and_lookup, lookup
from droveway.frames.scratch import checkpoint
from droveway.functions.dates import file_year
from droveway.functions.sql import first_that_applies, literal, literals, text_array
from droveway.functions.text import clean_text
from droveway.operators.standardize import coerce_codes
from droveway.vocabulary import COUNT_COLUMNS, PERMIT_VALUE_COLUMNS, SPECIES

IS_TRACED_SPECIES = f"coalesce(species IN ({literals(SPECIES)}), false)"

# Permit value columns with the 32 mostly empty counts packed into one string, which halves the shuffled row size.
PACKED_COLUMNS = (
    *(column for column in PERMIT_VALUE_COLUMNS if column not in COUNT_COLUMNS),
    "counts",
)

# Normalised text is never empty and never contains a no-break space, so concatenating with this separator is lossless.
SEPARATOR = literal("\N{NO-BREAK SPACE}")

# A hash of a packed permit that is equal for duplicates, for steps that do not need the values themselves.
FINGERPRINT = f"sha2(array_join({text_array(PACKED_COLUMNS)}, {SEPARATOR}, ''), 256) AS fingerprint"


def curate(valid_permits: DataFrame) -> DataFrame:
    """Deduplicate standardised permits that passed quality control and assign each distinct version a ``status``.

    The status is ``other_species``, ``conflict`` if the file has several versions of the permit id, or ``movement``.
    Duplicates within a file are reduced to their first row, and ``copies`` holds the size of the group.
    Map-side partial aggregation means that even a permit repeated a billion times shuffles only one row
    per task.
    """
    versions = summarize(
        pack_permits(valid_permits),
        ["source_file", *PACKED_COLUMNS],
        row_id="min(row_id)",
        copies="count(*)",
    )
    status = first_that_applies(
        {"other_species": f"NOT {IS_TRACED_SPECIES}", "conflict": "versions > 1"},
        otherwise="movement",
    )
    return unpack_permits(
        count_versions(checkpoint(versions), IS_TRACED_SPECIES).selectExpr(
            "*", f"{status} AS status"
        )
    )


def pack_permits(valid_permits: DataFrame) -> DataFrame:
    """Normalise permits for comparison: trim the id, cast codes to integers and pack the counts into one string."""
    packed = with_columns(
        valid_permits,
        permit_id=clean_text("permit_id"),
        counts=f"array_join({text_array(COUNT_COLUMNS)}, {SEPARATOR}, '')",
    )
    return coerce_codes(packed.selectExpr("row_id", "source_file", *PACKED_COLUMNS))


def unpack_permits(packed: DataFrame) -> DataFrame:
    """Split packed counts back into separate columns and add ``file_year``. Any extra columns are placed last."""
    extra_columns = [
        column
        for column in packed.columns
        if column not in ("row_id", "source_file", *PACKED_COLUMNS)
    ]
    split_counts = f"transform(split(counts, {SEPARATOR}), cell -> IF(cell = '', NULL, cell)) AS _cells"
    return packed.selectExpr("*", split_counts).selectExpr(
        "row_id",
        "source_file",
        f"{file_year('source_file')} AS file_year",
        *PACKED_COLUMNS[:-1],
        *(f"_cells[{i}] AS {column}" for i, column in enumerate(COUNT_COLUMNS)),
        *extra_columns,
    )


def count_versions(versions: DataFrame, predicate: str = "true") -> DataFrame:
    """Add ``versions``: the count of rows matching ``predicate`` per file and permit id, or null if fewer than two."""
    eligible = versions.filter(f"permit_id IS NOT NULL AND {predicate}")
    conflicting = summarize(
        eligible, ["source_file", "permit_id"], versions="count(*)"
    ).filter("versions > 1")
    return checkpoint_and_lookup(versions, conflicting, ["source_file", "permit_id"])


def later_copies(valid_permits: DataFrame) -> DataFrame:
    """Return the duplicate cattle and buffalo permits that ``curate`` drops, with the retained row in ``copy_of``."""
    traced_permits = pack_permits(valid_permits.filter(IS_TRACED_SPECIES))
    fingerprints = checkpoint(
        traced_permits.selectExpr("row_id", "source_file", "permit_id", FINGERPRINT)
    )
    dedup_keys = ["source_file", "fingerprint"]
    duplicate_groups = summarize(
        fingerprints, dedup_keys, copy_of="min(row_id)", copies="count(*)"
    ).filter("copies > 1")
    return lookup(
        fingerprints, duplicate_groups.hint("merge"), dedup_keys, "inner"
    ).filter("row_id > copy_of")


def movements(curated: DataFrame) -> DataFrame:
    """Return the cattle and buffalo permits that have no conflicting version in their file."""
    return curated.filter("status = 'movement'").drop("copies", "versions", "status")


def conflicts(curated: DataFrame) -> DataFrame:
    """Return all versions of conflicting permit ids. The correct version cannot be determined, so none is used."""
    return curated.filter("status = 'conflict'").drop("status")


def build_curation_report(
    curated: DataFrame,
    farm_mentions: DataFrame,
    enterprise_mentions: DataFrame,
    files: DataFrame | None = None,
) -> DataFrame:
    """Count each file's valid permits by curation outcome, along with the site mentions extracted from them.

    Any additional ``source_file`` in ``files`` is reported with zero counts.
    """
    dfs = [
        curated.select("source_file", "status", "copies", "permit_id"),
        farm_mentions.selectExpr("source_file", "'farm_mention' AS status"),
        enterprise_mentions.selectExpr("source_file", "'enterprise_mention' AS status"),
        *([] if files is None else [files.select("source_file")]),
    ]
    return summarize(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        ).fillna({"copies": 0}),
        ["source_file"],
        valid_permits="sum(copies)",
        other_species="sum(IF(status = 'other_species', copies, 0))",
        copies_removed="sum(IF(status IN ('conflict', 'movement'), copies - 1, 0))",
        conflict_rows="count_if(status = 'conflict')",
        conflict_ids="count(DISTINCT IF(status = 'conflict', permit_id, NULL))",
        movements="count_if(status = 'movement')",
        farm_mentions="count_if(status = 'farm_mention')",
        enterprise_mentions="count_if(status = 'enterprise_mention')",
    )
