"""Reconcile the final disposition of every ingested permit from the stage output tables."""

from functools import reduce

from pyspark.sql import DataFrame

from droveway import schemas
from droveway.frames.joins import sort_merge_join
from droveway.functions.text import clean_text
from droveway.operators import curation
from droveway.plans import prepare
from droveway.sources.store import Store


def permit_fates(
    quality_store: Store,
    curated_store: Store,
    movements: DataFrame,
    outcomes: DataFrame,
) -> DataFrame:
    """Return one row per ingested record, with its disposition as ``fate`` and the ``stage`` that determined it.

    ``quality_store`` and ``curated_store`` hold the tables of stages 2 and 3, and ``outcomes`` is the result of loading
    the ``movements`` feed. For a duplicate (``copy``), ``copy_of`` references the first record with the same contents.
    """
    valid = prepare.read_valid_permits(quality_store)
    loaded = sort_merge_join(
        movements, outcomes.select("row_id", "outcome"), ["row_id"]
    )
    dispositions = [
        _fates(prepare.read_rejected_permits(quality_store), 2, "verdict"),
        _fates(valid.filter(f"NOT {curation.IS_TRACED_SPECIES}"), 3, "'other_species'"),
        _fates(curation.later_copies(valid), 3, "'copy'", copy_of="copy_of"),
        _fates(
            curated_store.by_year("conflicts", schemas.CURATED_MOVEMENTS),
            3,
            "'conflict'",
        ),
        _fates(loaded, 5, "outcome", record_no="record_no"),
    ]
    return reduce(DataFrame.union, dispositions)


def _fates(
    permits: DataFrame,
    stage: int,
    disposition: str,
    record_no: str = "row_id",
    copy_of: str = "NULL",
) -> DataFrame:
    return permits.selectExpr(
        "source_file AS file_name",
        f"{record_no} AS record_no",
        f"{clean_text('permit_id')} AS permit_id",
        f"{stage} AS stage",
        f"{disposition} AS fate",
        f"bigint({copy_of}) AS copy_of",
    )
