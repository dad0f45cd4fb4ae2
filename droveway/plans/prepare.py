"""Stages 1 to 3, which process each input file independently: ingest, quality control and curation.

Each stage returns its saved tables by name. Tables are partitioned by file year, and a rerun overwrites the partitions
it covers. Every stage propagates and saves ``delivery``, which holds a digest of each file. It records the lineage of
the stage's tables and marks a year as covered even if all of its permits are filtered out.
"""

import logging

from pyspark.sql import DataFrame

from droveway.frames.columns import conform_to_schema, with_columns
from droveway.frames.scratch import checkpoint
from droveway.functions.dates import file_year
from droveway.operators import curation, mentions, quality
from droveway.operators.standardize import standardize
from droveway.schemas import DROPPED_PERMITS, VALID_PERMITS
from droveway.sources.permit_files import PermitFiles
from droveway.sources.store import Output, Store
from droveway.vocabulary import SourceProfile

logger = logging.getLogger(__name__)


def partition_by_year(df: DataFrame, *leading_columns: str) -> Output:
    """Partition the output by ``leading_columns``, then ``file_year`` (derived from ``source_file`` if missing)."""
    if "file_year" not in df.columns:
        df = with_columns(df, file_year=file_year("source_file"))
    return Output(df, split_by=[*leading_columns, "file_year"])


def ingest(
    lines: DataFrame, store: Store, encoding: str = "UTF-8", label: str = ""
) -> dict[str, DataFrame]:
    """Save the ``permits`` from the readable permit files, and a ``header_audit`` of all input files."""
    files = PermitFiles(lines, encoding)
    permits = standardize(files.records(), file_column="file_name")
    audit = files.audit(details=True)
    delivery = audit.filter("status != 'ignored'").selectExpr(
        "file_name AS source_file", "digest", "file_year"
    )
    return store.save(
        {
            **_partition_all_by_year(permits=permits, delivery=delivery),
            "header_audit": audit,
        },
        label,
    )


def control_quality(
    permits: DataFrame,
    store: Store,
    profile: SourceProfile = SourceProfile(),
    delivery: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Map site types, validate the permits and save them all as ``judged``, partitioned by verdict.

    The input is scanned once. The other results are derived from the saved files: ``permits`` (traceable origin and
    destination), ``dropped`` (the rest), and two more saved tables, ``report`` (counts by site type pair) and
    ``files`` (counts by verdict).
    """
    _warn_if_columns_missing(permits, *profile)
    by_verdict = partition_by_year(quality.add_verdict(permits, profile), "verdict")
    with store.new_version() as write:
        saved = write(
            {"judged": by_verdict, **_partition_all_by_year(delivery=delivery)}
        )
        validated = saved["judged"]
        counts = checkpoint(quality.verdict_counts(validated))
        saved |= write(
            _partition_all_by_year(
                report=quality.build_quality_report(counts),
                files=quality.build_file_report(counts, delivery),
            )
        )
    return saved | {
        "permits": quality.kept_permits(validated),
        "dropped": quality.dropped_permits(validated),
    }


def read_valid_permits(store: Store) -> DataFrame:
    """Read the permits that passed quality control, pruning all other partitions."""
    return store.by_year("judged", VALID_PERMITS, verdict=["kept"])


def read_rejected_permits(store: Store) -> DataFrame:
    """Read the permits that failed quality control, with their ``verdict``, pruning all other partitions."""
    return store.by_year("judged", DROPPED_PERMITS, verdict=quality.FAILURE_VERDICTS)


def curate(
    valid_permits: DataFrame, store: Store, delivery: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Save ``movements``, ``conflicts``, ``farm_mentions``, ``enterprise_mentions`` and a ``report``."""
    _warn_if_columns_missing(valid_permits, "species")
    curated = curation.curate(conform_to_schema(valid_permits, VALID_PERMITS))
    with store.new_version() as write:
        saved = write(
            _partition_all_by_year(
                movements=curation.movements(curated),
                conflicts=curation.conflicts(curated),
            )
        )
        # Mentions need only a few columns, so read them from the saved files instead of recomputing the movements.
        mention_tables = write(
            _partition_all_by_year(
                farm_mentions=mentions.farm_mentions(saved["movements"]),
                enterprise_mentions=mentions.enterprise_mentions(saved["movements"]),
            )
        )
        report = curation.build_curation_report(
            curated, **mention_tables, files=delivery
        )
        return (
            saved
            | mention_tables
            | write(_partition_all_by_year(report=report, delivery=delivery))
        )


def _partition_all_by_year(**tables: DataFrame | None) -> dict[str, Output]:
    return {
        name: partition_by_year(df) for name, df in tables.items() if df is not None
    }


def _warn_if_columns_missing(permits: DataFrame, *columns: str) -> None:
    missing = [column for column in columns if column not in permits.columns]
    if missing:
        logger.warning(
            "The permits lack %s, so all of them are skipped.", " and ".join(missing)
        )
