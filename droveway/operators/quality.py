"""Data quality checks: a permit is valid only if both its origin and its destination are traceable."""

from pyspark.sql import DataFrame

from droveway.frames.columns import clean_columns, add_missing_columns
from droveway.frames.grouping import summarize
from droveway.functions.livestock import site_type
from droveway.functions.sql import first_that_applies
from droveway.functions.text import is_blank
from droveway.vocabulary import SITE_CODE_COLUMNS, SourceProfile

FAILURE_VERDICTS = ("missing_type", "missing_id")
VERDICTS = ("kept", *FAILURE_VERDICTS)

_TYPE_COLUMNS = SourceProfile._fields


def add_verdict(
    permits: DataFrame, profile: SourceProfile = SourceProfile()
) -> DataFrame:
    """Map both site types and add ``verdict``: ``kept``, ``missing_type`` or ``missing_id``.

    A farm requires a SIT code or a producer id. Any other site requires a producer id, unless the opposite
    side is a farm. Type and id columns missing from the input are treated as null.
    """
    permits = permits.withColumnsRenamed(dict(zip(profile, _TYPE_COLUMNS)))
    typed = clean_columns(
        add_missing_columns(permits, (*_TYPE_COLUMNS, *SITE_CODE_COLUMNS)),
        _TYPE_COLUMNS,
        site_type,
    )
    verdict = first_that_applies(
        {
            "missing_type": "origin_type IS NULL OR dest_type IS NULL",
            "missing_id": f"{_is_untraceable('origin', 'dest')} OR {_is_untraceable('dest', 'origin')}",
        },
        otherwise="kept",
    )
    return typed.selectExpr("*", f"{verdict} AS verdict")


def _is_untraceable(side: str, other_side: str) -> str:
    requires_producer_id = f"IF({side}_type = 'FARM', {is_blank(f'{side}_sit')}, {other_side}_type != 'FARM')"
    return f"({is_blank(f'{side}_producer')} AND {requires_producer_id})"


def kept_permits(validated: DataFrame) -> DataFrame:
    """Return the permits that passed validation, with all columns except ``verdict``."""
    return validated.filter("verdict = 'kept'").drop("verdict")


def verdict_counts(validated: DataFrame) -> DataFrame:
    """Count permits by verdict for each file and pair of site types. This is the input to both reports."""
    aggregations = {verdict: f"count_if(verdict = '{verdict}')" for verdict in VERDICTS}
    return summarize(
        validated, ["source_file", "origin_type", "dest_type"], **aggregations
    )


def build_quality_report(counts: DataFrame) -> DataFrame:
    """Report how many permits were dropped for missing identifiers, per file and pair of site types."""
    typed = counts.filter("missing_type = 0").selectExpr(
        "*", "kept + missing_id AS total", "missing_id AS removed"
    )
    return typed.selectExpr(
        "source_file",
        "origin_type",
        "dest_type",
        "concat(origin_type, ' - ', dest_type) AS combination",
        "total AS total_records",
        "removed AS records_removed",
        "total - removed AS records_used",
        # Round half up with integer arithmetic to avoid floating-point error on exact halves.
        "((20000 * removed + total) DIV (2 * total)) / 100 AS percent_removed",
    )


def dropped_permits(validated: DataFrame) -> DataFrame:
    """Return the permits that failed validation, with all their columns and the reason in ``verdict``."""
    return validated.filter("verdict != 'kept'")


def build_file_report(counts: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Count permits by verdict for each file. A ``source_file`` that appears only in ``files`` gets zero counts."""
    if files is not None:
        counts = counts.unionByName(
            files.select("source_file"), allowMissingColumns=True
        )
    return summarize(
        counts,
        ["source_file"],
        **{verdict: f"coalesce(sum({verdict}), 0)" for verdict in VERDICTS},
    )
