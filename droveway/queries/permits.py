"""Jobs on the raw permits table: cleaning, quality control, curation and audits."""

from pyspark.sql import DataFrame, SparkSession

from droveway.analytics import permit_audits
from droveway.operators import curation, mentions, quality
from droveway.operators.standardize import standardize
from droveway.plans import prepare
from droveway.queries.trial import save_and_reload, create_scratch_store
from droveway.sources.tables import read_repartitioned, read_table


def _valid_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.kept_permits(
        quality.add_verdict(standardize(read_repartitioned(spark, data_dir, "permits")))
    )


def _load_curated_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.curate(_valid_permits(spark, data_dir))


def standardize_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every permit with normalized text, a parsed date and a standardized species name."""
    return standardize(read_repartitioned(spark, data_dir, "permits"))


def coerce_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each permit's site and location codes to integers and count the non-numeric codes lost in the cast."""
    return permit_audits.lost_codes(read_repartitioned(spark, data_dir, "permits"))


def quality_control_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 2: save the traceable permits and the quality report, and return each permit's verdict."""
    validated = prepare.control_quality(
        read_repartitioned(spark, data_dir, "permits"), create_scratch_store(spark)
    )["judged"]
    return validated.select(
        "row_id", "source_file", "origin_type", "dest_type", "verdict"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of permits dropped for missing identifiers, per file and pair of site types."""
    validated = quality.add_verdict(read_repartitioned(spark, data_dir, "permits"))
    return save_and_reload(
        "report", quality.build_quality_report(quality.verdict_counts(validated))
    )


def curate_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 3: save and return the cattle and buffalo movements, also saving conflicts, mentions and a report."""
    source_files = read_table(spark, data_dir, "permits").select("source_file")
    return prepare.curate(
        _valid_permits(spark, data_dir), create_scratch_store(spark), source_files
    )["movements"]


def quarantine_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of the permit ids that have conflicting values within a source file."""
    conflicts = save_and_reload(
        "conflicts",
        prepare.partition_by_year(
            curation.conflicts(_load_curated_permits(spark, data_dir))
        ),
    )
    return conflicts.select(
        "row_id", "source_file", "file_year", "permit_id", "versions", "copies"
    )


def extract_farm_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the farms referenced by curated movements, deduplicated per source file."""
    movements = curation.movements(_load_curated_permits(spark, data_dir))
    return save_and_reload(
        "farm_mentions", prepare.partition_by_year(mentions.farm_mentions(movements))
    )


def extract_enterprise_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every non-farm origin and destination from the curated movements."""
    movements = curation.movements(_load_curated_permits(spark, data_dir))
    return save_and_reload(
        "enterprise_mentions",
        prepare.partition_by_year(mentions.enterprise_mentions(movements)),
    )


def curation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed and produced by curation, per source file."""
    curated = _load_curated_permits(spark, data_dir)
    movements = curation.movements(curated)
    report = curation.build_curation_report(
        curated,
        mentions.farm_mentions(movements),
        mentions.enterprise_mentions(movements),
        files=read_table(spark, data_dir, "permits"),
    )
    return save_and_reload("report", report)


def permit_loss_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the permits and animals retained or dropped between ingestion and curation, by origin department and reason."""
    validated = quality.add_verdict(read_repartitioned(spark, data_dir, "permits"))
    return permit_audits.loss_by_department(
        validated, _load_curated_permits(spark, data_dir)
    )


def conflict_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields differ between conflicting versions of a permit, per source file."""
    return permit_audits.conflict_fields(
        curation.conflicts(_load_curated_permits(spark, data_dir))
    )


def cross_file_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return permits duplicated across source files, with the number of distinct versions of each."""
    return permit_audits.cross_file_repeats(
        curation.movements(_load_curated_permits(spark, data_dir))
    )


def late_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the permits in each yearly file that are dated outside the file's year."""
    return permit_audits.late_permits(read_table(spark, data_dir, "permits"))


def admin_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the permits' department, municipality and locality codes exist and form a valid hierarchy."""
    permits, admin_units = (
        read_table(spark, data_dir, name) for name in ("permits", "admin_units")
    )
    return permit_audits.check_admin_codes(permits, admin_units)


def recover_unknown_adm3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a value for each missing farm locality based on the same farm's other permits."""
    movements = curation.movements(_load_curated_permits(spark, data_dir))
    return permit_audits.suggest_localities(
        movements, read_table(spark, data_dir, "admin_units")
    )
