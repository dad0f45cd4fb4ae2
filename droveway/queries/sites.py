"""Farm and enterprise jobs: indexes, reconciliation, upserts and registry audits."""

from pyspark.sql import DataFrame, SparkSession

from droveway.analytics import registry_audits
from droveway.analytics.similar_names import similar_names
from droveway.frames.columns import clean_columns
from droveway.frames.grouping import summarize
from droveway.frames.scratch import checkpoint
from droveway.functions.livestock import both_sides
from droveway.functions.numbers import parse_coordinate
from droveway.functions.sql import concat_sorted_ids
from droveway.operators import (
    enterprise_reconciliation,
    farm_reconciliation,
    identifiers,
    upsert,
)
from droveway.operators.enterprise_upsert import VALUE_EXPRS
from droveway.operators.identifiers import IDENTIFIERS_AS_TEXT
from droveway.operators.upsert import site_reference_exprs
from droveway.plans import reconcile, repair
from droveway.queries.trial import (
    save_and_reload,
    create_scratch_loader,
    create_scratch_registry,
    create_scratch_store,
)
from droveway.sources.directories import read_directory
from droveway.sources.registry import Registry
from droveway.sources.store import Output
from droveway.sources.tables import (
    read_site_feed,
    read_repartitioned,
    read_table,
    read_tables,
)


def parse_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the enterprise feed's free-text coordinates into numbers."""
    raw_coordinates = read_site_feed(spark, data_dir, "enterprise_feed").select(
        "row_id", "lat", "lon"
    )
    return clean_columns(raw_coordinates, ["lat", "lon"], parse_coordinate)


def farm_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup from external identifier to registered farm."""
    return identifiers.build_farm_index(read_table(spark, data_dir, "farms"))


def enterprise_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup from identifier and site type to registered enterprise."""
    return identifiers.build_enterprise_index(
        read_table(spark, data_dir, "enterprises")
    )


def reconcile_farms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 4 for farms: save and return the deduplicated unregistered farms, also saving the audit outputs."""
    outputs = reconcile.farm_outputs(
        read_site_feed(spark, data_dir, "farm_feed"),
        create_scratch_registry(spark, data_dir),
    )
    return create_scratch_store(spark).save(outputs)["new_farms"].drop("source_file")


def farm_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the farm mentions that match the registry and the new farms that remain."""
    matched = checkpoint(_matched_farms(spark, data_dir))
    return save_and_reload(
        "farm_report",
        farm_reconciliation.build_match_report(
            matched, farm_reconciliation.new_farms(matched)
        ),
    )


def farms_outside_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new farms whose locality is missing from the admin unit catalog."""
    new_farms = farm_reconciliation.new_farms(_matched_farms(spark, data_dir))
    unmatched = farm_reconciliation.find_farms_outside_catalog(
        new_farms, read_table(spark, data_dir, "admin_units")
    )
    return save_and_reload(
        "farms_outside_catalog", Output(unmatched, skip_if_empty=True)
    ).drop("source_file")


def _matched_farms(spark: SparkSession, data_dir: str) -> DataFrame:
    mentions = read_site_feed(spark, data_dir, "farm_feed")
    return farm_reconciliation.match_mentions(
        mentions, read_table(spark, data_dir, "farms")
    )


def unknown_adm3_farms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return farm mentions whose permit has no usable locality."""
    mentions = read_site_feed(spark, data_dir, "farm_feed")
    return save_and_reload(
        "farms_without_locality", farm_reconciliation.unknown_localities(mentions)
    )


def enrich_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each mentioned enterprise with attributes from the directory for its site type."""
    mentions = read_site_feed(spark, data_dir, "enterprise_feed")
    return enterprise_reconciliation.enrich_mentions(
        mentions, read_directory(spark, data_dir)
    ).drop("source_file")


def reconcile_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 4 for enterprises: save and return those with a resolved name and location, also saving the audit outputs."""
    return _reconciled_enterprises(spark, data_dir)["enterprises"].drop(
        "first_row_id", "source_file"
    )


def dropped_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enterprises that stage 4 drops for a missing name or location, indicating gaps in the directories."""
    return _reconciled_enterprises(spark, data_dir)["dropped_enterprises"]


def _reconciled_enterprises(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    gazetteer = reconcile.Gazetteer(
        spark, data_dir, create_scratch_registry(spark, data_dir)
    )
    mentions = read_site_feed(spark, data_dir, "enterprise_feed")
    return create_scratch_store(spark).save(
        reconcile.enterprise_outputs(mentions, gazetteer)
    )


def upsert_farms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the farm feed and return the saved farm registry."""
    result = _run_farm_upsert(spark, data_dir)
    farms = identifiers.append_gained_identifiers(result.sites, result.gained)
    return farms.selectExpr(
        *site_reference_exprs("farm_id"),
        "adm3_id",
        IDENTIFIERS_AS_TEXT,
        "changed",
        "farm_source",
    )


def farm_upsert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's target farm and upsert outcome, or its rejection reason."""
    return _run_farm_upsert(spark, data_dir).outcomes.selectExpr(
        "row_id", "outcome", *site_reference_exprs("farm_id")
    )


def _run_farm_upsert(spark: SparkSession, data_dir: str) -> upsert.UpsertResult:
    return create_scratch_loader(spark, data_dir).save_sites(
        farms=read_site_feed(spark, data_dir, "farm_feed")
    )["farm"]


def upsert_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the enterprise feed and return the saved enterprise registry."""
    enterprises = _run_enterprise_upsert(spark, data_dir).sites
    return enterprises.selectExpr(
        *site_reference_exprs("enterprise_id"), *VALUE_EXPRS.values(), "changed"
    )


def enterprise_upsert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's target enterprise and changed fields, or its rejection reason."""
    outcomes = _run_enterprise_upsert(spark, data_dir).outcomes
    return outcomes.selectExpr(
        "row_id", "outcome", "changed_fields", *site_reference_exprs("enterprise_id")
    )


def _run_enterprise_upsert(spark: SparkSession, data_dir: str) -> upsert.UpsertResult:
    feed = read_site_feed(spark, data_dir, "enterprise_feed")
    return create_scratch_loader(spark, data_dir).save_sites(enterprises=feed)[
        "enterprise"
    ]


def upsert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the farm and enterprise upserts and count created, updated, unchanged and rejected rows per file."""
    feeds = (
        read_site_feed(spark, data_dir, name)
        for name in ("farm_feed", "enterprise_feed")
    )
    upserts = create_scratch_loader(spark, data_dir).merge_sites(*feeds)
    farm_report, enterprise_report = (
        upsert.build_upsert_report(result.outcomes, entity)
        for entity, result in upserts.items()
    )
    return farm_report.union(enterprise_report)


def merge_duplicate_farms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge farms that share a SIT code and return each surviving farm with its merged ids and movement counts."""
    registry = create_scratch_registry(spark, data_dir)
    return _summarize_merged_sites(
        registry, "farm", repair.merge_duplicate_farms(registry), "adm3_id"
    )


def merge_duplicate_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge enterprises that share a type and unit id and return each survivor with its merged ids and movement counts."""
    registry = create_scratch_registry(spark, data_dir)
    merges = repair.merge_duplicate_enterprises(registry)
    return _summarize_merged_sites(
        registry, "enterprise", merges, "site_type", "site_name", "adm2_id"
    )


def _summarize_merged_sites(
    registry: Registry, entity: str, merges: DataFrame, *value_columns: str
) -> DataFrame:
    id_column = f"{entity}_id"
    merged_ids = summarize(
        merges, ["merged_into"], merged_ids=concat_sorted_ids(id_column)
    ).toDF(id_column, "merged_ids")
    movement_counts = summarize(
        registry.movements.selectExpr(both_sides(**{id_column: "{side}_" + id_column})),
        [id_column],
        movements_out="count_if(side = 'origin')",
        movements_in="count_if(side = 'dest')",
    )
    return (
        identifiers.append_gained_identifiers(
            registry.sites(entity), registry.gained(entity)
        )
        .join(merged_ids, id_column, "left")
        .join(movement_counts, id_column, "left")
        .fillna({"merged_ids": "", "movements_out": 0, "movements_in": 0})
        .selectExpr(
            id_column,
            *value_columns,
            "merged_ids",
            IDENTIFIERS_AS_TEXT,
            "movements_out",
            "movements_in",
        )
    )


def registry_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registry rows with broken references, missing or shared identifiers, or a duplicate permit."""
    tables = read_tables(
        spark, data_dir, "farms", "enterprises", "movements", "admin_units"
    )
    return registry_audits.integrity_problems(*tables)


def farm_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group farm identifiers into connected components, linked by shared farms and feed rows."""
    return registry_audits.identity_clusters(
        *(read_repartitioned(spark, data_dir, name) for name in ("farms", "farm_feed"))
    )


def similar_enterprise_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of enterprises in the same municipality with near-duplicate names."""
    return similar_names(read_table(spark, data_dir, "enterprises"))
