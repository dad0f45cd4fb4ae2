"""Multi-stage pipeline runs, from source files to the registry."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from droveway.analytics.flows import with_heads
from droveway.analytics.registry_changes import SiteSnapshot, site_changes
from droveway.frames.columns import empty_table
from droveway.frames.grouping import summarize
from droveway.frames.joins import sort_merge_join
from droveway.frames.scratch import new_folder
from droveway.operators.movement_load import IS_ERROR
from droveway.operators.upsert import IS_REJECTED
from droveway.plans.load import RegistryLoadResult
from droveway.plans.run import PipelineRun
from droveway.schemas import LONG, TEXT, schema
from droveway.sources.csv_feeds import RECORD_NAME
from droveway.sources.filesystem import StagingFolder
from droveway.sources.registry import ENTITIES, Registry
from droveway.sources.tables import read_table
from droveway.vocabulary import DEFAULT_SOURCE

_YEARLY_COUNTS = {
    "farms_created": "count_if(entity = 'farm' AND outcome = 'created')",
    "enterprises_created": "count_if(entity = 'enterprise' AND outcome = 'created')",
    "inserted": "count_if(outcome = 'inserted')",
    "existing": "count_if(outcome = 'existing')",
    "errors": f"count_if(entity = 'movement' AND {IS_ERROR})",
}


def _create_scratch_run(
    spark: SparkSession,
    data_dir: str,
    workspace: str,
    feeds_dir: str | None = None,
    source: str = DEFAULT_SOURCE,
) -> PipelineRun:
    registry = Registry(spark, data_dir, f"{workspace}/registry")
    input_dir = feeds_dir or data_dir
    return PipelineRun(
        spark,
        source=source,
        input_dir=input_dir,
        workspace=workspace,
        registry=registry,
        feeds_dir=feeds_dir,
    )


def _all_outcomes(result: RegistryLoadResult) -> DataFrame:
    """Return ``entity`` and ``outcome`` for every loaded row, mapping site outcomes to created, matched or rejected."""
    site_outcome_expr = f"CASE WHEN {IS_REJECTED} THEN 'rejected' WHEN outcome = 'created' THEN outcome ELSE 'matched' END"
    site_outcomes = (
        upsert.outcomes.selectExpr(f"'{entity}'", site_outcome_expr)
        for entity, upsert in result.sites.items()
    )
    return reduce(
        DataFrame.union,
        site_outcomes,
        result.movements.outcomes.selectExpr("'movement' AS entity", "outcome"),
    )


def permits_to_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five stages on the source files and summarise the load per file and year."""
    return (
        _create_scratch_run(spark, data_dir, new_folder(spark))
        .execute()
        .movements.summary.drop("position")
    )


def account_for_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five stages and report whether each ingested permit was stored, or at which stage and why it was dropped."""
    run = _create_scratch_run(spark, data_dir, new_folder(spark))
    return run.account_for_permits(run.execute())


def resume_from_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop after stage 3, resume from stage 4 in a new run, and trace each inserted movement to its file and record."""
    workspace = new_folder(spark)
    _create_scratch_run(spark, data_dir, workspace).execute(stages=[1, 2, 3])

    resumed_run = _create_scratch_run(spark, data_dir, workspace)
    inserted = with_heads(resumed_run.execute(from_stage=4).movements.records)
    lineage = resumed_run.feeds().movements.selectExpr(
        "row_id", "source_file AS file_name", "record_no"
    )
    return sort_merge_join(inserted, lineage, ["row_id"]).select(
        "file_name",
        "record_no",
        "permit_id",
        "move_date",
        "species",
        "origin_type",
        "dest_type",
        "heads",
    )


def run_selected_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the reconcile and load stages on the feeds in ``data_dir`` and count outcomes per entity.

    The stage list is out of order and includes a duplicate and an unknown stage, all of which a run tolerates.
    """
    result = _create_scratch_run(
        spark, data_dir, new_folder(spark), feeds_dir=data_dir
    ).execute(stages=[5, 4, 4, 9])
    return summarize(_all_outcomes(result), ["entity", "outcome"], row_count="count(*)")


def yearly_incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry incrementally, one run per file year, and count each run's outcomes."""
    yearly_summaries = [
        summarize(_all_outcomes(result), [], file_year=f"'{year}'", **_YEARLY_COUNTS)
        for year, result in _create_scratch_run(
            spark, data_dir, new_folder(spark)
        ).year_by_year()
    ]
    empty_summary = empty_table(
        spark, schema(file_year=TEXT, **dict.fromkeys(_YEARLY_COUNTS, LONG))
    )
    return reduce(DataFrame.union, yearly_summaries, empty_summary)


def load_next_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile and load the feed tables, then load the CSV feeds that replace them and return the second run's changes.

    Both runs share a staging folder, workspace and registry. ``ref`` is the file and record for rows added by the
    second run, the originating feed row for sites created by the first run, and the site id for any other site.
    """
    staging = StagingFolder(spark)
    workspace = new_folder(spark)

    def prepare_run(source: str, *table_names: str) -> PipelineRun:
        staging.deliver(
            {name: read_table(spark, data_dir, name) for name in table_names}
        )
        return _create_scratch_run(spark, data_dir, workspace, staging.path, source)

    first_run = prepare_run(
        DEFAULT_SOURCE,
        "farm_feed",
        "enterprise_feed",
        "movement_feed",
        "directory_lines",
    )
    registry = first_run.registry
    registry.ensure_indexes()
    first_load = first_run.execute([4, 5])
    snapshots_before = {
        entity: SiteSnapshot(*registry.holders(entity)) for entity in ENTITIES
    }
    is_added = f"movement_id >= {registry.next_movement_id()}"

    second_run = prepare_run("SINIGAN", "feed_lines")
    second_load = second_run.execute([5])
    feeds = second_run.feeds()

    def get_source_refs(df: DataFrame, entity: str) -> DataFrame:
        records = getattr(feeds, f"{entity}s").selectExpr(
            "row_id", f"{RECORD_NAME} AS ref"
        )
        return sort_merge_join(df, records, ["row_id"]).select(f"{entity}_id", "ref")

    added = sort_merge_join(
        registry.movements.filter(is_added),
        get_source_refs(second_load.movements.records, "movement"),
        ["movement_id"],
    )
    changes = added.selectExpr(
        "'movement' AS entity", "ref", "'added' AS change", "string(NULL) AS fields"
    )
    for entity in ENTITIES:
        first_created, second_created = (
            load.sites[entity].outcomes.filter("outcome = 'created'")
            for load in (first_load, second_load)
        )
        refs = get_source_refs(second_created, entity).union(
            first_created.selectExpr(f"{entity}_id", "concat('row#', row_id)")
        )
        diff = site_changes(
            entity, snapshots_before[entity], SiteSnapshot(*registry.holders(entity))
        )
        diff_with_refs = sort_merge_join(
            diff, refs.toDF("site_id", "ref"), ["site_id"], "left"
        )
        changes = changes.union(
            diff_with_refs.selectExpr(
                f"'{entity}'", "coalesce(ref, string(site_id))", "change", "fields"
            )
        )
    return changes
