"""Movement feed jobs: parsing, loading, failure recovery and audits."""

from pyspark.sql import DataFrame, SparkSession

from droveway import schemas
from droveway.analytics import load_audits
from droveway.analytics.flows import with_heads
from droveway.frames.columns import clean_columns, empty_table, with_columns
from droveway.frames.grouping import summarize
from droveway.frames.joins import sort_merge_join
from droveway.frames.ordering import consecutive_ranges
from droveway.frames.scratch import new_folder
from droveway.functions.livestock import format_herd, sum_of_heads, total_heads
from droveway.functions.numbers import clean_id
from droveway.functions.sql import concat_sorted_ids
from droveway.operators import endpoints, movement_feed, movement_load
from droveway.plans import repair
from droveway.plans.feeds import read_feeds
from droveway.plans.load import Loader
from droveway.queries.trial import (
    save_and_reload,
    create_scratch_loader,
    create_scratch_store,
)
from droveway.sources.registry import Registry, create_registry
from droveway.sources.tables import read_movement_feed, read_table, read_tables
from droveway.vocabulary import ID_COLUMNS


def _resolve_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = movement_feed.parse_feed(read_movement_feed(spark, data_dir))
    return endpoints.resolve_sites(
        parsed, *read_tables(spark, data_dir, "farms", "enterprises")
    )


def clean_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's permit and site ids with spreadsheet formatting artifacts removed."""
    ids = read_movement_feed(spark, data_dir).select("row_id", *ID_COLUMNS)
    return clean_columns(ids, ID_COLUMNS, clean_id)


def parse_movement_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row into ids, date, site types, species and head count."""
    return movement_feed.parse_feed(read_movement_feed(spark, data_dir))


def detect_count_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which columns of each movement file contain head counts."""
    return movement_feed.profile_count_columns(read_movement_feed(spark, data_dir))


def herd_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each feed row's valid head counts into ordered entries of animal class and amount."""
    return movement_feed.herd_entries(read_movement_feed(spark, data_dir))


def resolve_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each feed row's origin and destination to a registered farm or enterprise."""
    return endpoints.endpoints(_resolve_feed(spark, data_dir))


def already_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows whose permit is already stored within their source file's date range."""
    return movement_load.find_already_loaded(
        read_movement_feed(spark, data_dir), read_table(spark, data_dir, "movements")
    )


def load_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return each row's outcome."""
    result = create_scratch_loader(spark, data_dir).save_movements(
        read_movement_feed(spark, data_dir)
    )
    return result.outcomes.select("row_id", "source_file", "permit_id", "outcome")


def movement_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return the appended records keyed by feed row, with each herd formatted as a string."""
    result = create_scratch_loader(spark, data_dir).save_movements(
        read_movement_feed(spark, data_dir)
    )
    return with_columns(result.records, herd=format_herd()).drop("movement_id")


def rejected_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return the saved error rows with their raw values and rejection reason, for correction."""
    loader = create_scratch_loader(spark, data_dir)
    loader.save_movements(read_movement_feed(spark, data_dir))
    return loader.rejected_movements()


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a dry run of the feed load per file and year."""
    registry_tables = read_tables(spark, data_dir, "farms", "enterprises", "movements")
    classified = movement_load.judge_movements(
        read_movement_feed(spark, data_dir), *registry_tables
    )
    return save_and_reload("load_summary", movement_load.load_summary(classified))


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 5: load the farm, enterprise and movement feeds in that order, and summarise the movements."""
    loader = create_scratch_loader(spark, data_dir)
    return loader.load(
        *read_feeds(spark, data_dir, loader.reports)
    ).movements.summary.drop("position")


def rerun_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed twice and return outcome counts per run and file, with the movement row count after each run."""
    loader = create_scratch_loader(spark, data_dir)
    feed = read_movement_feed(spark, data_dir)

    def run_load(run_no: int) -> DataFrame:
        agg_exprs = {
            outcome: f"sum({outcome})" for outcome in ("inserted", "existing", "errors")
        }
        per_file = summarize(
            loader.save_movements(feed).summary, ["source_file"], **agg_exprs
        )
        return per_file.selectExpr(
            f"{run_no} AS run_no",
            "*",
            f"{loader.registry.movements.count()}L AS stored_after",
        )

    return run_load(1).union(run_load(2))


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load halfway, resume it using only persisted state, and summarise the full movement table."""
    feed = read_movement_feed(spark, data_dir)
    changes_dir = new_folder(spark)
    Loader(
        Registry(spark, data_dir, changes_dir), create_scratch_store(spark)
    ).save_first_movements(feed, share=0.5)

    reopened_registry = Registry(spark, data_dir, changes_dir)
    Loader(reopened_registry, create_scratch_store(spark)).save_movements(feed)
    return summarize(
        with_heads(reopened_registry.movements),
        ["year(move_date) AS move_year", "species", "origin_type", "dest_type"],
        movements="count(*)",
        permit_ids="count(DISTINCT permit_id)",
        heads=sum_of_heads(),
    )


def retry_rejected_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, upsert the site feeds, then retry the rejected rows and return their first and retry outcomes."""
    loader = create_scratch_loader(spark, data_dir)
    feeds = read_feeds(spark, data_dir, loader.reports)
    loader.save_movements(feeds.movements)
    rejected = loader.rejected_movements()
    loader.save_sites(feeds.farms, feeds.enterprises)
    retried = loader.save_movements(rejected).outcomes.select("row_id", "outcome")
    return sort_merge_join(
        rejected.selectExpr("row_id", "outcome AS first_outcome"), retried, ["row_id"]
    )


def compact_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append stored movements to a new registry in four batches, compact it, and list retained rows with removed duplicate ids."""
    registry_dir = new_folder(spark)
    create_registry(
        registry_dir,
        empty_table(spark, schemas.ADMIN_UNITS),
        empty_table(spark, schemas.BOUNDARIES),
    )
    registry = Registry(spark, registry_dir, f"{registry_dir}/changes")
    for batch in consecutive_ranges(
        read_table(spark, data_dir, "movements"), "movement_id", 4
    ):
        registry.append_movements(batch)
    duplicates = repair.compact_movements(registry)
    removed_ids = summarize(
        duplicates, ["copy_of"], ids=concat_sorted_ids("movement_id")
    ).withColumnRenamed("copy_of", "movement_id")
    retained = sort_merge_join(
        with_columns(registry.movements, heads=total_heads()),
        removed_ids,
        ["movement_id"],
        "left",
    )
    return retained.selectExpr(
        "movement_id",
        "permit_id",
        "move_date",
        "source_id",
        "heads",
        "nvl(ids, '') AS removed_ids",
    )


def resent_permit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows whose permit is already stored with different values."""
    return load_audits.resent_permit_drift(
        _resolve_feed(spark, data_dir), read_table(spark, data_dir, "movements")
    )


def unresolved_site_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unregistered sites with the number of movements and animals each one blocks from loading."""
    return load_audits.unresolved_site_backlog(_resolve_feed(spark, data_dir))
