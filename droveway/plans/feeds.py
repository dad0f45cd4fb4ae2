"""Read curated or externally prepared feeds for the stages that operate across files."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from droveway import schemas
from droveway.frames.columns import conform_to_schema
from droveway.frames.digest import file_digests
from droveway.frames.grouping import summarize
from droveway.frames.ordering import FileOrder
from droveway.sources.csv_feeds import FeedFiles, read_feed_lines
from droveway.sources.filesystem import Folder
from droveway.sources.store import Store
from droveway.sources.tables import read_movement_feed, read_site_feed

logger = logging.getLogger(__name__)


class Feeds(NamedTuple):
    """The farm, enterprise and movement feeds, each ordered by ``row_id``."""

    farms: DataFrame
    enterprises: DataFrame
    movements: DataFrame

    def site_digests(self) -> DataFrame:
        """Return a digest of each farm and enterprise file, the only feed files that reconciliation depends on."""
        return file_digests(self.farms).union(file_digests(self.enterprises))


def read_feeds(spark: SparkSession, feeds_dir: str, report_store: Store) -> Feeds:
    """Read externally prepared feeds from the directory's three Parquet tables, falling back to its CSV files."""
    if Folder(spark, feeds_dir).exists("movement_feed.parquet"):
        farms, enterprises = (
            read_site_feed(spark, feeds_dir, name)
            for name in ("farm_feed", "enterprise_feed")
        )
        return Feeds(farms, enterprises, read_movement_feed(spark, feeds_dir))
    return csv_feeds(read_feed_lines(spark, feeds_dir), report_store)


def csv_feeds(lines: DataFrame, report_store: Store) -> Feeds:
    """Parse CSV lines into feeds and save each file's status to ``report_store`` as ``feed_audit``.

    Invalid movement files are skipped. An unreadable site file raises an error, because without it all movements
    that reference those sites would be rejected.
    """
    files = FeedFiles(lines)
    audit = report_store.save({"feed_audit": files.audit()})["feed_audit"]
    files.require_readable("farm", "enterprise")
    skipped = summarize(
        audit.filter("status != 'ready'"),
        ["status"],
        files="count(*)",
        example="min(file_name)",
    )
    for status, count, example in skipped.collect():
        logger.warning(
            "Leaving out %d feed file(s) as %s, such as %s.", count, status, example
        )
    return Feeds(*files.feeds().values())


def curated_feeds(curated_store: Store, year: str | None = None) -> Feeds:
    """Read the curated mentions and movements, ordered by file name, side (origin first) and record number.

    The order is assigned here rather than at ingest because the files may come from several runs.
    """
    file_order = FileOrder(curated_store.by_year("report", schemas.FILES, year))

    def read_feed(
        name: str,
        saved_schema: StructType,
        feed_schema: StructType,
        sort_last: str = "false",
    ) -> DataFrame:
        df = curated_store.by_year(name, saved_schema, year).withColumnRenamed(
            "row_id", "record_no"
        )
        return conform_to_schema(file_order.number(df, sort_last), feed_schema)

    return Feeds(
        read_feed(
            "farm_mentions",
            schemas.FARM_MENTIONS,
            schemas.FARM_FEED,
            sort_last="side = 'dest'",
        ),
        read_feed(
            "enterprise_mentions",
            schemas.ENTERPRISE_MENTIONS,
            schemas.ENTERPRISE_FEED,
            sort_last="side = 'dest'",
        ),
        read_feed("movements", schemas.CURATED_MOVEMENTS, schemas.MOVEMENT_FIELDS),
    )
