"""Jobs that audit and load feeds delivered as directories of CSV files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from droveway.frames.joins import lookup, sort_merge_join
from droveway.functions.livestock import format_herd, site_id_for_side
from droveway.operators.enterprise_upsert import VALUE_EXPRS
from droveway.operators.identifiers import (
    IDENTIFIERS_AS_TEXT,
    append_gained_identifiers,
)
from droveway.operators.upsert import IS_REJECTED
from droveway.plans.feeds import csv_feeds
from droveway.queries.trial import save_and_reload, create_scratch_loader
from droveway.sources.csv_feeds import RECORD_NAME, FeedFiles, read_feed_lines
from droveway.vocabulary import SIDES


def audit_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feed files are selected for loading, whether they are readable, and their counts."""
    return save_and_reload(
        "feed_audit", FeedFiles(read_feed_lines(spark, data_dir)).audit()
    )


def merge_enterprise_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the enterprise files by unit id or licence and return the resulting enterprise table.

    Existing enterprises are identified by their id, and new ones by the file and record that created them.
    """
    files = FeedFiles(
        read_feed_lines(spark, data_dir).filter("startswith(file_name, 'enterprise/')")
    )
    files.require_readable("enterprise")
    feed = files.feeds()["enterprise"]
    upsert_result = create_scratch_loader(spark, data_dir).save_sites(enterprises=feed)[
        "enterprise"
    ]
    source_records = feed.selectExpr("row_id AS created_by", f"{RECORD_NAME} AS record")
    enterprises = lookup(
        append_gained_identifiers(upsert_result.sites, upsert_result.gained),
        source_records,
        ["created_by"],
        unique="enterprise_id",
    )
    site_ref_expr = "coalesce(record, string(enterprise_id)) AS site_ref"
    return enterprises.selectExpr(
        site_ref_expr, IDENTIFIERS_AS_TEXT, *VALUE_EXPRS.values(), "changed"
    )


def load_csv_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only stage 5 on the feed files and return each record's outcome, with sites and herd for new movements."""
    loader = create_scratch_loader(spark, data_dir)
    feeds = csv_feeds(read_feed_lines(spark, data_dir), loader.reports)
    load_result = loader.load(*feeds)

    def add_source_position(entity: str, outcomes: DataFrame) -> DataFrame:
        positions = getattr(feeds, f"{entity}s").select(
            "row_id", "source_file", "record_no"
        )
        return sort_merge_join(positions, outcomes, ["row_id"]).selectExpr(
            "*", f"'{entity}' AS entity"
        )

    outcome_expr = f"IF({IS_REJECTED}, 'rejected', outcome) AS outcome"
    site_outcomes = reduce(
        DataFrame.union,
        (
            add_source_position(
                entity,
                upsert.outcomes.selectExpr(
                    "row_id", outcome_expr, f"{entity}_id AS site_id"
                ),
            )
            for entity, upsert in load_result.sites.items()
        ),
    )
    created_sites = site_outcomes.filter("outcome = 'created'").selectExpr(
        "site_id", RECORD_NAME
    )
    site_id_exprs = (f"{site_id_for_side(side)} AS {side}" for side in SIDES)
    new_movements = load_result.movements.records.selectExpr(
        "row_id", *site_id_exprs, f"{format_herd()} AS herd"
    )
    for side in SIDES:
        new_movements = lookup(
            new_movements, created_sites.toDF(side, f"{side}_record"), [side]
        )
    movement_outcomes = sort_merge_join(
        load_result.movements.outcomes.select("row_id", "outcome"),
        new_movements,
        ["row_id"],
        "left",
    )
    site_ref_exprs = (
        f"coalesce({side}_record, string({side})) AS {side}_ref" for side in SIDES
    )
    return site_outcomes.unionByName(
        add_source_position("movement", movement_outcomes), allowMissingColumns=True
    ).selectExpr(
        "source_file AS file_name",
        "record_no",
        "entity",
        "outcome",
        *site_ref_exprs,
        "herd",
    )
