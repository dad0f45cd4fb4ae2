"""Stage 4: reconcile site mentions into farms and enterprises that are ready to load into the registry."""

from pyspark.sql import DataFrame, SparkSession

from droveway import schemas
from droveway.frames.scratch import checkpoint
from droveway.operators import enterprise_reconciliation, farm_reconciliation
from droveway.operators.boundaries import municipality_centroids
from droveway.operators.identifiers import fed_codes
from droveway.session import run_concurrently
from droveway.sources.directories import read_directory
from droveway.sources.registry import Registry
from droveway.sources.store import Output, Outputs, Store


class Gazetteer:
    """Lookup tables for enterprise names and coordinates. Both are computed lazily and cached.

    The registry's boundaries never change, so the centroids are saved alongside its changes and reused by later runs.
    """

    def __init__(self, spark: SparkSession, input_dir: str, registry: Registry):
        self._spark = spark
        self._input_dir = input_dir
        self._registry = registry
        self._tables: list[DataFrame] = []

    def tables(self) -> list[DataFrame]:
        """Return the facility directory and the municipality centroids."""
        if not self._tables:
            self._tables = run_concurrently(
                self._spark,
                lambda: checkpoint(read_directory(self._spark, self._input_dir)),
                self._centroids,
            )
        return self._tables

    def _centroids(self) -> DataFrame:
        store = Store(self._spark, f"{self._registry.changes.folder.path}/map")
        if not store.holds("centroids"):
            store.save({"centroids": municipality_centroids(self._registry.boundaries)})
        return store.latest("centroids")


def farm_outputs(mentions: DataFrame, registry: Registry) -> Outputs:
    """Build the farm outputs: new farms, farms outside the catalog or without a locality, and a match report."""
    registered_ids = registry.holdings(
        "farm", fed_codes(mentions, ["sit_code", "producer_id"])
    )
    matched = checkpoint(farm_reconciliation.match_mentions(mentions, registered_ids))
    new_farms = checkpoint(farm_reconciliation.new_farms(matched))
    outside_catalog = farm_reconciliation.find_farms_outside_catalog(
        new_farms, registry.admin_units
    )
    return {
        "new_farms": new_farms,
        "farms_outside_catalog": Output(outside_catalog, skip_if_empty=True),
        "farms_without_locality": farm_reconciliation.unknown_localities(mentions),
        "farm_report": farm_reconciliation.build_match_report(matched, new_farms),
    }


def enterprise_outputs(mentions: DataFrame, gazetteer: Gazetteer) -> Outputs:
    """Build the enterprise outputs: enriched rows (also partitioned by type), dropped rows, and a location report."""
    directory, centroids = gazetteer.tables()
    enriched = enterprise_reconciliation.enrich_mentions(mentions, directory)
    geocoded = checkpoint(
        enterprise_reconciliation.fill_coordinates(enriched, centroids)
    )
    valid_enterprises = enterprise_reconciliation.usable(geocoded)
    return {
        "enterprises": valid_enterprises,
        "enterprises_by_type": Output(valid_enterprises, split_by="site_type"),
        "dropped_enterprises": enterprise_reconciliation.dropped(geocoded),
        "enterprise_report": enterprise_reconciliation.build_location_report(geocoded),
    }


def reconciled_sites(store: Store) -> tuple[DataFrame, DataFrame]:
    """Read the latest reconciled farms and enterprises as feeds for the upserts."""
    enterprises = store.latest("enterprises", schemas.LOCATED_ENTERPRISES)
    return store.latest("new_farms", schemas.NEW_FARMS), enterprises.withColumnRenamed(
        "first_row_id", "row_id"
    )


def is_reconciled_from(store: Store, delivery: DataFrame, wholly: bool) -> bool:
    """Return whether the last reconciled file digests are a subset of ``delivery`` or, with ``wholly``, equal to it."""
    if not store.holds("delivery"):
        return False
    reconciled_digests = store.latest("delivery", schemas.DELIVERY)
    unmatched = reconciled_digests.exceptAll(delivery)
    return (
        unmatched.union(delivery.exceptAll(reconciled_digests)) if wholly else unmatched
    ).isEmpty()
