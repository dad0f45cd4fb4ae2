"""Stage 5: upsert farms and enterprises, then append the movements between them. Every step is safe to rerun."""

import math
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from droveway import schemas
from droveway.frames.columns import empty_table
from droveway.frames.scratch import checkpoint
from droveway.functions.sql import literal
from droveway.operators import movement_load
from droveway.operators.endpoints import named_codes
from droveway.operators.enterprise_upsert import upsert_enterprises
from droveway.operators.farm_upsert import upsert_farms
from droveway.operators.identifiers import fed_codes
from droveway.operators.movement_feed import parse_feed
from droveway.operators.movement_load import IS_ERROR, rejected_rows
from droveway.operators.upsert import (
    IS_REJECTED,
    UpsertResult,
    created_audit_expr,
    build_upsert_report,
)
from droveway.session import run_concurrently
from droveway.sources.registry import ENTITIES, Registry, next_id
from droveway.sources.store import Output, Outputs, Store
from droveway.vocabulary import DEFAULT_SOURCE, ENTERPRISE_ID_COLUMNS, FARM_ID_COLUMNS


class MovementLoadResult(NamedTuple):
    """The result of validating a movement feed: per-row outcomes, the records to append, and the rejected rows."""

    outcomes: DataFrame
    records: DataFrame
    rejected: DataFrame

    @property
    def summary(self) -> DataFrame:
        return movement_load.load_summary(self.outcomes)


# Builds extra tables that describe a load and are committed to the registry atomically with its movements.
Companions = Callable[[MovementLoadResult], Outputs]


class RegistryLoadResult(NamedTuple):
    """The result of a full load. ``sites`` has a ``farm`` or ``enterprise`` entry for each site feed loaded."""

    sites: dict[str, UpsertResult]
    movements: MovementLoadResult


class Loader:
    """Loads feeds from one source into a registry, and saves rejected rows and summaries to ``report_store``.

    If a ``label`` is given, each step of the load is committed under it. An interrupted load can then be restarted
    with the same label and feeds, and produces the same tables as an uninterrupted one. The file digests in
    ``delivery``, if given, are saved with the summary.
    """

    def __init__(
        self,
        registry: Registry,
        report_store: Store,
        source: str = DEFAULT_SOURCE,
        now: datetime | None = None,
        label: str = "",
        delivery: DataFrame | None = None,
    ):
        self.registry = registry
        self.reports = report_store
        self.source = source
        self.now = now or datetime.now(UTC)
        self.label = label
        self._provenance = {} if delivery is None else {"delivery": delivery}
        self._sites_label = label and f"{label}-sites"

    def load(
        self,
        farms: DataFrame | None,
        enterprises: DataFrame | None,
        movements: DataFrame,
        companions: Companions | None = None,
    ) -> RegistryLoadResult:
        """Save the sites before the movements to preserve referential integrity."""
        self.registry.require(
            "farms", "enterprises", "movements", "data_sources", "admin_units"
        )
        sites_are_saved = self.label and self.registry.changes.has_saved(
            self._sites_label
        )
        sites = {} if sites_are_saved else self.save_sites(farms, enterprises)
        return RegistryLoadResult(
            sites, self.save_movements(movements, companions=companions)
        )

    def save_sites(
        self, farms: DataFrame | None = None, enterprises: DataFrame | None = None
    ) -> dict[str, UpsertResult]:
        """Upsert the given site feeds concurrently and commit the created and updated sites atomically.

        In each result, ``sites`` is the full table after the upsert.
        """
        feeds = {
            entity: feed
            for entity, feed in (("farm", farms), ("enterprise", enterprises))
            if feed is not None
        }
        if not feeds:
            return {}
        upserts = self.merge_sites(farms, enterprises)
        reports = {}
        tables = {}
        existing_sites = {entity: self.registry.sites(entity) for entity in feeds}
        for entity, (outcomes, sites, new_identifiers) in upserts.items():
            rejected = rejected_rows(feeds[entity], outcomes.filter(IS_REJECTED))
            reports[f"rejected_{entity}s"] = Output(rejected, skip_if_empty=True)
            reports[f"{entity}_report"] = build_upsert_report(outcomes, entity)
            tables |= self.registry.site_revision(entity, sites, new_identifiers)
        saved = self._save_reported(tables, reports, self._sites_label)

        def build_snapshot(entity: str) -> DataFrame:
            changed = (
                saved[f"{entity}s"]
                .filter(f"revision = {self.registry.revision(entity)}")
                .drop("revision")
            )
            unchanged = (
                existing_sites[entity]
                .join(changed, f"{entity}_id", "left_anti")
                .selectExpr("*", "false AS changed")
            )
            return changed.unionByName(unchanged, allowMissingColumns=True)

        return {
            entity: upsert._replace(sites=build_snapshot(entity))
            for entity, upsert in upserts.items()
        }

    def merge_sites(
        self, farms: DataFrame | None = None, enterprises: DataFrame | None = None
    ) -> dict[str, UpsertResult]:
        """Compute the upserts for ``save_sites`` without modifying the registry."""
        registry = self.registry
        first_id = self.registry.next_site_id()
        jobs = {}

        def merge_farms() -> UpsertResult:
            existing = (
                *registry.holders("farm", fed_codes(farms, FARM_ID_COLUMNS.values())),
                registry.admin_units,
            )
            return upsert_farms(
                farms, *existing, first_id=first_id, source=self.source, now=self.now
            )

        def merge_enterprises() -> UpsertResult:
            existing = registry.holders(
                "enterprise", fed_codes(enterprises, ENTERPRISE_ID_COLUMNS.values())
            )
            # Reserve an id for every farm row, so that the enterprise upsert need not wait for the farm upsert.
            first_enterprise_id = first_id + (0 if farms is None else farms.count())
            return upsert_enterprises(
                enterprises,
                *existing,
                registry.admin_units,
                first_id=first_enterprise_id,
                now=self.now,
            )

        if farms is not None:
            jobs["farm"] = merge_farms
        if enterprises is not None:
            jobs["enterprise"] = merge_enterprises
        return dict(zip(jobs, run_concurrently(registry.spark, *jobs.values())))

    def judge_movements(
        self, feed: DataFrame, any_date: bool = False
    ) -> MovementLoadResult:
        """Validate a movement feed against the current registry. The only registry change is adding a new source."""
        jobs = (
            partial(self._outcomes, feed, any_date),
            self.register_source,
            self.registry.next_movement_id,
        )
        outcomes, source_id, first_id = run_concurrently(self.registry.spark, *jobs)
        records = movement_load.movement_records(feed, outcomes, source_id, first_id)
        return MovementLoadResult(
            outcomes, records, rejected_rows(feed, outcomes.filter(IS_ERROR))
        )

    def save_movements(
        self,
        feed: DataFrame,
        any_date: bool = False,
        companions: Companions | None = None,
    ) -> MovementLoadResult:
        """Append the feed's new movements, and save its ``rejected_movements`` and ``load_summary``.

        A permit id is a duplicate if it is already stored within its file's date range or, with ``any_date``, on
        any date.
        """
        result = self.judge_movements(feed, any_date)
        reports = {
            "rejected_movements": Output(result.rejected, skip_if_empty=True),
            "load_summary": result.summary,
        }
        tables = {
            **self.registry.movement_addition(result.records),
            **(companions(result) if companions else {}),
        }
        self._save_reported(tables, reports | self._provenance, self.label)
        return result

    def save_first_movements(self, feed: DataFrame, share: float) -> None:
        """Append only the first ``share`` of the new movements; a later ``save_movements`` call adds the rest.

        A row's outcome depends only on the preceding rows, so the final table is the same as after an
        uninterrupted load.
        """
        result = self.judge_movements(feed)
        inserted_count = result.outcomes.filter("outcome = 'inserted'").count()
        cutoff_id = self.registry.next_movement_id() + math.floor(
            share * inserted_count
        )
        self.registry.append_movements(
            result.records.filter(f"movement_id < {cutoff_id}")
        )

    def rejected_movements(self) -> DataFrame:
        """Return the latest load's rejected rows with all their columns. Pass them to ``save_movements`` to retry."""
        if self.reports.holds("rejected_movements"):
            return self.reports.latest("rejected_movements")
        return empty_table(
            self.registry.spark,
            schemas.extend_schema(schemas.MOVEMENT_FEED, outcome=schemas.TEXT),
        )

    def register_source(self) -> int:
        """Return the source's id, registering the source if it is new. For a duplicated name, use the oldest id."""
        sources = self.registry.data_sources
        name_literal = literal(self.source)
        source_id = (
            sources.filter(f"source_name = {name_literal}")
            .selectExpr("min(source_id)")
            .first()[0]
        )
        if source_id is None:
            source_id = max(
                next_id(table, "source_id")
                for table in (sources, self.registry.movements)
            )
            new_source = self.registry.spark.sql(
                f"SELECT {source_id}L, {name_literal}, {created_audit_expr(self.now)}"
            )
            self.registry.changes.save({"data_sources": sources.union(new_source)})
        return source_id

    def _outcomes(self, feed: DataFrame, any_date: bool) -> DataFrame:
        registry, parsed = self.registry, parse_feed(feed).drop("heads")
        if registry.is_indexed:
            parsed = checkpoint(parsed)
        site_lookups = (
            partial(registry.holdings, entity, named_codes(parsed, entity))
            for entity in ENTITIES
        )
        existing = run_concurrently(
            registry.spark,
            *site_lookups,
            partial(registry.stored_permits, parsed.select("permit_id")),
        )
        return checkpoint(
            movement_load.validate_parsed_movements(parsed, *existing, any_date)
        )

    def _save_reported(
        self, tables: Outputs, reports: Outputs, label: str
    ) -> dict[str, DataFrame]:
        """Write registry changes and their reports concurrently, then commit the reports before the changes.

        In this order, a failure between the two commits loses no report, and a retry produces the same reports.
        """
        with self.registry.changes.new_version(
            label
        ) as write_changes, self.reports.new_version(label) as write_reports:
            return run_concurrently(
                self.registry.spark,
                partial(write_changes, tables),
                partial(write_reports, reports),
            )[0]
