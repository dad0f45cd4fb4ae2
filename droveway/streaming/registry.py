"""Streaming jobs that update the registry's farms, enterprises and movements.

Sites and permits are looked up through the registry's indexes, which the first batch builds if needed. A batch thus
scans only the buckets of its own keys, and sees every load and repair committed while the stream was stopped.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from droveway import schemas
from droveway.frames.columns import with_columns
from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup, sort_merge_join
from droveway.frames.scratch import checkpoint
from droveway.operators import enterprise_upsert, farm_upsert, matching
from droveway.operators.identifiers import as_holdings, fed_codes, held_identifiers
from droveway.operators.movement_load import rejected_rows
from droveway.operators.upsert import IS_REJECTED
from droveway.plans.load import Loader
from droveway.schemas import LONG, TEXT
from droveway.sources.registry import Registry
from droveway.sources.store import Output, Store
from droveway.streaming.job import StreamJob
from droveway.vocabulary import DEFAULT_SOURCE, FARM_ID_COLUMNS


class _RegistryStream(StreamJob):
    """Base class for jobs that commit their own tables to the registry atomically with the changes they describe."""

    feed_schema: StructType

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        registry: Registry,
        source: str = DEFAULT_SOURCE,
    ):
        super().__init__(spark, base_dir)
        self.registry = registry
        self.source = source

    @property
    def progress(self) -> Store:
        return self.registry.changes

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.registry.ensure_indexes()
        super().process(batch_df, batch_id)

    def rejected(self) -> DataFrame:
        """Return the rejected rows as received, with their ``outcome``."""
        table_exists = self.progress.holds(self._table("rejected"))
        return self._read(
            "rejected",
            (
                None
                if table_exists
                else schemas.extend_schema(self.feed_schema, outcome=TEXT)
            ),
        )

    def _table(self, name: str) -> str:
        return f"stream_{self.name}_{name}"

    def _own(self, **tables: DataFrame) -> dict[str, Output]:
        return {
            self._table(name): self.registry.addition(self._table(name), df)
            for name, df in tables.items()
        }

    def _read(self, name: str, schema: StructType | None) -> DataFrame:
        return self.progress.appended(self._table(name), schema)


class FarmStream(_RegistryStream):
    """Upserts a stream of farm rows in ``row_id`` order, with the same result as a single batch run."""

    feed_schema = schemas.FARM_FEED
    _CREATED = schemas.schema(farm_id=LONG, created_by=LONG)

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        registry = self.registry
        (initial_revision,) = self.store.remembered(
            "farm_revision", lambda: [registry.revision("farm")]
        )
        identifiers_df = registry.identifiers(
            "farm", fed_codes(batch_df, FARM_ID_COLUMNS.values())
        )
        outcomes_df, sites_df, new_identifiers_df = farm_upsert.upsert_farms(
            batch_df,
            registry.sites("farm", among=identifiers_df),
            as_holdings(identifiers_df, "farm_id"),
            registry.admin_units,
            first_id=registry.next_site_id(),
            source=self.source,
            now=datetime.now(UTC),
            findable=as_holdings(
                identifiers_df.filter(f"gained_in <= {initial_revision}"), "farm_id"
            ),
        )
        outputs = self._own(
            created=outcomes_df.filter("outcome = 'created'").select(
                self._CREATED.names
            ),
            rejected=rejected_rows(batch_df, outcomes_df.filter(IS_REJECTED)),
        )
        registry.changes.save(
            registry.site_revision("farm", sites_df, new_identifiers_df) | outputs,
            self.label(batch_id),
        )

    def farms(self) -> DataFrame:
        """Return all farms. For those this stream inserted, ``created_by`` identifies the source row."""
        return self.registry.farms.join(
            self._read("created", self._CREATED), "farm_id", "left"
        )


class EnterpriseStream(_RegistryStream):
    """Upserts an unordered stream of enterprise rows. The highest ``row_id`` wins regardless of arrival order.

    Rows are matched on unit id only, since matching on several identifiers would depend on row order.
    """

    feed_schema = schemas.ENTERPRISE_FEED
    # Match history, one row per enterprise and batch. ``first_type`` is its type before, or as created in, that batch.
    _SEEN = schemas.schema(
        enterprise_id=LONG,
        first_row_id=LONG,
        last_row_id=LONG,
        created_by=LONG,
        first_type=TEXT,
        batch_no=LONG,
    )

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        registry = self.registry
        feed_df = batch_df.select(self.feed_schema.names)
        enterprises_df, identifiers_df = registry.holders(
            "enterprise", fed_codes(feed_df, ["unit_id"])
        )
        history_df = self.progress.matching(
            self._table("seen"), identifiers_df.select("enterprise_id"), self._SEEN
        )
        state_df = checkpoint(self._summed_up(history_df))
        validated_df = enterprise_upsert.checked_rows(feed_df, registry.admin_units)
        keys = enterprise_upsert.site_keys(feed_df)
        matched_df, rejected_df, _ = matching.place_rows(
            validated_df,
            self._index(identifiers_df, state_df),
            keys,
            registry.next_site_id(),
        )

        last_applied_df = state_df.select("enterprise_id", "last_row_id")
        newer_df = lookup(matched_df, last_applied_df, ["enterprise_id"]).filter(
            "last_row_id IS NULL OR row_id > last_row_id"
        )
        applied_df = enterprise_upsert.add_outcome(newer_df, enterprises_df, None, keys)
        sites_df = checkpoint(
            enterprise_upsert.next_enterprises(
                enterprises_df, applied_df, datetime.now(UTC)
            )
        )
        bucket_spec = registry.changes.describe("enterprises").buckets
        history_output = registry.addition(
            self._table("seen"), self._visits(matched_df, enterprises_df, batch_id)
        )
        outputs = self._own(rejected=rejected_rows(batch_df, rejected_df))
        outputs[self._table("seen")] = history_output._replace(buckets=bucket_spec)
        registry.changes.save(
            registry.site_revision("enterprise", sites_df) | outputs,
            self.label(batch_id),
        )

    def enterprises(self) -> DataFrame:
        """Return all enterprises with the ``last_row_id`` applied and, if this stream inserted them, ``created_by``."""
        state_df = self._summed_up(self._read("seen", self._SEEN)).drop("first_type")
        return self.registry.enterprises.join(state_df, "enterprise_id", "left")

    @staticmethod
    def _index(identifiers_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Build the match index a single batch run would use, from enterprise types before this stream changed them."""
        joined_df = lookup(identifiers_df, state_df, ["enterprise_id"])
        original_df = with_columns(
            joined_df, site_type="IF(last_row_id IS NULL, site_type, first_type)"
        )
        stored_df = enterprise_upsert.build_stored_index(
            original_df.filter("created_by IS NULL")
        )
        created_df = held_identifiers(
            original_df.filter("created_by IS NOT NULL"), "site_type", "enterprise_id"
        )
        return summarize(
            stored_df.unionByName(created_df),
            ["site_type", "kind", "code"],
            enterprise_id="max(enterprise_id)",
        )

    @staticmethod
    def _visits(
        matched_df: DataFrame, enterprises_df: DataFrame, batch_id: int
    ) -> DataFrame:
        stats_df = summarize(
            matched_df,
            ["enterprise_id"],
            first_row_id="min(row_id)",
            last_row_id="max(row_id)",
            created_by="min(created_by)",
            fed_type="min_by(site_type, row_id)",
        )
        return stats_df.join(
            enterprises_df.select("enterprise_id", "site_type"), "enterprise_id", "left"
        ).selectExpr(
            "* EXCEPT (fed_type, site_type)",
            "IF(created_by IS NULL, site_type, fed_type) AS first_type",
            f"{batch_id}L AS batch_no",
        )

    @staticmethod
    def _summed_up(history_df: DataFrame) -> DataFrame:
        return summarize(
            history_df,
            ["enterprise_id"],
            last_row_id="max(last_row_id)",
            created_by="IF(count(created_by) > 0, min(first_row_id), NULL)",
            first_type="min_by(first_type, batch_no)",
        )


class MovementStream(_RegistryStream):
    """Loads a stream of movement rows in ``row_id`` order, deduplicating by permit id.

    A stream has no file date range to bound the lookup, so ids are checked against stored movements of any date.
    """

    feed_schema = schemas.MOVEMENT_FEED
    _LOADED = schemas.schema(movement_id=LONG, row_id=LONG)

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        load_result = Loader(self.registry, self.store, self.source).judge_movements(
            batch_df, any_date=True
        )
        outputs = self._own(
            loaded=load_result.records.selectExpr(*self._LOADED.names),
            rejected=load_result.rejected,
        )
        self.registry.append_movements(
            load_result.records, self.label(batch_id), **outputs
        )

    def movements(self) -> DataFrame:
        """Return the movements this stream inserted, each with its source ``row_id``."""
        return sort_merge_join(
            self.registry.added_movements,
            self._read("loaded", self._LOADED),
            ["movement_id"],
        )
