"""The registry of farms, enterprises and movements."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from droveway import schemas
from droveway.frames.columns import empty_table
from droveway.frames.joins import lookup
from droveway.frames.scratch import checkpoint
from droveway.operators.identifiers import (
    as_holdings,
    held_identifiers,
    append_gained_identifiers,
)
from droveway.session import run_concurrently
from droveway.sources.buckets import Buckets
from droveway.sources.filesystem import Folder
from droveway.sources.manifest import scattered_parts
from droveway.sources.store import Output, Store
from droveway.sources.tables import read_boundaries, read_table

ENTITIES = ("farm", "enterprise")

# Expressions for the site id and movement id in use in each table. Site ids referenced by movements count too;
# otherwise a new site could reuse a deleted site's id and inherit its history.
_ID_EXPRS_BY_TABLE = {
    "farms": ("farm_id", "0L"),
    "enterprises": ("enterprise_id", "0L"),
    "movements": (
        "greatest(origin_farm_id, origin_enterprise_id, dest_farm_id, dest_enterprise_id)",
        "movement_id",
    ),
}
_MOVE_YEAR_EXPR = "year(move_date) AS move_year"
_PARTITIONED_MOVEMENTS_SCHEMA = schemas.extend_schema(
    schemas.MOVEMENTS, move_year=schemas.INT
)

# By default, an index gets one bucket per this many bytes of the indexed table, clamped to the bounds below.
_BUCKET_BYTES = 128 * 2**20
_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 2**16

# Year partition values as the store represents them: strings, or None for undated movements.
Years = Collection[str | None]


class Registry:
    """The immutable base tables in ``base_dir``, merged on read with the changes saved under ``changes_dir``.

    Each change saves only a delta: new revisions of the affected sites, appended movements, and one row per identifier
    that a site gains, since a placeholder code can cause any number of identifiers to accumulate on one site. Each
    property returns the table's state at the time of access.

    Once ``build_indexes`` has run, a load also reads only the relevant buckets. Sites are then hash-bucketed by id,
    their cleaned identifiers by code, and the ids and dates of stored permits by permit id. Every change updates these
    indexes in the same commit. Until then, methods that take lookup keys return full tables, which is cheaper for a
    one-off load.
    """

    # Compaction threshold: small file groups are merged on save, keeping each year partition or bucket below this many.
    compact_every = 16

    def __init__(self, spark: SparkSession, base_dir: str, changes_dir: str):
        self.spark = spark
        self.base = Folder(spark, base_dir)
        self.changes = Store(spark, changes_dir)

    @property
    def farms(self) -> DataFrame:
        return append_gained_identifiers(self.sites("farm"), self.gained("farm"))

    @property
    def enterprises(self) -> DataFrame:
        return append_gained_identifiers(
            self.sites("enterprise"), self.gained("enterprise")
        )

    @property
    def data_sources(self) -> DataFrame:
        if self.changes.holds("data_sources"):
            return self.changes.latest("data_sources", schemas.DATA_SOURCES)
        return self._base_table("data_sources")

    @property
    def admin_units(self) -> DataFrame:
        return self._base_table("admin_units")

    @property
    def boundaries(self) -> DataFrame:
        return read_boundaries(self.spark, self.base.path)

    @property
    def movements(self) -> DataFrame:
        return self.yearly_movements.drop("move_year")

    @property
    def yearly_movements(self) -> DataFrame:
        """The movements with a ``move_year`` column, which enables partition pruning of the saved changes."""
        is_overwritten = _in_years(self.changes.describe("movements").whole_parts)
        base_df = (
            self._base_table("movements")
            .filter(f"NOT {is_overwritten}")
            .selectExpr("*", _MOVE_YEAR_EXPR)
        )
        return base_df.union(
            self.changes.appended(
                "movements", _PARTITIONED_MOVEMENTS_SCHEMA, pruned_by="move_year"
            )
        )

    @property
    def added_movements(self) -> DataFrame:
        """The movements added by loads, excluding those from the base table."""
        saved_df = self.changes.appended("movements", schemas.MOVEMENTS)
        return saved_df.filter(f"movement_id > {self._highest_in_base()[1]}")

    @property
    def is_indexed(self) -> bool:
        return self.changes.holds("permit_ids")

    def sites(self, entity: str, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each ``farm`` or ``enterprise``, with only the identifiers it was registered with.

        ``among`` is a pruning hint: sites whose id is not in it may be omitted.
        """
        name, site_id = f"{entity}s", f"{entity}_id"
        if not self.changes.holds(name):
            return self._base_table(name)
        snapshot = self.changes.describe(name)
        schema = schemas.extend_schema(schemas.TABLES[name], revision=schemas.INT)
        if among is not None and snapshot.buckets:
            revisions = self.changes.matching(name, among.select(site_id), schema)
        else:
            revisions = self.changes.appended(name, schema)
        has_multiple_versions = len({group.version for group in snapshot.pieces}) > 1
        latest_df = (
            _latest_revisions(site_id, revisions)
            if has_multiple_versions
            else revisions
        ).drop("revision")
        if snapshot.is_whole:
            return latest_df
        return (
            self._base_table(name)
            .join(revisions.select(site_id), site_id, "left_anti")
            .union(latest_df)
        )

    def gained(self, entity: str) -> DataFrame:
        """Return the site id, ``kind`` and ``code`` of each identifier added to a site after its registration."""
        return self.changes.appended(
            f"{entity}_identifiers", schemas.gained_identifiers(entity)
        )

    def holdings(self, entity: str, codes: DataFrame | None = None) -> DataFrame:
        """Return sites with all their identifiers for indexing. A site's identifiers may span several rows.

        ``codes`` is a single-column pruning hint: identifiers whose code is not in it may be omitted.
        """
        if self.is_indexed and entity == "farm":
            return as_holdings(self.identifiers(entity, codes), "farm_id")
        return self.holders(entity, codes)[1]

    def holders(
        self, entity: str, codes: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``sites`` that have any of the codes, and their ``holdings``. Other sites may be included."""
        site_id = f"{entity}_id"
        is_indexed = self.is_indexed
        holdings = as_holdings(
            self.identifiers(entity, codes) if is_indexed else self.gained(entity),
            site_id,
        )
        sites = self.sites(
            entity, holdings if is_indexed and codes is not None else None
        )
        if "site_type" in sites.columns:
            holdings = lookup(holdings, sites.select(site_id, "site_type"), [site_id])
        return sites, (
            holdings if is_indexed else sites.select(holdings.columns).union(holdings)
        )

    def identifiers(self, entity: str, codes: DataFrame | None = None) -> DataFrame:
        """Return the index entries (site id, ``kind``, ``code``, ``gained_in``) for the codes, or all by default.

        ``gained_in`` is the revision in which an update added the identifier; otherwise it is 0.
        """
        name = f"{entity}_codes"
        return (
            self.changes.appended(name)
            if codes is None
            else checkpoint(self.changes.matching(name, codes))
        )

    def stored_permits(self, permit_ids: DataFrame) -> DataFrame:
        """Return ``permit_id`` and ``move_date`` of the stored movements with these ids. Others may be included."""
        return (
            self.changes.matching("permit_ids", permit_ids)
            if self.is_indexed
            else self.yearly_movements
        )

    def movements_of(self, years: Years) -> DataFrame:
        """Return the movements for the given years, pruning the saved partitions of all other years."""
        partition_filter = " OR ".join(
            ["false", *(f"move_year <=> {year or 'NULL'}" for year in years)]
        )
        return self.yearly_movements.filter(
            f"({partition_filter}) AND {_in_years(years)}"
        ).drop("move_year")

    def scattered_years(self) -> Years:
        """Return the years whose saved movements are fragmented across multiple small files."""
        return scattered_parts(self.changes.describe("movements").pieces)

    def revision(self, entity: str) -> int:
        """Return the number of times the farms or enterprises table has been saved."""
        return self.changes.describe(f"{entity}s").times_saved

    def build_indexes(self, buckets: int | None = None) -> None:
        """Write sites, identifiers and permit ids as bucketed tables. Rerun if the registry outgrows its buckets."""
        outputs = {}
        for entity in ENTITIES:
            name = f"{entity}s"
            site_id = f"{entity}_id"
            num_buckets = buckets or self._bucket_count(f"{entity}s")
            if self.is_indexed:
                entries = self.identifiers(entity)
            else:
                entries = _index_entries(
                    held_identifiers(self.holdings(entity), site_id), site_id
                )
            site_output = self._site_output(entity, self.sites(entity))
            outputs[name] = site_output._replace(buckets=Buckets(site_id, num_buckets))
            outputs[f"{entity}_codes"] = Output(
                entries, buckets=Buckets("code", num_buckets)
            )
        permit_buckets = Buckets(
            "permit_id", buckets or self._bucket_count("movements")
        )
        outputs["permit_ids"] = Output(
            self.movements.select("permit_id", "move_date"), buckets=permit_buckets
        )
        self.changes.save(_with_overwrite(outputs), "indexes")

    def ensure_indexes(self) -> None:
        """Build the indexes if they do not exist. Intended for jobs that run many loads."""
        if not self.is_indexed:
            self.require("farms", "enterprises", "movements")
            self.build_indexes()

    def site_revision(
        self, entity: str, upserted: DataFrame, gained: DataFrame | None = None
    ) -> dict[str, Output]:
        """Build the outputs of an upsert: the ``upserted`` sites it created or changed and the identifiers it added."""
        site_id, outputs = f"{entity}_id", {}
        outputs[f"{entity}s"] = self._site_output(
            entity, upserted.filter("created_by IS NOT NULL OR changed")
        )
        if gained is not None:
            outputs[f"{entity}_identifiers"] = self.addition(
                f"{entity}_identifiers", gained
            )
        if self.is_indexed:
            entries = _index_entries(
                held_identifiers(upserted.filter("created_by IS NOT NULL"), site_id),
                site_id,
            )
            if gained is not None:
                entries = entries.union(
                    _index_entries(gained, site_id, self.revision(entity) + 1)
                )
            outputs[f"{entity}_codes"] = self.addition(f"{entity}_codes", entries)
        return outputs

    def site_replacement(
        self,
        entity: str,
        sites: DataFrame,
        gained: DataFrame,
        index_entries: DataFrame | None,
    ) -> dict[str, Output]:
        """Build the outputs that overwrite all ``sites``, their ``gained`` identifiers and their index, if built."""
        identifier_tables = {
            f"{entity}_identifiers": gained,
            f"{entity}_codes": index_entries,
        }
        outputs = {
            name: self.addition(name, df)
            for name, df in identifier_tables.items()
            if df is not None
        }
        return _with_overwrite(
            {f"{entity}s": self._site_output(entity, sites), **outputs}
        )

    def movement_addition(self, records: DataFrame) -> dict[str, Output]:
        """Build the outputs that append the movements, partitioned by year."""
        outputs = {
            "movements": _build_movement_output(records)._replace(
                gather_at=self.compact_every
            )
        }
        if self.is_indexed:
            outputs["permit_ids"] = self.addition(
                "permit_ids", records.select("permit_id", "move_date")
            )
        return outputs

    def year_replacement(self, years: Years, movements: DataFrame) -> dict[str, Output]:
        """Build the outputs that overwrite the given year partitions.

        ``movements`` must include every permit id and date already stored for those years.
        """
        return {
            "movements": _build_movement_output(movements)._replace(
                replaces_parts=years
            )
        }

    def addition(self, name: str, df: DataFrame) -> Output:
        """Build the output that appends rows to a table in the change store, preserving its bucketing."""
        buckets = self.changes.describe(name).buckets
        return Output(
            df, skip_if_empty=True, buckets=buckets, gather_at=self.compact_every
        )

    def append_movements(
        self, records: DataFrame, label: str = "", **companions: DataFrame | Output
    ) -> None:
        """Append movements and write any companion tables in the same commit."""
        self.changes.save({**self.movement_addition(records), **companions}, label)

    def next_movement_id(self) -> int:
        """Return the highest movement id in use plus one."""
        return (
            max(
                self._highest_in_base()[1],
                self.changes.highest_id("movements", "movement_id"),
            )
            + 1
        )

    def next_site_id(self) -> int:
        """Return the highest site id in use plus one. Farms and enterprises share one id sequence."""
        max_saved_ids = (
            self.changes.highest_id(f"{entity}s", f"{entity}_id") for entity in ENTITIES
        )
        return max(self._highest_in_base()[0], *max_saved_ids) + 1

    def require(self, *names: str) -> None:
        """Raise if any named base table is unreadable or is missing a required column."""
        run_concurrently(
            self.spark, *(partial(self._check_columns, name) for name in names)
        )

    def _check_columns(self, name: str) -> None:
        columns = self.spark.read.parquet(f"{self.base.path}/{name}.parquet").columns
        missing = [
            column for column in schemas.TABLES[name].names if column not in columns
        ]
        if missing:
            raise ValueError(
                f"The registry table {name} in {self.base.path} lacks {missing}."
            )

    def _highest_in_base(self) -> list[int]:
        """Return the maximum site id and movement id in the base tables, computed once per registry and cached."""

        def compute_max_ids() -> list[int]:
            id_dfs = (
                self._base_table(name).selectExpr(*id_exprs)
                for name, id_exprs in _ID_EXPRS_BY_TABLE.items()
                if self.base.exists(f"{name}.parquet")
            )
            ids = reduce(DataFrame.union, id_dfs).toDF("site", "movement")
            return ids.selectExpr(
                "greatest(max(site), 0)", "greatest(max(movement), 0)"
            ).first()

        return self.changes.remembered("highest_base_ids", compute_max_ids)

    def _base_table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base.path, name)

    def _bucket_count(self, name: str) -> int:
        size = self.base.size(f"{name}.parquet") + sum(
            group.size for group in self.changes.describe(name).pieces
        )
        # Each bucket is written and joined by one task, so having fewer buckets than cores would leave cores idle.
        cores = self.spark.sparkContext.defaultParallelism
        return min(max(size // _BUCKET_BYTES, cores, _FEWEST_BUCKETS), _MOST_BUCKETS)

    def _site_output(self, entity: str, sites: DataFrame) -> Output:
        output = self.addition(
            f"{entity}s",
            sites.selectExpr("*", f"{self.revision(entity) + 1} AS revision"),
        )
        return output._replace(
            id_column=f"{entity}_id", fold=partial(_latest_revisions, f"{entity}_id")
        )


def _latest_revisions(site_id: str, revisions: DataFrame) -> DataFrame:
    ranked = revisions.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {site_id} ORDER BY revision DESC) AS _age",
    )
    return ranked.filter("_age = 1").drop("_age")


def _index_entries(
    identifiers: DataFrame, site_id: str, gained_in: int = 0
) -> DataFrame:
    return identifiers.selectExpr("code", "kind", site_id, f"{gained_in} AS gained_in")


def _with_overwrite(outputs: dict[str, Output]) -> dict[str, Output]:
    return {
        name: output._replace(replaces_earlier=True) for name, output in outputs.items()
    }


def _build_movement_output(movements: DataFrame) -> Output:
    return Output(
        movements.selectExpr(*schemas.MOVEMENTS.names, _MOVE_YEAR_EXPR),
        "move_year",
        id_column="movement_id",
    )


def _in_years(years: Years) -> str:
    """Build a SQL predicate that matches movements in the given years and never evaluates to null.

    It uses date ranges so that the filter can be pushed down to the scan.
    """
    ranges = (
        f"move_date BETWEEN make_date({year}, 1, 1) AND make_date({year}, 12, 31)"
        for year in years
        if year
    )
    return f"(move_date IS NULL AND {None in years} OR move_date IS NOT NULL AND ({' OR '.join(['false', *ranges])}))"


def next_id(df: DataFrame, column: str) -> int:
    """Return the smallest positive id greater than every value in the column."""
    return df.selectExpr(f"greatest(max({column}), 0) + 1").first()[0]


def create_registry(
    base_dir: str, admin_units: DataFrame, boundaries: DataFrame
) -> None:
    """Write the base tables of a new registry: the given admin units and boundaries, with all other tables empty."""
    spark = admin_units.sparkSession
    tables = {"admin_units": admin_units, "boundaries": boundaries}
    for name in ("farms", "enterprises", "movements", "data_sources"):
        tables[name] = empty_table(spark, schemas.TABLES[name])
    run_concurrently(
        spark,
        *(
            partial(df.write.parquet, f"{base_dir}/{name}.parquet")
            for name, df in tables.items()
        ),
    )
