"""Run the pipeline from input permit files to the registry, end to end or stage by stage.

Each stage reads only the previous stage's saved output, so a run can be stopped, resumed or repeated at any stage.
"""

import logging
from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from droveway import schemas
from droveway.plans import prepare, reconcile
from droveway.plans.accounting import permit_fates
from droveway.plans.feeds import Feeds, curated_feeds, read_feeds
from droveway.plans.load import Companions, Loader, RegistryLoadResult
from droveway.plans.reconcile import Gazetteer
from droveway.session import run_concurrently
from droveway.sources.permit_files import read_permit_lines
from droveway.sources.registry import Registry
from droveway.sources.store import Store
from droveway.vocabulary import SOURCE_PROFILES, SOURCES

logger = logging.getLogger(__name__)

STAGES = {1: "ingest", 2: "quality", 3: "curate", 4: "reconcile", 5: "load"}


def select_stages(
    stages: Iterable[int] | None = None, from_stage: int | None = None
) -> list[int]:
    """Return the sorted, distinct stages to run: those in ``stages``, ``from_stage`` onward, or all by default."""
    if stages is not None and from_stage is not None:
        raise ValueError("Give either a list of stages or a first stage, not both.")
    if from_stage is not None:
        stages = range(from_stage, max(STAGES) + 1) if from_stage in STAGES else []
    selected = sorted(STAGES if stages is None else set(stages) & set(STAGES))
    if not selected:
        raise ValueError(f"No valid stage was given; the stages are {STAGES}.")
    return selected


class PipelineRun:
    """Runs the five stages for one source, writing to ``<workspace>/1_ingest`` through ``<workspace>/5_load``.

    ``input_dir`` contains the permit files and, under ``info``, the facility directories. Invalid files are skipped
    and listed in the header audit; any other failure aborts the run and leaves that stage uncommitted.

    Processing is incremental: a stage reads what the previous stage saved in this run, so earlier deliveries are not
    reprocessed. If the previous stage was not part of this run, it reads the latest output for every file year in the
    workspace. ``feeds_dir`` is a directory of feeds that stages 4 and 5 read instead of the stage 3 tables.

    Every stage saves the digests of its source files. Stage 5 uses the sites from stage 4 only if those digests still
    match. Otherwise it loads the farms and enterprises in ``feeds_dir`` as is or, without ``feeds_dir``, loads no
    sites, because mentions must be reconciled first.
    """

    def __init__(
        self,
        spark: SparkSession,
        *,
        source: str,
        input_dir: str,
        workspace: str,
        registry: Registry,
        encoding: str = "UTF-8",
        feeds_dir: str | None = None,
        gazetteer: Gazetteer | None = None,
    ):
        if source not in SOURCES:
            raise ValueError(
                f"The source must be one of {', '.join(SOURCES)}, not {source!r}."
            )
        if not input_dir or not workspace:
            raise ValueError("A run needs an input folder and a workspace.")
        self.spark = spark
        self.source = source
        self.input_dir = input_dir
        self.registry = registry
        self.encoding = encoding
        self.feeds_dir = feeds_dir
        self.gazetteer = gazetteer or Gazetteer(spark, input_dir, registry)
        self.stores = {
            stage: Store(spark, f"{workspace}/{stage}_{name}")
            for stage, name in STAGES.items()
        }
        self._done: set[int] = set()
        self._feeds: dict[str | None, Feeds] = {}
        self._reconciled: Feeds | None = None

    def execute(
        self, stages: Iterable[int] | None = None, from_stage: int | None = None
    ) -> RegistryLoadResult | None:
        """Run the selected stages (all by default) and return the load result if stage 5 is among them."""
        selected = select_stages(stages, from_stage)
        self._feeds.clear()
        run_per_file_stages = partial(
            self._run_in_order, [stage for stage in selected if stage < 4]
        )
        # Directories, boundaries and existing ids do not depend on the permits, so prefetch them concurrently.
        prefetch_jobs = {4: self.gazetteer.tables, 5: self.registry.next_site_id}
        run_concurrently(
            self.spark,
            run_per_file_stages,
            *(job for stage, job in prefetch_jobs.items() if stage in selected),
        )
        return self._run_in_order([stage for stage in selected if stage >= 4])

    def _run_in_order(self, stages: list[int]) -> RegistryLoadResult | None:
        jobs = {
            1: self.ingest,
            2: self.control_quality,
            3: self.curate,
            4: self.reconcile,
            5: self.load,
        }
        result = None
        for stage in stages:
            logger.info("Stage %d: %s", stage, STAGES[stage])
            result = jobs[stage]()
            self._done.add(stage)
        return result

    def year_by_year(self) -> Iterator[tuple[str, RegistryLoadResult]]:
        """Backfill one file year at a time, oldest first, each against the registry as updated by the previous year.

        Stages 1 to 3 process each file independently, so they run once for all years.
        """
        run_concurrently(
            self.spark,
            partial(self.execute, [1, 2, 3]),
            self.gazetteer.tables,
            self.registry.ensure_indexes,
        )
        for year in self._saved_by(1).years("permits"):
            logger.info("Reconciling and loading the files of %s", year)
            self.reconcile(year)
            yield year, self.load(year)

    def ingest(self) -> None:
        prepare.ingest(
            read_permit_lines(self.spark, self.input_dir), self.stores[1], self.encoding
        )

    def control_quality(self) -> None:
        ingest_store = self._saved_by(1)
        permits = ingest_store.by_year("permits", schemas.INGESTED_PERMITS)
        delivery = _read_delivery(ingest_store)
        permits = permits.withColumnsRenamed(
            {"file_name": "source_file", "record_no": "row_id"}
        )
        prepare.control_quality(
            permits, self.stores[2], SOURCE_PROFILES[self.source], delivery
        )

    def curate(self) -> None:
        quality_store = self._saved_by(2)
        prepare.curate(
            prepare.read_valid_permits(quality_store),
            self.stores[3],
            _read_delivery(quality_store),
        )
        self._feeds.clear()

    def reconcile(self, year: str | None = None) -> None:
        feeds = self.feeds(year)
        farm_outputs, enterprise_outputs = run_concurrently(
            self.spark,
            lambda: reconcile.farm_outputs(feeds.farms, self.registry),
            lambda: reconcile.enterprise_outputs(feeds.enterprises, self.gazetteer),
        )
        self.stores[4].save(
            {**farm_outputs, **enterprise_outputs, "delivery": self.delivery(year)}
        )
        self._reconciled = feeds

    def load(
        self,
        year: str | None = None,
        label: str = "",
        companions: Companions | None = None,
    ) -> RegistryLoadResult:
        feeds = self.feeds(year)
        delivery = self.delivery(year)
        if feeds is self._reconciled or reconcile.is_reconciled_from(
            self.stores[4], delivery, wholly=bool(self.feeds_dir)
        ):
            logger.info("Loading the farms and enterprises that stage 4 saved")
            sites = reconcile.reconciled_sites(self.stores[4])
        elif self.feeds_dir:
            logger.info(
                "Loading the farms and enterprises of %s as they are", self.feeds_dir
            )
            sites = feeds.farms, feeds.enterprises
        else:
            logger.warning(
                "Stage 4 has not worked on this delivery, so no farms or enterprises are loaded."
            )
            sites = None, None
        loader = Loader(
            self.registry, self.stores[5], self.source, label=label, delivery=delivery
        )
        return loader.load(*sites, feeds.movements, companions)

    def account_for_permits(self, load_result: RegistryLoadResult) -> DataFrame:
        """Save the final outcome of each of the load's source permits as the stage 5 report ``permit_fates``."""
        permit_outcomes = permit_fates(
            self._saved_by(2),
            self._saved_by(3),
            self.feeds().movements,
            load_result.movements.outcomes,
        )
        return self.stores[5].save({"permit_fates": permit_outcomes})["permit_fates"]

    def feeds(self, year: str | None = None) -> Feeds:
        """Return the input feeds for stages 4 and 5, cached per year."""
        if year not in self._feeds and self.feeds_dir:
            self._feeds[year] = read_feeds(self.spark, self.feeds_dir, self.stores[5])
        elif year not in self._feeds:
            self._feeds[year] = curated_feeds(self._saved_by(3), year)
        return self._feeds[year]

    def delivery(self, year: str | None = None) -> DataFrame:
        """Return the ``digest`` of each ``source_file`` that the site feeds are derived from."""
        return (
            self.feeds(year).site_digests()
            if self.feeds_dir
            else _read_delivery(self._saved_by(3), year)
        )

    def _saved_by(self, stage: int) -> Store:
        store = self.stores[stage]
        if not store.has_saved():
            logger.warning(
                "Stage %d has saved nothing in %s; going on with no rows.",
                stage,
                store.folder.path,
            )
        return store.newest() if stage in self._done else store


def _read_delivery(store: Store, year: str | None = None) -> DataFrame:
    return store.by_year("delivery", schemas.DELIVERY, year)
