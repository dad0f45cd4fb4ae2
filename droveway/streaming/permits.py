"""Streaming jobs over permit files and rows: ingestion, quality counts, curation and the end-to-end pipeline."""

import json

from pyspark.sql import DataFrame, SparkSession

from droveway import schemas
from droveway.frames.columns import with_columns
from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup, sort_merge_join, size_in_bytes
from droveway.frames.scratch import checkpoint, checkpoint_and_measure
from droveway.functions.dates import date_from_parts, file_year
from droveway.operators import curation, quality
from droveway.operators.standardize import standardize
from droveway.plans import prepare
from droveway.plans.load import MovementLoadResult
from droveway.plans.reconcile import Gazetteer
from droveway.plans.run import PipelineRun
from droveway.schemas import DATE, INT, LONG, TEXT
from droveway.sources.lines import list_folder_files
from droveway.sources.registry import Registry
from droveway.sources.store import Output, Store
from droveway.streaming.job import StreamJob, get_latest_revisions
from droveway.vocabulary import CODE_COLUMNS, DEFAULT_SOURCE


class IngestStream(StreamJob):
    """Ingests each permit file once from a stream of lines. A file must not be split across batches."""

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        prepare.ingest(batch_df, self.store, label=self.label(batch_id))

    def permits(self) -> DataFrame:
        return self.store.appended("permits", schemas.INGESTED_PERMITS)

    def header_audit(self, watched_dir: str | None = None) -> DataFrame:
        """Return the audit of ingested files. Pending files in ``watched_dir`` are reported as ``not_read``."""
        audit_df = self.store.appended("header_audit", schemas.HEADER_AUDIT)
        if watched_dir is None:
            return audit_df
        pending_df = list_folder_files(self.spark, watched_dir).join(
            audit_df, "file_name", "left_anti"
        )
        not_read_df = pending_df.selectExpr(
            "file_name",
            f"{file_year('file_name')} AS file_year",
            "'not_read' AS status",
        )
        return audit_df.unionByName(not_read_df, allowMissingColumns=True)


class QualityCountStream(StreamJob):
    """Counts quality verdicts per file and month from a stream of permit rows.

    No watermark is used: permits arrive years late, and one mistyped future date would evict all state. The
    state holds only one row per file and month.
    """

    output_mode = "complete"
    _COUNTS = schemas.schema(
        source_file=TEXT, month_start=DATE, **dict.fromkeys(quality.VERDICTS, LONG)
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        month_expr = f"trunc({date_from_parts('move_year', 'move_month', 'move_day')}, 'month') AS month_start"
        count_exprs = {
            verdict: f"count_if(verdict = '{verdict}')" for verdict in quality.VERDICTS
        }
        return summarize(
            quality.add_verdict(stream_df), ["source_file", month_expr], **count_exprs
        )

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.save(
            {"counts": Output(batch_df, replaces_earlier=True)}, self.label(batch_id)
        )

    def counts(self) -> DataFrame:
        return self.store.latest("counts", self._COUNTS)


class CurationStream(StreamJob):
    """Incrementally maintains movements and conflicts from an unordered stream of permit rows.

    A duplicate or conflicting version can arrive at any time, so a state store could never evict anything.
    State is kept in tables instead. Each permit is written once, and a narrow ledger table records each distinct
    version's canonical row and whether it is a movement. A batch upserts only the entries that it changes, and
    scans only the ledger partitions for its own source files.
    """

    _KEY = ["fingerprint", "source_file"]
    _BUCKET = "pmod(hash(source_file), 1024)"
    _PERMITS = schemas.schema(
        ["row_id", *_KEY, *curation.PACKED_COLUMNS],
        row_id=LONG,
        move_date=DATE,
        **dict.fromkeys(CODE_COLUMNS, LONG),
    )
    _LEDGER = schemas.schema(
        [*_KEY, "permit_id"],
        row_id=LONG,
        copies=LONG,
        status=TEXT,
        bucket=INT,
        batch_no=LONG,
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = quality.kept_permits(quality.add_verdict(standardize(stream_df)))
        return curation.pack_permits(valid_df).selectExpr("*", curation.FINGERPRINT)

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"{self.label(batch_id)}-permits"
        if not self.store.has_saved(label):
            self.store.save({"permits": batch_df}, label)
        incoming_df = self.store.latest("permits", self._PERMITS).filter(
            curation.IS_TRACED_SPECIES
        )

        join_key_expr = "coalesce(permit_id, fingerprint) AS related"
        keys_df = incoming_df.selectExpr("source_file", join_key_expr).distinct()
        buckets_expr = f"to_json(collect_set({self._BUCKET}))"
        keys_df, keys_bytes, buckets_json = checkpoint_and_measure(
            keys_df, size_in_bytes(keys_df), buckets_expr
        )
        ledger_df = self._ledger().selectExpr("*", join_key_expr)
        pruned_df = ledger_df.filter(ledger_df.bucket.isin(json.loads(buckets_json)))
        existing_df = checkpoint(
            lookup(
                pruned_df, keys_df, keys_df.columns, "left_semi", table_bytes=keys_bytes
            )
        )
        merged_df = summarize(
            get_latest_revisions(existing_df, self._KEY).unionByName(
                incoming_df, allowMissingColumns=True
            ),
            [*self._KEY, "permit_id"],
            row_id="min(row_id)",
            copies="sum(coalesce(copies, 1))",
            has_arrived="bool_or(status IS NULL)",
            was_movement="bool_or(status = 'movement')",
        )
        status_expr = "IF(versions > 1, 'conflict', 'movement') AS status"
        changed_df = curation.count_versions(checkpoint(merged_df)).filter(
            "has_arrived OR was_movement"
        )
        updates_df = changed_df.selectExpr(
            *self._KEY,
            "permit_id",
            "row_id",
            "copies",
            status_expr,
            f"{self._BUCKET} AS bucket",
        )
        outputs = self.revision(
            "ledger", updates_df, self._KEY, batch_id, split_by=["status", "bucket"]
        )
        self.store.save(outputs, self.label(batch_id))

    def versions(self) -> DataFrame:
        """Return the current ledger: each distinct version's first ``row_id``, ``copies`` and ``status``."""
        return get_latest_revisions(self._ledger(), self._KEY)

    def movements(self) -> DataFrame:
        return curation.movements(self._with_contents())

    def conflicts(self) -> DataFrame:
        return curation.conflicts(self._with_contents())

    def _ledger(self) -> DataFrame:
        return self.store.appended("ledger", self._LEDGER, pruned_by="bucket")

    def _with_contents(self) -> DataFrame:
        permits_df = self.store.appended("permits", self._PERMITS).drop("fingerprint")
        return curation.unpack_permits(
            sort_merge_join(
                permits_df,
                self.versions().select("row_id", "copies", "status"),
                ["row_id"],
            )
        )


class PipelineStream(StreamJob):
    """Runs all five stages on each batch of new files, read as a stream of lines.

    Each batch has its own workspace, and a replayed batch resumes from its first unfinished step. The summary is
    committed to the registry atomically with the batch's movements, so it describes the load that stored them.
    The reference tables under ``input_dir`` and the boundaries are read once, for the first batch.
    """

    _SUMMARY = schemas.extend_schema(schemas.LOAD_SUMMARY, batch_no=LONG)

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        registry: Registry,
        input_dir: str,
        source: str = DEFAULT_SOURCE,
    ):
        super().__init__(spark, base_dir)
        self.registry = registry
        self._summary_table = f"stream_{self.name}_summary"
        self._settings = {
            "source": source,
            "input_dir": input_dir,
            "registry": registry,
            "gazetteer": Gazetteer(spark, input_dir, registry),
        }

    @property
    def progress(self) -> Store:
        return self.registry.changes

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        def build_summary_output(load_result: MovementLoadResult) -> dict[str, Output]:
            summary_df = with_columns(load_result.summary, batch_no=f"{batch_id}L")
            return {
                self._summary_table: self.registry.addition(
                    self._summary_table, summary_df
                )
            }

        self.registry.ensure_indexes()
        run = PipelineRun(
            self.spark, workspace=f"{self.folder}/batches/{batch_id}", **self._settings
        )
        if not run.stores[1].has_saved():
            prepare.ingest(batch_df, run.stores[1])
        if pending_stages := [
            stage for stage in (2, 3, 4) if not run.stores[stage].has_saved()
        ]:
            run.execute(pending_stages)
        run.load(label=self.label(batch_id), companions=build_summary_output)

    def summary(self) -> DataFrame:
        """Return the load summary of every file processed so far, with its batch number."""
        return self.progress.appended(self._summary_table, self._SUMMARY)
