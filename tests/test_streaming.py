"""Tests for streaming jobs with late, out-of-order and replayed micro-batches."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from droveway import schemas
from droveway.plans.load import Loader
from droveway.sources.lines import stream_folder_lines
from droveway.streaming.movements import QuickResaleStream, WeeklyArrivalStream
from droveway.streaming.permits import (
    CurationStream,
    IngestStream,
    QualityCountStream,
    PipelineStream,
)
from droveway.streaming.registry import EnterpriseStream, FarmStream, MovementStream
from tests import examples
from tests.examples import (
    CALVES,
    make_feed_row,
    with_row_ids,
    make_permit,
    make_permit_file,
    write_files,
)
from tests.support import assert_rows, table


def run_with_crash_and_restart(job, stream_df):
    """Force a replay by failing after the batch is saved but before Spark commits it, then restarting."""
    original_save = job.save

    def save_and_crash(batch_df, batch_id):
        original_save(batch_df, batch_id)
        raise RuntimeError("made-up failure")

    job.save = save_and_crash
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        job.start(stream_df).awaitTermination()
    job.save = original_save
    job.start(stream_df).awaitTermination()


def deliver(job, schema, *batches):
    for rows in batches:
        table(job.spark, schema, rows).write.mode("append").parquet(
            f"{job.folder}/inbox"
        )
        run_with_crash_and_restart(
            job, job.spark.readStream.schema(schema).parquet(f"{job.folder}/inbox")
        )


def test_ingest_stream_processes_each_file_exactly_once(spark, tmp_path):
    job = IngestStream(spark, str(tmp_path / "job"))
    file_batches = [
        {
            "a 2023.txt": make_permit_file(
                [make_permit(), make_permit(permit_id="G2")]
            ),
            "bad_2023.txt": b"\xff",
        },
        {"b_2024.txt": "ESPECIE|NUMERO_GUIA\nbufalina|G3\n", "notes.md": "made up"},
    ]
    for files in file_batches:
        run_with_crash_and_restart(
            job, stream_folder_lines(spark, write_files(tmp_path / "in", files))
        )
    expected = [
        ("a 2023.txt", 1, "g1"),
        ("a 2023.txt", 2, "g2"),
        ("b_2024.txt", 1, "g3"),
    ]
    assert_rows(job.permits().select("file_name", "record_no", "permit_id"), expected)
    assert_rows(
        job.header_audit().select("status"),
        [["complete"], ["unreadable"], ["incomplete"], ["ignored"]],
    )
    unread_df = job.header_audit(
        write_files(tmp_path / "in", {"_c_2024.txt": "made up"})
    ).filter("status = 'not_read'")
    assert_rows(unread_df.select("file_name"), [["_c_2024.txt"]])


def test_job_with_trigger_interval_keeps_running(spark, tmp_path):
    job = IngestStream(spark, str(tmp_path / "job"))
    query = job.start(
        stream_folder_lines(spark, write_files(tmp_path / "in", {})),
        interval="100 milliseconds",
    )
    try:
        for expected_count, name in enumerate(["a_2023.txt", "a_2024.txt"], 1):
            write_files(tmp_path, {name: make_permit_file([make_permit()])})
            (tmp_path / "in" / name).hardlink_to(tmp_path / name)
            query.processAllAvailable()
            assert job.permits().count() == expected_count
    finally:
        query.stop()


def test_pipeline_stream_loads_files_into_registry(spark, tmp_path):
    registry = examples.registry(spark, tmp_path)
    input_dir = write_files(
        tmp_path / "in",
        {
            "a_2024.txt": make_permit_file(
                [make_permit(origin_sit="5", origin_producer="6")]
            )
        },
    )
    job = PipelineStream(spark, str(tmp_path / "job"), registry, input_dir)
    run_with_crash_and_restart(job, stream_folder_lines(spark, input_dir))
    assert_rows(job.summary(), [("a_2024.txt", 2024, 1, 1, 1, 0, 0, 0)])
    assert_rows(
        registry.movements.select("origin_farm_id", "dest_enterprise_id"), [(3, 2)]
    )


def corrupt_files(base_dir, pattern: str) -> None:
    """Overwrite the matching files with invalid bytes so that any job that reads them fails."""
    paths = list(base_dir.glob(pattern))
    assert paths
    for path in paths:
        path.write_bytes(b"made up")


def test_batch_reads_only_ledger_partitions_for_its_source_files(spark, tmp_path):
    job = CurationStream(spark, str(tmp_path))
    rows = with_row_ids(
        make_permit(source_file="a_2023.txt"), make_permit(source_file="b_2024.txt")
    )
    job.process(job.transform(table(spark, schemas.PERMITS, rows[:1])), 0)
    corrupt_files(tmp_path, "tables/*/ledger/*/*/*.parquet")
    job.process(job.transform(table(spark, schemas.PERMITS, rows[1:])), 1)


def test_batch_reads_only_time_partitions_near_its_movement_dates(spark, tmp_path):
    job = QuickResaleStream(spark, str(tmp_path))
    rows = examples.movements(
        (2, 1, date(2021, 1, 1), 1),
        (2, 1, date(2024, 1, 1), 2),
        (1, 9000, date(2024, 1, 8), 3),
    )
    job.process(job.transform(table(spark, schemas.MOVEMENTS, rows[:1])), 0)
    for name in ("arrivals", "departures"):
        corrupt_files(tmp_path, f"tables/*/{name}/*/*.parquet")
    job.process(job.transform(table(spark, schemas.MOVEMENTS, rows[1:])), 1)
    assert_rows(job.flags().select("movement_id", "days_held"), [(3, 7)])


def test_late_permits_are_counted_after_a_future_dated_permit(spark, tmp_path):
    job = QualityCountStream(spark, str(tmp_path))
    rows = with_row_ids(
        make_permit(),
        make_permit(move_year="2204"),
        make_permit(dest_type=None),
        make_permit(move_day="32"),
    )
    deliver(job, schemas.PERMITS, rows[:2], rows[2:])
    expected = [
        (date(2024, 6, 1), 1, 1, 0),
        (date(2204, 6, 1), 1, 0, 0),
        (None, 1, 0, 0),
    ]
    assert_rows(job.counts().drop("source_file"), expected)


def test_late_conflicting_version_retracts_movement(spark, tmp_path):
    job = CurationStream(spark, str(tmp_path))
    rows = with_row_ids(
        make_permit(permit_id=None),
        make_permit(**{CALVES: "9"}),
        make_permit(permit_id=None),
        make_permit(),
    )
    deliver(job, schemas.PERMITS, rows[2:])
    assert_rows(job.movements().select("row_id", "permit_id"), [(3, None), (4, "g1")])
    deliver(job, schemas.PERMITS, rows[:2])
    assert job.movements().columns == schemas.CURATED_MOVEMENTS.names
    assert_rows(job.conflicts().select("row_id", CALVES), [(2, "9"), (4, "5")])
    assert_rows(
        job.versions().filter("status = 'movement'").select("row_id", "copies"),
        [(1, 2)],
    )


def test_movements_are_deduplicated_regardless_of_date(spark, tmp_path):
    job = MovementStream(
        spark,
        str(tmp_path / "job"),
        examples.registry(spark, tmp_path, data_sources=[]),
    )
    rows = with_row_ids(
        make_feed_row(species="?"),
        make_feed_row(),
        make_feed_row(move_date="1999-1-1"),
        make_feed_row(permit_id="G2"),
    )
    deliver(job, schemas.MOVEMENT_FEED, rows[:2], rows[2:])
    assert_rows(
        job.movements().select("movement_id", "row_id", "permit_id"),
        [(1, 2, "G1"), (2, 4, "G2")],
    )
    assert_rows(job.rejected().select("row_id", "outcome"), [(1, "invalid_species")])
    assert job.registry.data_sources.count() == 1


def test_identifier_appended_in_earlier_batch_is_not_a_match_key(spark, tmp_path):
    job = FarmStream(spark, str(tmp_path / "job"), examples.registry(spark, tmp_path))
    codes = [
        ("100", "added"),
        ("new", None),
        (None, "added"),
        ("new", "more"),
        (None, None),
    ]
    rows = with_row_ids(
        *(
            {"sit_code": sit, "producer_id": producer, "adm3": "10101"}
            for sit, producer in codes
        )
    )
    deliver(job, schemas.FARM_FEED, rows[:2], rows[2:])
    expected = [(None, ["100", "1000", "added"]), (2, ["new", "more"]), (3, ["added"])]
    assert_rows(job.farms().selectExpr("created_by", "ext_ids.code"), expected)
    assert_rows(job.rejected().select("row_id", "outcome"), [(5, "no_identifier")])


def test_batch_writes_only_changed_farms_and_deltas_are_compacted(spark, tmp_path):
    registry = examples.registry(
        spark,
        tmp_path,
        farms=[examples.farm(n, SIT_CODE=str(n)) for n in range(10, 30)],
    )
    registry.compact_every = 4
    registry.build_indexes(buckets=1)
    job = FarmStream(spark, str(tmp_path / "job"), registry)
    rows = with_row_ids(
        *(
            {"sit_code": code, "adm3": "10101"}
            for code in ["10", "a", "a", "b", "11", "c", "b", "d"]
        )
    )
    rows[2]["adm3"] = "20202"
    for batch_id, expected_count in enumerate([1, 2, 23, 1]):
        job.process(
            table(spark, schemas.FARM_FEED, rows[2 * batch_id : 2 * batch_id + 2]),
            batch_id,
        )
        assert registry.changes.newest().latest("farms").count() == expected_count
        expected = [
            (n, 122 if n == 30 and batch_id else 111) for n in range(10, 31 + batch_id)
        ]
        assert_rows(registry.farms.select("farm_id", "adm3_id"), expected)


def test_batch_load_merges_and_supersedes_streamed_updates(spark, tmp_path):
    job = EnterpriseStream(
        spark, str(tmp_path / "job"), examples.registry(spark, tmp_path)
    )
    names = [("7", "first"), ("8", "fair"), ("7", "second"), ("7", "loaded")]
    base_row = {"site_type": "CATTLE_FAIR", "adm2": "101"}
    rows = with_row_ids(
        *(base_row | {"unit_id": unit_id, "site_name": name} for unit_id, name in names)
    )
    for batch_id, batch in enumerate([rows[:2], rows[2:3]]):
        job.process(table(spark, schemas.ENTERPRISE_FEED, batch), batch_id)
    assert_rows(
        job.registry.enterprises.select("enterprise_id", "site_name"),
        [(2, "second"), (3, "fair")],
    )
    Loader(job.registry, job.store).save_sites(
        enterprises=table(spark, schemas.ENTERPRISE_FEED, rows[3:])
    )
    assert_rows(
        job.registry.enterprises.select("enterprise_id", "site_name"),
        [(2, "loaded"), (3, "fair")],
    )


def test_late_enterprise_row_does_not_overwrite_newer_data(spark, tmp_path):
    job = EnterpriseStream(
        spark, str(tmp_path / "job"), examples.registry(spark, tmp_path)
    )
    names = [("7", "old"), ("8", "old"), ("7", "new"), ("8", "new")]
    base_row = {"site_type": "CATTLE_FAIR", "adm2": "101"}
    rows = with_row_ids(
        *(base_row | {"unit_id": unit_id, "site_name": name} for unit_id, name in names)
    )
    deliver(job, schemas.ENTERPRISE_FEED, rows[2:], rows[:2])
    assert_rows(
        job.enterprises().select("site_name", "created_by", "last_row_id"),
        [("new", None, 3), ("new", 2, 4)],
    )


def test_past_weekly_totals_are_updated_and_compacted(spark, tmp_path):
    job = WeeklyArrivalStream(spark, str(tmp_path))
    days = [date(2021, 1, 3), date(2024, 1, 1), date(2020, 12, 28), None]
    rows = examples.movements(
        *((1, 9000, day, heads) for heads, day in enumerate(days, 1))
    )
    job.compact_every = 2
    deliver(job, schemas.MOVEMENTS, rows[:2], rows[2:])
    corrupt_files(tmp_path, "tables/000001/weeks/*.parquet")
    expected = [
        (9000, date(2020, 12, 28), None, 2, 4, 3),
        (9000, date(2024, 1, 1), None, 1, 2, 2),
    ]
    assert_rows(job.totals(table(spark, schemas.ENTERPRISES, [])), expected)


def test_resale_flags_include_late_arrivals_and_exclude_self_matches(spark, tmp_path):
    job = QuickResaleStream(spark, str(tmp_path))
    moves = [
        (1, 9000, 10, 1),
        (1, 1, 9, 2),
        (5, 5, 9, 4),
        (2, 1, 3, 8),
        (2, 1, 2, 16),
        (2, 1, 11, 32),
    ]
    rows = examples.movements(
        *(
            (origin, dest, date(2024, 1, day), heads)
            for origin, dest, day, heads in moves
        )
    )
    deliver(job, schemas.MOVEMENTS, rows[:3])
    assert_rows(job.flags().drop("farm_id", "move_date"), [(1, 1, 2, 1)])
    deliver(job, schemas.MOVEMENTS, rows[3:])
    assert_rows(
        job.flags().drop("farm_id", "move_date"), [(1, 2, 10, 1), (2, 2, 24, 6)]
    )
