"""Test reading folders with hidden, corrupted or changing files. All data is synthetic and corruption is simulated."""

import json
import random

import pytest
from droveway.sources import folder_source
from droveway.sources.csv_feeds import FeedFiles, read_feed_lines
from droveway.sources.directories import read_directory
from droveway.sources.filesystem import Folder
from droveway.sources.folder_source import FolderSource, list_files
from droveway.sources.lines import folder_lines, stream_folder_lines
from droveway.streaming.permits import IngestStream
from tests.examples import make_permit, make_permit_file, write_files
from tests.support import assert_rows

LARGE_PERMIT_FILE = make_permit_file(
    [make_permit(permit_id=str(number)) for number in range(1000)]
)


def make_batch_reader(folder, block_bytes: int):
    options = {
        "uri": folder.as_uri(),
        "block_bytes": block_bytes,
        "listing": json.dumps(list_files(folder.as_uri())),
    }
    return FolderSource(options).reader(None)


def read_all(reader) -> list[dict]:
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


def write_corrupted_file(spark, folder, name: str, content: str) -> None:
    """Write a file with Hadoop checksums, then corrupt a byte near its end."""
    Folder(spark, str(folder)).write(name, content)
    (folder / name).write_bytes(content.encode()[:-2] + b"7\n")


@pytest.mark.parametrize("block_bytes", [1, 2, 7, 1000])
def test_each_line_is_read_exactly_once_across_blocks(
    tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(folder_source, "_CHUNK_BYTES", 5)
    rng = random.Random(block_bytes)
    files = {
        f"{size:02d}": bytes(rng.choices(b"aab\xff\r\n", k=size))
        for size in range(1, 60)
    }
    write_files(tmp_path, files)
    expected = [
        (name, line)
        for name, content in files.items()
        for line in content.removesuffix(b"\n").split(b"\n")
    ]
    assert [
        (row["file_name"], row["line_bytes"])
        for row in read_all(make_batch_reader(tmp_path, block_bytes))
    ] == expected


def test_files_deleted_or_appended_after_listing_yield_error_rows(tmp_path):
    write_files(tmp_path, {"gone": "a\n", "grown": "a\n", "same": "a\n"})
    reader = make_batch_reader(tmp_path, 100)
    (tmp_path / "gone").unlink()
    write_files(tmp_path, {"grown": "a\nb\n"})
    assert [(row["line_bytes"], bool(row["error"])) for row in read_all(reader)] == [
        (b"", True)
    ] * 2 + [(b"a", False)]


def test_transient_read_error_is_retried(tmp_path, monkeypatch):
    write_files(tmp_path, {"file": "a\n"})
    original_read = folder_source._BlockPartition._read
    errors = [OSError("made-up fault")]

    def flaky_read(*args):
        if errors:
            raise errors.pop()
        return original_read(*args)

    monkeypatch.setattr(folder_source._BlockPartition, "_read", flaky_read)
    assert [
        (row["line_bytes"], row["error"])
        for row in read_all(make_batch_reader(tmp_path, 100))
    ] == [(b"a", None)]


def test_restart_replays_failed_batch_and_ingests_new_files(
    spark, tmp_path, monkeypatch
):
    job = IngestStream(spark, str(tmp_path / "job"))
    input_dir = write_files(
        tmp_path / "in", {"a_2024.txt": make_permit_file([make_permit()])}
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(job, "save", lambda batch, batch_no: 1 / 0)
        job.start(stream_folder_lines(spark, input_dir)).awaitTermination()
    write_files(tmp_path / "in", {"b_2024.txt": make_permit_file([make_permit()])})
    job.start(stream_folder_lines(spark, input_dir)).awaitTermination()
    assert_rows(job.permits().select("file_name"), [["a_2024.txt"], ["b_2024.txt"]])


def test_corrupted_feed_is_marked_unreadable_and_corrupted_directory_file_raises(
    spark, tmp_path
):
    write_corrupted_file(
        spark, tmp_path, "movement/movement_data_base.csv", "DATE\n2024-01-01\n"
    )
    write_corrupted_file(spark, tmp_path, "info/CATTLE_FAIR.txt", "ID_FERIA\n1\n")
    audit = FeedFiles(read_feed_lines(spark, str(tmp_path))).audit()
    assert_rows(
        audit.select("entity", "status"),
        [("movement", "unreadable"), (None, "ignored")],
    )
    with pytest.raises(OSError, match="CATTLE_FAIR.txt cannot be read"):
        read_directory(spark, str(tmp_path))


def test_reads_folder_through_viewfs_mount_table(spark, tmp_path):
    write_files(tmp_path / "in box", {"a": "made up\n"})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.deliveries.link./mounted", tmp_path.as_uri()
    )
    lines = folder_lines(spark, "viewfs://deliveries/mounted/in box")
    assert_rows(lines.selectExpr("file_name", "string(line_bytes)"), [("a", "made up")])
