"""Tests for the versioned table store, CSV folder I/O and schema conformance."""

import pytest

from droveway.frames.columns import conform_to_schema
from droveway.frames.scratch import new_folder
from droveway.schemas import LONG, schema
from droveway.sources.csv_folder import read_csv_folder, write_csv_folder
from droveway.sources.store import Output, Store
from droveway.sources.tables import read_boundaries
from tests.examples import write_files
from tests.support import assert_rows, table

NOTES_SCHEMA = schema(["row_id", "file_year", "note"], row_id=LONG)


def notes(spark, *rows):
    return table(
        spark, NOTES_SCHEMA, (dict(zip(NOTES_SCHEMA.names, row)) for row in rows)
    )


def test_store_reads_latest_or_appended_versions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert not store.has_saved() and store.latest("notes", NOTES_SCHEMA).isEmpty()
    store.save({"notes": notes(spark, (1, "2023", "a"))}, label="first")
    store.save({"notes": notes(spark, (2, "2023", "b"))})
    assert_rows(store.latest("notes", NOTES_SCHEMA), [(2, "2023", "b")])
    assert_rows(
        store.appended("notes", NOTES_SCHEMA), [(1, "2023", "a"), (2, "2023", "b")]
    )
    assert store.has_saved("first") and not store.has_saved("fir")


def test_rerun_overwrites_only_affected_year_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))

    def save_partitioned(valid_rows, failed_rows):
        tables = {
            "kept": notes(spark, *valid_rows),
            "failed": notes(spark, *failed_rows),
        }
        store.save(
            {name: Output(df, split_by="file_year") for name, df in tables.items()}
        )

    save_partitioned(
        [(1, "2023", "old"), (2, "2024", "old")],
        [(3, "2023", "old"), (4, "2024", "old")],
    )
    save_partitioned([(2, "2024", "new")], [])
    assert store.years() == ["2023", "2024"]
    assert_rows(
        store.by_year("kept", NOTES_SCHEMA), [(1, "2023", "old"), (2, "2024", "new")]
    )
    assert_rows(store.by_year("kept", NOTES_SCHEMA, "2024"), [(2, "2024", "new")])
    assert_rows(store.by_year("failed", NOTES_SCHEMA), [(3, "2023", "old")])


def test_partitioned_read_prunes_partitions_and_starts_from_latest_snapshot(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    store.save({"notes": Output(notes(spark, (9, "2024", "replaced")), "file_year")})
    store.save(
        {
            "notes": Output(
                notes(spark, (1, "2023", "a"), (2, "2024", "b")),
                "file_year",
                replaces_earlier=True,
            )
        }
    )
    store.save(
        {
            "notes": Output(
                notes(spark, (3, "2024", "c")), "file_year", id_column="row_id"
            )
        }
    )
    assert store.highest_id("notes", "row_id") == 9
    # Corrupt the 2023 partition so that the read fails unless it is pruned.
    for path in tmp_path.glob("*/notes/_file_year=2023/*.parquet"):
        path.write_bytes(b"made up")
    pruned_df = store.appended("notes", NOTES_SCHEMA, pruned_by="file_year").filter(
        "file_year = '2024'"
    )
    assert_rows(pruned_df, [(2, "2024", "b"), (3, "2024", "c")])


def test_failed_save_commits_nothing(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    df = notes(spark, (1, "2023", "a"))
    with pytest.raises(RuntimeError), store.new_version() as write:
        write({"notes": df})
        raise RuntimeError("made-up failure")
    assert not store.holds("notes")
    store.save({"notes": df})
    assert store.appended("notes", NOTES_SCHEMA).count() == 1


def test_skip_if_empty_writes_no_data_files(spark, tmp_path):
    saved = Store(spark, str(tmp_path)).save(
        {"notes": Output(notes(spark), skip_if_empty=True)}
    )
    assert saved["notes"].isEmpty() and not list(tmp_path.rglob("*.parquet"))


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_folder(spark)
    second = new_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        "007",
        "1.0",
        "1e3",
        "nan",
        "NULL",
        " padded\t",
        " ",
        "ñ,|;",
        '"',
        '""',
        'a "b" c',
        "\\",
        '\\"',
        "#x",
    ]
    texts += [
        "two\nlines",
        "cr\rlf\r\n",
        "\n",
        "\r",
        "\N{COW}",
        "\N{BYTE ORDER MARK}x",
        "a\0b",
        None,
    ]
    rows = [
        (row_id, "2024" if row_id < 9 else "unknown", text)
        for row_id, text in enumerate(texts)
    ]
    write_csv_folder(
        notes(spark, *rows, (-1, "2024", "")),
        str(tmp_path / "out"),
        split_by="file_year",
    )
    assert_rows(
        read_csv_folder(spark, str(tmp_path / "out"), NOTES_SCHEMA),
        [*rows, (-1, "2024", None)],
    )


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    files = {
        "a.csv": "row_id,file_year,note\n1,2023,x\n",
        "b [copy].csv": "\N{BYTE ORDER MARK} 'note' ,extra,row_id\r\ny,?,2\r\n",
        "c.txt": "row_id\n3\n",
    }
    assert_rows(
        read_csv_folder(spark, write_files(tmp_path, files), NOTES_SCHEMA),
        [(1, "2023", "x"), (2, None, "y")],
    )


@pytest.mark.parametrize("name", ["", "absent"])
def test_empty_or_missing_csv_folder_returns_empty_dataframe(spark, tmp_path, name):
    result = read_csv_folder(spark, str(tmp_path / name), NOTES_SCHEMA)
    assert result.schema == NOTES_SCHEMA and result.isEmpty()


def test_conform_to_schema_normalizes_names_and_adds_missing_columns(spark):
    result = conform_to_schema(
        spark.createDataFrame([("5", "x")], [' "row_id" ', "more. text"]), NOTES_SCHEMA
    )
    assert result.columns == [*NOTES_SCHEMA.names, "more. text"]
    assert_rows(result, [(5, None, None, "x")])


def test_read_boundaries_requires_municipality_code(spark, tmp_path):
    spark.sql("SELECT 1L AS shape_id, 5001 AS COD_MPIO").write.parquet(
        str(tmp_path / "a/boundaries.parquet")
    )
    spark.sql("SELECT 1L AS shape_id").write.parquet(
        str(tmp_path / "b/boundaries.parquet")
    )
    assert read_boundaries(spark, str(tmp_path / "a")).first().adm2 == "5001"
    with pytest.raises(ValueError, match="municipality code"):
        read_boundaries(spark, str(tmp_path / "b"))
