import random
from collections import defaultdict

import duckdb
import pytest

from droveway.llm import line_dedup, queries, queries_sql
from droveway.llm.line_dedup import apply_bitmaps, drop_repeated_lines, keep_bitmaps
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_sorted_by_id
from tests.support import assert_rows


def brute_force_dedup(texts: list, min_documents: int, keep_first: bool) -> list[tuple]:
    doc_lines = [(text or "").split("\n") for text in texts]
    occurrences = defaultdict(list)
    for doc_id, lines in enumerate(doc_lines):
        for position, line in enumerate(lines):
            occurrences[line.encode().strip().lower()].append((doc_id, position))
    frequent_groups = (
        group
        for key, group in occurrences.items()
        if key and len(dict(group)) >= min_documents
    )
    dropped = {
        occurrence for group in frequent_groups for occurrence in group[keep_first:]
    }
    deduped = [
        [line for j, line in enumerate(lines) if (i, j) not in dropped]
        for i, lines in enumerate(doc_lines)
    ]
    return [
        (
            i,
            texts[i] and "\n".join(lines),
            len(doc_lines[i]),
            len(doc_lines[i]) - len(lines),
        )
        for i, lines in enumerate(deduped)
    ]


@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(1, True), (10, False), (4, True)]
)
@pytest.mark.parametrize("lane_rows", [1, 10**6])
def test_matches_brute_force_regardless_of_salting(
    spark, min_documents, keep_first, lane_rows
):
    rng = random.Random(1)
    lines = ["Menu", " menu\r", "MENU\t\v\f", "É", "é", " menu", "", " \r"] * 9 + [
        f"line {i}" for i in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "alone\n" * 500,
        *("\n".join(rng.choices(lines, k=rng.randrange(20))) for _ in range(200)),
    ]
    docs = documents(spark, texts)
    result = apply_bitmaps(
        docs, keep_bitmaps(docs, min_documents, keep_first, lane_rows)
    )
    assert_rows(result, brute_force_dedup(texts, min_documents, keep_first))


def test_bitmaps_are_run_length_encoded_and_use_one_range_shuffle(spark, capsys):
    bitmaps = keep_bitmaps(
        documents(spark, ["a\nb", "c\n" + "a\nb\n" * 1000 + "d\na", "e"])
    )
    assert [(row.document.doc_id, row.flips) for row in bitmaps.collect()] == [
        (1, [1, 2001, 2002, 2003])
    ]
    bitmaps.select("*").explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange rangepartitioning")
        == plan.count("Exchange hashpartitioning")
        == 1
    )
    assert "Python" not in plan and "text#" not in plan


def test_skewed_line_is_spread_across_salt_buckets(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "concat('accept cookies\\n', id) AS text"
    )
    skewed_lines = line_dedup._crowded_lines(
        line_dedup._occurrences(docs), lane_rows=1000
    ).collect()
    assert [(row.documents, row.first.document.doc_id) for row in skewed_lines] == [
        (30_000, 0)
    ]
    assert 25 <= skewed_lines[0].lanes <= 35


def test_handles_very_long_text(spark):
    texts = ["\n".join(f"same\n{number}" for number in range(100_000)), "x" * 3_000_000]
    assert_rows(
        drop_repeated_lines(documents(spark, texts)), brute_force_dedup(texts, 1, True)
    )


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    colliding_cols = {
        name: list(range(5))
        for name in ("document", "flips", "lines", "kept", "position", "n_lines")
    }
    docs = documents(
        spark,
        ["a\nb", "a\nb", "b\nc", "d\nb", "a"],
        [1, 1, 2, 2, None],
        **colliding_cols,
    )
    result = drop_repeated_lines(docs)
    assert result.columns == [*docs.columns, "n_dropped"]
    assert_rows(
        result.select("flips", "text", "n_lines"),
        zip(range(5), "bbcda", [2, 2, 2, 2, 1]),
    )
    assert [
        row.n_dropped
        for row in collect_sorted_by_id(drop_repeated_lines(docs, 3, False))
    ] == [1, 1, 1, 1, 0]
    assert drop_repeated_lines(docs.limit(0)).isEmpty()


def test_boilerplate_lines_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.BOILERPLATE_LINES).fetchall()
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert_rows(queries.boilerplate_lines(spark, data_dir), expected)
