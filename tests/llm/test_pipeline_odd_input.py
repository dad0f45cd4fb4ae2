"""Test each pipeline stage in isolation on long texts, ties, duplicate rows and column name conflicts. All texts are synthetic."""

from collections import Counter

import pytest
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from droveway.llm import byte_bpe
from droveway.llm.queries import (
    MIX_BUDGET,
    RANKS_FILE,
    read_corpus,
    resolve_tokenizer_path,
    fit_training_mixture,
)
from tests.llm.texts import documents, random_text
from tests.support import assert_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row verdict score draw checksum node kept copies doc spans unique rate drawn_id token_ids decoded".split()

FIRST_LETTERS = "abcdefgh"
LAST_LETTERS = "stuvwxyz"


def corpus(spark, *rows: tuple) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text, lang)`` tuples, adding all ``CONFLICTING_COLUMNS``."""
    ids, texts, languages = map(list, zip(*rows))
    columns = {"source": F.lit("web"), "n_chars": F.length("text").cast("bigint")}
    return documents(spark, texts, ids, lang=languages).withColumns(
        columns | dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))
    )


def assert_documents(result: DataFrame, *expected_rows: tuple) -> None:
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
    ]
    assert_rows(
        result,
        [
            (*row, "web", len(row[1]), *["own"] * len(CONFLICTING_COLUMNS))
            for row in expected_rows
        ],
    )


def write_rating_folder(spark, folder, *high_quality_ids: int) -> str:
    labels = spark.createDataFrame(
        [(doc_id, 1, 0) for doc_id in high_quality_ids],
        "doc_id bigint, quality int, toxic int",
    )
    labels.write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_language_id_uses_full_text_and_treats_duplicate_rows_consistently(spark):
    aa_row = (1, random_text(1, 500, FIRST_LETTERS), "aa")
    zz_row = (2, random_text(2, 500, LAST_LETTERS), "zz")
    long_text = f"{random_text(3, 20_000, FIRST_LETTERS)} {random_text(4, 150_000, LAST_LETTERS)}"
    docs = corpus(
        spark, aa_row, aa_row, zz_row, (3, long_text, None), *[(4, "404", "aa")] * 2
    )
    assert_documents(
        corpus_pipeline.identify_languages(spark, docs, ""),
        aa_row,
        aa_row,
        zz_row,
        (3, long_text, "zz"),
    )


def test_language_id_breaks_ties_alphabetically(spark):
    text = random_text(1, 200)
    result = corpus_pipeline.identify_languages(
        spark, corpus(spark, (1, text, "zz"), (2, text, "aa")), ""
    )
    assert_documents(result, (1, text, "aa"), (2, text, "aa"))


def test_near_dedup_compares_full_text_and_keeps_texts_tied_on_min_id(spark):
    shared_prefix = random_text(1, 40_000)
    short_text = random_text(2, 200)
    row_a, row_b = (
        (doc_id, f"{shared_prefix} {random_text(doc_id, 20_000)}", "en")
        for doc_id in (3, 4)
    )
    tied_rows = (6, short_text, "en"), (6, f"{short_text} more", "en")
    docs = corpus(
        spark,
        row_a,
        row_a,
        row_b,
        (5, f"{row_a[1]} more", "en"),
        *tied_rows,
        (7, short_text, "en"),
    )
    assert_documents(
        corpus_pipeline.drop_near_copies(spark, docs, ""), row_a, row_b, *tied_rows
    )


def test_passage_dedup_removes_all_occurrences_including_at_end_of_long_text(spark):
    long_text = random_text(1, 100_000)
    passage = f"<{random_text(2, 60)}>"
    duplicate_row = (3, random_text(3, 60), "en")
    short_row = (4, random_text(4, 10), "en")
    docs = corpus(
        spark,
        (1, long_text + passage, "en"),
        (2, f"{passage}rest", "en"),
        duplicate_row,
        duplicate_row,
        short_row,
        short_row,
    )
    result = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert_documents(
        result, (1, long_text, "en"), (2, "rest", "en"), short_row, short_row
    )


def test_mixing_without_labels_samples_at_budget_rate_and_treats_duplicate_rows_consistently(
    spark, tmp_path
):
    rows = [(doc_id, f"text number {doc_id}", "en") for doc_id in [None, *range(1000)]]
    result = corpus_pipeline.mix_domains(
        spark, corpus(spark, *rows, *rows), write_rating_folder(spark, tmp_path)
    )
    sampled_ids = Counter(row.doc_id for row in result.select("doc_id").collect())
    assert len(sampled_ids) / len(rows) == pytest.approx(MIX_BUDGET, abs=0.05)
    assert_documents(result, *[row for row in rows if row[0] in sampled_ids] * 2)


def test_mixing_counts_all_tokens_and_weights_tied_domains_equally(spark, tmp_path):
    example = random_text(1, 100)
    rows = [(1, example, "de"), (2, example, "fr"), (3, random_text(2, 150_000), "de")]
    docs = corpus(spark, *rows)
    folder = write_rating_folder(spark, tmp_path, 1, 2)
    rates = fit_training_mixture(docs, read_corpus(spark, folder, "labels")).rates
    expected = [(n_tokens, [0.5, 0.5], MIX_BUDGET) for n_tokens in (100, 100, 150_000)]
    assert_rows(rates.select("n_tokens", "posteriors", "rate"), expected)
    copies = dict(rates.select("doc_id", "copies").collect())
    assert_documents(
        corpus_pipeline.mix_domains(spark, docs, folder),
        *(row for row in rows if copies[row[0]]),
    )


def test_token_ids_match_tiktoken_for_long_texts_tied_merges_and_duplicate_rows(spark):
    rows = [
        (1, random_text(1, 100_000), "en"),
        *[(2, "a" * 1001, "de")] * 2,
        (None, "", None),
    ]
    result = corpus_pipeline.encode_tokens(spark, corpus(spark, *rows), "")
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE))
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [
        (doc_id, lang, "web", reference_encoding.encode_ordinary(text), True)
        for doc_id, text, lang in rows
    ]
    assert_rows(result.drop("n_tokens", "text_sha256"), expected)
