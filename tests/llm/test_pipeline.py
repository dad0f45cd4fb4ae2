import pytest

import corpus_pipeline
from droveway.frames.scratch import as_parquet
from droveway.llm.queries import read_corpus, fit_training_mixture
from tests.support import assert_rows, read_rows


@pytest.fixture(scope="module")
def stages(spark, small_data_dir) -> dict:
    """Return each stage's output keyed by doc_id, for the small corpus plus synthetic rows built from its vocabulary."""
    docs = read_corpus(spark, small_data_dir)
    english_texts = [
        row["text"]
        for row in read_rows(small_data_dir, "documents")
        if row["lang"] == "en"
    ]
    words = list(dict.fromkeys(" ".join(english_texts).lower().split()))[::-1]
    first, second, third, passage = (
        " ".join(words[start : start + 300]) for start in range(0, 1200, 300)
    )
    texts = [
        None,
        "404 ... 500",
        first,
        first,
        f"{first} the",
        f"{second}. {passage}",
        f"{passage}, {third}",
    ]
    synthetic_rows = [
        (1000 + i, text, "en", None, len(text or "")) for i, text in enumerate(texts)
    ]
    docs = docs.union(
        spark.createDataFrame([*synthetic_rows, synthetic_rows[2]], docs.schema)
    )

    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = as_parquet(stage(spark, docs, small_data_dir))
    assert all(
        result.dtypes == results["input"].dtypes
        for result in list(results.values())[:-1]
    )
    assert results["near_dedup"].filter("doc_id = 1002").count() == 1
    return {
        name: {row.doc_id: row for row in result.collect()}
        for name, result in results.items()
    }


def test_language_id_drops_unidentifiable_texts_and_keeps_prose(stages):
    retained_ids = stages["language_id"].keys()
    assert not {1000, 1001} & retained_ids and len(retained_ids) > 0.95 * len(
        stages["input"]
    )


def test_near_dedup_keeps_one_document_per_cluster(stages):
    assert {1002, 1003, 1004, 1005, 1006} & stages["near_dedup"].keys() == {
        1002,
        1005,
        1006,
    }


def test_suffix_array_dedup_removes_only_duplicate_passages(stages):
    before = stages["near_dedup"]
    after = stages["suffix_array_dedup"]
    assert after[1002] == before[1002]
    assert (
        before[1005].text.removeprefix(after[1005].text)
        == before[1006].text.removesuffix(after[1006].text)
        != ""
    )
    assert all(row.n_chars == len(row.text) for row in after.values())


def test_mixing_downsamples_majority_language(stages):
    def english_fraction(rows: dict) -> float:
        return sum(row.lang == "en" for row in rows.values()) / len(rows)

    assert stages["mixing"].items() < stages["suffix_array_dedup"].items()
    assert english_fraction(stages["mixing"]) < english_fraction(
        stages["suffix_array_dedup"]
    )


def test_keeps_language_without_target_and_fills_null_labels(spark, plain_data_dir):
    relabel_expr = "CASE WHEN doc_id % 7 = 0 THEN NULL WHEN lang = 'de' THEN 'it' ELSE lang END AS lang"
    docs = read_corpus(spark, plain_data_dir).selectExpr(
        "* EXCEPT (lang)", relabel_expr
    )
    identified_df = as_parquet(
        corpus_pipeline.identify_languages(spark, docs, plain_data_dir)
    )
    mixed_df = corpus_pipeline.mix_domains(spark, identified_df, plain_data_dir)
    before, after = (
        dict(df.groupBy("lang").count().collect()) for df in (identified_df, mixed_df)
    )
    assert (
        before.keys() == {"en", "it", "fr", "es"} and after["it"] > 0.5 * before["it"]
    )


def test_byte_bpe_encodes_all_remaining_documents(stages):
    assert stages["byte_bpe"].keys() == stages["mixing"].keys()
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0
        for row in stages["byte_bpe"].values()
    )


def test_pipeline_handles_empty_corpus(spark, small_data_dir, tmp_path):
    for name in ("documents", "labels"):
        read_corpus(spark, small_data_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_nulls_and_extra_columns(spark, small_data_dir, name, stage):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, score int, kept int, rate int"
    docs = spark.createDataFrame(
        [(None,) * 8, (1, "", *[None] * 6), (2, "two words", *[None] * 3, 1, 2, 3)],
        schema,
    )
    result = stage(spark, docs, small_data_dir)
    assert name == "byte_bpe" or result.dtypes == docs.dtypes
    expected = [(2,)] if name == "language_id" else [(None,), (1,), (2,)]
    if name == "mixing":
        rates = fit_training_mixture(
            docs, read_corpus(spark, small_data_dir, "labels")
        ).rates
        expected = [(row.doc_id,) for row in rates.collect() for _ in range(row.copies)]
    assert_rows(result.select("doc_id"), expected)
