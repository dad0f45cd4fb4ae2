import math
import zlib
from collections import Counter, defaultdict
from statistics import mean

import pytest

from droveway.llm import language, queries
from tests.llm.texts import documents, collect_sorted_by_id, random_text
from tests.support import read_rows


def examples(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


def verdicts(spark, model, texts) -> list[tuple]:
    docs = documents(
        spark, texts, score=["old"] * len(texts), lang=["misleading"] * len(texts)
    )
    return [
        (row.lang_pred, row.score)
        for row in collect_sorted_by_id(language.predict_language(docs, model))
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on two synthetic languages that share the word "ola"."""
    rows = [
        ("Ola ola, ola! mamimu", "aa"),
        ("ola zyxyz zyxyz tyt", "bb"),
        (None, "cc"),
        ("qqq", None),
        ("12", "dd"),
    ]
    return language.train(examples(spark, rows))


def test_known_word_is_scored_by_relative_frequency(spark, model):
    assert model.languages == ["aa", "bb"]
    assert verdicts(spark, model, ["OLA?"]) == [("aa", pytest.approx(3 / 4))]


def test_unseen_words_back_off_to_shorter_ngrams(spark, model):
    predictions = verdicts(
        spark, model, ["mamima", "zyxyt", "qimq", "qxq", "xyz" * 50_000]
    )
    assert [lang for lang, _ in predictions] == ["aa", "bb", "aa", "bb", "bb"]


def test_texts_without_known_letters_score_zero(spark, model):
    assert verdicts(spark, model, [None, "", "12 ?! ½ \u0301", "слово"]) == [
        *[("und", 0)] * 3,
        ("aa", 0),
    ]


def test_ties_are_broken_alphabetically(spark):
    tied_model = language.train(
        examples(spark, [("same words", "zz"), ("same words", "yy")])
    )
    assert verdicts(spark, tied_model, ["same", "same"]) == [("yy", 0.5)] * 2


def test_filter_returns_matching_rows_unchanged(spark, model):
    docs = documents(spark, ["zyxyz zyxyz", None, "404", "слово"], score=list("abcd"))
    assert language.filter_by_language_score(docs, model).collect() == [
        (0, "zyxyz zyxyz", "a")
    ]
    assert (
        language.filter_by_language_score(documents(spark, []), model).collect() == []
    )


def test_empty_training_set_predicts_undetermined(spark):
    assert verdicts(spark, language.train(examples(spark, [])), ["word"]) == [
        ("und", 0)
    ]


def extract_features(word: str) -> list[list[str]]:
    """Return features in backoff order: the whole word, then its n-grams from longest to shortest."""
    ngrams = [
        [f" {word} "[i : i + size] for i in range(len(word) + 3 - size)]
        for size in (4, 3, 2)
    ]
    return [[f"={word}"], *ngrams, list(word)]


def test_176_language_model_keeps_all_features_and_matches_brute_force(spark):
    alphabets = [
        "".join(chr(0x4E00 + i + offset) for offset in range(9)) for i in range(176)
    ]
    rows = [
        (f"{random_text(i, 40, letters)} {letters * 9}", f"l{i:03d}")
        for i, letters in enumerate(alphabets)
    ]
    log_probs = defaultdict(dict)
    for text, lang in rows:
        for level_features in zip(*map(extract_features, text.split())):
            counts = Counter(
                feature for features in level_features for feature in features
            )
            for feature, count in counts.items():
                log_probs[feature][lang] = math.log(count / counts.total())
    unseen_log_prob = min(
        min(by_lang.values()) for by_lang in log_probs.values()
    ) - math.log(2)

    def brute_force_predict(text: str) -> tuple:
        known = (
            [[f for f in level if f in log_probs] for level in extract_features(word)]
            for word in text.split()
        )
        word_features = [
            longest for levels in known if (longest := next(filter(None, levels), None))
        ]
        scores = {
            lang: mean(
                mean(log_probs[f].get(lang, unseen_log_prob) for f in fs)
                for fs in word_features
            )
            for _, lang in rows
        }
        best_lang = max(scores, key=scores.get)
        normalizer = sum(
            math.exp(score - scores[best_lang]) for score in scores.values()
        )
        return best_lang, pytest.approx(
            len(word_features) / len(text.split()) / normalizer, rel=1e-4
        )

    large_model = language.train(examples(spark, rows))
    assert set(large_model.features.to_pylist()) == log_probs.keys()
    texts = [
        f"{rows[i][0][:20]} {random_text(999, 12, alphabets[i] + 'xy')} unknown"
        for i in (0, 77, 175)
    ]
    assert verdicts(spark, large_model, texts) == list(map(brute_force_predict, texts))


def test_training_examples_are_capped_per_language_and_not_truncated(spark):
    rows = [
        *((f"{random_text(seed, 500)} last", "aa") for seed in range(300)),
        ("rare", "bb"),
    ]
    assert dict(
        language._examples(examples(spark, rows), 10).groupBy("lang").count().collect()
    ) == {"aa": 5, "bb": 1}
    assert {"=last", "=rare"} < set(
        language.train(examples(spark, rows), max_examples=10).features.to_pylist()
    )


def test_held_out_accuracy(spark, data_dir):
    docs_by_id = {row["doc_id"]: row for row in read_rows(data_dir, "documents")}
    rows = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(docs_by_id)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    test_set = [
        row
        for row in rows
        if row.held_out
        and docs_by_id[row.doc_id]["text"]
        and docs_by_id[row.doc_id]["lang"]
    ]
    assert sum(
        row.lang_pred == docs_by_id[row.doc_id]["lang"] for row in test_set
    ) >= 0.97 * len(test_set)
