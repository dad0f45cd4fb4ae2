"""Language identification using word frequencies, with backoff to character n-grams.

This is the HeLI method (Jauhiainen, Lindén and Jauhiainen, 2016). A word in the vocabulary is scored by its log
frequency in each language. An out-of-vocabulary word is scored by the mean log frequency of its longest in-vocabulary
character n-grams. Each text is assigned the language with the highest mean word score.

Features are counted with Spark aggregations over a bounded sample of the labelled rows. The model stores every word and
n-gram of that sample in a sparse table, which is broadcast, so prediction needs no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from droveway.llm.batches import (
    sizes_to_offsets,
    find_true_runs,
    splitmix64,
    split_words,
    expand_ranges,
    text_ranges,
    use_small_batches,
)
from droveway.llm.expressions import (
    text_or_empty,
    uniform,
    unique_column_name,
    extract_words,
)

UNDETERMINED = "und"

_LETTERS_PATTERN = r"\p{L}[\p{L}\p{M}]*"
# Distinguishes whole-word features from n-grams, which contain only letters and spaces.
_WORD_FEATURE_PREFIX = "="
_HASH_BASE = 0x9E3779B97F4A7C15


class LanguageModel(NamedTuple):
    """Sparse model: for ``languages[j]``, ``known[j]`` indexes ``features`` and ``log_frequencies[j]`` holds the values."""

    languages: list[str]
    features: pa.Array
    known: list[np.ndarray]
    log_frequencies: list[np.ndarray]
    longest_ngram: int


def train(
    labelled_df: DataFrame, max_examples: int = 10_000, longest_ngram: int = 4
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``. Rows with a null in either are skipped; duplicate rows count each time.

    At most ``max_examples`` distinct rows are used, split equally across languages and sampled by a hash of the text
    and ``doc_id``, if present; other columns are ignored. Texts are not truncated and features are not pruned.
    With no examples, the model has no languages.
    """
    table = _feature_counts(
        _examples(labelled_df, max_examples), longest_ngram
    ).toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    features = table["feature"].combine_chunks().dictionary_encode()
    lang_ids = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
    counts = table["n"].to_numpy()
    group_ids = lang_ids * (longest_ngram + 1) + table["kind"].to_numpy()
    values = np.log(counts / np.bincount(group_ids, counts)[group_ids]).astype(
        np.float32
    )
    indices = features.indices.to_numpy()
    feature_indices, log_frequencies = (
        [column[lang_ids == i] for i in range(len(languages))]
        for column in (indices, values)
    )
    return LanguageModel(
        languages, features.dictionary, feature_indices, log_frequencies, longest_ngram
    )


def predict_language(
    docs: DataFrame, model: LanguageModel, text: Column | str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, computed from the full text only, replacing existing columns of those names.

    The score is the language's probability for an average word of the text, times the fraction of words with at least
    one in-vocabulary feature. It is near 1 for plain prose and at most about 0.5 for an even mix of two languages.
    Ties go to the language that sorts first. A text that is null or has no letters gets ``und`` with score 0, as does
    every text if the model has no languages. Rows are scored independently; empty input gives empty output.
    """
    prediction = _language_prediction(docs.sparkSession, model, text)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6, relabel: bool = False
) -> DataFrame:
    """Keep rows whose ``text`` is in one of the model's languages with a positive score of at least ``min_score``.

    Rows are returned unchanged unless ``relabel`` is set, which writes the predicted language to ``lang``.
    """
    temp_col = unique_column_name(docs, "verdict")
    # The single-element explode blocks predicate pushdown, which would evaluate the UDF twice.
    scored_df = docs.withColumn(
        temp_col,
        F.explode(F.array(_language_prediction(docs.sparkSession, model, "text"))),
    )
    prediction = F.col(temp_col)
    filtered_df = scored_df.where(
        (prediction["score"] > 0) & (prediction["score"] >= min_score)
    )
    return (
        filtered_df.withColumn("lang", prediction["lang"]) if relabel else filtered_df
    ).drop(temp_col)


def _examples(labelled_df: DataFrame, max_examples: int) -> DataFrame:
    """Sample the rows with the lowest hash values per language, collecting and sorting only a few candidate values."""
    sample_key = uniform(
        *(name for name in ("doc_id", "text") if name in labelled_df.columns)
    )
    examples_df = labelled_df.select(
        F.col("lang").cast("string"), "text", sample_key.alias("draw")
    ).dropna(subset=["lang", "text"])

    def filter_by_threshold(thresholds: pa.Table) -> DataFrame:
        return examples_df.join(
            F.broadcast(examples_df.sparkSession.createDataFrame(thresholds)), "lang"
        ).where("draw <= highest")

    lang_counts = examples_df.groupBy("lang").count().limit(max_examples + 1).toArrow()
    if len(lang_counts) > max_examples:
        raise ValueError(
            f"There are more languages than the {max_examples} examples that may be used."
        )
    quota = max_examples // max(len(lang_counts), 1)
    initial_thresholds = pa.table(
        {
            "lang": lang_counts["lang"],
            "highest": (quota + 8 * quota**0.5 + 20) / lang_counts["count"].to_numpy(),
        }
    )
    candidates = (
        filter_by_threshold(initial_thresholds)
        .selectExpr("lang", "draw AS highest")
        .distinct()
        .toArrow()
    )
    selected = candidates.to_pandas().sort_values("highest").groupby("lang").head(quota)
    return filter_by_threshold(
        candidates.take(
            selected.drop_duplicates("lang", keep="last").index.to_numpy(np.int64)
        )
    )


def _feature_counts(labelled_df: DataFrame, longest_ngram: int) -> DataFrame:
    """Count occurrences (``n``) per ``lang`` and ``feature``. ``kind`` is 0 for a word, otherwise the n-gram length."""
    tokens_df = labelled_df.select(
        F.col("lang").cast("string"), F.explode(extract_words("text")).alias("token")
    )
    word_counts_df = (
        tokens_df.groupBy("lang", "token")
        .count()
        .select(
            "lang",
            "count",
            F.explode(extract_words(F.lower("token"), _LETTERS_PATTERN)).alias("word"),
        )
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("n"))
    )
    word_feature = F.array(F.concat(F.lit(_WORD_FEATURE_PREFIX), "word"))
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    ngrams = (
        F.regexp_extract_all(
            padded if size > 1 else F.col("word"), F.lit(f"(?=(.{{{size}}}))."), 1
        )
        for size in range(1, longest_ngram + 1)
    )
    return (
        word_counts_df.select(
            "lang",
            "n",
            F.posexplode(F.array(word_feature, *ngrams)).alias("kind", "features"),
        )
        .select("lang", "n", "kind", F.explode("features").alias("feature"))
        .groupBy("lang", "kind", "feature")
        .agg(F.sum("n").alias("n"))
    )


def _language_prediction(
    spark: SparkSession, model: LanguageModel, text: Column | str
) -> Column:
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    keys = np.concatenate(
        [
            _feature_keys(model.features[chunk])
            for chunk in text_ranges(model.features, 2**17)
        ]
    )
    keys, key_indices = np.unique(keys, return_inverse=True)
    feature_indices = [key_indices[indices].astype(np.int32) for indices in model.known]
    broadcast_model = spark.sparkContext.broadcast(
        (keys, feature_indices, model.log_frequencies)
    )
    languages = model.languages
    longest_ngram = model.longest_ngram

    @F.arrow_udf("lang string, score double")
    def detect_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _LanguageScorer(*broadcast_model.value, languages, longest_ngram)
        for texts in batches:
            for chunk in text_ranges(texts):
                yield scorer.judge(texts[chunk])

    use_small_batches(spark)
    return detect_language(text_or_empty(text))


class _Substrings:
    """Hashes arbitrary substrings of a code point sequence using precomputed polynomial prefix hashes."""

    def __init__(self, points: np.ndarray):
        bases = (
            np.full(len(points), base, np.uint64)
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        powers, self._inverse_powers = map(np.cumprod, bases)
        self._sums = np.append(
            np.uint64(0), np.cumsum(splitmix64(points.astype(np.uint64)) * powers)
        )

    def keys(
        self, starts: np.ndarray, ends: np.ndarray, whole_word: np.ndarray | bool
    ) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[
            starts
        ] + whole_word


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _feature_keys(features: pa.Array) -> np.ndarray:
    offsets = sizes_to_offsets(pc.utf8_length(features).to_numpy())
    is_word = pc.starts_with(features, _WORD_FEATURE_PREFIX).to_numpy(
        zero_copy_only=False
    )
    return _Substrings(_code_points("".join(features.to_pylist()))).keys(
        offsets[:-1] + is_word, offsets[1:], is_word
    )


def _in_words(points: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are letters or combining marks attached to a letter."""
    counts = np.bincount(points)
    distinct_chars = "".join(map(chr, np.flatnonzero(counts)))
    is_letter, is_mark = np.zeros((2, len(counts)), bool)
    is_letter[_code_points(regex.sub(r"\P{L}", "", distinct_chars))] = True
    is_mark[_code_points(regex.sub(r"\P{M}", "", distinct_chars))] = True
    base_indices = np.maximum.accumulate(
        np.where(is_mark[points], 0, np.arange(len(points)))
    )
    return is_letter[points[base_indices]]


class _LanguageScorer:
    """Scores texts within a task, vectorized over the distinct tokens of each batch slice."""

    def __init__(
        self,
        keys: np.ndarray,
        feature_indices: list,
        log_frequencies: list,
        languages: list[str],
        longest_ngram: int,
    ):
        self._keys = keys
        self._by_language = list(zip(feature_indices, log_frequencies))
        self._unseen = min(values.min() for values in log_frequencies) - np.float32(
            np.log(2)
        )
        self._spread_out = np.full(len(keys), self._unseen, np.float32)
        self._languages = np.array(languages)
        self._longest_ngram = longest_ngram

    def judge(self, texts: pa.Array) -> pa.StructArray:
        tokens = split_words(texts)
        points = _code_points(f" {' '.join(tokens.distinct).lower()} ")
        in_word = _in_words(points)
        starts, ends = find_true_runs(in_word)
        word_to_token = np.cumsum(points == ord(" "))[starts] - 1

        def sum_per_text(per_word: np.ndarray | None) -> np.ndarray:
            per_token = np.bincount(word_to_token, per_word, len(tokens.distinct))
            return np.bincount(tokens.rows, per_token[tokens.codes], len(texts))

        word_indices, key_indices = self._evidence(
            _Substrings(np.where(in_word, points, ord(" "))), starts, ends
        )
        match_counts = np.bincount(word_indices, minlength=len(starts))
        word_scores = (
            np.bincount(word_indices, values, len(starts)) / np.maximum(match_counts, 1)
            for values in self._values(key_indices)
        )
        scored_counts = sum_per_text(match_counts > 0)
        word_counts = sum_per_text(None)
        means = np.array([sum_per_text(scores) for scores in word_scores]) / np.maximum(
            scored_counts, 1
        )
        score = (
            scored_counts
            / np.maximum(word_counts, 1)
            / np.exp(means - means.max(axis=0)).sum(axis=0)
        )
        language = np.where(
            word_counts > 0, self._languages[means.argmax(axis=0)], UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [pa.array(language), pa.array(score)], ["lang", "score"]
        )

    def _evidence(
        self, hasher: _Substrings, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return (word, feature) index pairs, matching the whole word or backing off to its longest known n-grams."""
        key_indices = self._rows_of(hasher.keys(starts, ends, whole_word=True))
        is_scored = key_indices >= 0
        pairs = [(np.flatnonzero(is_scored), key_indices[is_scored])]
        for size in range(self._longest_ngram, 0, -1):
            unscored = np.flatnonzero(~is_scored)
            padding = int(size > 1)
            ngram_counts = np.maximum(
                ends[unscored] - starts[unscored] + 2 * padding - size + 1, 0
            )
            ngram_starts = expand_ranges(starts[unscored] - padding, ngram_counts)
            key_indices = self._rows_of(
                hasher.keys(ngram_starts, ngram_starts + size, whole_word=False)
            )
            word_indices = np.repeat(unscored, ngram_counts)[key_indices >= 0]
            pairs.append((word_indices, key_indices[key_indices >= 0]))
            is_scored[word_indices] = True
        return np.concatenate(pairs, axis=1)

    def _rows_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key in the model's sorted keys, or -1 if it is missing."""
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys.take(indices, mode="clip") == keys, indices, -1)

    def _values(self, key_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the log frequencies of the given features, one array per language."""
        for feature_indices, log_frequencies in self._by_language:
            self._spread_out[feature_indices] = log_frequencies
            values = self._spread_out[key_indices]
            self._spread_out[feature_indices] = self._unseen
            yield values
