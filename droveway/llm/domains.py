"""Soft domain classification of documents with a naive Bayes classifier written in pure Spark SQL.

Words are hashed into a fixed number of buckets to bound the model size. Scoring is therefore a broadcast join
followed by a per-document sum, almost all of which is done by partial aggregation before the shuffle.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droveway.frames.scratch import as_parquet
from droveway.llm.expressions import let, extract_words

# Upper bounds on the model's rows and on the values per row, which cap it at 32 MB.
WORD_BUCKETS = 2**16
MAX_DOMAINS = 64

# Interpolation weight of the word distribution over all examples in each domain's word distribution.
_SMOOTHING = 0.02


class DomainModel(NamedTuple):
    """A fitted model. ``weights`` has one row per word ``bucket``, with ``log_likelihoods`` in ``domains`` order."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame


def fit_domains(
    docs: DataFrame, labelled: DataFrame, max_examples: int = 20_000
) -> DomainModel:
    """Train a classifier on the labels in ``labelled`` (``doc_id``, ``domain``) and the ``text`` of those documents.

    At most ``max_examples`` distinct labelled rows are used, sampled by hash. Nulls, labels with no matching document
    and texts without words are ignored. If no training data remains, the model has no domains.
    """
    examples = (
        labelled.select("doc_id", F.col("domain").cast("string"))
        .dropna()
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "domain")
        .limit(max_examples)
    )
    words = docs.select("doc_id", "text").join(F.broadcast(examples), "doc_id")
    words = words.select(
        "domain", F.posexplode(extract_words("text")).alias("position", "word")
    )
    counts = as_parquet(
        words.groupBy("domain", _word_bucket()).agg(
            F.count("*").alias("n"), F.expr("count_if(position = 0) AS texts")
        )
    )
    totals = counts.groupBy("domain").agg(
        F.sum("n").alias("n"), F.sum("texts").alias("texts")
    )
    totals = totals.orderBy("domain").limit(MAX_DOMAINS + 1).collect()
    if len(totals) > MAX_DOMAINS:
        raise ValueError(f"There may be at most {MAX_DOMAINS} domains.")

    global_freq = F.sum("n") / sum(total.n for total in totals)
    domain_freqs = (
        F.sum(F.when(F.col("domain") == total.domain, F.col("n")).otherwise(0))
        / total.n
        for total in totals
    )
    log_likelihoods = F.array(
        *(
            F.ln((1 - _SMOOTHING) * freq + _SMOOTHING * global_freq)
            for freq in domain_freqs
        )
    )
    return DomainModel(
        [total.domain for total in totals],
        [math.log(total.texts) for total in totals],
        counts.groupBy("bucket").agg(log_likelihoods.alias("log_likelihoods")),
    )


def predict_domains(
    docs: DataFrame, model: DomainModel, evidence_words: int = 8
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` (the full word count) and ``posteriors``, which sum to 1 over the domains.

    Naive Bayes is overconfident on long texts, so the log-likelihood is scaled down to at most ``evidence_words``
    times its per-word mean. A text between two domains then gets probability in both. Null and empty texts get the
    priors. Rows with the same ``doc_id``, including null, are aggregated as one document. Other columns are ignored.
    """
    words = docs.select(
        "doc_id", F.explode_outer(extract_words("text")).alias("word")
    ).select("doc_id", _word_bucket())
    sums = (
        F.coalesce(F.sum(F.col("log_likelihoods")[i]), F.lit(0.0))
        for i in range(len(model.domains))
    )
    damping = evidence_words / F.greatest(F.count("bucket"), F.lit(evidence_words))
    scores = F.array(
        *(prior + damping * total for prior, total in zip(model.log_priors, sums))
    )
    scored = (
        words.join(F.broadcast(model.weights), "bucket", "left")
        .groupBy("doc_id")
        .agg(
            F.count("bucket").alias("n_tokens"),
            scores.cast("array<double>").alias("scores"),
        )
    )
    return scored.select(
        "doc_id", "n_tokens", _softmax(F.col("scores")).alias("posteriors")
    )


def _word_bucket() -> Column:
    return F.when(
        F.col("word").isNotNull(), F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS))
    ).alias("bucket")


def _softmax(scores: Column) -> Column:
    def normalise(exp_scores: Column) -> Column:
        total = F.aggregate(exp_scores, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total,
            lambda denominator: F.transform(exp_scores, lambda x: x / denominator),
        )

    return let(
        let(
            F.array_max(scores),
            lambda max_score: F.transform(scores, lambda x: F.exp(x - max_score)),
        ),
        normalise,
    )
