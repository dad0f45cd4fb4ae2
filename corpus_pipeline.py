"""Turn raw documents into training token ids: language identification, deduplication, domain mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, including extra columns of any name. Texts are never truncated, and every stage returns
an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droveway.frames.scratch import as_parquet
from droveway.llm import byte_bpe, language
from droveway.llm.expressions import text_or_empty
from droveway.llm.mixing import resample
from droveway.llm.near_duplicates import drop_near_duplicates
from droveway.llm.queries import (
    RANKS_FILE,
    read_corpus,
    resolve_tokenizer_path,
    fit_training_mixture,
)
from droveway.llm.repeats import remove_repeats


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or whose top language probability is below 0.5.

    Remaining rows get the predicted language in ``lang``, with ties broken alphabetically. Duplicate rows are treated
    identically. The model is trained on the documents' labels; without labels, every text containing a letter is kept.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return language.filter_by_language_score(docs, model, min_score=0.5, relabel=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each cluster of near-duplicates (80% similarity on five-word shingles).

    Texts without words and rows with a null id are not clustered and are kept. Exact duplicate rows are reduced to
    one copy; rows that tie for the lowest id but have different texts are all kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 200-byte passages that occur more than once, and drop documents left empty as a result.

    Short and null texts pass through. Every occurrence is removed, so all copies of a duplicate row are dropped
    unless its text is short. ``n_chars`` is recomputed.
    """
    n_chars = F.coalesce(F.length("text"), "n_chars").cast(
        docs.schema["n_chars"].dataType
    )
    return remove_repeats(docs, window=200).withColumn("n_chars", n_chars)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match each domain's target token share. Texts without words fall back to the priors.

    A language without a target keeps its current share. Rows with the same id, including null, are kept or dropped
    together. A text tied between several domains is weighted equally across them. If there are no labelled documents,
    all documents are sampled at the same rate.
    """
    return resample(
        docs, fit_training_mixture(docs, read_corpus(spark, sf_dir, "labels"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with byte-level BPE and check that the saved token ids decode back to the original text.

    Null texts produce no tokens. Merges of equal rank are applied leftmost first, and duplicate rows are each encoded.
    Only ``doc_id``, ``lang`` and ``source`` are carried over, so extra input columns cannot cause name collisions.
    """
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE))
    encoded = byte_bpe.encode(docs, ranks).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        F.sha2(text_or_empty("text"), 256).alias("text_sha256"),
    )
    decoded = byte_bpe.decode(as_parquet(encoded), ranks)
    return decoded.select(
        *encoded.columns, F.expr("sha2(decoded, 256) = text_sha256 AS round_trip")
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mixing", mix_domains),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output under ``spark.checkpoint.dir``."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = as_parquet(stage(spark, docs, sf_dir))
    return docs
