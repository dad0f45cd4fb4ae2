"""Predefined jobs that run the corpus operators over full tables in a data directory."""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droveway.llm import byte_bpe, language
from droveway.llm.domains import fit_domains
from droveway.llm.line_dedup import drop_repeated_lines
from droveway.llm.main_text import extract_main_text
from droveway.llm.mixing import Mixture, fit_mixture
from droveway.llm.near_duplicates import group_near_duplicates
from droveway.llm.neighbours import nearest_neighbours
from droveway.llm.repeats import find_repeats
from droveway.llm.sharding import assign_shards, shard_for_key
from droveway.llm.token_counts import count_tokens

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
COUNT_TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SHARDS = 40
RECORD_HEADER_BYTES = 16
BOILERPLATE_MIN_DOCUMENTS = 10

# Training mix: each language's target share of tokens, and the fraction of corpus tokens to keep.
DOMAIN_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12, "low_quality": 0.0}
MIX_BUDGET = 0.7


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests for comparing tokenizer builds."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE))
    return byte_bpe.decode(
        byte_bpe.encode(read_corpus(spark, data_dir), ranks), ranks
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among equally weighted shards, and its shard if one more were added."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records = read_corpus(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key("doc_id", [1] * (SHARDS + 1)).alias(
        "grown_shard"
    )
    return assign_shards(records, [1] * SHARDS).select(
        *records.columns, "shard", "slot", shard_after_resize
    )


def fit_training_mixture(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float] = DOMAIN_WEIGHTS,
    budget: float = MIX_BUDGET,
) -> Mixture:
    """Fit sampling rates that keep a ``budget`` fraction of all tokens, split by ``weights``, without upsampling.

    Domains are learned from the documents rated in ``labels``: low-quality documents form one domain, and the rest
    are grouped by language. A language missing from ``weights`` keeps its existing share.
    """
    rated = labels.select("doc_id", "quality").join(
        docs.select("doc_id", "lang"), "doc_id"
    )
    labelled = rated.selectExpr(
        "doc_id",
        "CASE quality WHEN 0 THEN 'low_quality' WHEN 1 THEN lang END AS domain",
    )
    return fit_mixture(
        docs,
        fit_domains(docs, labelled),
        weights,
        budget=budget,
        max_rate=1,
        keep_unlisted=True,
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate in the training mix, its most likely domain and that domain's token totals.

    Ties go to the domain that sorts first.
    """
    mixture = fit_training_mixture(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    top_domain_idx = (
        F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    )
    return mixture.rates.select(
        "doc_id",
        "n_tokens",
        F.get(F.lit(mixture.domains).cast("array<string>"), top_domain_idx).alias(
            "domain"
        ),
        F.array_max("posteriors").alias("posterior"),
        "rate",
        "copies",
        F.get(F.lit(mixture.target_tokens).cast("array<double>"), top_domain_idx).alias(
            "domain_target_tokens"
        ),
        F.get(
            F.lit(mixture.expected_tokens).cast("array<double>"), top_domain_idx
        ).alias("domain_expected_tokens"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(
        read_corpus(spark, data_dir), resolve_tokenizer_path(COUNT_TOKENIZER_FILE)
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "path"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicated 200-byte substrings, with a digest of the remaining text."""
    return find_repeats(
        read_corpus(spark, data_dir).select("doc_id", "text"), window=200
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    return group_near_duplicates(
        read_corpus(spark, data_dir), shingle_words=3, similarity=0.85
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% from training to measure accuracy."""
    docs = read_corpus(spark, data_dir).withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 5 = 0")
    )
    model = language.train(docs.filter("NOT held_out"))
    return language.predict_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose ID is a multiple of 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped for occurring in ten or more documents, with a digest of the cleaned text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    cleaned = drop_repeated_lines(
        docs, min_documents=BOILERPLATE_MIN_DOCUMENTS, keep_first=False
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )
