import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from droveway.llm.order_minhash import (
    CHARACTER_PATTERN,
    fingerprint_to_hex,
    fingerprint,
    likeness,
    with_fingerprints,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    random_text,
)


def hash36(*parts: bytes) -> int:
    """Return the low 36 bits of Spark's multi-column xxhash64 as a signed integer."""
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return (value + 2**35) % 2**36 - 2**35


def chosen_tuples(
    text: str | None, k: int, tuple_size: int, tuples: int
) -> list[list[int]]:
    """Compute Order MinHash naively by sorting all k-mer occurrences for each hash function."""
    words = (text or "").encode().split()
    kmer_counts = Counter()
    occurrences = []
    for pos in range(max(len(words) - k, 0) + 1):
        kmer = hash36(*words[pos : pos + k])
        kmer_counts[kmer] += 1
        occurrences.append(
            (pos, hash36(struct.pack("<q", kmer), struct.pack("<i", kmer_counts[kmer])))
        )
    offsets = (j * 2**36 // tuples - 2**35 for j in range(tuples))
    samples = (
        sorted(occurrences, key=lambda occurrence: (occurrence[1] - offset) % 2**36)[
            :tuple_size
        ]
        for offset in offsets
    )
    return [[value for _, value in sorted(sample)] for sample in samples]


def likenesses(spark, pairs, **options) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        fingerprint("a", **options).alias("a"), fingerprint("b", **options).alias("b")
    )
    return [row[0] for row in fingerprints_df.select(likeness("a", "b")).collect()]


@pytest.mark.parametrize("k, tuple_size", [(2, 2), (1, 3)])
def test_fingerprints_match_reference_implementation(spark, k, tuple_size):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 3),
        random_text(2, 300, "ab"),
        "la " * 200,
        random_text(3, 30_000),
    ]
    docs = documents(
        spark, texts, chosen=[chosen_tuples(text, k, tuple_size, 16) for text in texts]
    )
    result = with_fingerprints(
        docs.withColumn("fingerprint", F.lit("old")),
        k=k,
        tuple_size=tuple_size,
        tuples=16,
    )
    rows = collect_sorted_by_id(
        result.withColumn(
            "expected", F.transform("chosen", lambda sample: F.hash(sample))
        ).drop("text")
    )
    assert [row.fingerprint for row in rows] == [row.expected for row in rows]
    assert rows[0].fingerprint == rows[1].fingerprint != rows[3].fingerprint


def test_similarity_decreases_with_edit_count(spark):
    words, pairs = random_text(1, 1000).split(), []
    for num_edits in (0, 20, 200, 1000):
        edit_positions = set(random.Random(num_edits).sample(range(1000), num_edits))
        pairs.append(
            (
                " ".join(words),
                " ".join(
                    f"{word}!" if pos in edit_positions else word
                    for pos, word in enumerate(words)
                ),
            )
        )
    identical, lightly_edited, heavily_edited, unrelated = likenesses(
        spark, pairs, tuples=256
    )
    assert (identical, unrelated) == (1, 0)
    # If a fraction s of the k-mers is unchanged, a sampled pair matches with probability (s / (2 - s)) ** 2.
    assert [lightly_edited, heavily_edited] == pytest.approx(
        [(s / (2 - s)) ** 2 for s in (0.98**2, 0.8**2)], abs=0.06
    )


def test_similarity_is_sensitive_to_kmer_order_and_multiplicity(spark):
    first = random_text(1, 500)
    second = random_text(2, 500)
    pairs = [(f"{first} {second}", f"{second} {first}"), (first, f"{first} " * 3)]
    swapped, tripled = likenesses(spark, pairs, tuples=256)
    assert swapped == pytest.approx(1 / 2, abs=0.12)
    assert tripled == pytest.approx(1 / 9, abs=0.08)


def test_character_kmers_compare_texts_without_spaces(spark):
    text = random_text(1, 300, "あいうえおかきくけこ").replace(" ", "")
    assert (
        likenesses(
            spark,
            [(text, text[:700] + text[701:])],
            k=8,
            token_pattern=CHARACTER_PATTERN,
        )[0]
        > 0.9
    )


def test_hex_encoding_and_empty_input(spark):
    assert (
        spark.range(1).select(fingerprint_to_hex(F.lit([1, -1]))).first()[0]
        == "00000001ffffffff"
    )
    assert with_fingerprints(documents(spark, [])).collect() == []
