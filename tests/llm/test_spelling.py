import random
import re
from collections import Counter

import pytest

from droveway.llm import spelling
from droveway.llm.spelling import group_variants, word_occurrences
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows


def occurrences(spark, counts: dict):
    return documents(spark, list(Counter(counts).elements())).toDF("n", "word")


def test_resolves_canonical_forms_ties_and_transitive_variants(spark):
    counts = {
        "house": 24,
        "mouse": 24,
        "louse": 12,
        "loose": 6,
        "loosen": 3,
        "houses": 13,
        "hose": 99,
        "horse": 2,
    }
    expected = [
        ("house", None, "house", 24, 3, None),
        ("mouse", None, "mouse", 24, 2, None),
        ("houses", None, "houses", 13, 1, None),
        ("louse", "house", "house", 12, 3, 24),
        ("loose", "louse", "house", 6, 2, 12),
        ("loosen", "loose", "house", 3, 1, 6),
        ("huose", None, "huose", 3, 0, None),
    ]
    assert_rows(
        group_variants(occurrences(spark, counts | {"huose": 3, None: 5, "": 5})),
        expected,
    )


@pytest.mark.parametrize("block_words", [2, 10_000])
def test_dense_vocabulary_matches_brute_force_regardless_of_block_size(
    spark, block_words
):
    rng = random.Random(1)
    counts = {
        "".join(rng.choices("aé😀", k=rng.randint(1, 8))): 2 ** rng.randrange(6)
        for _ in range(3000)
    }
    result = group_variants(
        occurrences(spark, counts), min_length=1, min_count=1, block_words=block_words
    )
    assert_rows(result, plain.spelling_variants(counts, 1, 1))


def test_block_size_is_bounded_for_words_with_common_prefix_and_suffix(spark):
    words = spark.range(1000, 5000).selectExpr(
        "concat('samebeginning', id, 'sameend') AS word", "3L AS n"
    )
    block_stats = (
        spelling._blocks(words, 64)
        .selectExpr("max(size(members))", "sum(pow(size(members), 2))")
        .first()
    )
    assert block_stats[0] <= 64 and block_stats[1] < 100 * 4000


def test_long_words_are_not_truncated(spark):
    long_word = "ab" * 600_000
    counts = {
        long_word: 6,
        long_word[:-1]: 3,
        f"{long_word[:700_000]}c{long_word[700_001:]}": 3,
        f"cc{long_word[2:]}": 3,
    }
    result = group_variants(occurrences(spark, counts)).selectExpr(
        "length(word)", "n", "n_near", "form_n"
    )
    assert_rows(
        result,
        [
            (1_200_000, 6, 2, None),
            (1_199_999, 3, 1, 6),
            (1_200_000, 3, 1, 6),
            (1_200_000, 3, 0, None),
        ],
    )


def test_handles_edge_case_texts_duplicate_rows_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, "École ÉCOLE école, 2×3 can't"]
    docs = documents(spark, texts, [None] * len(texts), word=["clash"] * len(texts))
    word_counts = Counter(
        word.encode().lower().decode()
        for text in texts
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    assert (
        word_counts["École"] == 2
        and Counter(row.word for row in word_occurrences(docs).collect()) == word_counts
    )
    assert_rows(
        group_variants(word_occurrences(docs), 1, 1),
        plain.spelling_variants(word_counts, 1, 1),
    )
    assert group_variants(word_occurrences(docs.limit(0))).isEmpty()
    with pytest.raises(ValueError, match="circle"):
        group_variants(docs, dominance=1)
