import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from droveway.llm import maximal_pairs
from droveway.llm.expressions import WORD_PATTERN
from droveway.llm.periodic_runs import find_runs, summarize_runs
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    random_text,
)

PERIODIC_SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(1, 3), max_size=7), st.integers(1, 6)), max_size=6
).map(lambda parts: [symbol for unit, repeats in parts for symbol in unit * repeats])


def runs_in(symbols: list[int], min_length: int) -> list:
    return maximal_pairs.find_periodic_runs(np.array([*symbols, 0]), min_length)


def fibonacci_word(length: int) -> list[int]:
    previous, current = [1], [1, 2]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(1, 2), max_size=70)
    | PERIODIC_SEQUENCES
    | PERIODIC_SEQUENCES.map(lambda sequence: sequence * 2),
    st.integers(0, 14),
)
def test_runs_from_maximal_pairs_match_brute_force(symbols, min_length):
    assert runs_in(symbols, min_length) == plain.runs(symbols, min_length)


def test_finds_nested_runs_in_fibonacci_word():
    assert runs_in(fibonacci_word(1000), 12) == plain.runs(fibonacci_word(1000), 12)


@pytest.mark.parametrize(
    "make",
    [
        lambda size: [1] * size,
        lambda size: [1] * (size // 2) + [2] + [1] * (size // 2),
        lambda size: [
            symbol
            for line in range(size // 15)
            for symbol in (9 + line, *[1, 2, 3, 4, 5, 6, 7] * 2)
        ],
        fibonacci_word,
    ],
)
def test_search_count_is_subquadratic_when_maximal_pairs_are_quadratic(
    make, monkeypatch
):
    bisect_calls = []
    original_bisect = maximal_pairs.bisect
    monkeypatch.setattr(
        maximal_pairs,
        "bisect",
        lambda *args: bisect_calls.append(1) or original_bisect(*args),
    )
    runs_in(make(3000), 12)
    baseline_calls = len(bisect_calls)
    runs_in(make(12_000), 12)
    assert 0 < len(bisect_calls) - baseline_calls < 6 * baseline_calls


def test_find_runs_matches_brute_force(spark):
    phrase = random_text(1, 7) + " "
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 11,
        "x " * 12,
        "x\n" * 6,
        "x\t" * 6,
        phrase * 2,
        f"{random_text(2, 30)} {phrase * 5}end",
    ]
    texts += [
        ("no no no no no no no no no no no no yes " * 3 + "Yes ") * 2,
        "é é " * 12,
    ]
    rows = collect_sorted_by_id(find_runs(documents(spark, texts)))
    for row, text in zip(rows, texts, strict=True):
        words = re.findall(WORD_PATTERN, text or "")
        expected = plain.runs(words, 12)
        assert (row.text, row.runs, row.collapsed) == (
            text,
            expected,
            plain.collapsed(words, expected),
        )


def test_summary_reports_earliest_longest_run(spark):
    texts = ["a " * 12 + "b c d e " * 3 + "b c " + "f " * 14, None]
    periodic_row, null_row = collect_sorted_by_id(
        summarize_runs(find_runs(documents(spark, texts)))
    )
    digests = [
        hashlib.sha256(text).hexdigest()
        for text in (b"0,12,1\n12,14,4\n26,14,1\n", b"a b c d e f", b"")
    ]
    assert periodic_row == (0, 3, 12, 14, 4, 3500, *digests[:2])
    assert null_row == (1, 0, None, None, None, None, digests[2], digests[2])


def test_long_texts_are_not_truncated(spark):
    half = random_text(3, 250_000)
    rows = collect_sorted_by_id(
        find_runs(documents(spark, [f"{half} {half}", "la " * 100_000]))
    )
    assert [row.runs for row in rows] == [[(0, 500_000, 250_000)], [(0, 100_000, 1)]]
    assert [row.collapsed for row in rows] == [half, "la"]


def test_handles_duplicate_and_null_ids_column_conflicts_and_empty_input(spark):
    docs = documents(
        spark, ["x " * 12] * 3, [1, 1, None], runs=[1, 2, 3], found=["a", "b", None]
    )
    result = find_runs(docs)
    assert result.columns == [*docs.columns, "collapsed"]
    assert {(row.found, *row.runs) for row in result.collect()} == {
        (found, (0, 12, 1)) for found in ("a", "b", None)
    }
    assert summarize_runs(find_runs(docs.limit(0))).isEmpty()
