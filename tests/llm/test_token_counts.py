import json

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from droveway.llm import queries
from droveway.llm.token_counts import MergeTable, count_tokens
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    random_text,
)
from tests.support import assert_rows, read_rows

MERGES = [
    (0, 0, 3),
    (1, 0, 4),
    (3, 3, 5),
    (0, 1, 6),
    (3, 0, 7),
    (4, 2, 8),
    (6, 6, 9),
    (2, 5, 10),
]


def library_counts(tokenizer_file: str, texts: list) -> list[int]:
    tokenizer = Tokenizer.from_file(str(queries.resolve_tokenizer_path(tokenizer_file)))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def naive_bpe_token_count(symbols: list[int]) -> int:
    merge_ranks = {(left, right): rank for rank, (left, right, _) in enumerate(MERGES)}
    while candidates := [
        (merge_ranks[pair], pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in merge_ranks
    ]:
        rank, pos = min(candidates)
        symbols = [*symbols[:pos], MERGES[rank][2], *symbols[pos + 2 :]]
    return len(symbols)


@given(st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=30)))
def test_vectorized_merges_match_sequential_merges(sequences):
    symbols = np.array(sum(sequences, []), np.int64)
    lengths = np.array([len(sequence) for sequence in sequences], np.int64)
    counts = MergeTable(np.array(MERGES)).surviving_symbols(symbols, lengths)
    assert counts.tolist() == [
        naive_bpe_token_count(sequence) for sequence in sequences
    ]


@pytest.mark.parametrize("name", [queries.COUNT_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_counts_match_reference_tokenizer_for_edge_case_and_long_texts(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 60_000),
        random_text(2, 3_000).replace(" ", ""),
    ]
    result = count_tokens(
        documents(spark, texts, n_tokens=["old"] * len(texts)),
        queries.resolve_tokenizer_path(name),
    )
    assert [row.n_tokens for row in collect_sorted_by_id(result)] == library_counts(
        name, texts
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_null_or_empty_texts(spark, texts):
    result = count_tokens(
        documents(spark, texts),
        queries.resolve_tokenizer_path(queries.COUNT_TOKENIZER_FILE),
    )
    assert [row.n_tokens for row in result.collect()] == [0] * len(texts)


def test_rejects_out_of_order_merges(spark, tmp_path):
    tokenizer_config = {
        "pre_tokenizer": {"type": "ByteLevel"},
        "added_tokens": [],
        "model": {"merges": ["ab c", "a b"]},
    }
    (tmp_path / "tokenizer.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="must come after"):
        count_tokens(documents(spark, []), tmp_path / "tokenizer.json")


def test_token_counts_query(spark, data_dir):
    rows = read_rows(data_dir, "documents")
    counts = library_counts(queries.COUNT_TOKENIZER_FILE, [row["text"] for row in rows])
    expected = [
        (row["doc_id"], len((row["text"] or "").encode()), n, n > 2048)
        for row, n in zip(rows, counts)
    ]
    assert_rows(queries.token_counts(spark, data_dir), expected)
