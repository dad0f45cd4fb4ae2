import hashlib

import pytest
import regex
import tiktoken

from droveway.llm import byte_bpe, queries
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    random_text,
)
from tests.support import assert_rows, read_rows

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(queries.resolve_tokenizer_path(queries.RANKS_FILE))


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, ranks):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 400_000),
        random_text(2, 5_000).replace(" ", ""),
    ]
    docs = documents(
        spark, texts, token_ids=["old"] * len(texts), decoded=[1] * len(texts)
    )
    result = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    assert result.columns == ["doc_id", "text", "token_ids", "decoded"]
    encoder = make_tiktoken_encoder(ranks)
    for row, text in zip(collect_sorted_by_id(result), texts, strict=True):
        assert row.token_ids == encoder.encode_ordinary(text or "")
        assert row.decoded == (text or "").encode()


def test_pre_tokenization_matches_tiktoken_for_all_letters_and_digits(spark, ranks):
    characters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    # After a letter or digit, "'s" is one token; after any other symbol, the apostrophe is grouped with that symbol.
    texts = [f"{character}'s  1" for character in characters]
    encoder = make_tiktoken_encoder(ranks)
    rows = byte_bpe.encode(documents(spark, texts), ranks).toArrow().to_pylist()
    assert len(rows) == len(texts)
    assert [
        row["text"]
        for row in rows
        if row["token_ids"] != encoder.encode_ordinary(row["text"])
    ] == []


def test_token_unreachable_by_merges_is_used_for_exact_pre_token_match(spark):
    ranks = SINGLE_BYTE_RANKS | {b"xyz": 300, b"aa": 301}
    rows = collect_sorted_by_id(
        byte_bpe.encode(documents(spark, ["xyz", "xyzw", "aaa"]), ranks)
    )
    assert [row.token_ids for row in rows] == [[300], list(b"xyzw"), [301, ord("a")]]


def test_decode_returns_null_for_invalid_token_ids(spark):
    token_id_lists = [[104, 105], [], None, [104, None], [999], [-1], [0xC3]]
    docs = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id bigint, token_ids array<int>"
    ).coalesce(1)
    decoded = [
        row.decoded
        for row in collect_sorted_by_id(byte_bpe.decode(docs, SINGLE_BYTE_RANKS))
    ]
    assert decoded == [b"hi", b"", None, None, None, None, b"\xc3"]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, ranks):
    assert (
        byte_bpe.decode(byte_bpe.encode(documents(spark, []), ranks), ranks).collect()
        == []
    )
    with pytest.raises(ValueError, match="every byte"):
        byte_bpe.encode(documents(spark, []), {b"a": 0})


def test_token_round_trip_digests_match_tiktoken(spark, data_dir, ranks):
    encoder = make_tiktoken_encoder(ranks)
    expected = []
    for row in read_rows(data_dir, "documents"):
        text = row["text"] or ""
        token_ids = encoder.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert_rows(queries.token_round_trip(spark, data_dir), expected)
