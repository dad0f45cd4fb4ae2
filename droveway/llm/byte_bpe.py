"""Byte-level BPE encoding and decoding from a file of token ranks.

The ranks are serialised as a SentencePiece BPE model. Each byte maps to one character, each token to a piece scored
by its negated rank, and normalisation is disabled. SentencePiece merges the highest-scoring adjacent pair first and
breaks ties leftmost first. This is the merge order that the ranks define, so the ids match tiktoken's.
Neither encoding nor decoding shuffles, and each task holds only the vocabulary and a few megabytes of text.
"""

import base64
import struct
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from droveway.llm.batches import (
    SLICE_BYTES,
    BoundedCache,
    to_list_array,
    row_ranges,
    text_ranges,
    use_small_batches,
)
from droveway.llm.expressions import text_or_empty

# Pre-tokens: English contractions, then letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches a code point that has no general category in Arrow's Unicode tables.
_UNASSIGNED_CHAR_PATTERN = r"[^\p{L}\p{M}\p{N}\p{P}\p{S}\p{Z}\p{C}]"

# Bytes map to the characters starting at U+0100, none of which is special to SentencePiece.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_UNKNOWN_PIECE_TYPE = 2
_BPE_MODEL_TYPE = 2


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, where each line holds a base64-encoded token and its rank."""
    fields = Path(path).read_bytes().split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    text: Column | str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add or replace the ``token_ids`` column. Each match of ``pattern`` is encoded separately.

    There are no special tokens. Null and empty texts produce an empty list, and long texts are never truncated.
    Rows are encoded independently, so duplicates are preserved and an empty input produces an empty output.
    """
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(
            f"A byte-level vocabulary needs a token for every byte; it lacks {missing}."
        )
    tokens = sorted(filter(None, ranks), key=ranks.get)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (serialise_model(tokens), [ranks[token] for token in tokens])
    )

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, piece_ranks = broadcast_model.value
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        packed_ranks = [struct.pack("<i", rank) for rank in piece_ranks]
        unknown_id = processor.unk_id()

        def encode_pre_token(pre_token: str) -> bytes:
            piece = _letters(pre_token.encode())
            # A pre-token found in the vocabulary is emitted as is, even if no merge sequence would produce it.
            exact_match_id = processor.piece_to_id(piece)
            piece_ids = (
                [exact_match_id]
                if exact_match_id != unknown_id
                else processor.encode(piece)
            )
            return b"".join([packed_ranks[piece_id] for piece_id in piece_ids])

        encode_cached = BoundedCache(encode_pre_token).__getitem__
        for texts in batches:
            for rows in text_ranges(texts):
                packed = [
                    b"".join(map(encode_cached, pre_tokens))
                    for pre_tokens in pre_tokens(texts[rows], pattern)
                ]
                yield to_list_array(
                    np.frombuffer(b"".join(packed), "<i4"),
                    [len(ids) // 4 for ids in packed],
                )

    use_small_batches(docs.sparkSession)
    return docs.withColumn("token_ids", token_ids(text_or_empty(text)))


def decode(
    docs: DataFrame, ranks: Mapping[bytes, int], token_ids: Column | str = "token_ids"
) -> DataFrame:
    """Add or replace the ``decoded`` column with the bytes that the token ids represent.

    The result is binary because a partial token sequence may end in the middle of a character. It is null if the
    list is null or contains a null or out-of-vocabulary id. An empty list decodes to empty bytes.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(dict(ranks))

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_by_rank = {rank: token for token, rank in broadcast_ranks.value.items()}
        unknown_id = max(token_by_rank) + 1
        vocabulary = pa.array(
            [token_by_rank.get(rank) for rank in range(unknown_id + 1)], pa.binary()
        )
        for id_lists in batches:
            sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            for rows in row_ranges(sizes, SLICE_BYTES // 4):
                ids = id_lists[rows].flatten().fill_null(unknown_id).to_numpy()
                tokens = vocabulary.take(
                    np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
                )
                joined = pc.binary_join(to_list_array(tokens, sizes[rows]), b"")
                yield pc.if_else(id_lists[rows].is_valid(), joined, None)

    use_small_batches(docs.sparkSession)
    return docs.withColumn("decoded", decoded(token_ids))


def pre_tokens(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> Iterator[list[str]]:
    """Yield the matches of ``pattern`` in each text, consistent with tiktoken's pre-tokenization.

    The ``regex`` package is fast, but unlike tiktoken it classifies thousands of recently added characters as letters
    or digits. The few texts that may contain one fall back to the slower ``tokenizers`` engine, which has the same
    Unicode tables as tiktoken.
    """
    find_all = regex.compile(pattern).findall
    split = pre_tokenizers.Split(
        Regex(pattern), "removed", invert=True
    ).pre_tokenize_str
    for text, needs_fallback in zip(
        texts.to_pylist(),
        pc.match_substring_regex(texts, _UNASSIGNED_CHAR_PATTERN).to_pylist(),
    ):
        yield [match for match, _ in split(text)] if needs_fallback else find_all(text)


def serialise_model(tokens: list[bytes]) -> bytes:
    """Serialise rank-ordered tokens as a SentencePiece ``ModelProto`` in which piece ``i`` is ``tokens[i]``."""
    pieces = [
        _encode_field(1, _letters(token).encode()) + _encode_field(2, float(-rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_encode_field(1, b"<unk>") + _encode_field(3, _UNKNOWN_PIECE_TYPE))
    trainer_spec = _encode_field(3, _BPE_MODEL_TYPE)
    # Fields in order: name, add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normaliser_spec = (
        _encode_field(1, b"identity")
        + _encode_field(3, False)
        + _encode_field(4, False)
        + _encode_field(5, False)
    )
    return (
        b"".join(_encode_field(1, piece) for piece in pieces)
        + _encode_field(2, trainer_spec)
        + _encode_field(3, normaliser_spec)
    )


def _letters(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
