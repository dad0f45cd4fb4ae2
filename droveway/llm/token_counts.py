"""Vectorized token counting for BPE tokenizers.

Each task stores the distinct pre-tokens of a batch of texts as one ragged array of symbols. Each iteration applies
every pre-token's lowest-ranked merge in a few array operations. A pre-token with no applicable merge is finished, and
its symbol count is its token count. No token IDs are output and no shuffle is needed. The text is processed by the
tokenizer's own normalizer and pre-tokenizer, so counts match the ``tokenizers`` library for any script.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from droveway.llm.batches import (
    Words,
    sizes_to_offsets,
    split_words,
    text_ranges,
    use_small_batches,
)
from droveway.llm.expressions import text_or_empty

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 64


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, text: Column | str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count under a byte-level BPE ``tokenizer.json``.

    No BOS or EOS token is added, and texts are never truncated. A special token that appears in the text counts as
    one token. Null and empty texts have zero tokens. Rows are counted independently, including duplicates, and
    empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _validate_tokenizer(json.loads(tokenizer_json))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("bigint")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(json.loads(tokenizer_broadcast.value))
        for texts in batches:
            for row_slice in text_ranges(texts):
                yield pa.array(counter.count(texts[row_slice]))

    use_small_batches(docs.sparkSession)
    return docs.withColumn("n_tokens", n_tokens(text_or_empty(text)))


class MergeTable:
    """Lookup table of BPE merges, built from (left, right, merged) symbol rows in rank order."""

    def __init__(self, merges: np.ndarray):
        pairs = merges[:, 0] << 32 | merges[:, 1]
        self._results = merges[:, 2]
        self._no_merge = len(merges)
        self._ranks = np.append(np.argsort(pairs), self._no_merge)
        self._pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)

    def surviving_symbols(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the length of each concatenated, non-empty sequence after applying all possible merges."""
        counts, symbols = sizes.copy(), symbols.copy()
        active = np.arange(len(sizes))
        is_sequence_end = np.zeros(len(symbols), bool)
        is_sequence_end[np.cumsum(sizes) - 1] = True
        ranks = self._rank_at(np.arange(len(symbols)), symbols, is_sequence_end)
        while len(active):
            sizes = counts[active]
            starts = sizes_to_offsets(sizes)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            has_merge = min_ranks != self._no_merge
            merge_positions = _without_overlaps(
                np.flatnonzero(
                    ranks == np.repeat(np.where(has_merge, min_ranks, -1), sizes)
                )
            )

            symbols[merge_positions], is_sequence_end[merge_positions] = (
                self._results[ranks[merge_positions]],
                is_sequence_end[merge_positions + 1],
            )
            counts[active] -= np.diff(
                np.searchsorted(merge_positions, starts), append=len(merge_positions)
            )
            ranks[merge_positions] = -1
            keep_mask = np.repeat(has_merge, sizes)
            keep_mask[merge_positions + 1] = False
            active = active[has_merge]
            symbols = symbols[keep_mask]
            is_sequence_end = is_sequence_end[keep_mask]
            ranks = ranks[keep_mask]

            merged = np.flatnonzero(ranks < 0)
            changed = np.concatenate([merged, merged[merged > 0] - 1])
            ranks[changed] = self._rank_at(changed, symbols, is_sequence_end)
        return counts

    def _rank_at(
        self, positions: np.ndarray, symbols: np.ndarray, is_sequence_end: np.ndarray
    ) -> np.ndarray:
        pairs = symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            (self._pairs[indices] == pairs) & ~is_sequence_end[positions],
            self._ranks[indices],
            self._no_merge,
        )


def _without_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third, etc. of each run of consecutive positions so merges do not overlap, as in "aaaa"."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


class _TokenCounter:
    """Per-task token counter with a bounded cache of counts for short words."""

    def __init__(self, tokenizer_config: dict):
        model = tokenizer_config["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            [vocabulary[part] for part in (left, right, left + right)]
            for left, right in _parse_merges(model)
        ]
        self._table = MergeTable(np.array(merges, np.int64).reshape(-1, 3))

        alphabet = [token for token in vocabulary if len(token) == 1]
        code_points = [ord(char) for char in alphabet]
        self._inner_symbol, self._last_symbol = np.zeros(
            (2, max(code_points) + 1), np.int64
        )
        self._inner_symbol[code_points] = [vocabulary[char] for char in alphabet]
        self._last_symbol[code_points] = [
            vocabulary[char + suffix] for char in alphabet
        ]

        empty_model_config = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        preprocessor = Tokenizer.from_str(
            json.dumps(tokenizer_config | empty_model_config)
        )
        self._normalise = (
            preprocessor.normalizer.normalize_str
            if preprocessor.normalizer is not None
            else str
        )
        self._pre_tokenize = preprocessor.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in tokenizer_config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._split_at_specials = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        ).split
        drops_whitespace = not self._pre_tokenize(self._normalise(" \t\n\v\f\r"))
        self._by_word = drops_whitespace and all(
            token.split() == [token] for token in special_tokens
        )
        self._known: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count. If the tokenizer drops whitespace, each distinct word is tokenized once."""
        row_indices = np.arange(len(texts))
        words = (
            split_words(texts)
            if self._by_word
            else Words(texts.to_pylist(), row_indices, row_indices)
        )
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        counts = np.array(
            [self._known.get(word, -1) for word in words.distinct], np.int64
        )
        uncached_words = [words.distinct[i] for i in np.flatnonzero(counts < 0)]
        counts[counts < 0] = new_counts = self._count_strings(uncached_words)
        self._known.update(
            (word, n)
            for word, n in zip(uncached_words, new_counts.tolist())
            if len(word) <= _MAX_CACHED_WORD_LENGTH
        )
        return np.bincount(words.rows, counts[words.codes], len(texts)).astype(np.int64)

    def _count_strings(self, strings: list[str]) -> np.ndarray:
        special_token_counts = []
        string_indices = []
        codes = []
        pre_token_to_code = {}
        for string_index, string in enumerate(strings):
            parts = self._split_at_specials(string)
            special_token_counts.append(len(parts) - 1)
            for part in parts:
                for pre_token, _ in self._pre_tokenize(self._normalise(part)):
                    string_indices.append(string_index)
                    codes.append(
                        pre_token_to_code.setdefault(pre_token, len(pre_token_to_code))
                    )
        sizes = np.array([len(pre_token) for pre_token in pre_token_to_code], np.int64)
        code_points = np.frombuffer(
            "".join(pre_token_to_code).encode("utf-32-le"), "<u4"
        )
        symbols = self._inner_symbol[code_points]
        last_positions = np.cumsum(sizes) - 1
        symbols[last_positions] = self._last_symbol[code_points[last_positions]]
        counts = np.array(special_token_counts, np.int64)
        np.add.at(
            counts,
            np.array(string_indices, np.int64),
            self._table.surviving_symbols(symbols, sizes)[codes],
        )
        return counts


def _parse_merges(model: dict) -> list[list[str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


def _validate_tokenizer(tokenizer_config: dict) -> None:
    model = tokenizer_config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    is_byte_level = "ByteLevel" in json.dumps(tokenizer_config["pre_tokenizer"])
    if (
        "merges" not in model
        or not is_byte_level
        or any(model.get(option) for option in unsupported_options)
    ):
        raise ValueError(
            f"The tokenizer must be byte-level BPE without {', '.join(unsupported_options)}."
        )
    if any(
        token[flag]
        for token in tokenizer_config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ):
        raise ValueError("Added tokens must match as plain strings.")
    # Applying a merge at all positions at once is correct only if its result is not an input to a lower-ranked merge.
    merges = _parse_merges(model)
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    if any(
        rank_by_token.get(part, -1) > rank
        for rank, pair in enumerate(merges)
        for part in pair
    ):
        raise ValueError("Every merge must come after the merges that make its parts.")
