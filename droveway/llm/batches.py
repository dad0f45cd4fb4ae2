"""Utilities for processing Arrow batches of text within a task using bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 2**21

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at twice ``SLICE_BYTES``, unless the session already sets a limit.

    With the default of 64 MB, the JVM and Python copies of a batch take several hundred megabytes per task.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 2 * SLICE_BYTES)


def row_ranges(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive row slices, each with a total size below ``limit`` when its last row is excluded."""
    row_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    slice_starts = np.flatnonzero(np.diff(row_offsets // limit, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(sizes)]))


def text_ranges(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``limit`` bytes each. Texts must be non-null, and a longer text is never split."""
    return row_ranges(pc.binary_length(texts).to_numpy(), limit)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each consecutive sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def to_list_array(values, sizes) -> pa.ListArray:
    """Group flat values into lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words(NamedTuple):
    """Dictionary-encoded words in text order: word ``i`` is ``distinct[codes[i]]`` and belongs to text ``rows[i]``."""

    distinct: list[str]
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and dictionary-encode, so expensive work runs only once per distinct word."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    rows = pc.list_parent_indices(word_lists).to_numpy()
    return Words(
        encoded.dictionary.to_pylist(),
        encoded.indices.to_numpy()[is_non_empty],
        rows[is_non_empty],
    )


class BoundedCache(dict):
    """Memoises a function of strings, evicting all entries once their estimated size exceeds ``limit_bytes``."""

    _ENTRY_BYTES = 200

    def __init__(self, compute: Callable[[str], bytes], limit_bytes: int = 2**26):
        super().__init__()
        self._compute = compute
        self._limit = limit_bytes
        self._used = 0

    def __missing__(self, key: str) -> bytes:
        if self._used > self._limit:
            self.clear()
            self._used = 0
        value = self[key] = self._compute(key)
        self._used += self._ENTRY_BYTES + len(key) + len(value)
        return value
