"""Word shingles and SuperMinHash signatures, computed for a batch of texts at a time.

In SuperMinHash (Ertl, 2017), each element generates a random permutation of the signature slots and a candidate value
``j + u`` for the ``j``-th slot of that permutation, with ``u`` uniform in [0, 1). Each slot keeps its minimum. As in
MinHash, two signatures match in a slot with probability equal to the Jaccard similarity, but one element rarely
supplies the minimum for several slots, which lowers the variance. Once every slot is filled, later steps cannot lower
any of them, so most texts terminate after a few steps.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from droveway.llm.batches import (
    sizes_to_offsets,
    row_ranges,
    splitmix64,
    split_words,
    expand_ranges,
)

SIGNATURE_SLOTS = 128

_FRACTION_BITS = np.uint64(56)
_EMPTY_SLOT = np.iinfo(np.uint64).max
# Each element's permutation takes one byte per slot, so process elements in blocks to bound memory use.
_BLOCK_ELEMENTS = 2**17


class ShingleSets(NamedTuple):
    """The distinct 64-bit shingle hashes of a batch of texts, with ``sizes[i]`` sorted values for text ``i``."""

    values: np.ndarray
    sizes: np.ndarray

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Identical sets have identical digests."""
        return [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(self.values, np.cumsum(self.sizes)[:-1])
        ]


def shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Build the word shingle sets of one or more texts after lowercasing ASCII letters.

    A text with fewer than ``shingle_words`` words produces one shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = np.array(
        [xxhash.xxh3_64_intdigest(word.encode()) for word in words.distinct], np.uint64
    )[words.codes]
    word_counts = np.bincount(words.rows, minlength=len(texts))
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    shingle_starts = expand_ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)
    available_words = np.repeat(word_counts, shingle_counts)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for i in range(shingle_words):
        shingles = splitmix64(
            shingles
            + word_hashes.take(shingle_starts + i, mode="clip") * (i < available_words)
        )

    offsets = sizes_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    is_distinct = np.ones(len(shingles), bool)
    is_distinct[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return ShingleSets(
        shingles[is_distinct],
        np.bincount(text_indices[is_distinct], minlength=len(texts)),
    )


def signatures(sets: ShingleSets) -> np.ndarray:
    """Return one signature per set, as a row of ``SIGNATURE_SLOTS`` fixed-point values."""
    signatures = np.full((len(sets.sizes), SIGNATURE_SLOTS), _EMPTY_SLOT, np.uint64)
    set_indices = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    for block in row_ranges(np.ones(len(set_indices), np.int64), _BLOCK_ELEMENTS):
        _make_offers(sets.values[block], set_indices[block], signatures)
    return signatures


def band_keys(signatures: np.ndarray, band_slots: int) -> np.ndarray:
    """Return an LSH key for each complete band of each signature. Different bands produce different keys."""
    num_bands = SIGNATURE_SLOTS // band_slots
    keys = splitmix64(np.arange(num_bands, dtype=np.uint64))
    for i in range(band_slots):
        keys = splitmix64(keys + signatures[:, i : num_bands * band_slots : band_slots])
    return keys.view(np.int64)


def choose_band_size(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band size whose false negative rate at ``similarity`` is at most ``miss_rate``."""
    band_sizes = range(1, SIGNATURE_SLOTS + 1)
    return max(
        (
            n
            for n in band_sizes
            if (1 - similarity**n) ** (SIGNATURE_SLOTS // n) <= miss_rate
        ),
        default=1,
    )


def _make_offers(
    elements: np.ndarray, set_indices: np.ndarray, signatures: np.ndarray
) -> None:
    """Update the slot minimums in place. Step ``j`` draws position ``j`` of every permutation using Fisher-Yates."""
    permutations = np.tile(np.arange(SIGNATURE_SLOTS, dtype=np.uint8), len(elements))
    base_offsets = np.arange(len(elements)) * SIGNATURE_SLOTS
    active_sets = np.arange(set_indices[0], set_indices[-1] + 1)
    is_active = np.ones(len(signatures), bool)
    for step in range(SIGNATURE_SLOTS):
        random_bits = splitmix64(elements)
        elements = splitmix64(random_bits)
        swap_offsets = (random_bits >> np.uint64(32)) * np.uint64(
            SIGNATURE_SLOTS - step
        ) >> np.uint64(32)
        swap_indices = base_offsets + step + swap_offsets.view(np.int64)
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[base_offsets + step]
        candidates = np.uint64(step) << _FRACTION_BITS | elements >> (
            np.uint64(64) - _FRACTION_BITS
        )
        np.minimum.at(
            signatures.reshape(-1), set_indices * SIGNATURE_SLOTS + slots, candidates
        )

        is_active[active_sets] = (
            signatures[active_sets].max(axis=1) >> _FRACTION_BITS > step
        )
        active_sets = active_sets[is_active[active_sets]]
        element_mask = is_active[set_indices]
        elements = elements[element_mask]
        set_indices = set_indices[element_mask]
        base_offsets = base_offsets[element_mask]
        if not len(elements):
            return
