"""Minimizer-based text segmentation: identical byte windows always fall in segments with identical anchors.

A window's anchor is its minimizer (Roberts et al., 2004): the half-length substring with the smallest hash, taking
the leftmost on ties. It depends only on the window's bytes. A segment is a run of consecutive windows that share
the same anchor position; on average, a new segment starts every quarter of a window length.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from droveway.llm.batches import sizes_to_offsets, splitmix64

# Text is hashed in buffers smaller than twice this size so that they fit in the CPU cache.
_CHUNK_BYTES = 2**15
_POSITION_MASK = np.uint64(2 * _CHUNK_BYTES - 1)
_HASH_BASE = 0x9E3779B97F4A7C15

MAX_WINDOW = _CHUNK_BYTES // 2


class TextChunk(NamedTuple):
    """A byte slice of the text in batch row ``row``, starting at ``offset``."""

    row: int
    offset: int
    data: bytes


class Segments(NamedTuple):
    """The segments of ``buffer``, stored as parallel arrays.

    Segment ``i`` contains ``windows[i]`` windows, starting at byte ``first[i]`` of the text in ``row[i]``. Within the
    buffer, the segment starts at ``start[i]`` and its anchor at ``anchor_start[i]``. ``anchor[i]`` is the anchor's hash.
    """

    buffer: bytes
    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    anchor_start: np.ndarray


def anchor_length(window: int) -> int:
    """Return the anchor length in bytes for the given window length."""
    return (window + 1) // 2


class Segmenter:
    """Splits texts into segments for a given window length."""

    def __init__(self, window: int):
        self._window = window
        self._anchor = anchor_length(window)
        self._byte_values = splitmix64(np.arange(256, dtype=np.uint64))
        self._powers = np.cumprod(np.full(2 * _CHUNK_BYTES, _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(2 * _CHUNK_BYTES, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def cut(self, chunks: Iterable[TextChunk]) -> Iterator[Segments]:
        """Yield segments that cover every window of every chunk exactly once."""
        pending, pending_bytes = [], 0
        for row, offset, data in chunks:
            for start in range(
                0, len(data) - self._window + 1, _CHUNK_BYTES - self._window + 1
            ):
                pending.append(
                    TextChunk(row, offset + start, data[start : start + _CHUNK_BYTES])
                )
                pending_bytes += len(pending[-1].data)
                if pending_bytes >= _CHUNK_BYTES:
                    yield self._cut_buffer(pending)
                    pending, pending_bytes = [], 0
        if pending:
            yield self._cut_buffer(pending)

    def _cut_buffer(self, chunks: list[TextChunk]) -> Segments:
        rows, offsets, chunk_data = zip(*chunks)
        buffer = b"".join(chunk_data)
        boundaries = sizes_to_offsets([len(data) for data in chunk_data])
        hashes = self._substring_hashes(buffer)
        sort_keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        minimizer_positions = (
            _sliding_minimum(sort_keys, self._window - self._anchor + 1)
            & _POSITION_MASK
        ).view(np.int64)
        for boundary in boundaries[1:-1]:
            minimizer_positions[boundary - self._window + 1 : boundary] = -1

        starts = np.flatnonzero(
            np.append(True, minimizer_positions[1:] != minimizer_positions[:-1])
        )
        within_chunk = minimizer_positions[starts] >= 0
        starts, window_counts = (
            starts[within_chunk],
            np.diff(starts, append=len(minimizer_positions))[within_chunk],
        )
        chunk_indices = np.searchsorted(boundaries, starts, side="right") - 1
        text_offsets = (
            np.take(offsets, chunk_indices) + starts - boundaries[chunk_indices]
        )
        anchor_starts = minimizer_positions[starts]
        return Segments(
            buffer,
            np.take(rows, chunk_indices),
            text_offsets,
            window_counts,
            hashes[anchor_starts].view(np.int64),
            starts,
            anchor_starts,
        )

    def _substring_hashes(self, buffer: bytes) -> np.ndarray:
        """Compute the polynomial rolling hash of every anchor-length substring."""
        prefix_sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum(
            self._byte_values.take(np.frombuffer(buffer, np.uint8))
            * self._powers[: len(buffer)],
            out=prefix_sums[1:],
        )
        shifted_hashes = prefix_sums[self._anchor :] - prefix_sums[: -self._anchor]
        return shifted_hashes * self._inverse_powers[: len(shifted_hashes)]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
