"""Find word pairs at edit distance 1 using vectorised comparisons of padded code point matrices.

Two distinct words differ by a single code point insertion, deletion or substitution if and only if the lengths of
their common prefix and common suffix sum to at least the longer word's length minus one. Both lengths are computed by
comparing matrices: one holds the words forwards and the other holds them reversed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from droveway.llm.batches import sizes_to_offsets

NEAR_WORDS_SCHEMA = "word string, n_near bigint, best string, best_n bigint"

# Maximum code point comparisons per tile, except that a tile always covers at least one word against its block.
_TILE_CODE_POINTS = 2**22
_PADDING = -1


def near_words(blocks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """For each word with matches at edit distance 1 in its block, yield their number and the first with its count.

    A block's ``members`` each hold a ``word`` of ``longest`` or ``longest - 1`` code points and its count ``n``. The
    block only covers pairs that include a full-length word and first differ at a position in ``[start, end)``.
    """
    members = blocks["members"].flatten()
    words = members.field("word")
    counts = members.field("n")
    code_points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<i4")
    word_offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
    sizes = pc.list_value_length(blocks["members"]).to_numpy()
    block_offsets = sizes_to_offsets(sizes)
    max_lengths, starts, ends = (
        blocks[name].to_numpy() for name in ("longest", "start", "end")
    )

    # Batch blocks of the same shape together, since most blocks are tiny.
    for width, size in np.unique(
        np.column_stack([max_lengths, sizes]), axis=0
    ).tolist():
        same_shape_blocks = np.flatnonzero((max_lengths == width) & (sizes == size))
        for chunk in _slices(
            same_shape_blocks, _TILE_CODE_POINTS // (size * size * width)
        ):
            word_ids = block_offsets[chunk, None] + np.arange(size)
            forward, backward = _matrices(
                code_points, word_offsets[word_ids], word_offsets[word_ids + 1], width
            )
            for rows in _slices(np.arange(size), _TILE_CODE_POINTS // (size * width)):
                is_match = _single_edits(
                    forward, backward, rows, starts[chunk], ends[chunk]
                )
                block, row = np.nonzero(is_match.any(axis=2))
                matches = is_match[block, row]
                best_ids = word_ids[block, matches.argmax(axis=1)]
                yield pa.record_batch(
                    {
                        "word": words.take(word_ids[block, rows[row]]),
                        "n_near": matches.sum(axis=1),
                        "best": words.take(best_ids),
                        "best_n": counts.take(best_ids),
                    }
                )


def _slices(values: np.ndarray, size: int) -> list[np.ndarray]:
    return np.split(values, range(max(size, 1), len(values), max(size, 1)))


def _matrices(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return forward and reversed code point matrices, indexed by (block, word, column) and padded to ``width``."""
    starts, ends, columns = starts[..., None], ends[..., None], np.arange(width)
    in_bounds = columns < ends - starts
    return [
        np.where(in_bounds, code_points.take(indices, mode="clip"), _PADDING)
        for indices in (starts + columns, ends - 1 - columns)
    ]


def _single_edits(
    forward: np.ndarray,
    backward: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
):
    """Return a mask, indexed by (block, selected row, word), of the single-edit pairs that each block covers."""
    _, size, width = forward.shape
    prefix_len, suffix_len = (
        (matrix[:, rows, None] != matrix[:, None]).argmax(axis=3)
        for matrix in (forward, backward)
    )
    is_full_length = forward[..., -1] != _PADDING
    return (
        (prefix_len + suffix_len >= width - 1)
        & (is_full_length[:, rows, None] | is_full_length[:, None])
        & (rows[:, None] != np.arange(size))
        & (prefix_len >= starts[:, None, None])
        & (prefix_len < ends[:, None, None])
    )
