"""Find the runs (maximal repetitions) of a sequence from its adjacent or overlapping maximal pairs.

A maximal pair is two occurrences of a substring whose preceding symbols differ and whose following symbols differ. If
they are ``q`` apart and the substring has at least ``q`` symbols, they form a run of period ``q`` that cannot be
extended. Pairs are enumerated bottom-up in the LCP-interval tree (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix
trees with enhanced suffix arrays", 2004): suffixes in different children of an interval are right-maximal, and those
in different class lists are left-maximal. Only adjacent or overlapping pairs are searched, so ``n`` symbols take
``n log n`` steps even when they contain ``n * n`` maximal pairs.
"""

from bisect import bisect, insort
from collections.abc import Iterable, Iterator

import numpy as np

from droveway.llm.batches import sizes_to_offsets, find_true_runs


def find_periodic_runs(
    symbols: np.ndarray, min_length: int
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for each run of at least two periods and ``min_length`` symbols.

    Symbols must be non-negative and end with a unique sentinel. Runs are sorted by start, then by period.
    """
    if len(symbols) <= max(min_length, 2):
        return []
    order = sorted_suffixes(symbols)
    lcp = common_prefixes(symbols, order)
    left_symbols = symbols[order - 1]
    # Each occurrence covers at least half of its run, and an interval with a single class list has no maximal pair.
    firsts, ends = find_true_runs(2 * lcp >= max(min_length, 2))
    class_changes = sizes_to_offsets(left_symbols != np.roll(left_symbols, 1))
    is_left_diverse = class_changes[ends] > class_changes[firsts]

    periods: dict[tuple[int, int], int] = {}
    for first, end in zip(
        firsts[is_left_diverse].tolist(), ends[is_left_diverse].tolist()
    ):
        leaves = zip(
            order[first - 1 : end].tolist(),
            left_symbols[first - 1 : end].tolist(),
            [*lcp[first:end].tolist(), 0],
        )
        for start, distance, depth in _touching_pairs(leaves):
            # Multiples of the smallest period produce the same span, so keep only the smallest.
            if (length := distance + depth) >= min_length and distance < periods.get(
                (start, length), length
            ):
                periods[start, length] = distance
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Suffixes with a final rank are skipped in later iterations."""
    count = len(symbols)
    order = np.arange(count)
    rank = np.empty(count, np.int64)
    active_slots = np.arange(count)
    keys = symbols
    prefix_length = 1
    while len(active_slots):
        sort_indices = np.argsort(keys)
        order[active_slots] = suffixes = order[active_slots[sort_indices]]
        is_group_start = np.diff(keys[sort_indices], prepend=-1) != 0
        rank[suffixes] = np.maximum.accumulate(active_slots * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        active_slots = active_slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * count + rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return order


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in the suffix array ``order``.

    If both have the same preceding symbol, the match ends where the previous position's match ends. Only the remaining
    suffixes are compared (Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array", 2009).
    """
    predecessors = np.empty_like(order)
    match_ends = np.zeros_like(order)
    predecessors[order] = np.roll(order, 1)
    pending = np.flatnonzero(np.roll(symbols, 1) != symbols[predecessors - 1])
    matched, width = 0, 1
    while len(pending):
        window = np.arange(matched, matched + width)
        current, previous = (
            symbols.take(start[:, None] + window, mode="clip")
            for start in (pending, predecessors[pending])
        )
        mismatches = current != previous
        has_mismatch = mismatches.any(axis=1)
        match_ends[pending[has_mismatch]] = (
            pending[has_mismatch] + matched + mismatches[has_mismatch].argmax(axis=1)
        )
        pending, matched = pending[~has_mismatch], matched + width
        width = min(2 * width, len(symbols) // max(len(pending), 1))
    return np.maximum(np.maximum.accumulate(match_ends)[order] - order, 0)


def _touching_pairs(
    leaves: Iterable[tuple[int, int, int]],
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, distance, length) for maximal pairs with distance <= length, always including the nearest pairs.

    Each leaf is a suffix's position, its left symbol, and its LCP length with the next leaf.
    """
    open_intervals: list[tuple[int, _ClassLists]] = []
    for position, left_symbol, lcp in leaves:
        child = _ClassLists(position, left_symbol)
        while open_intervals and open_intervals[-1][0] >= lcp:
            depth, sibling = open_intervals.pop()
            smaller, child = (
                (child, sibling) if child.size < sibling.size else (sibling, child)
            )
            yield from child.absorb(smaller, depth)
        open_intervals.append((lcp, child))


class _ClassLists:
    """The positions of an LCP interval, bucketed into fixed-width pages of the text, with a sorted list per left symbol.

    The page width is more than half the interval's depth and at most that depth. Occurrences within such a short span
    are evenly spaced, so a page has at most two lists, and all positions that pair with a given one lie in five pages.
    """

    __slots__ = ("size", "_page_bits", "_pages")

    def __init__(self, position: int, left_symbol: int):
        self.size = 1
        self._page_bits = 0
        self._pages = {position: {left_symbol: [position]}}

    def absorb(self, other: "_ClassLists", depth: int) -> list[tuple[int, int, int]]:
        """Merge in another child of an interval of the given depth, and return the maximal pairs between the two."""
        if (page_bits := depth.bit_length() - 1) != self._page_bits:
            members, self._page_bits, self._pages = self._members(), page_bits, {}
            self._file(members)
        new_members = other._members()
        pairs = [
            (min(position, neighbour), abs(position - neighbour), depth)
            for position, left_symbol in new_members
            for neighbour in self._partners(position, left_symbol, depth)
        ]
        self._file(new_members)
        self.size += other.size
        return pairs

    def _partners(
        self, position: int, excluded_symbol: int, max_distance: int
    ) -> Iterator[int]:
        """Yield the nearest positions within ``max_distance`` in other class lists. Farther ones are at period multiples."""
        for page in range(
            (position - max_distance) >> self._page_bits,
            ((position + max_distance) >> self._page_bits) + 1,
        ):
            for left_symbol, positions in self._pages.get(page, {}).items():
                if left_symbol != excluded_symbol:
                    index = bisect(positions, position)
                    yield from (
                        pos
                        for pos in positions[max(index - 1, 0) : index + 1]
                        if abs(pos - position) <= max_distance
                    )

    def _members(self) -> list[tuple[int, int]]:
        return [
            (pos, left_symbol)
            for lists in self._pages.values()
            for left_symbol, positions in lists.items()
            for pos in positions
        ]

    def _file(self, members: list[tuple[int, int]]) -> None:
        for position, left_symbol in members:
            insort(
                self._pages.setdefault(position >> self._page_bits, {}).setdefault(
                    left_symbol, []
                ),
                position,
            )
