"""Non-recursive suffix array construction by grouping (Baier, "Linear-time suffix sorting", CPM 2016).

The first phase groups suffixes by their longest Lyndon prefix. The second sorts each group, inducing the order from
the suffixes that follow that prefix. A group's ID is its first index in the suffix array, so comparing IDs gives the
order of the groups.
"""

from collections import defaultdict
from collections.abc import Sequence


def build_suffix_array(symbols: Sequence[int]) -> list[int]:
    """Return the start position of every suffix, in lexicographic order of the suffixes."""
    group_ids, previous_smaller = _lyndon_groups(symbols)
    return _induce_suffix_order(group_ids, previous_smaller)


def _lyndon_groups(symbols: Sequence[int]) -> tuple[list[int], list[int]]:
    """Return each position's final group ID and the position of its previous smaller suffix (-1 if none).

    Suffixes are initially grouped by first symbol, and groups are processed in descending order. By the time a group
    is processed, its prefix is a complete Lyndon word. That word is appended to the prefix of each member's previous
    smaller suffix, which then sorts after the rest of its own group and moves to a new group immediately above it.
    """
    # The empty suffix is the last entry and has group 0. Index -1 wraps to it, so it is the sentinel for leftward scans.
    num_suffixes = len(symbols) + 1
    group_ids = [0] * num_suffixes
    group_sizes = [0] * num_suffixes
    members = [None] * num_suffixes
    previous_smaller = [-1] * num_suffixes
    positions_by_symbol = defaultdict(list)
    for position, symbol in enumerate(symbols):
        positions_by_symbol[symbol].append(position)
    group_id = 1
    for _, positions in sorted(positions_by_symbol.items()):
        members[group_id], group_sizes[group_id] = positions, len(positions)
        for position in positions:
            group_ids[position] = group_id
        group_id += len(positions)

    for group_id in range(num_suffixes - 1, 0, -1):
        positions = members.pop()
        if positions is None:
            continue
        child_counts = {}
        for position in positions:
            # Skip stale entries: positions that moved to a higher group are still listed in their old one.
            if group_ids[position] == group_id:
                parent = position - 1
                while group_ids[parent] >= group_id:
                    parent = previous_smaller[parent]
                previous_smaller[position] = parent
                if parent >= 0:
                    child_counts[parent] = child_counts.get(parent, 0) + 1
        subgroups = {}
        for parent, count in child_counts.items():
            subgroups.setdefault((count, group_ids[parent]), []).append(parent)
        # Parents extended by more repetitions of the word sort higher, so split them off the top of their group first.
        for (_, old_group_id), parents in (
            sorted(subgroups.items(), reverse=True)
            if len(subgroups) > 1
            else subgroups.items()
        ):
            group_sizes[old_group_id] -= len(parents)
            new_group_id = old_group_id + group_sizes[old_group_id]
            members[new_group_id], group_sizes[new_group_id] = parents, len(parents)
            for parent in parents:
                group_ids[parent] = new_group_id
    return group_ids, previous_smaller


def _induce_suffix_order(
    group_ids: list[int], previous_smaller: list[int]
) -> list[int]:
    """Induce the suffix array by scanning the suffixes in sorted order.

    Each suffix whose Lyndon prefix ends just before the current suffix takes the next free slot in its group.
    """
    empty_suffix = len(group_ids) - 1
    order = [empty_suffix] * len(group_ids)
    next_slot = list(range(len(group_ids)))
    for suffix in order:
        position = suffix - 1
        while group_id := group_ids[position]:
            order[next_slot[group_id]] = position
            next_slot[group_id] += 1
            group_ids[position] = 0
            position = previous_smaller[position]
    return order[1:]
