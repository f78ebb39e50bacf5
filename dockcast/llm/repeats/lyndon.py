"""Linear-time, non-recursive suffix array construction using Lyndon grouping (Baier 2016).

Suffixes are initially grouped by their first symbol. Phase 1 processes the groups in descending
order. When a group is reached, all its members share the same longest Lyndon prefix. That prefix is
appended to the prefix of each member's previous smaller suffix, which moves those suffixes into new
groups. Phase 2 processes the final groups in ascending order and induces the order within each from
the suffixes already sorted.

Consecutive independent groups are processed in one vectorised step, together with the next groups
of every other text in the batch. Many short texts therefore need far fewer steps than a single
long one.
"""

from collections.abc import Sequence

import numpy as np

from dockcast.llm.arrays import expand_ranges, run_lengths, run_starts

# 256 byte values plus two smaller sentinels that delimit each text.
_ALPHABET_SIZE = 258
_INITIAL_SEARCH_DISTANCE = 16
_LOW_32_BITS_MASK = (1 << 32) - 1


class _SuffixGroups:
    """Suffix groups stored as contiguous ranges of ``order``, each identified by its first slot."""

    def __init__(self, text: np.ndarray):
        size = len(text)
        self.order = np.argsort(text, kind="stable")
        # A suffix's four fields are read together, so interleave them for cache locality.
        self.slot, self.group, self.left, self.right = np.empty((size, 4), np.int64).T
        # Unvisited suffixes form a doubly linked list; ``left`` gives the previous smaller suffix.
        positions = np.arange(-1, size + 1)
        self.left[:], self.slot[self.order], self.right[:] = (
            positions[:-2],
            positions[1:-1],
            positions[2:],
        )
        counts = np.bincount(text)
        starts = np.cumsum(counts) - counts
        self.group[:] = starts[text]
        self.end = np.zeros(size, np.int64)
        self.end[starts[counts > 0]] = (starts + counts)[counts > 0]

    def split_off(self, suffixes: np.ndarray, split_keys: np.ndarray) -> None:
        """Move suffixes into new groups at the end of their current group, one per split key."""
        old_groups = self.group[suffixes]
        sort_order = (old_groups << 32 | split_keys).argsort()
        suffixes = suffixes[sort_order]
        old_groups = old_groups[sort_order]
        split_keys = split_keys[sort_order]
        starts = run_starts(old_groups)
        counts = run_lengths(starts, len(suffixes))
        self.end[old_groups[starts]] -= counts
        split_points = self.end[old_groups]
        slots = split_points + np.arange(len(suffixes)) - np.repeat(starts, counts)

        starts = run_starts(old_groups, split_keys)
        counts = run_lengths(starts, len(suffixes))
        self.group[suffixes] = np.repeat(slots[starts], counts)
        self.end[slots[starts]] = slots[starts] + counts

        displaced = self.order[slots]
        displaced = displaced[self.group[displaced] < split_points]
        free_slots = self.slot[suffixes]
        free_slots = free_slots[free_slots < split_points]
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[slots], self.slot[suffixes] = suffixes, slots


def _group_by_lyndon_words(groups: _SuffixGroups, bounds: np.ndarray) -> np.ndarray:
    """Refine each text's groups and return the repeat count of each suffix's Lyndon prefix."""
    left, right = groups.left, groups.right
    repeat_counts = np.ones(len(groups.order), np.int32)
    stop = bounds[1:]
    min_slot = bounds[:-1] + 2
    window_size = np.full(len(bounds) - 1, _INITIAL_SEARCH_DISTANCE)
    while (active := stop > min_slot).any():
        stop = stop[active]
        min_slot = min_slot[active]
        window_size = window_size[active]
        boundary_group = groups.group[
            groups.order[np.maximum(stop - window_size, min_slot) - 1]
        ]
        start = np.where(
            groups.end[boundary_group] < stop,
            groups.end[boundary_group],
            boundary_group,
        )
        sizes = stop - start
        members = groups.order[expand_ranges(start, sizes)]
        group = groups.group[members]
        left_group = groups.group[left[members]]
        # If two groups have adjacent members, the higher group must be processed first.
        dependent_group = np.minimum(group, left_group) * (left_group != group)
        blocked_group = np.maximum.reduceat(dependent_group, sizes.cumsum() - sizes)
        start = np.where(blocked_group < start, start, groups.end[blocked_group])
        keys = (group << 32 | members)[group >= start.repeat(sizes)]
        keys.sort()
        group = keys >> 32
        members = keys & _LOW_32_BITS_MASK

        predecessors = left[members]
        run_heads = np.flatnonzero(groups.group[predecessors] != group)
        counts = run_lengths(run_heads, len(members))
        prev_smaller = predecessors[run_heads]
        successors = right[members[run_heads + counts - 1]]
        right[prev_smaller], left[successors] = successors, prev_smaller
        if len(run_heads) < len(members):
            periodic_runs = np.flatnonzero(counts > 1)
            run_sizes = counts[periodic_runs]
            run_members = members[expand_ranges(run_heads[periodic_runs], run_sizes)]
            right[run_members] = successors[periodic_runs].repeat(run_sizes)
            repeat_counts[run_members] = -expand_ranges(-run_sizes, run_sizes)
        # A group has one slot per repeat, so this key sorts by Lyndon prefix, then repeat count.
        groups.split_off(prev_smaller, group[run_heads] + counts)
        stop, window_size = (
            start,
            (window_size + 3 * (stop - start) + _INITIAL_SEARCH_DISTANCE) // 3,
        )
    return repeat_counts


def _sort_within_groups(
    groups: _SuffixGroups, repeat_counts: np.ndarray, bounds: np.ndarray
) -> None:
    """Sort each group by Lyndon prefix repeat count, then by the suffix following the repeats."""
    order, rank = groups.order, groups.slot
    group_ids = np.flatnonzero(groups.end > 0)
    sizes = run_lengths(group_ids, len(order))
    is_tied = (sizes > 1).repeat(sizes)
    slots = np.flatnonzero(is_tied)
    members = order[slots]
    group = group_ids.repeat(sizes * (sizes > 1))
    successors = groups.right[members]
    successor_group = groups.group[successors]
    successor_group *= is_tied[successor_group]
    keys = (group + repeat_counts[members]) << 32
    cursor = slots.searchsorted(bounds[:-1])
    end = slots.searchsorted(bounds[1:])
    window_size = np.full(len(cursor), _INITIAL_SEARCH_DISTANCE)
    while (active := cursor < end).any():
        cursor = cursor[active]
        end = end[active]
        window_size = window_size[active]
        last_index = np.minimum(cursor + window_size, end) - 1
        stop = last_index + groups.end[group[last_index]] - slots[last_index]
        sizes = stop - cursor
        window = expand_ranges(cursor, sizes)
        blocked = np.where(
            successor_group[window] >= group[cursor].repeat(sizes), window, len(slots)
        )
        blocked = np.minimum.reduceat(blocked, sizes.cumsum() - sizes)
        first_blocked = blocked[is_blocked := blocked < stop]
        stop[is_blocked] = first_blocked + group[first_blocked] - slots[first_blocked]
        ready = expand_ranges(cursor, stop - cursor)
        sorted_members = members[ready][
            (keys[ready] | rank[successors[ready]]).argsort()
        ]
        order[slots[ready]], rank[sorted_members] = sorted_members, slots[ready]
        cursor, window_size = stop, 2 * (stop - cursor) + _INITIAL_SEARCH_DISTANCE


def build_suffix_array(
    data: np.ndarray, split_offsets: Sequence[int] = ()
) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes in lexicographic order.

    Ascending ``split_offsets`` divide the bytes into texts. Each text gets its own suffix array,
    which occupies the text's range in the result. Offsets are relative to the start of ``data``.
    """
    lengths = np.diff([0, *split_offsets, len(data)])
    text_ids = np.arange(len(lengths))
    bounds = np.cumsum([0, *(lengths + 2)])
    # Sentinels at both ends ensure every suffix has a previous and a next smaller suffix.
    symbol_type = np.min_scalar_type(_ALPHABET_SIZE * len(lengths))
    text = (_ALPHABET_SIZE * text_ids).astype(symbol_type).repeat(lengths + 2)
    data_mask = np.ones(len(text), bool)
    data_mask[bounds[:-1]] = data_mask[bounds[1:] - 1] = False
    text[bounds[:-1]] += 1
    text[data_mask] += data.astype(symbol_type) + 2
    groups = _SuffixGroups(text)
    _sort_within_groups(groups, _group_by_lyndon_words(groups, bounds), bounds)
    return groups.order[np.roll(data_mask, 1)] - (2 * text_ids + 1).repeat(lengths)
