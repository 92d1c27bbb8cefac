"""Suffix array construction by Lyndon grouping, based on Baier, "Linear-time suffix sorting" (CPM 2016).

Phase one sorts suffixes into groups that share their longest Lyndon prefix. It groups by first byte, then processes
the groups in descending order: a group's prefix is appended to that of each member's previous smaller suffix, which
moves that suffix into a new group just above its old one. Phase two scans the result once in ascending order and
emits each group's members in the order of the suffixes that follow their prefix. No renaming or recursion is needed.

Both phases batch consecutive independent groups into one vectorised step, which gives the same result as processing
them sequentially. For typical text, the number of groups per batch is about the square root of the text length.
"""

import numpy as np

from tellerline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    find_runs_from_breaks,
)

_MIN_LOOK_AHEAD = 256


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the byte array ``text``, in lexicographic suffix order."""
    grouping = _LyndonGrouping(text)
    grouping.refine()
    return grouping.emit()[1:] - 1


class _LyndonGrouping:
    """Suffix sorting state. Suffixes are indexed from 1; index 0 is the empty suffix, a sentinel at both text ends.

    ``order`` lists the suffixes by group, and ``slot`` is its inverse permutation. A suffix's ``group`` is the group's
    first slot, and ``end`` holds each group's exclusive end slot. Suffixes in unprocessed groups form a doubly linked
    list: ``previous`` ends up pointing to the previous smaller suffix, and ``following`` to the one after the prefix.
    """

    def __init__(self, text: np.ndarray) -> None:
        symbols = np.zeros(len(text) + 1, np.uint16)
        np.add(text, 1, out=symbols[1:], dtype=np.uint16)
        self.size = len(symbols)
        suffixes = np.arange(self.size, dtype=np.int32)
        bounds = lengths_to_offsets(np.bincount(symbols)).astype(np.int32)
        self.order = symbols.argsort(kind="stable").astype(np.int32)
        self.slot = np.empty_like(suffixes)
        self.slot[self.order] = suffixes
        self.group = bounds[symbols]
        self.end = np.zeros_like(suffixes)
        bounds = np.unique(bounds)
        self.end[bounds[:-1]] = bounds[1:]
        self.previous = np.roll(suffixes, 1)
        self.following = np.roll(suffixes, -1)

    def refine(self) -> None:
        high, look_ahead = self.size, _MIN_LOOK_AHEAD
        while high > 1:
            members = self._independent_top_groups(high, look_ahead)
            self._append_to_previous(members)
            high -= len(members)
            look_ahead = max(look_ahead // 2 + len(members), _MIN_LOOK_AHEAD)

    def emit(self) -> np.ndarray:
        """Return all suffixes in sorted order.

        A suffix is assigned its group's next free slot once the suffix that follows its prefix has been scanned.
        """
        pending = (self.end.take(self.group) - self.group > 1).nonzero()[0]
        order = self.order
        next_free_slot = np.arange(self.size, dtype=np.int32)
        order[self.slot.take(pending)] = -1
        dependencies = self.following.take(pending)
        pending = pending[dependencies.argsort(kind="stable")]
        dependent_counts = np.bincount(dependencies, minlength=self.size).astype(
            np.int32
        )
        dependent_offsets = lengths_to_offsets(dependent_counts).astype(np.int32)
        cursor, look_ahead = 0, _MIN_LOOK_AHEAD
        while cursor < self.size:
            batch = order[cursor : cursor + look_ahead]
            resolved = batch[: (batch < 0).argmax() or len(batch)].astype(np.int64)
            cursor += len(resolved)
            look_ahead = max(look_ahead // 2 + 2 * len(resolved), _MIN_LOOK_AHEAD)
            ready = pending.take(
                concat_ranges(
                    dependent_offsets.take(resolved), dependent_counts.take(resolved)
                )
            )
            if len(ready):
                groups = self.group.take(ready).astype(np.int64)
                sort_order = (groups * len(groups) + np.arange(len(groups))).argsort()
                groups = groups[sort_order]
                starts, lengths = find_runs(groups)
                groups = groups[starts]
                order[concat_ranges(next_free_slot.take(groups), lengths)] = ready[
                    sort_order
                ]
                next_free_slot[groups] += lengths
        return order

    def _independent_top_groups(self, high: int, look_ahead: int) -> np.ndarray:
        """Return the members of the highest independent groups below slot ``high``, in text order.

        Groups are independent if no two of them have adjacent members in the linked list.
        """
        low = max(min(high - look_ahead, self.group[self.order[high - 1]]), 1)
        batch = self.order[low:high].astype(np.int64)
        groups = self.group.take(batch)
        previous_groups = self.group.take(self.previous.take(batch))
        max_dependent_group = (
            np.minimum(groups, previous_groups) * (groups != previous_groups)
        ).max()
        members = batch[
            groups.searchsorted(
                max(max_dependent_group, self.group[self.order[low - 1]]), "right"
            ) :
        ]
        members.sort()
        return members

    def _append_to_previous(self, members: np.ndarray) -> None:
        """Unlink ``members``. Each adjacent run is appended to the prefix of its shared previous smaller suffix."""
        previous = self.previous.take(members)
        starts, run_lengths = find_runs_from_breaks(previous[1:] != members[:-1])
        predecessors = previous[starts].astype(np.int64)
        successors = self.following.take(members[starts + run_lengths - 1])
        self.following[predecessors] = successors
        self.previous[successors] = predecessors
        # No run is longer than its group, so this ranks by group first and by run length second.
        ranks = self.group.take(members[starts]) + run_lengths - 1
        self._move_up(predecessors, ranks)

    def _move_up(self, suffixes: np.ndarray, ranks: np.ndarray) -> None:
        """Move ``suffixes`` to the end of their groups and split them into one new group per distinct rank."""
        old_groups = self.group.take(suffixes).astype(np.int64)
        keys = old_groups * self.size + ranks
        sort_order = keys.argsort()
        suffixes = suffixes[sort_order]
        old_groups = old_groups[sort_order]
        starts, move_counts = find_runs(old_groups)
        old_groups = old_groups[starts]
        new_ends = self.end.take(old_groups) - move_counts
        self.end[old_groups] = new_ends

        sources = self.slot.take(suffixes).astype(np.int64)
        targets = concat_ranges(new_ends, move_counts)
        self.order[sources] = -1
        displaced = self.order.take(targets)
        displaced = displaced[displaced >= 0]
        free_slots = sources[sources < new_ends.repeat(move_counts)]
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[targets], self.slot[suffixes] = suffixes, targets

        starts, sizes = find_runs(keys[sort_order])
        new_groups = targets[starts]
        self.end[new_groups] = new_groups + sizes
        self.group[suffixes] = new_groups.repeat(sizes)
