"""Exact Jaccard similarity join of two collections of sets, using the skipping techniques of Wang, Qin, Lin, Zhang
and Chang, "Leveraging set relations in exact set similarity join" (VLDB 2017).

*Index-level skipping*: each token's posting list is split into blocks by set size and sorted by token position. A
block scan stops at the first entry whose position is too late to reach the threshold. *Answer-level skipping*: a set
that differs only slightly from one already probed skips the index probe. Its overlaps are derived from that set's by
adding the postings of the added tokens and subtracting those of the removed tokens.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tellerline.llm.arrays import lengths_to_offsets, concat_ranges, find_runs

# Larger than any set size or position, so that two such values can be packed into one sort key.
_RADIX = 1 << 31


class TokenSets(NamedTuple):
    """Concatenated sets, each sorted in the same global token order. ``sizes`` includes omitted leading tokens."""

    tokens: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray


def min_overlap(size, threshold: Fraction):
    """Return the minimum number of tokens a set of ``size`` must share with another to reach ``threshold``."""
    return -(-size * threshold.numerator // threshold.denominator)


def find_similar_sets(
    probe_sets: TokenSets, indexed_sets: TokenSets, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe set's index and the indices of the indexed sets with similarity of at least ``threshold``."""
    vocabulary, token_ids = np.unique(
        np.concatenate([probe_sets.tokens, indexed_sets.tokens]), return_inverse=True
    )
    index = _InvertedIndex(
        indexed_sets._replace(tokens=token_ids[len(probe_sets.tokens) :]),
        len(vocabulary),
        threshold,
    )
    all_set_ids = np.arange(len(indexed_sets.sizes))
    last_probed = None
    for row, size in enumerate(probe_sets.sizes.tolist()):
        tokens = token_ids[probe_sets.offsets[row] : probe_sets.offsets[row + 1]]
        if last_probed is not None and last_probed.resembles(tokens):
            candidates = all_set_ids
            overlaps = last_probed.derived_overlaps(tokens)
        else:
            last_probed = _AnsweredSet(tokens, index)
            candidates = index.candidates(tokens, size)
            overlaps = last_probed.overlaps(candidates)
        yield row, candidates[
            overlaps
            >= _required_overlap(size, indexed_sets.sizes[candidates], threshold)
        ]


def _required_overlap(
    size: int, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return -(
        -(size + other_sizes)
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


class _InvertedIndex:
    def __init__(
        self, sets: TokenSets, vocabulary_size: int, threshold: Fraction
    ) -> None:
        self.sets = sets
        self.vocabulary_size = vocabulary_size
        self.threshold = threshold
        self.lengths = np.diff(sets.offsets)
        prefix_lengths = np.maximum(
            self.lengths - min_overlap(sets.sizes, threshold) + 1, 0
        )
        set_ids = np.arange(len(sets.sizes)).repeat(prefix_lengths)
        positions = concat_ranges(sets.sizes - self.lengths, prefix_lengths)
        block_keys = (
            sets.tokens[concat_ranges(sets.offsets[:-1], prefix_lengths)] * _RADIX
            + sets.sizes[set_ids]
        )
        order = np.lexsort([positions, block_keys])
        self._owners = set_ids[order]
        self._block_starts, block_lengths = find_runs(block_keys[order])
        self._block_keys = block_keys[order[self._block_starts]]
        self._entry_keys = (
            np.arange(len(block_lengths)).repeat(block_lengths) * _RADIX
            + positions[order]
        )

    def candidates(self, tokens: np.ndarray, size: int) -> np.ndarray:
        """Return the indexed sets that pass the prefix, length and positional filters for the probe set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        min_size = min_overlap(size, self.threshold)
        remaining = np.arange(len(tokens), min_size - 1, -1)
        max_sizes = np.clip(
            remaining * (numerator + denominator) // numerator - size,
            min_size - 1,
            _RADIX - 1,
        )
        list_keys = tokens[: len(remaining)] * _RADIX
        first_blocks = self._block_keys.searchsorted(list_keys + min_size)
        blocks = concat_ranges(
            first_blocks,
            self._block_keys.searchsorted(list_keys + max_sizes, "right")
            - first_blocks,
        )
        set_sizes = self._block_keys[blocks] % _RADIX
        starts = self._block_starts[blocks]
        max_positions = set_sizes - _required_overlap(size, set_sizes, self.threshold)
        stops = self._entry_keys.searchsorted(blocks * _RADIX + max_positions, "right")
        return np.bincount(
            self._owners[concat_ranges(starts, stops - starts)]
        ).nonzero()[0]

    def holdings(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each indexed set contains."""
        postings, offsets = self._full_lists
        starts = offsets[tokens]
        return np.bincount(
            postings[concat_ranges(starts, offsets[tokens + 1] - starts)],
            minlength=len(self.lengths),
        )

    @cached_property
    def _full_lists(self) -> tuple[np.ndarray, np.ndarray]:
        postings = np.arange(len(self.lengths)).repeat(self.lengths)[
            self.sets.tokens.argsort()
        ]
        return postings, lengths_to_offsets(
            np.bincount(self.sets.tokens, minlength=self.vocabulary_size)
        )


class _AnsweredSet:
    def __init__(self, tokens: np.ndarray, index: _InvertedIndex) -> None:
        self._tokens, self._index = tokens, index
        self._place = np.zeros(index.vocabulary_size, np.int32)
        self._place[tokens] = np.arange(1, len(tokens) + 1)

    def overlaps(self, candidates: np.ndarray) -> np.ndarray:
        sets = self._index.sets
        lengths = self._index.lengths[candidates]
        is_shared = (
            self._place[sets.tokens[concat_ranges(sets.offsets[candidates], lengths)]]
            > 0
        )
        return np.diff(lengths_to_offsets(is_shared)[lengths_to_offsets(lengths)])

    def resembles(self, tokens: np.ndarray) -> bool:
        """Return whether the symmetric difference is under half the size of ``tokens``, and so cheaper to look up."""
        difference_size = (
            len(tokens) + len(self._tokens) - 2 * np.count_nonzero(self._place[tokens])
        )
        return 2 * difference_size < len(tokens)

    def derived_overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Compute the overlap of ``tokens`` with every indexed set incrementally from this set's overlaps."""
        positions = self._place[tokens]
        is_removed = np.ones(len(self._tokens) + 1, bool)
        is_removed[positions] = False
        added = tokens[positions == 0]
        removed = self._tokens[is_removed[1:]]
        return (
            self._all_overlaps
            + self._index.holdings(added)
            - self._index.holdings(removed)
        )

    @cached_property
    def _all_overlaps(self) -> np.ndarray:
        return self.overlaps(np.arange(len(self._index.lengths)))
