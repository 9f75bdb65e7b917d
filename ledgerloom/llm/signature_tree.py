"""Set similarity self-join within a single task, using a signature tree.

Each leaf is one set, with a bitmap of its tokens as its signature. An internal node stores the OR
of its children's bitmaps and their size range. These give an upper bound on the overlap between any
set under one node and any set under another. Node pairs whose bound is too low are pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.ragged import Ragged

FAN_OUT = 4
MAX_BITS = 2**16
_BITMAP_WORDS_PER_BATCH = 2**17
_PAIRS_PER_BATCH = 2**11


@dataclass(frozen=True)
class Level:
    """The nodes at one depth. ``hidden`` bounds how many tokens a set loses to bit collisions."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "Level":
        """Build the parent level, where the children of node ``n`` start at ``n * FAN_OUT``."""
        child_starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, child_starts),
            np.minimum.reduceat(self.smallest, child_starts),
            np.maximum.reduceat(self.largest, child_starts),
            np.maximum.reduceat(self.hidden, child_starts),
        )

    def largest_overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, for each node pair, an upper bound on the overlap between their sets."""
        common_bits = _popcount(self.bitmaps[left] & self.bitmaps[right])
        bitmap_bound = common_bits + np.minimum(self.hidden[left], self.hidden[right])
        return np.minimum(
            bitmap_bound, np.minimum(self.largest[left], self.largest[right])
        )


def meets_jaccard_threshold(overlap, total_size, threshold_pct: int):
    """Check if two sets' Jaccard index reaches ``threshold_pct``, given overlap and summed size."""
    return 100 * overlap >= threshold_pct * (total_size - overlap)


class SignatureTree:
    """A signature tree over ``sets``. Each row must be sorted, deduplicated and non-empty."""

    def __init__(self, sets: Ragged, max_bits: int = MAX_BITS):
        self._sets = sets
        # Sets of similar size with the same minimum hash are likely similar, so sort them together.
        size_bucket = np.log2(sets.lengths).astype(int)
        self._leaves = np.lexsort(
            (sets.lengths, sets.values[sets.offsets[:-1]], size_bucket)
        )
        self.levels = [_build_leaf_level(sets.take(self._leaves), max_bits)]
        while len(self.levels[-1].bitmaps) > 1:
            self.levels.append(self.levels[-1].parents())

    def similar_pairs(
        self, threshold_pct: int, groups: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(a, b, overlap)`` for sets in different ``groups`` that meet ``threshold_pct``.

        The caller may merge groups in place during iteration to skip their remaining pairs.
        """
        batch_size = min(
            _BITMAP_WORDS_PER_BATCH // self.levels[0].bitmaps.shape[1], _PAIRS_PER_BATCH
        )
        stack = [(len(self.levels) - 1, np.zeros(1, int), np.zeros(1, int))]
        while stack:
            height, left, right = stack.pop()
            left, right = self._unpruned(height, left, right, threshold_pct, groups)
            if height:
                left, right = _child_pairs(
                    left, right, len(self.levels[height - 1].bitmaps)
                )
                batches = (
                    slice(start, start + batch_size)
                    for start in range(0, len(left), batch_size)
                )
                stack.extend(
                    (height - 1, left[batch], right[batch]) for batch in batches
                )
                continue
            for a, b in zip(self._leaves[left].tolist(), self._leaves[right].tolist()):
                if groups[a] != groups[b]:
                    set_a, set_b = self._sets[a], self._sets[b]
                    overlap = len(np.intersect1d(set_a, set_b, assume_unique=True))
                    if meets_jaccard_threshold(
                        overlap, len(set_a) + len(set_b), threshold_pct
                    ):
                        yield a, b, overlap

    def _unpruned(
        self,
        height: int,
        left: np.ndarray,
        right: np.ndarray,
        threshold_pct: int,
        groups: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        level = self.levels[height]
        leaf_groups = groups[self._leaves]
        starts = np.arange(0, len(leaf_groups), FAN_OUT**height)
        min_group = np.minimum.reduceat(leaf_groups, starts)
        max_group = np.maximum.reduceat(leaf_groups, starts)
        spans_groups = np.minimum(min_group[left], min_group[right]) < np.maximum(
            max_group[left], max_group[right]
        )
        left = left[spans_groups]
        right = right[spans_groups]
        min_total_size = level.smallest[left] + level.smallest[right]
        is_candidate = meets_jaccard_threshold(
            level.largest_overlaps(left, right), min_total_size, threshold_pct
        )
        return left[is_candidate], right[is_candidate]


def _build_leaf_level(sets: Ragged, max_bits: int) -> Level:
    """Build the leaf signatures. Tokens unique to one set get no bit, as they cannot overlap."""
    _, token_ids, set_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = set_counts > 1
    bits = sets.holding((is_shared.cumsum() - 1)[token_ids] % max_bits).where(
        is_shared[token_ids]
    )
    bitmaps = np.zeros((len(sets), bits.values.max(initial=0) // 64 + 1), np.uint64)
    masks = np.uint64(1) << (bits.values % 64).astype(np.uint64)
    np.bitwise_or.at(
        bitmaps.ravel(), bits.owners() * bitmaps.shape[1] + bits.values // 64, masks
    )
    collisions = bits.lengths - _popcount(bitmaps)
    return Level(bitmaps, sets.lengths, sets.lengths, collisions)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _child_pairs(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all unordered pairs of children, given a child level with ``num_nodes`` nodes."""
    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    left = left[:, None] * FAN_OUT + left_offsets
    right = right[:, None] * FAN_OUT + right_offsets
    is_valid = (left <= right) & (right < num_nodes)
    return left[is_valid], right[is_valid]
