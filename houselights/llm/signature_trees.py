"""Signature trees over blocks of sets, and a dual-tree traversal that finds similar pairs between two blocks.

Each node stores the bitwise OR of its descendants' token bitmaps and their minimum and maximum set sizes. Within a
task, every token that two sets could share gets its own bit, so the overlap upper bound is exact at the leaves.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

FAN_OUT = 4
ROOT_BITS = 1 << 13
_WORDS_PER_BATCH = 1 << 18


class TreeLevel(NamedTuple):
    """The nodes at one depth of a signature tree."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> TreeLevel:
        group_starts = np.arange(0, len(self.smallest), FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum)
        return TreeLevel(
            *(
                reducer.reduceat(column, group_starts)
                for reducer, column in zip(reducers, self)
            )
        )


@dataclass(frozen=True)
class SetBlock:
    """A block of sets: their sizes, the tokens that may also occur in other sets, and each token's set index."""

    sizes: np.ndarray
    tokens: np.ndarray
    owners: np.ndarray

    def _bitmaps(
        self, set_indices: np.ndarray, bits: np.ndarray, width: int
    ) -> np.ndarray:
        bitmaps = np.zeros((len(self.sizes), -(-width // 64)), np.uint64)
        np.bitwise_or.at(
            bitmaps,
            (set_indices, bits >> 6),
            np.uint64(1) << (bits & 63).astype(np.uint64),
        )
        return bitmaps

    def root_signature(self) -> tuple[np.ndarray, int]:
        """Return the fixed-width root bitmap and the maximum number of tokens any set loses to bit collisions.

        The overlap of two sets is at most the number of bits their roots share plus the smaller collision count.
        """
        bitmaps = self._bitmaps(
            self.owners, (self.tokens % ROOT_BITS).astype(np.int64), ROOT_BITS
        )
        n_lost = np.bincount(self.owners, minlength=len(self.sizes)) - np.bitwise_count(
            bitmaps
        ).sum(1, dtype=np.int64)
        return np.bitwise_or.reduce(bitmaps), int(n_lost.max())

    def tree(self, vocabulary: np.ndarray, height: int) -> list[TreeLevel]:
        """Build the tree levels from root to leaves, using one bit per token of the sorted vocabulary."""
        bits = np.minimum(np.searchsorted(vocabulary, self.tokens), len(vocabulary) - 1)
        found = vocabulary[bits] == self.tokens
        levels = [
            TreeLevel(
                self._bitmaps(self.owners[found], bits[found], len(vocabulary)),
                self.sizes,
                self.sizes,
            )
        ]
        for _ in range(height):
            levels.insert(0, levels[0].parents())
        return levels


def _may_link(
    left: TreeLevel, right: TreeLevel, a: np.ndarray, b: np.ndarray, percent: int
) -> np.ndarray:
    """Return a mask of the node pairs whose Jaccard similarity upper bound meets the threshold."""
    overlap = np.minimum(left.largest[a], right.largest[b])
    batch_size = max(1, _WORDS_PER_BATCH // left.bitmaps.shape[1])
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(a), batch_size)
    ):
        common_bits = np.bitwise_count(
            left.bitmaps[a[batch]] & right.bitmaps[b[batch]]
        ).sum(1, dtype=np.int64)
        overlap[batch] = np.minimum(overlap[batch], common_bits)
    union = (
        np.maximum(left.smallest[a], overlap)
        + np.maximum(right.smallest[b], overlap)
        - overlap
    )
    return 100 * overlap >= percent * union


def find_similar_pairs(
    left: SetBlock, right: SetBlock, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all set pairs between two blocks with a Jaccard similarity of at least ``percent``.

    For a self-join (``left is right``), each pair is returned once and self-pairs are excluded.
    """
    if left is right:
        unique_tokens, token_counts = np.unique(left.tokens, return_counts=True)
        vocabulary = unique_tokens[token_counts > 1]
    else:
        vocabulary = np.intersect1d(left.tokens, right.tokens)
    if not len(vocabulary):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    height = 0
    while FAN_OUT**height < max(len(left.sizes), len(right.sizes)):
        height += 1
    left_tree = left.tree(vocabulary, height)
    right_tree = left_tree if left is right else right.tree(vocabulary, height)

    a = b = np.zeros(1, np.int64)
    child_a, child_b = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    for depth, (left_level, right_level) in enumerate(zip(left_tree, right_tree)):
        a = (FAN_OUT * a[:, None] + child_a).ravel()
        b = (FAN_OUT * b[:, None] + child_b).ravel()
        is_candidate = (a < len(left_level.smallest)) & (b < len(right_level.smallest))
        if left is right:
            is_candidate &= a < b if depth == height else a <= b
        is_candidate[is_candidate] = _may_link(
            left_level, right_level, a[is_candidate], b[is_candidate], percent
        )
        a, b = a[is_candidate], b[is_candidate]
    return a, b
