"""Encode vectors as lists of their nearest pivots, and rank the lists by Spearman's footrule using inverted files."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from houselights.llm import arrays

# Pivots above this cosine similarity are deduplicated, keeping the first. Otherwise a cluster of near-duplicates would
# fill every pivot list.
SAME_DIRECTION_COSINE = 0.95


def normalise_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and the log2 of each norm, avoiding overflow. All vectors must be non-zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return (
        vectors / max_abs / scaled_norms,
        (np.log2(max_abs) + np.log2(scaled_norms)).ravel(),
    )


def _pad_or_truncate(vectors: np.ndarray, dimension: int) -> np.ndarray:
    return np.pad(
        vectors[:, :dimension], [(0, 0), (0, max(0, dimension - vectors.shape[1]))]
    )


@dataclass(frozen=True)
class Pivots:
    """Pivot directions relative to ``centre``, the mean of the unit vectors, so a shared component has no effect."""

    centre: np.ndarray
    axes: np.ndarray

    @classmethod
    def among(cls, sample: list[np.ndarray]) -> Pivots:
        """Create pivots from a non-empty sample of vectors, dropping near-duplicates."""
        dimension = int(np.median([len(vector) for vector in sample]))
        unit_vectors = np.vstack(
            [
                _pad_or_truncate(normalise_vectors(vector[None])[0], dimension)
                for vector in sample
            ]
        )
        centre = unit_vectors.mean(axis=0)
        axes = (unit_vectors - centre) / np.maximum(
            np.linalg.norm(unit_vectors - centre, axis=1, keepdims=True), 1e-30
        )
        is_duplicate = np.triu(axes @ axes.T > SAME_DIRECTION_COSINE, 1).any(axis=0)
        return cls(centre.astype(np.float32), axes[~is_duplicate].astype(np.float32))

    def __len__(self) -> int:
        return len(self.axes)

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the indices of up to ``count`` nearest pivots for each vector, nearest first."""
        distances = (
            self.centre
            - _pad_or_truncate(normalise_vectors(vectors)[0], len(self.centre)).astype(
                np.float32
            )
        ) @ self.axes.T
        if count == 1:
            return distances.argmin(axis=1)[:, None]
        indices = np.argpartition(distances, min(count, len(self)) - 1, axis=1)[
            :, :count
        ]
        return np.take_along_axis(
            indices, np.argsort(np.take_along_axis(distances, indices, 1), axis=1), 1
        )


@dataclass(frozen=True)
class InvertedFile:
    """One posting list per pivot: the ``members`` whose pivot lists contain it, and its 0-based ``positions`` there."""

    offsets: np.ndarray
    members: np.ndarray
    positions: np.ndarray
    size: int

    @classmethod
    def of(cls, pivot_lists: np.ndarray, n_pivots: int) -> InvertedFile:
        """Build an inverted file from a matrix with one member's pivot list per row."""
        members, positions = np.divmod(
            np.argsort(pivot_lists.ravel().astype(np.uint16), kind="stable"),
            pivot_lists.shape[1],
        )
        offsets = arrays.lengths_to_offsets(
            np.bincount(pivot_lists.ravel(), minlength=n_pivots)
        )
        return cls(
            offsets,
            members.astype(np.uint16),
            positions.astype(np.uint8),
            len(pivot_lists),
        )

    def footrule(self, query: np.ndarray) -> np.ndarray:
        """Return each member's footrule distance (sum of absolute rank differences) from the query's pivot list.

        The query's list must be at least as long as the members' lists. A pivot missing from a list is given rank
        ``len(query)``. The distance between disjoint lists is then a constant, so only the postings of the query's
        pivots need to be read, and their contribution is subtracted from that constant.
        """
        missing_rank = len(query)
        list_length = len(self.members) // self.size
        lengths = self.offsets[query + 1] - self.offsets[query]
        postings = arrays.expand_ranges(self.offsets[query], lengths)
        overlap_weights = missing_rank - np.maximum(
            self.positions[postings], arrays.owners(lengths)
        )
        disjoint_distance = (
            missing_rank * (missing_rank + 1)
            + list_length * (2 * missing_rank - list_length + 1)
        ) // 2
        return disjoint_distance - 2 * np.bincount(
            self.members[postings], overlap_weights, self.size
        )
