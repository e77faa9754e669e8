"""Exact integer inner products using the Method of Four Russians.

A vector is encoded as a ``base`` (its minimum component, capped at zero) and the bit planes of each component's delta
from that base. Bit ``p`` of eight consecutive deltas forms one byte of plane ``p``. Each byte is a bitmask over those
eight dimensions, so its contribution to the inner product is one lookup in a table of the anchor's 256 subset sums. The
full product is the sum over all planes, each shifted left by ``p``, plus the base times the anchor's component sum.
"""

from __future__ import annotations

import numpy as np

from houselights.llm import arrays

DIMS_PER_GROUP = 8
# Number of sums accumulated per batch, small enough to stay in the CPU cache.
_SUMS_PER_BATCH = 1 << 16


def n_groups(dimension: int) -> int:
    return -(-dimension // DIMS_PER_GROUP)


def to_planes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode integer vectors as bases, packed bit planes (only those needed, lowest first) and row offsets."""
    bases = vectors.min(axis=1, initial=0)
    deltas = vectors - bases[:, None]
    bit_widths = np.frexp(deltas.max(axis=1, initial=0))[1]
    planes = np.empty(
        (len(vectors), bit_widths.max(), n_groups(vectors.shape[1])), np.uint8
    )
    for plane in range(planes.shape[1]):
        planes[:, plane] = np.packbits(
            (deltas >> plane & 1).astype(np.uint8), axis=1, bitorder="little"
        )
    plane_mask = np.arange(planes.shape[1]) < bit_widths[:, None]
    return (
        bases,
        planes[plane_mask].ravel(),
        arrays.lengths_to_offsets(bit_widths * planes.shape[2]),
    )


def stack_planes(packed: np.ndarray, offsets: np.ndarray, dimension: int) -> np.ndarray:
    """Reshape the bytes from :func:`to_planes` to (row, plane, group), padding unused planes with zeros."""
    lengths = np.diff(offsets)
    group_count = n_groups(dimension)
    stacked = np.zeros((len(lengths), lengths.max()), np.uint8)
    stacked[np.arange(lengths.max()) < lengths[:, None]] = packed
    return stacked.reshape(
        len(lengths), lengths.max() // max(group_count, 1), group_count
    )


def from_planes(bases: np.ndarray, planes: np.ndarray, dimension: int) -> np.ndarray:
    """Decode bases and stacked bit planes into integer vectors."""
    vectors = np.repeat(bases[:, None], dimension, axis=1)
    for plane in range(planes.shape[1]):
        vectors += (
            np.unpackbits(
                planes[:, plane], axis=1, count=dimension, bitorder="little"
            ).astype(np.int64)
            << plane
        )
    return vectors


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Build lookup tables, indexed by (group, bitmask, anchor), that sum the components selected by each bitmask."""
    group_count = n_groups(anchors.shape[1])
    components = np.pad(
        anchors, [(0, 0), (0, -anchors.shape[1] % DIMS_PER_GROUP)]
    ).T.reshape(group_count, DIMS_PER_GROUP, len(anchors))
    tables = np.zeros((group_count, 1 << DIMS_PER_GROUP, len(anchors)), anchors.dtype)
    for bit in range(DIMS_PER_GROUP):
        tables[:, 1 << bit : 2 << bit] = (
            tables[:, : 1 << bit] + components[:, bit, None]
        )
    return tables


def inner_products(
    anchors: np.ndarray, bases: np.ndarray, planes: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each anchor with each candidate (as stacked planes). Results must fit in 64 bits.

    Intermediate sums may wrap around, which does not affect a result that fits. Uses int32 if all results fit in it.
    """
    score_bound = np.abs(anchors).sum(axis=1, dtype=np.float64).max() * max(
        -bases.min(), 2.0 ** planes.shape[1]
    )
    anchors = anchors.astype(np.int32 if score_bound < 2**31 else np.int64)
    tables = subset_sums(anchors)
    anchor_sums = anchors.sum(axis=1, dtype=anchors.dtype)
    scores = np.empty((len(anchors), len(bases)), np.int64)
    for chunk in arrays.slice_by_weight(
        np.full(len(bases), len(anchors)), _SUMS_PER_BATCH
    ):
        sums = np.zeros((chunk.stop - chunk.start, len(anchors)), anchors.dtype)
        for plane in planes[chunk].transpose(1, 2, 0)[::-1]:
            sums <<= 1
            for table, bitmasks in zip(tables, plane):
                sums += table.take(bitmasks, axis=0)
        scores[:, chunk] = (
            sums + np.outer(bases[chunk].astype(anchors.dtype), anchor_sums)
        ).T
    return scores
