"""4-bit scalar quantization of vectors, used to prune pairs that are provably far apart.

A code is one eighth the size of a float32 vector. It stores its own quantization error, so by the triangle inequality
pruning never discards a pair that is actually close.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from houselights.llm.batches import ArrowColumn, pack, to_values_and_offsets

_QUANTIZATION_LEVELS = 16
# Each code starts with its scale and quantization error, both float16.
_HEADER_BYTES = 4
# Well above the float32 rounding error of a squared distance between points within a few units of the origin.
_ROUNDING_MARGIN = 1e-3


def _dequantize(levels: np.ndarray, scales: np.ndarray) -> np.ndarray:
    return (levels - np.float32((_QUANTIZATION_LEVELS - 1) / 2)) * scales.astype(
        np.float32
    )[:, None]


def encode(points: np.ndarray) -> pa.Array:
    """Quantize each row of a matrix into one code. Row norms must be at most a few units."""
    points = np.pad(points, [(0, 0), (0, points.shape[1] % 2)])
    scales = np.maximum(
        np.abs(points).max(axis=1) * 2 / _QUANTIZATION_LEVELS, np.finfo(np.float16).tiny
    ).astype(np.float16)
    levels = np.clip(
        np.floor(points / scales[:, None]) + _QUANTIZATION_LEVELS // 2,
        0,
        _QUANTIZATION_LEVELS - 1,
    ).astype(np.uint8)
    errors = np.linalg.norm(points - _dequantize(levels, scales), axis=1).astype(
        np.float16
    )
    headers = np.column_stack([scales, np.nextafter(errors, np.float16("inf"))])
    codes = np.hstack([headers.view(np.uint8), levels[:, ::2] << 4 | levels[:, 1::2]])
    return pack(codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1])


class BoundingBalls(NamedTuple):
    """Bounds on quantized vectors: each original vector lies within its radius of the dequantized centre."""

    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def decode(cls, column: ArrowColumn) -> BoundingBalls:
        """Decode a non-empty column of equal-length codes."""
        codes = to_values_and_offsets(column)[0].reshape(len(column), -1)
        headers = codes[:, :_HEADER_BYTES].copy().view(np.float16)
        packed_levels = codes[:, _HEADER_BYTES:]
        levels = np.stack([packed_levels >> 4, packed_levels & 0xF], axis=2).reshape(
            len(codes), -1
        )
        return cls(_dequantize(levels, headers[:, 0]), headers[:, 1].astype(np.float32))

    def take(self, indices: np.ndarray) -> BoundingBalls:
        return BoundingBalls(self.centres[indices], self.radii[indices])

    def may_lie_within(self, others: BoundingBalls, distance: float) -> np.ndarray:
        """Return a pairwise mask against ``others`` that is false only for vectors more than ``distance`` apart.

        With each radius expanded by half the distance, two balls intersect if |a - b|^2 <= (r + s)^2, or equivalently
        |a|^2 - r^2 + |b|^2 - s^2 <= 2 (dot(a, b) + r s).
        """

        def expand(balls: BoundingBalls) -> tuple[np.ndarray, np.ndarray]:
            radii = balls.radii + np.float32(distance / 2)
            return (
                np.column_stack([balls.centres, radii]),
                ((balls.centres**2).sum(axis=1) - radii**2) / 2,
            )

        (left, left_terms), (right, right_terms) = expand(self), expand(others)
        products = left @ right.T
        products -= right_terms
        return products >= left_terms[:, None] - _ROUNDING_MARGIN
