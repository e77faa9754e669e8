"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Odd hash multipliers, one per doubling of the window width.
_MULTIPLIERS = np.random.SeedSequence(0).generate_state(32, np.uint64) | np.uint64(1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total weight, excluding the last item, is below ``limit``."""
    offsets = run_offsets(lengths_to_offsets(weights)[:-1] // limit)
    return map(slice, offsets[:-1], offsets[1:])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open spans."""
    starts, ends = merge_spans(starts, ends)
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return starts[gaps[:-1]], ends[gaps[1:]]


def mask_to_spans(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values, split at ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask > continues_run[:-1]),
        np.flatnonzero(mask > continues_run[1:]) + 1,
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from one element to ``width`` by repeated doubling."""
    current_width = 1
    while current_width < width:
        yield min(current_width, width - current_width)
        current_width *= 2


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values."""
    hashes = values.astype(np.uint64, copy=False)
    for multiplier, shift in zip(_MULTIPLIERS, _doubling_shifts(width)):
        hashes = hashes[:-shift] * multiplier + hashes[shift:]
    return mix(hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values."""
    for shift in _doubling_shifts(width):
        values = np.minimum(values[:-shift], values[shift:])
    return values


def rows_as_byte_strings(matrix: np.ndarray) -> np.ndarray:
    """View each matrix row as a fixed-width byte string, so that whole rows can be sorted and compared."""
    return (
        np.ascontiguousarray(matrix)
        .view(f"S{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )


def row_hashes(matrix: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of a byte matrix."""
    hashes = np.zeros(len(matrix), np.uint64)
    for column in np.pad(matrix, [(0, 0), (0, -matrix.shape[1] % 8)]).view(np.uint64).T:
        hashes = mix(hashes + column)
    return hashes
