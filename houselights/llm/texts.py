"""Vectorised word splitting and minimiser computation for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from houselights.llm import arrays
from houselights.llm.batches import ArrowColumn, pack, to_values_and_offsets

# Windows are scanned in chunks that fit in the CPU cache. A position within a chunk fits in the low bits of a hash.
_CHUNK_SIZE = 1 << 15
_POSITION_BITS = 20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, split on ASCII whitespace. ``bounds`` holds the word offsets of each text."""

    letters: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn) -> Words:
        data, bounds = to_values_and_offsets(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, ends = arrays.mask_to_spans(is_word_byte, bounds)
        return cls(
            data[is_word_byte],
            arrays.lengths_to_offsets(ends - starts),
            np.searchsorted(starts, bounds),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by summing the hashes of its 8-byte blocks."""
        padded = np.concatenate([self.letters, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.letters), "<u8", padded, strides=(1,))
        n_blocks = (np.diff(self.offsets) + 7) // 8
        block_offsets = arrays.lengths_to_offsets(n_blocks)
        starts = np.repeat(
            self.offsets[:-1] - 8 * block_offsets[:-1], n_blocks
        ) + 8 * np.arange(block_offsets[-1])
        remaining_bytes = (np.repeat(self.offsets[1:], n_blocks) - starts).astype(
            np.uint64
        )
        blocks = uint64_view[starts] << 8 * (8 - np.minimum(remaining_bytes, 8))
        return np.add.reduceat(
            arrays.mix(arrays.mix(blocks) + remaining_bytes * _GOLDEN_RATIO),
            block_offsets[:-1],
        )

    def joined(self, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` with single spaces, producing one string per group delimited by ``offsets``."""
        words = pack(self.letters, self.offsets, pa.string()).take(indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words), " "
        )


class WindowRuns(NamedTuple):
    """Runs of consecutive windows that share a minimiser.

    The fields are the first window's position, the window count, and the minimiser's position and hash.
    """

    first: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    key: np.ndarray

    def take(self, selection: np.ndarray | slice) -> WindowRuns:
        return WindowRuns(*(column[selection] for column in self))


def group_windows_by_minimiser(
    tokens: np.ndarray, bounds: np.ndarray, window_size: int, k: int
) -> WindowRuns:
    """Group all windows in a batch of texts by minimiser. ``tokens`` holds either bytes or word hashes.

    A window's minimiser is its k-mer (``k`` consecutive tokens) with the smallest hash, taking the leftmost on ties. It
    depends only on the window's contents, so identical windows have the same minimiser at the same offset.
    """
    long_enough = np.diff(bounds) >= window_size
    is_valid_start = arrays.coverage_mask(
        bounds[:-1][long_enough], bounds[1:][long_enough] - window_size + 1, len(tokens)
    )
    results = [WindowRuns(*np.zeros((3, 0), np.int64), np.zeros(0, np.uint64))]
    for start in range(0, len(tokens) - window_size + 1, _CHUNK_SIZE):
        hashes = arrays.window_hashes(
            tokens[start : start + _CHUNK_SIZE + window_size - 1], k
        )
        sort_keys = hashes << _POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
        positions = (
            arrays.window_minima(sort_keys, window_size - k + 1)
            & (1 << _POSITION_BITS) - 1
        ).view(np.int64)
        positions[~is_valid_start[start : start + len(positions)]] = -1
        offsets = arrays.run_offsets(positions)
        anchors = positions[offsets[:-1]]
        runs = WindowRuns(
            start + offsets[:-1],
            np.diff(offsets),
            start + anchors,
            arrays.mix(hashes[anchors]),
        )
        results.append(runs.take(anchors >= 0))
    return WindowRuns(*map(np.concatenate, zip(*results)))
