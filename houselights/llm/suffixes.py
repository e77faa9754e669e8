"""A partition of a sparse suffix array, with enough context to detect duplicate fixed-length windows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from houselights.llm import arrays, sorted_runs
from houselights.llm.batches import pack, to_values_and_offsets
from houselights.llm.texts import WindowRuns

RUN_COLUMNS = "lengths binary, tails binary, behind binary, origins binary"


def _unpadded_lengths(strings: np.ndarray) -> np.ndarray:
    return (strings == 0).argmax(axis=1)


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    strings = sliding_window_view(data, width)[starts]
    strings *= np.arange(width, dtype=np.uint16) < lengths.astype(np.uint16)[:, None]
    return strings


def shift_bytes_for_padding(data: np.ndarray) -> np.ndarray:
    """Add one to each byte to reserve zero for padding. UTF-8 never contains 0xFF, so sort order is preserved."""
    return data + np.uint8(1)


class SortedSuffixes(NamedTuple):
    """Sorted suffixes, each representing a run of windows that contain its first byte.

    ``ahead`` is the suffix, truncated at the end of its last window. ``behind`` is the preceding text, reversed, back
    to the start of its first window. ``origins`` holds the document's sort key and the suffix's address. ``shared`` is
    the length of the longest common prefix (LCP) with the previous suffix.
    """

    ahead: np.ndarray
    behind: np.ndarray
    origins: np.ndarray
    shared: np.ndarray

    @classmethod
    def sort(
        cls, data: np.ndarray, runs: WindowRuns, origins: np.ndarray, window_size: int
    ) -> SortedSuffixes:
        """Sort the suffixes that start at the anchors of the given window runs."""
        padded = np.pad(shift_bytes_for_padding(data), window_size + 1)
        anchors = runs.anchor + window_size + 1
        anchor_offsets = runs.anchor - runs.first
        ahead = _extract_substrings(
            padded,
            anchors,
            runs.n_windows - 1 + window_size - anchor_offsets,
            window_size + 1,
        )
        behind = _extract_substrings(
            padded[::-1], len(padded) - anchors, anchor_offsets, window_size
        )
        order = np.argsort(arrays.rows_as_byte_strings(ahead), kind="stable")
        ahead = ahead[order]
        return cls(
            ahead, behind[order], origins[order], sorted_runs.compute_lcp_array(ahead)
        )

    @classmethod
    def merge(cls, runs: pa.Table, window_size: int) -> SortedSuffixes:
        """Decode and merge rows produced by :meth:`encode`."""
        lengths, offsets = to_values_and_offsets(runs["lengths"], np.uint16)
        lcp, n_ahead, n_behind = lengths.reshape(-1, 3).T.astype(np.int64)
        ahead = sorted_runs.front_decode(
            to_values_and_offsets(runs["tails"])[0], lcp, n_ahead, window_size + 1
        )
        behind = sorted_runs.front_decode(
            to_values_and_offsets(runs["behind"])[0],
            np.zeros_like(lcp),
            n_behind,
            window_size,
        )
        order, lcp = sorted_runs.merge_runs(ahead, lcp, np.diff(offsets) // 3)
        return cls(
            ahead[order],
            behind[order],
            to_values_and_offsets(runs["origins"], np.int64)[0].reshape(-1, 2)[order],
            lcp,
        )

    def encode(self, offsets: np.ndarray) -> pa.Table:
        """Front-code the runs delimited by ``offsets``, producing one row per run."""
        lcp = self.shared.copy()
        n_ahead = _unpadded_lengths(self.ahead)
        n_behind = _unpadded_lengths(self.behind)
        lcp[offsets[offsets < len(lcp)]] = 0
        tails = sorted_runs.front_encode(self.ahead, lcp, n_ahead)
        return pa.table(
            {
                "lengths": pack(
                    np.column_stack([lcp, n_ahead, n_behind]).astype(np.uint16).ravel(),
                    3 * offsets,
                ),
                "tails": pack(tails, arrays.lengths_to_offsets(n_ahead - lcp)[offsets]),
                "behind": pack(
                    self.behind[self.behind > 0],
                    arrays.lengths_to_offsets(n_behind)[offsets],
                ),
                "origins": pack(self.origins.ravel(), 2 * offsets),
            }
        )

    def take(self, selection: np.ndarray) -> SortedSuffixes:
        ahead = self.ahead[selection]
        return SortedSuffixes(
            ahead,
            self.behind[selection],
            self.origins[selection],
            sorted_runs.compute_lcp_array(ahead),
        )

    def settle(self) -> tuple[np.ndarray, np.ndarray, SortedSuffixes]:
        """Return the start and end addresses of duplicate spans, and the suffixes with any non-duplicate window.

        Two windows that start ``offset`` bytes before their suffixes are equal if the suffixes match for ``offset``
        bytes backwards and for the rest of the window forwards. In each direction, matching suffixes form a contiguous
        interval of a sorted order, which is derived from the LCP array.
        """
        size, window_size = self.behind.shape
        behind_order = np.argsort(arrays.rows_as_byte_strings(self.behind))
        behind_lcp = sorted_runs.compute_lcp_array(self.behind[behind_order])
        behind_rank = np.argsort(behind_order)
        corpus_order = np.lexsort(self.origins.T[::-1])
        min_offset = window_size - _unpadded_lengths(self.ahead)[corpus_order]
        max_offset = _unpadded_lengths(self.behind)[corpus_order]

        min_dup_offset = np.full(size, window_size)
        max_dup_offset = np.full(size, -1)
        has_original = np.zeros(size, bool)
        for offset in range(max_offset.max(initial=-1) + 1):
            candidates = corpus_order[(min_offset <= offset) & (offset <= max_offset)]
            forward_group = np.cumsum(self.shared < window_size - offset)[candidates]
            backward_group = np.cumsum(behind_lcp < offset)[behind_rank[candidates]]
            is_duplicate = pd.Index(
                forward_group * (size + 1) + backward_group
            ).duplicated()
            duplicates = candidates[is_duplicate]
            min_dup_offset[duplicates], max_dup_offset[duplicates] = (
                np.minimum(min_dup_offset[duplicates], offset),
                offset,
            )
            has_original[candidates[~is_duplicate]] = True
        has_duplicate = max_dup_offset >= 0
        addresses = self.origins[has_duplicate, 1]
        return (
            addresses - max_dup_offset[has_duplicate],
            addresses - min_dup_offset[has_duplicate] + window_size,
            self.take(has_original),
        )
