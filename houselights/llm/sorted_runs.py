"""Front coding and LCP-aware loser tree merging for sorted runs of byte strings.

Strings are stored as the rows of a byte matrix. They contain no zero bytes and are padded with at least one. ``lcp``
is the length of the longest common prefix (LCP) of a string and its predecessor in the run, or 0 for the first string.

The merge follows Ng and Kakehi, "Merging String Sequences by Longest Common Prefixes", and Bingmann, Eberle and
Sanders, "Engineering Parallel String Sorting". The runs are partitioned at common splitters into many small
tournaments, which are evaluated together as vectorised array operations.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from houselights.llm import arrays

FAN_IN = 16
TOURNAMENT_STRINGS = 64
_OVERSAMPLING = 8


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise common prefix lengths of two string matrices."""
    return ((left != right) | (left == 0)).argmax(axis=1)


def compute_lcp_array(strings: np.ndarray) -> np.ndarray:
    """Return the LCP array of a single run."""
    lcp = np.zeros(len(strings), np.int64)
    lcp[1:] = common_prefix_lengths(strings[1:], strings[:-1])
    return lcp


def _unshared_byte_mask(width: int, lcp: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    columns = np.arange(width, dtype=np.uint16)
    return (columns >= lcp.astype(np.uint16)[:, None]) & (
        columns < lengths.astype(np.uint16)[:, None]
    )


def front_encode(
    strings: np.ndarray, lcp: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate the strings, omitting the prefix that each shares with its predecessor."""
    return strings[_unshared_byte_mask(strings.shape[1], lcp, lengths)]


def front_decode(
    tails: np.ndarray, lcp: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Decode any number of concatenated front-coded runs into a string matrix."""
    strings = np.zeros((len(lengths), width), np.uint8)
    strings[_unshared_byte_mask(width, lcp, lengths)] = tails
    rows = np.arange(len(lengths))
    for column in range(lcp.max(initial=0)):
        strings[:, column] = strings[
            np.maximum.accumulate(rows * (lcp <= column)), column
        ]
    return strings


class _LoserTrees:
    """LCP-aware loser trees over strings identified by row index. Ties go to the lower index.

    A candidate tracks its LCP with the last string output by its tournament; a loser stored in a node tracks its LCP
    with the string that beat it. Along the last winner's path, both refer to the same string. The longer LCP therefore
    wins without a string comparison. Bytes are compared only when the LCPs are equal, starting after the prefix.
    """

    def __init__(self, strings: np.ndarray):
        self._exhausted, self._width = strings.shape
        self._bytes_from = sliding_window_view(
            np.append(strings, np.zeros(self._width, np.uint8)), self._width
        )

    def _play(
        self, a: np.ndarray, a_lcp: np.ndarray, b: np.ndarray, b_lcp: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compare pairs and return ``(winner, winner_lcp, loser, loser_lcp)``. An exhausted run has an LCP of -1."""
        a_wins = a_lcp > b_lcp
        loser_lcp = np.minimum(a_lcp, b_lcp)
        tied = np.flatnonzero((a_lcp == b_lcp) & (a_lcp >= 0))
        if len(tied):
            left, right = (
                self._bytes_from[side[tied] * self._width + a_lcp[tied]]
                for side in (a, b)
            )
            extra_lcp = common_prefix_lengths(left, right)
            rows = np.arange(len(tied))
            left_byte = left[rows, extra_lcp]
            right_byte = right[rows, extra_lcp]
            a_wins[tied] = np.where(
                left_byte == right_byte, a[tied] < b[tied], left_byte < right_byte
            )
            loser_lcp[tied] += extra_lcp
        return (
            np.where(a_wins, a, b),
            np.maximum(a_lcp, b_lcp),
            np.where(a_wins, b, a),
            loser_lcp,
        )

    def merge(
        self,
        order: np.ndarray,
        lcp: np.ndarray,
        tournament: np.ndarray,
        leaf: np.ndarray,
    ):
        """Merge the strings in ``order``, which are queued in that order at their assigned tournament and leaf.

        Returns the row indices sorted within each tournament, the new LCP array and the tournament offsets.
        """
        sizes = np.bincount(tournament)
        queue_offsets = arrays.run_offsets(tournament * FAN_IN + leaf)
        heads = queue_offsets[:-1]
        tails = order[queue_offsets[1:] - 1]
        successor, successor_lcp, leaf_of = np.empty((3, len(order)), np.int64)
        successor[order], successor_lcp[order], leaf_of[order] = (
            np.roll(order, -1),
            np.roll(lcp, -1),
            leaf,
        )
        successor[tails], successor_lcp[tails] = self._exhausted, -1

        winner = np.full((len(sizes), FAN_IN), self._exhausted)
        winner_lcp = np.full((len(sizes), FAN_IN), -1)
        (
            winner[tournament[heads], leaf[heads]],
            winner_lcp[tournament[heads], leaf[heads]],
        ) = (order[heads], 0)
        losers, loser_lcp = np.empty((2, len(sizes), FAN_IN), np.int64)
        winner = winner.ravel()
        winner_lcp = winner_lcp.ravel()
        nodes = FAN_IN
        while nodes := nodes // 2:
            winner, winner_lcp, *loser_state = self._play(
                winner[::2], winner_lcp[::2], winner[1::2], winner_lcp[1::2]
            )
            losers[:, nodes : 2 * nodes], loser_lcp[:, nodes : 2 * nodes] = np.reshape(
                loser_state, (2, -1, nodes)
            )

        offsets = arrays.lengths_to_offsets(sizes)
        active = np.arange(len(sizes))
        losers = losers.ravel()
        loser_lcp = loser_lcp.ravel()
        merged, merged_lcp = np.empty((2, len(order)), np.int64)
        for step in range(sizes.max()):
            has_next = sizes[active] > step
            active = active[has_next]
            winner = winner[has_next]
            merged[offsets[active] + step], merged_lcp[offsets[active] + step] = (
                winner,
                winner_lcp[has_next],
            )
            node, winner, winner_lcp = (
                FAN_IN + leaf_of[winner],
                successor[winner],
                successor_lcp[winner],
            )
            for height in range(1, FAN_IN.bit_length()):
                i = active * FAN_IN + (node >> height)
                winner, winner_lcp, losers[i], loser_lcp[i] = self._play(
                    winner, winner_lcp, losers[i], loser_lcp[i]
                )
        return merged, merged_lcp, offsets


def _assign_slices(strings: np.ndarray) -> np.ndarray:
    """Range-partition the strings using sampled splitters. Row indices break ties, so duplicates are spread too."""
    index_bytes = np.arange(len(strings), dtype=">u4").view(np.uint8).reshape(-1, 4)
    keys = arrays.rows_as_byte_strings(np.hstack([strings, index_bytes]))
    is_sampled = (
        arrays.mix(np.arange(len(keys), dtype=np.uint64))
        % (TOURNAMENT_STRINGS // _OVERSAMPLING)
        == 0
    )
    return np.searchsorted(
        np.sort(keys[is_sampled])[_OVERSAMPLING::_OVERSAMPLING], keys
    )


def merge_runs(
    strings: np.ndarray, lcp: np.ndarray, run_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge concatenated sorted runs. Returns the sort order and the LCP array in that order."""
    order = np.arange(len(strings))
    run = arrays.owners(run_sizes[run_sizes > 0])
    trees = _LoserTrees(strings)
    slices = _assign_slices(strings)
    while len(run) and run[-1]:
        run, leaf = np.divmod(run, FAN_IN)
        # Widen the slices in proportion to the number of run groups so that each tournament gets enough strings.
        wide_slice = slices[order] // (run[-1] + 1)
        order, lcp, offsets = trees.merge(
            order, lcp, run * (wide_slice.max() + 1) + wide_slice, leaf
        )
        boundaries = offsets[(offsets > 0) & (offsets < len(order))]
        lcp[boundaries] = common_prefix_lengths(
            strings[order[boundaries]], strings[order[boundaries - 1]]
        )
    return order, lcp
