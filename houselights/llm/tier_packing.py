"""Bin-pack one shard's documents into context windows of several sizes, using only the document lengths."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import zip_longest
from operator import attrgetter
from typing import NamedTuple

_LENGTH = attrgetter("length")
_GAP = attrgetter("gap")
# Limit the number of pieces or windows examined per selection to keep the running time linear.
_MAX_CANDIDATES = 64


class Piece(NamedTuple):
    """A contiguous span of a document's tokens. Pieces sort by length."""

    length: int
    document: int
    start: int


@dataclass
class Window:
    tier: int
    gap: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.gap -= piece.length


def _pack_tier(pieces: list[Piece], tier: int) -> list[Window]:
    """Pack pieces using best-fit decreasing. Returns the windows ordered from fullest to emptiest."""
    windows: list[Window] = []
    for piece in reversed(pieces):
        index = bisect_left(windows, piece.length, key=_GAP)
        window = windows.pop(index) if index < len(windows) else Window(tier, tier)
        window.add(piece)
        insort(windows, window, key=_GAP)
    return windows


def _find_filler_index(
    pending: list[Piece], gap: int, min_leftover: int, least: int, splits: Counter[int]
) -> int:
    """Return the index of the longest piece that fills the gap exactly or leaves at least ``min_leftover`` of it.

    If there is none, select a piece to split, preferring one that leaves a remainder of at least ``least`` tokens and
    belongs to a document with few splits.
    """
    n_fitting = bisect_right(pending, gap, key=_LENGTH)
    if n_fitting and pending[n_fitting - 1].length < gap:
        n_fitting = bisect_right(pending, gap - min_leftover, key=_LENGTH)
    if n_fitting:
        return n_fitting - 1
    indices = range(bisect_left(pending, gap + least, key=_LENGTH), len(pending))
    return min(
        indices[:: -1 - len(indices) // _MAX_CANDIDATES],
        key=lambda i: splits[pending[i].document],
        default=-1,
    )


def _fill_gaps(
    windows: list[Window],
    pending: list[Piece],
    allow_padding: bool,
    least: int,
    splits: Counter[int],
) -> None:
    """Fill each window's gap with pending pieces, splitting the last one if needed and requeuing its remainder.

    When no pieces are pending, unpack a donor window: among the emptiest windows, the one whose documents have been
    split least. A donor is also unpacked before splitting a document a third time, after which even a fragment shorter
    than ``least`` is preferred to another split.
    """
    min_gap, min_leftover = (least, 1) if allow_padding else (1, least)
    for window_index, window in enumerate(windows):
        is_strict = True
        while window.gap >= min_gap and (pending or window is not windows[-1]):
            index = _find_filler_index(
                pending,
                window.gap,
                *((min_leftover, least) if is_strict else (1, 1)),
                splits,
            )
            at_split_limit = (
                pending
                and pending[index].length > window.gap
                and splits[pending[index].document] >= 2
            )
            if not pending or (at_split_limit and is_strict):
                if candidates := range(len(windows) - 1, window_index, -1)[
                    :_MAX_CANDIDATES
                ]:
                    donor = min(
                        candidates,
                        key=lambda i: max(
                            splits[piece.document] for piece in windows[i].pieces
                        ),
                    )
                    for piece in windows.pop(donor).pieces:
                        insort(pending, piece)
                is_strict = is_strict and not at_split_limit
                continue
            length, document, start = pending.pop(index)
            if length > window.gap:
                splits[document] += 1
                insort(
                    pending, Piece(length - window.gap, document, start + window.gap)
                )
            window.add(Piece(min(length, window.gap), document, start))


def pack_documents(
    lengths: Sequence[int],
    tiers: Sequence[int],
    least: int = 1,
    lanes: Sequence[int] = (),
) -> list[Window]:
    """Pack documents into windows so that every token appears exactly once.

    Documents are split to fit the longest tier, and each piece is assigned to the shortest tier that fits it. Tiers are
    processed from longest to shortest: each is packed, then its gaps are filled. Filling a window splits at most one
    piece. Every window but the last is exactly full, except that the longest tier leaves gaps of fewer than ``least``
    tokens unfilled, because such a short fragment has no training value.

    Documents in different ``lanes`` are packed one lane at a time and share only the window at a lane boundary.
    """
    limits, splits = sorted({0, *tiers}), Counter()
    max_tier = limits[-1]
    pieces_by_lane = defaultdict(list)
    packed_windows = []
    for document, (length, lane) in enumerate(zip_longest(lengths, lanes, fillvalue=0)):
        pieces_by_lane[lane] += (
            Piece(min(max_tier, length - start), document, start)
            for start in range(0, length, max_tier)
        )
    for lane in sorted(pieces_by_lane):
        pending = sorted(
            pieces_by_lane[lane]
            + (packed_windows.pop().pieces if packed_windows else [])
        )
        while pending:
            tier_index = bisect_left(limits, pending[-1].length)
            n_shorter = bisect_right(pending, limits[tier_index - 1], key=_LENGTH)
            windows = _pack_tier(pending[n_shorter:], limits[tier_index])
            pending = pending[:n_shorter]
            _fill_gaps(windows, pending, limits[tier_index] == max_tier, least, splits)
            packed_windows += windows
    return packed_windows
