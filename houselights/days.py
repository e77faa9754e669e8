"""Utilities for ``yyyyMMdd`` integer dates and the date ranges that jobs process."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7

UNBOUNDED_START = -(2**31)
UNBOUNDED_END = 2**31 - 1

# The date range representable by 32-bit epoch seconds, in any time zone.
EPOCH_DAY_BOUNDS = (19700101, 20380120)


def to_date(day: int) -> dt.date:
    """Convert a ``yyyyMMdd`` integer to a date."""
    try:
        return dt.date(day // 10000, day // 100 % 100, day % 100)
    except ValueError as error:
        raise ValueError(f"{day} is not a day written as yyyyMMdd") from error


def _is_valid_day(day: int) -> bool:
    try:
        return bool(to_date(day))
    except ValueError:
        return False


def from_date(date: dt.date) -> int:
    """Convert a date to a ``yyyyMMdd`` integer."""
    return date.year * 10000 + date.month * 100 + date.day


def add_days(day: int, count: int) -> int:
    """Add ``count`` calendar days to ``day``. ``count`` may be negative."""
    return from_date(to_date(day) + dt.timedelta(days=count))


def previous_day(day: int) -> int:
    """Return the day before ``day``."""
    return add_days(day, -1)


def days_between(first: int, last: int) -> int:
    """Return the number of calendar days from ``first`` to ``last``."""
    return (to_date(last) - to_date(first)).days


def find_history_end(
    rows_by_day: Mapping[int, int], min_percent: int = 1, max_gap_days: int = 366
) -> int | None:
    """Return the last day of a history, ignoring future-dated outliers caused by bad clocks.

    Days are split into segments at gaps longer than ``max_gap_days``, and the segment with the most rows is used. The
    result is its last day with at least ``min_percent`` percent of the row-weighted mean daily row count.
    """
    segments: list[dict[int, int]] = []
    for previous, day in pairwise([None, *sorted(filter(_is_valid_day, rows_by_day))]):
        if previous is None or days_between(previous, day) > max_gap_days:
            segments.append({})
        segments[-1][day] = rows_by_day[day]
    history = max(segments, key=lambda segment: sum(segment.values()), default={})
    total = sum(history.values())
    sum_squares = sum(count**2 for count in history.values())
    return max(
        (
            day
            for day, count in history.items()
            if 100 * count * total >= min_percent * sum_squares
        ),
        default=None,
    )


def _expand_day_range(first: int, last: int) -> list[int]:
    return (
        [first]
        if first == last
        else [add_days(first, n) for n in range(days_between(first, last) + 1)]
    )


@dataclass(frozen=True)
class Days:
    """A set of days, stored as sorted inclusive ranges.

    Every job accepts one, so daily runs, backfills and reruns of non-contiguous days all use a single Spark plan.
    """

    runs: tuple[tuple[int, int], ...]

    @classmethod
    def between(cls, first: int, last: int) -> Days:
        """Create a range from ``first`` to ``last``, inclusive."""
        if to_date(first) > to_date(last):
            raise ValueError(f"the range starts on {first}, after its end on {last}")
        return cls(((first, last),))

    @classmethod
    def since(cls, first: int) -> Days:
        """Create an open-ended range starting on ``first``."""
        return cls(((from_date(to_date(first)), UNBOUNDED_END),))

    @classmethod
    def of(cls, days: Iterable[int]) -> Days:
        """Create a set containing exactly the given days."""
        runs: list[tuple[int, int]] = []
        for date in sorted({to_date(day) for day in days}):
            day = from_date(date)
            if runs and days_between(runs[-1][1], day) == 1:
                runs[-1] = (runs[-1][0], day)
            else:
                runs.append((day, day))
        return cls(tuple(runs))

    @classmethod
    def found(cls, values: Collection[int]) -> Days:
        """Create a set from days found in data. Each invalid date, such as a year after 9999, gets its own range."""
        invalid_runs = {(value, value) for value in values if not _is_valid_day(value)}
        return cls(
            tuple(
                sorted(invalid_runs.union(cls.of(filter(_is_valid_day, values)).runs))
            )
        )

    @classmethod
    def spanning(cls, days: Iterable[int]) -> Days:
        """Create a range spanning the given days, ignoring invalid or out-of-bounds dates from bad clocks."""
        valid_days = [
            day
            for day in days
            if _is_valid_day(day) and EPOCH_DAY_BOUNDS[0] <= day <= EPOCH_DAY_BOUNDS[1]
        ]
        return cls.between(min(valid_days), max(valid_days)) if valid_days else cls(())

    @property
    def first(self) -> int:
        return self.runs[0][0]

    @property
    def last(self) -> int:
        return self.runs[-1][1]

    @property
    def is_open(self) -> bool:
        """Whether the set is unbounded at either end."""
        return bool(self) and (
            self.first == UNBOUNDED_START or self.last == UNBOUNDED_END
        )

    def clip(self, first: int = UNBOUNDED_START, last: int = UNBOUNDED_END) -> Days:
        """Restrict the set to the days from ``first`` to ``last``, inclusive."""
        clipped = ((max(start, first), min(end, last)) for start, end in self.runs)
        return Days(tuple((start, end) for start, end in clipped if start <= end))

    def others(self) -> Days:
        """Return the complement of this set."""
        starts = [UNBOUNDED_START, *(end + 1 for _, end in self.runs)]
        ends = [*(start - 1 for start, _ in self.runs), UNBOUNDED_END]
        return Days(
            tuple((start, end) for start, end in zip(starts, ends) if start <= end)
        )

    def missing_from(self, observed: Collection[int] | Days) -> Days:
        """Return this set's days that are not in ``observed``. An unbounded set is limited to the observed span."""
        expected = Days.spanning(observed) if self.is_open else self
        return Days.of(day for day in expected if day in self and day not in observed)

    def as_sql(self, column: str) -> str:
        """Build a SQL predicate that matches these days on a ``yyyyMMdd`` column."""
        predicates = [
            f"{column} >= {start} AND {column} <= {end}"
            for start, end in self.runs
            if start < end
        ]
        if single_days := [str(start) for start, end in self.runs if start == end]:
            predicates.append(f"{column} IN ({', '.join(single_days)})")
        return " OR ".join(predicates) or "1 = 0"

    def covers(self, column: str) -> Column:
        """Build a filter on a ``yyyyMMdd`` column that supports partition pruning and predicate pushdown."""
        return F.expr(self.as_sql(column))

    def __and__(self, other: Days) -> Days:
        overlaps, max_end = [], [UNBOUNDED_START - 1] * 2
        for start, end, side in sorted(
            (*run, side) for side, days in enumerate((self, other)) for run in days.runs
        ):
            if max(start, max_end[side] + 1) <= min(end, max_end[1 - side]):
                overlaps.append((start, min(end, max_end[1 - side])))
            max_end[side] = max(max_end[side], end)
        return Days(tuple(overlaps))

    def __or__(self, other: Days) -> Days:
        return (self.others() & other.others()).others()

    def __str__(self) -> str:
        return ", ".join(
            str(start) if start == end else f"{start} to {end}"
            for start, end in self.runs
        )

    def __bool__(self) -> bool:
        return bool(self.runs)

    def __contains__(self, day: int) -> bool:
        return any(start <= day <= end for start, end in self.runs)

    def __iter__(self) -> Iterator[int]:
        if self.is_open:
            raise ValueError("an open range of days cannot be listed")
        return (
            day for start, end in self.runs for day in _expand_day_range(start, end)
        )


ALL_DAYS = Days(((UNBOUNDED_START, UNBOUNDED_END),))
NO_DAYS = Days(())
