"""Date filters that support predicate pushdown on sources without a ``yyyyMMdd`` column."""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Callable, Iterable
from functools import reduce
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.days import EPOCH_DAY_BOUNDS, Days, add_days, to_date
from houselights.defaults import TIME_ZONE

# Epoch timestamps are 32-bit seconds. Larger values are either milliseconds or invalid data.
EPOCH_LIMIT = 2**31


def _any_of(predicates: Iterable[Column]) -> Column:
    return reduce(operator.or_, predicates, F.lit(False))


def midnight_epoch(day: int, time_zone: str = TIME_ZONE) -> int:
    """Return the start of a day in the given time zone, in epoch seconds."""
    return int(
        dt.datetime.combine(to_date(day), dt.time(), ZoneInfo(time_zone)).timestamp()
    )


def filter_epoch_days(
    df: DataFrame, column: str, days: Days, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Filter to rows whose epoch seconds fall on the given local days, using range predicates on the raw column."""
    ranges = (
        (
            midnight_epoch(first, time_zone),
            min(midnight_epoch(add_days(last, 1), time_zone), EPOCH_LIMIT),
        )
        for first, last in days.clip(*EPOCH_DAY_BOUNDS).runs
    )
    return df.filter(
        _any_of(
            (F.col(column) >= start) & (F.col(column) < end) for start, end in ranges
        )
    )


def _compare_date_parts(compare: Callable[[Column, int], Column], day: int) -> Column:
    """Compare ``(view_year, view_month, view_day)`` to ``day`` lexicographically. Equal dates also match."""
    predicate = F.lit(True)
    for name, part in (
        ("view_day", day % 100),
        ("view_month", day // 100 % 100),
        ("view_year", day // 10000),
    ):
        predicate = compare(F.col(name), part) | ((F.col(name) == part) & predicate)
    return predicate


def filter_view_days(views: DataFrame, days: Days) -> DataFrame:
    """Filter the live app's view records to the given days and add a ``date`` column.

    A bounded range also filters the raw year, month and day columns, allowing pushdown to a database or Parquet scan.
    """
    year = F.col("view_year")
    month = F.col("view_month")
    day = F.col("view_day")
    if days and not days.is_open:
        in_range = _compare_date_parts(operator.gt, days.first) & _compare_date_parts(
            operator.lt, days.last
        )
        views = views.filter(in_range | ~(month.between(0, 99) & day.between(0, 99)))
    date = (year.cast("bigint") * 10000 + month.cast("bigint") * 100 + day).try_cast(
        "int"
    )
    return views.withColumn("date", date).filter(days.covers("date"))
