"""Conversions between epoch times, timestamps and the integer date, hour and minute columns of fact tables.

All timestamps are ``TIMESTAMP_NTZ``, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from houselights.days import DAYS_PER_WEEK
from houselights.defaults import TIME_ZONE
from houselights.functions.numbers import div

MINUTES_PER_DAY = 1440
SECONDS_PER_DAY = 86_400


def _to_column(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def day_number(timestamp: str | Column) -> Column:
    """Convert a date or timestamp to a ``yyyyMMdd`` integer."""
    return (
        F.year(timestamp) * 10000 + F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    )


def as_date(day: str | Column) -> Column:
    """Convert a valid ``yyyyMMdd`` integer to a date."""
    day = _to_column(day)
    return F.make_date(div(day, 10000), div(day, 100) % 100, day % 100)


def is_valid_day(day: str | Column) -> Column:
    """Check whether an integer is a valid ``yyyyMMdd`` date."""
    day = _to_column(day)
    return F.try_make_timestamp_ntz(
        div(day, 10000), div(day, 100) % 100, day % 100, *[F.lit(0)] * 3
    ).isNotNull()


def day_index(day: str | Column) -> Column:
    """Convert a ``yyyyMMdd`` day to days since the Unix epoch, for arithmetic across month boundaries."""
    return F.unix_date(as_date(day))


def day_at(index: str | Column) -> Column:
    """Convert a :func:`day_index` back to a ``yyyyMMdd`` day."""
    return day_number(F.date_from_unix_date(index))


def week_index(day: str | Column, first_day: int) -> Column:
    """Return the week index of a ``yyyyMMdd`` day, where week 0 starts on ``first_day``."""
    return F.floor((day_index(day) - day_index(F.lit(first_day))) / DAYS_PER_WEEK).cast(
        "int"
    )


def week_start(week: Column, first_day: int) -> Column:
    """Return the ``yyyyMMdd`` start date of a :func:`week_index`."""
    return day_at(day_index(F.lit(first_day)) + DAYS_PER_WEEK * week)


def day_spine(first: int, last: int) -> Column:
    """Build an array of every ``yyyyMMdd`` day in an inclusive range, to explode into a date spine."""
    return F.transform(
        F.sequence(day_index(F.lit(first)), day_index(F.lit(last)), F.lit(1)), day_at
    )


def minute_of_day() -> Column:
    """Compute minutes since midnight from the ``hour`` and ``minute`` columns."""
    return F.col("hour") * 60 + F.col("minute")


def hour_index() -> Column:
    """Compute hours since the Unix epoch from the ``date`` and ``hour`` columns."""
    return day_index("date") * 24 + F.col("hour")


def minute_index() -> Column:
    """Compute minutes since the Unix epoch from the ``date``, ``hour`` and ``minute`` columns."""
    return day_index("date").cast("bigint") * MINUTES_PER_DAY + minute_of_day()


def minute_index_to_timestamp(index: str | Column) -> Column:
    """Convert a :func:`minute_index` to a timestamp."""
    return F.timestamp_add("MINUTE", index, _epoch())


def epoch_ms_to_timestamp(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp."""
    return F.timestamp_add("MILLISECOND", epoch_ms, _epoch())


def timestamp_to_minute_index(timestamp: str | Column) -> Column:
    """Convert a timestamp to a :func:`minute_index`."""
    epoch_day = F.unix_date(_to_column(timestamp).cast("date")).cast("bigint")
    return epoch_day * MINUTES_PER_DAY + F.hour(timestamp) * 60 + F.minute(timestamp)


def epoch_to_local_timestamp(
    seconds: str | Column, time_zone: str = TIME_ZONE
) -> Column:
    """Convert epoch seconds to a local timestamp in ``time_zone``."""
    utc = F.timestamp_add("SECOND", seconds, _epoch())
    return (
        utc
        if time_zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc)
    )


def datetime_parts(timestamp: str | Column) -> list[Column]:
    """Split a timestamp into ``date``, ``hour`` and ``minute`` columns."""
    return [
        day_number(timestamp).alias("date"),
        F.hour(timestamp).alias("hour"),
        F.minute(timestamp).alias("minute"),
    ]


def epoch_parts(seconds: str | Column, time_zone: str = TIME_ZONE) -> list[Column]:
    """Split epoch seconds into ``date``, ``hour`` and ``minute`` columns. UTC skips time zone conversion for speed."""
    if time_zone != "UTC":
        return datetime_parts(epoch_to_local_timestamp(seconds, time_zone))
    epoch_day = F.floor(_to_column(seconds) / SECONDS_PER_DAY)
    second_of_day = F.pmod(seconds, SECONDS_PER_DAY)
    return [
        day_at(epoch_day.cast("int")).alias("date"),
        div(second_of_day, 3600).cast("int").alias("hour"),
        div(second_of_day % 3600, 60).cast("int").alias("minute"),
    ]
