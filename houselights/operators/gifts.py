"""Aggregate gift events into the gift table, which has one row per sender, recipient, gift item and minute."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import ALL_DAYS, Days
from houselights.functions.numbers import clamp_non_negative
from houselights.functions.platforms import GIFT_PLATFORMS, platform_code
from houselights.functions.text import null_to_empty
from houselights.functions.times import datetime_parts
from houselights.operators.quality import TableRules

GIFT_RULES = TableRules(
    columns={
        "load_date": "int",
        "date": "int",
        "bid": "string",
        "hour": "int",
        "minute": "int",
        "mode": "string",
        "from_uuid": "string",
        "to_uuid": "string",
        "gid": "string",
        "ip": "string",
        "popularity_inc": "bigint",
        "total_price": "bigint",
    },
    widths={"mode": 5, "from_uuid": 50, "to_uuid": 50, "ip": 20},
    account_column="from_uuid",
)

MINUTE_KEYS = (
    "load_date",
    "date",
    "hour",
    "minute",
    "invoker_source",
    "gift_type",
    "from_uid",
    "to_uid",
    "gid",
    "ip",
)


def sum_gift_minutes(gifts: DataFrame) -> DataFrame:
    """Sum popularity and price by :data:`MINUTE_KEYS`. The output can be re-aggregated with this function."""
    return gifts.groupBy(*MINUTE_KEYS).agg(
        F.sum("popularity_inc").alias("popularity_inc"),
        F.sum("total_price").alias("total_price"),
    )


def with_gift_minute(eventlist: DataFrame) -> DataFrame:
    """Replace the ``ctime`` of gift events with ``date``, ``hour`` and ``minute`` columns."""
    return eventlist.select("*", *datetime_parts("ctime")).drop("ctime")


def gift_minute_totals(eventlist: DataFrame) -> DataFrame:
    """Aggregate gift events into per-minute totals, net of refunds. Grouping keys keep their raw values."""
    return sum_gift_minutes(with_gift_minute(eventlist))


def validate_gift_totals(
    totals: DataFrame, platforms: Mapping[str, str] = GIFT_PLATFORMS
) -> DataFrame:
    """Normalize and validate per-minute totals.

    Defaults are applied after aggregation, so a refund only offsets gifts in the same minute.
    """
    normalized = totals.select(
        "load_date",
        "date",
        null_to_empty(platform_code("invoker_source", platforms)).alias("bid"),
        "hour",
        "minute",
        null_to_empty("gift_type").alias("mode"),
        null_to_empty("from_uid").alias("from_uuid"),
        null_to_empty("to_uid").alias("to_uuid"),
        F.when(F.col("gid") >= 0, F.col("gid").cast("string"))
        .otherwise("")
        .alias("gid"),
        null_to_empty("ip").alias("ip"),
        clamp_non_negative("popularity_inc").alias("popularity_inc"),
        clamp_non_negative("total_price").alias("total_price"),
    )
    return GIFT_RULES.check(normalized)


def gift_candidates(
    eventlist: DataFrame,
    days: Days = ALL_DAYS,
    platforms: Mapping[str, str] = GIFT_PLATFORMS,
) -> DataFrame:
    """Return the per-minute totals for the given load dates with their validation results."""
    return validate_gift_totals(
        gift_minute_totals(eventlist.filter(days.covers("load_date"))), platforms
    )


def gift_events(eventlist: DataFrame, days: Days = ALL_DAYS) -> DataFrame:
    """Return the valid rows for the gift table. Late-arriving gifts keep both their event ``date`` and ``load_date``."""
    return GIFT_RULES.accepted(gift_candidates(eventlist, days))
