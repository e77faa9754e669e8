"""Forecast hourly plays per platform from a level for each weekday, a shared trend and hourly seasonality.

Outliers such as gala days and outages are detected by their deviation from the weekday median and excluded from the
fit. The first aggregation reduces the data to one row per platform and hour, regardless of the number of plays.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from houselights.days import DAYS_PER_WEEK, Days, add_days
from houselights.defaults import HISTORY_START
from houselights.functions.platforms import PLAY_PLATFORMS
from houselights.functions.times import day_index
from houselights.operators.sets import union_by_name
from houselights.sources.literals import hour_spine

# Half-life of the exponential decay used to weight past days. The full history contributes to the fit.
HALF_LIFE_DAYS = 28

# A day is an outlier unless its plays are within this factor of the median for its weekday in the surrounding weeks.
OUTLIER_FACTOR = 1.5

# An hour with no plays is an outage if the median for that hour of day is at least this many plays.
OUTAGE_PLAYS = 10


def hourly_plays(plays: DataFrame, days: Days, platforms: Sequence[str]) -> DataFrame:
    """Count the ``actual`` plays per platform, day and hour, including hours with no plays."""
    filtered_plays = plays.filter(
        days.covers("date") & F.col("bid").isin(*platforms)
    ).withColumn("n", F.lit(1))
    spine = hour_spine(plays.sparkSession, days).withColumn(
        "bid", F.explode(F.lit(list(platforms)))
    )
    return (
        union_by_name(filtered_plays, spine)
        .groupBy("bid", "date", "hour")
        .agg(F.count("n").alias("actual"))
    )


def _platform_window(*keys: str) -> WindowSpec:
    return Window.partitionBy("bid", *keys)


def _recency_weighted_mean(value: Column, *keys: str) -> Column:
    weight = F.when(value.isNotNull(), F.pow(2, F.col("day") / HALF_LIFE_DAYS))
    return F.try_divide(
        F.sum(weight * value).over(_platform_window(*keys)),
        F.sum(weight).over(_platform_window(*keys)),
    )


def _with_baseline_totals(hourly_counts: DataFrame) -> DataFrame:
    """Add the training columns: ``seen`` (plays in each past hour) and ``total`` (plays on each past non-outlier day).

    Outage hours are treated as missing, and the daily total is extrapolated from the remaining hours.
    """
    observed = F.col("seen")
    hourly_median = F.col("usual")
    total = F.col("total")
    day_window = _platform_window("date")
    coverage = F.try_divide(
        F.sum(F.when(observed.isNotNull(), hourly_median)).over(day_window),
        F.sum(hourly_median).over(day_window),
    )
    weekday_window = (
        _platform_window("weekday")
        .orderBy("day")
        .rangeBetween(-HALF_LIFE_DAYS, HALF_LIFE_DAYS)
    )
    median_total = F.percentile(total, 0.5).over(weekday_window)
    return (
        hourly_counts.withColumn("seen", F.when(F.col("day") <= 0, F.col("actual")))
        .withColumn("usual", F.median(observed).over(_platform_window("hour")))
        .withColumn(
            "seen", F.when((observed > 0) | (hourly_median < OUTAGE_PLAYS), observed)
        )
        .withColumn(
            "total",
            F.try_divide(
                F.sum(observed).over(_platform_window("date")),
                F.coalesce(coverage, F.lit(1.0)),
            ),
        )
        .withColumn(
            "total",
            F.when(
                F.abs(F.log(total) - F.log(median_total)) < math.log(OUTLIER_FACTOR),
                total,
            ),
        )
    )


def hourly_play_forecast(
    plays: DataFrame,
    cutoff: int,
    horizon_days: int = 7,
    platforms: Sequence[str] = tuple(PLAY_PLATFORMS.values()),
) -> DataFrame:
    """Fit on data up to the cutoff and return ``forecast`` and ``actual`` plays for each hour of the horizon."""
    days = Days.between(HISTORY_START, add_days(cutoff, horizon_days))
    day, observed, total, offset, trend = map(
        F.col, ("day", "seen", "total", "offset", "trend")
    )
    hourly_counts = (
        hourly_plays(plays, days, platforms)
        .repartition("bid")
        .withColumn("day", day_index("date") - day_index(F.lit(cutoff)))
        .withColumn("weekday", F.pmod(day, F.lit(DAYS_PER_WEEK)))
    )
    # Fit the least-squares slope of the log totals, comparing each day only with the same weekday in other weeks.
    training_day = F.when(total.isNotNull(), day)
    slope = F.try_divide(
        _recency_weighted_mean(offset * F.log(total)),
        _recency_weighted_mean(offset * offset),
    )
    level = F.coalesce(
        _recency_weighted_mean(total / trend, "weekday"),
        _recency_weighted_mean(total / trend),
    )
    return (
        _with_baseline_totals(hourly_counts)
        .withColumn(
            "offset", training_day - _recency_weighted_mean(training_day, "weekday")
        )
        .withColumn("trend", F.exp(F.coalesce(slope, F.lit(0.0)) * day))
        .withColumn(
            "forecast",
            F.coalesce(
                level * trend * _recency_weighted_mean(observed / total, "hour"),
                F.lit(0.0),
            ),
        )
        .filter(day > 0)
        .select("bid", "date", "hour", "actual", "forecast")
    )
