"""Feed monitoring: late-arriving rows, gaps in hourly data and volume anomalies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from houselights.days import DAYS_PER_WEEK, Days
from houselights.functions.times import day_index, is_valid_day
from houselights.operators.sets import union_by_name, union_with_label
from houselights.sources.literals import hour_spine


def filter_late_rows(facts: DataFrame) -> DataFrame:
    """Return the rows whose load date differs from their event date."""
    return facts.filter(F.col("date") != F.col("load_date"))


def late_rows(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Count late-arriving rows per source, event date and load date. The affected event dates need recomputing."""
    dates = union_with_label(
        "source",
        {name: fact.select("date", "load_date") for name, fact in facts.items()},
    )
    grouped = filter_late_rows(dates).groupBy("source", "date", "load_date")
    return grouped.agg(
        (day_index("load_date") - day_index("date")).alias("days_late"),
        F.count("*").alias("row_count"),
    )


def hourly_row_counts(
    facts: Mapping[str, DataFrame], calendars: Mapping[str, Days]
) -> DataFrame:
    """Return the ``row_count`` per ``source``, ``date`` and ``hour`` of each source's calendar, including zeros.

    Late-arriving rows are counted by event time. The result has one row per source and hour, regardless of input size.
    """

    def union_hour_spine(fact: DataFrame, calendar: Days) -> DataFrame:
        valid = fact.filter(
            calendar.covers("date")
            & is_valid_day("date")
            & F.col("hour").between(0, 23)
        )
        return union_by_name(
            valid.selectExpr("date", "hour", "true AS present"),
            hour_spine(fact.sparkSession, calendar),
        )

    hours = union_with_label(
        "source",
        {name: union_hour_spine(fact, calendars[name]) for name, fact in facts.items()},
    )
    return hours.groupBy("source", "date", "hour").agg(
        F.count("present").alias("row_count")
    )


def feed_gaps(hourly_counts: DataFrame) -> DataFrame:
    """Return the start and length of each run of empty hours in :func:`hourly_row_counts`, per source."""
    # Gaps and islands: the running total is constant within a gap, so it serves as the grouping key.
    running_total = F.sum("row_count").over(
        Window.partitionBy("source").orderBy("date", "hour")
    )
    return (
        hourly_counts.withColumn("rows_so_far", running_total)
        .filter(F.col("row_count") == 0)
        .groupBy("source", "rows_so_far")
        .agg(
            F.min(F.struct("date", "hour")).alias("start"),
            F.count("*").cast("int").alias("gap_hours"),
        )
        .select("source", "start.date", "start.hour", "gap_hours")
    )


def volume_alerts(
    hourly_counts: DataFrame, factor: float = 1.5, num_stddevs: int = 4
) -> DataFrame:
    """Return the :func:`hourly_row_counts` that ``drop`` or ``surge`` against that hour's trailing 7-day median.

    This detects partial outages and duplicate deliveries, which leave no gap. The count and the median must differ by
    more than both ``factor`` and ``num_stddevs`` Poisson standard deviations, to avoid false positives at low volume.
    """
    prior_week = (
        Window.partitionBy("source", "hour")
        .orderBy("date")
        .rowsBetween(-DAYS_PER_WEEK, -1)
    )
    baseline = F.when(
        F.count("*").over(prior_week) == DAYS_PER_WEEK,
        F.percentile("row_count", 0.5).over(prior_week),
    )
    smaller = F.least("row_count", "usual_rows")
    larger = F.greatest("row_count", "usual_rows")
    return (
        hourly_counts.withColumn("usual_rows", baseline.cast("bigint"))
        .filter(
            (larger > factor * smaller)
            & (larger - smaller > num_stddevs * F.sqrt(larger))
        )
        .withColumn(
            "alert", F.when(F.col("row_count") == smaller, "drop").otherwise("surge")
        )
    )
