"""Viewing analytics: concurrent viewers, channel switches and attribution of anonymous plays.

Plays are reduced to one row per viewer, minute and channel, or per device and day, before any window function runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from houselights.days import Days
from houselights.defaults import HISTORY
from houselights.functions.numbers import div
from houselights.functions.times import MINUTES_PER_DAY, day_at, minute_index
from houselights.operators.ranking import top_n_with_share
from houselights.operators.summary import filter_identified
from houselights.operators.timelines import SESSION_GAP_MINUTES, with_next_point
from houselights.scratch import materialize


def watch_spans(
    plays: DataFrame, days: Days = HISTORY, max_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Build ``[start, end)`` watch intervals in minutes per ``viewer`` and channel, with the ``next_source_id``.

    A viewer is normally a device. A device ID with multiple accounts may be a placeholder sent by many devices, so it
    is split into one viewer per account and, for anonymous plays, per IP address. Players report only start events, so
    a play is assumed to last until the viewer's next play, capped at ``max_minutes``. Timestamps have minute
    granularity; channels played in the same minute are ordered by name, and all but the last have zero duration.
    """
    person_key = F.when(F.col("uuid") == "", F.concat(F.lit("at "), "ip")).otherwise(
        F.concat(F.lit("as "), "uuid")
    )
    device_plays = filter_identified(
        plays.filter(days.covers("date")), "did"
    ).withColumn("start", minute_index())
    device_plays = materialize(
        device_plays.select(
            "did", "uuid", person_key.alias("person"), "start", "source_id"
        ),
        "plays",
    )
    device_flags = (
        filter_identified(device_plays)
        .groupBy("did")
        .agg((F.min("uuid") != F.max("uuid")).alias("shared"))
    )
    play_starts = (
        device_plays.join(materialize(device_flags.filter("shared")), "did", "left")
        .selectExpr(
            "struct(did, if(shared, person, '') AS person) AS viewer",
            "start",
            "source_id",
        )
        .distinct()
    )
    return with_next_point(play_starts, "viewer", "start", max_minutes, "next").select(
        *play_starts.columns,
        F.coalesce("next.start", F.col("start") + max_minutes).alias("end"),
        F.col("next.source_id").alias("next_source_id"),
    )


def peak_concurrent_viewers(spans: DataFrame) -> DataFrame:
    """Compute peak concurrency, its earliest minute and watch minutes per channel and day from :func:`watch_spans`.

    Each span emits a +1 and a -1 event for every day it overlaps. Events are pre-aggregated per minute, so the running
    sum's window partition is bounded by the number of minutes in a day, even for the busiest channel.
    """
    day_start = F.col("day") * MINUTES_PER_DAY
    span_days = F.sequence(
        div(F.col("start"), MINUTES_PER_DAY), div(F.col("end") - 1, MINUTES_PER_DAY)
    )
    start_minute = F.greatest(F.col("start") - day_start, F.lit(0))
    end_minute = F.least(F.col("end") - day_start, F.lit(MINUTES_PER_DAY))
    concurrency = (
        spans.filter("end > start")
        .withColumn("day", F.explode(span_days))
        .withColumns({"arrival": start_minute, "departure": end_minute})
        .selectExpr(
            "source_id",
            "day",
            "stack(2, arrival, 1, departure, -1) AS (minute, change)",
        )
        .groupBy("source_id", "day", "minute")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "viewers",
            F.sum("change").over(
                Window.partitionBy("source_id", "day").orderBy("minute")
            ),
        )
    )
    peak_minute_of_day = F.min_by("minute", F.struct(-F.col("viewers"), "minute"))
    return concurrency.groupBy(
        "source_id", day_at(F.col("day").cast("int")).alias("date")
    ).agg(
        F.max("viewers").alias("peak_viewers"),
        div(peak_minute_of_day, 60).cast("int").alias("peak_hour"),
        (peak_minute_of_day % 60).cast("int").alias("peak_minute"),
        F.sum(-F.col("change") * F.col("minute")).alias("watch_minutes"),
    )


def channel_switches(spans: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` destination channels for each channel, with their share of its outbound switches."""
    switches = spans.filter(F.col("next_source_id") != F.col("source_id"))
    switch_counts = switches.groupBy("source_id", "next_source_id").agg(
        F.count("*").alias("switches")
    )
    top_destinations = top_n_with_share(
        switch_counts, "source_id", "next_source_id", "switches", n, "switch_rank"
    )
    return top_destinations.select(
        "source_id", "switch_rank", "next_source_id", "switches", "share"
    )


def anonymous_play_owners(plays: DataFrame, days: Days = HISTORY) -> DataFrame:
    """Count anonymous plays per day and account, from devices on which only that account signed in during ``days``.

    The summary excludes anonymous plays. This recovers those that can be attributed to a single account.
    """
    account_id = F.nullif("uuid", F.lit(""))
    device_window = Window.partitionBy("did")
    min_account_id = F.min("lowest").over(device_window)
    max_account_id = F.max("highest").over(device_window)
    return (
        filter_identified(plays.filter(days.covers("date")), "did")
        .groupBy("did", "date")
        .agg(
            F.min(account_id).alias("lowest"),
            F.max(account_id).alias("highest"),
            F.count_if(account_id.isNull()).alias("n"),
        )
        .withColumn("uuid", F.when(min_account_id == max_account_id, min_account_id))
        .filter(F.isnotnull("uuid") & (F.col("n") > 0))
        .groupBy("date", "uuid")
        .agg(F.sum("n").alias("anonymous_plays"), F.count("*").alias("devices"))
    )
