"""Comment spike detection: bursts on a channel and flooding by individual accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import Days
from houselights.defaults import HISTORY
from houselights.functions.text import ascii_lower
from houselights.functions.times import minute_index
from houselights.operators.filters import filter_epoch_days
from houselights.operators.summary import filter_identified
from houselights.operators.timelines import sliding_sum


def comment_bursts(
    comments: DataFrame, min_comments: int = 5, factor: int = 3, prior_minutes: int = 30
) -> DataFrame:
    """Return the minutes in which a channel's comment count is at least ``factor`` times its trailing average."""
    channel_keys = ("activity_id", "channel_id")
    minute_counts = comments.groupBy(*channel_keys, "date", "hour", "minute").agg(
        F.count("*").alias("comments"),
        F.count_distinct(F.nullif("uuid", F.lit(""))).alias("commenters"),
    )
    indexed_counts = minute_counts.withColumn("time", minute_index())
    comment_count = F.col("comments")
    return (
        sliding_sum(
            indexed_counts,
            channel_keys,
            "time",
            "comments",
            (-prior_minutes, -1),
            "prior_comments",
        )
        .filter(
            (comment_count >= min_comments)
            & (prior_minutes * comment_count >= factor * F.col("prior_comments"))
        )
        .select(
            *channel_keys,
            "date",
            "hour",
            "minute",
            "comments",
            "prior_comments",
            "commenters",
        )
    )


def comment_floods(
    audit: DataFrame,
    days: Days = HISTORY,
    min_repeats: int = 5,
    window_seconds: int = 60,
) -> DataFrame:
    """Return the (account, phrase) pairs with at least ``min_repeats`` posts in a sliding window of ``window_seconds``.

    Phrases are trimmed and ASCII-lowercased for comparison. ``peak_start`` is the start of the earliest peak window.
    """
    posts = (
        filter_identified(filter_epoch_days(audit, "create_time", days))
        .filter(F.trim("barrage_content") != "")
        .groupBy(
            "uuid",
            ascii_lower(F.trim("barrage_content")).alias("phrase"),
            "create_time",
        )
        .agg(F.count("*").alias("posts"))
    )
    window_counts = sliding_sum(
        posts,
        ["uuid", "phrase"],
        "create_time",
        "posts",
        (0, window_seconds - 1),
        "in_span",
    )
    return (
        window_counts.groupBy("uuid", "phrase")
        .agg(
            F.max("in_span").alias("peak_count"),
            F.min_by("create_time", F.struct(-F.col("in_span"), "create_time")).alias(
                "peak_start"
            ),
            F.sum("posts").alias("total_count"),
        )
        .filter(F.col("peak_count") >= min_repeats)
    )
