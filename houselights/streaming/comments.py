"""Streaming job that computes the live comment rate per activity."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.functions.times import (
    day_number,
    minute_index_to_timestamp,
    minute_index,
)
from houselights.sources.tables import DayTable
from houselights.streaming.inbox import Inbox
from houselights.streaming.job import StreamJob

WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "5 minutes"
RATE_SCHEMA = "date int, activity_id string, window_start timestamp_ntz, comments bigint, anonymous_comments bigint"


def _add_up(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("comments", "anonymous_comments"))
    return counts.groupBy("date", "activity_id", "window_start").agg(*sums)


class CommentRate(StreamJob):
    """Counts comments per activity in sliding windows. Partial counts go to a journal, so Spark keeps no state."""

    @cached_property
    def rates(self) -> DayTable:
        return self._table("comment_rate", RATE_SCHEMA)

    def arrivals(self, inbox: Inbox) -> DataFrame:
        comments_df = inbox.comments().withColumn(
            "time", minute_index_to_timestamp(minute_index())
        )
        return comments_df.select(
            "activity_id", "uuid", F.window("time", WINDOW_LENGTH, WINDOW_SLIDE)
        ).select(
            day_number("window.start").alias("date"),
            "activity_id",
            F.col("window.start").alias("window_start"),
            F.lit(1).alias("comments"),
            (F.col("uuid") == "").cast("int").alias("anonymous_comments"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._journal("counts", RATE_SCHEMA, combine=_add_up).record_and_publish(
            batch_df, batch_id, self.rates
        )

    def result(self) -> DataFrame:
        return self.rates.read().drop("date")
