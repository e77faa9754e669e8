"""Build the comment table from the moderation log of on-screen comments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import Days
from houselights.defaults import HISTORY, TIME_ZONE
from houselights.functions.platforms import COMMENT_PLATFORMS, platform_code
from houselights.functions.text import null_to_empty, fill_missing
from houselights.functions.times import epoch_parts
from houselights.operators.filters import filter_epoch_days
from houselights.operators.planning import broadcast_if_few
from houselights.operators.quality import TableRules

UNKNOWN_ID = "-1"

COMMENT_RULES = TableRules(
    columns={
        "date": "int",
        "bid": "string",
        "hour": "int",
        "minute": "int",
        "activity_id": "string",
        "channel_id": "string",
        "uuid": "string",
        "barrage": "string",
        "ip": "string",
    },
    widths={"activity_id": 50, "channel_id": 50, "uuid": 50, "barrage": 255, "ip": 20},
    required=("uuid", "barrage"),
)


def join_channel_activity(audit: DataFrame, channels: DataFrame) -> DataFrame:
    """Left join comments to their channel's activities, giving one row per activity or one with a null activity."""
    lookup = broadcast_if_few(channels).select("activity_id", "channel_id").distinct()
    return audit.join(
        lookup, F.col("video_id").eqNullSafe(F.col("channel_id")), "left"
    ).drop("channel_id")


def comment_candidates(
    audit: DataFrame,
    channels: DataFrame,
    days: Days = HISTORY,
    time_zone: str = TIME_ZONE,
    platforms: Mapping[str, str] = COMMENT_PLATFORMS,
) -> DataFrame:
    """Return the comments for the given days with their activity, platform and validation results."""
    enriched = join_channel_activity(
        filter_epoch_days(audit, "create_time", days, time_zone), channels
    )
    comments = enriched.select(
        *epoch_parts("create_time", time_zone),
        null_to_empty(platform_code("device", platforms)).alias("bid"),
        fill_missing("activity_id", UNKNOWN_ID).alias("activity_id"),
        fill_missing("video_id", UNKNOWN_ID).alias("channel_id"),
        "uuid",
        F.col("barrage_content").alias("barrage"),
        fill_missing("ip", UNKNOWN_ID).alias("ip"),
    )
    return COMMENT_RULES.check(comments.withColumn("load_date", F.col("date")))


def comment_events(
    audit: DataFrame,
    channels: DataFrame,
    days: Days = HISTORY,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Return the valid rows for the comment table. Comments appear twice if their channel is in two activities."""
    return COMMENT_RULES.accepted(comment_candidates(audit, channels, days, time_zone))
