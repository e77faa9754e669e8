"""Daily user summary: plays, comments, gifts and payments aggregated per user and day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import Days
from houselights.defaults import CAMPAIGN_ACTIVITY, HISTORY
from houselights.functions.numbers import sum_or_zero
from houselights.operators.planning import broadcast_if_few
from houselights.operators.sets import union_by_name
from houselights.sources.raw import Sources

SUMMARY_KEYS = ("date", "uuid")
MEASURES = ("vv_num", "barrage_num", "gift_num", "gift_price", "money")
SUMMARY_SCHEMA = "date int, uuid string, " + ", ".join(
    f"{measure} bigint" for measure in MEASURES
)


class EngagementFacts(NamedTuple):
    """The four user engagement fact tables."""

    plays: DataFrame
    comments: DataFrame
    gifts: DataFrame
    payments: DataFrame

    def on(self, days: Days) -> EngagementFacts:
        """Filter each fact table to the rows whose event date is in ``days``."""
        return EngagementFacts(*(fact.filter(days.covers("date")) for fact in self))


@dataclass(frozen=True)
class Campaign:
    """An activity, the channel mapping that attributes plays to it, and its cast (a list or a ``uid`` DataFrame)."""

    activity_id: str
    channels: DataFrame
    cast: Sequence[str] | DataFrame

    @classmethod
    def from_sources(
        cls, sources: Sources, activity_id: str = CAMPAIGN_ACTIVITY
    ) -> Campaign:
        """Build a campaign from the source tables. Only the main campaign has a cast: the directory's actors."""
        cast = (
            directory_cast(sources.table("live_directory"))
            if activity_id == CAMPAIGN_ACTIVITY
            else ()
        )
        return cls(activity_id, sources.table("live_channel"), cast)


def directory_cast(directory: DataFrame) -> DataFrame:
    """Return the ``uid`` of each actor in the directory."""
    return directory.filter(F.col("kind") == "actor").select("uid")


def directory_casts(directory: DataFrame) -> DataFrame:
    """Return the ``activity_id`` and ``uid`` of each cast member in the directory."""
    return directory_cast(directory).withColumn("activity_id", F.lit(CAMPAIGN_ACTIVITY))


def filter_identified(df: DataFrame, account_col: str = "uuid") -> DataFrame:
    """Keep the rows with a non-empty account ID."""
    return df.filter(F.col(account_col) != "")


def filter_activity(df: DataFrame, activity_id: str) -> DataFrame:
    """Keep the rows for the given activity."""
    return df.filter(F.col("activity_id") == activity_id)


def filter_recipients(gifts: DataFrame, cast: Sequence[str] | DataFrame) -> DataFrame:
    """Keep the gifts sent to a cast member. Duplicate cast entries do not duplicate gifts."""
    if isinstance(cast, DataFrame):
        cast_members = broadcast_if_few(cast.select(F.col("uid").alias("to_uuid")))
        return gifts.join(cast_members, "to_uuid", "left_semi").select(gifts.columns)
    return gifts.filter(F.col("to_uuid").isin(list(cast)))


def campaign_engagement(facts: EngagementFacts, campaign: Campaign) -> EngagementFacts:
    """Filter the facts to plays and comments on the campaign's channels and gifts to its cast.

    Payments are not attributed to a campaign, so they are left unfiltered.
    """
    channels = filter_activity(campaign.channels, campaign.activity_id).select(
        F.col("channel_id").alias("source_id")
    )
    return facts._replace(
        plays=facts.plays.join(broadcast_if_few(channels), "source_id", "left_semi"),
        comments=filter_activity(facts.comments, campaign.activity_id),
        gifts=filter_recipients(facts.gifts, campaign.cast),
    )


def play_measures(plays: DataFrame) -> DataFrame:
    """Map each play to its summary measures, excluding anonymous plays."""
    return filter_identified(plays).select("date", "uuid", F.lit(1).alias("vv_num"))


def comment_measures(comments: DataFrame) -> DataFrame:
    """Map each comment row to its summary measures."""
    return comments.select("date", "uuid", F.lit(1).alias("barrage_num"))


def gift_measures(gifts: DataFrame) -> DataFrame:
    """Map each per-minute gift aggregate to its sender's summary measures."""
    return gifts.selectExpr(
        "date", "from_uuid AS uuid", "1 AS gift_num", "total_price AS gift_price"
    )


def payment_measures(payments: DataFrame) -> DataFrame:
    """Map each payment to its summary measures."""
    return payments.select("date", "uuid", "money")


def sum_measures(*parts: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """Sum the measures present in any of ``parts``, grouped by ``keys`` (user and day by default).

    Aggregating a union takes one shuffle, whereas joining separate totals takes several. Partial aggregation also
    handles skew: even an account with a third of all rows shuffles only one row per day from each task.
    """
    union_df = union_by_name(*parts)
    measure_cols = [measure for measure in MEASURES if measure in union_df.columns]
    return union_df.groupBy(*keys).agg(
        *(sum_or_zero(measure).alias(measure) for measure in measure_cols)
    )


def filter_engaged(totals: DataFrame) -> DataFrame:
    """Drop payment-only rows, where the user had no plays, comments or gifts that day."""
    return totals.filter("vv_num + barrage_num + gift_num > 0")


def user_daily_summary(facts: EngagementFacts, days: Days = HISTORY) -> DataFrame:
    """Return one summary row per day and user with at least one play, comment or gift.

    Anonymous comments, gifts and payments are grouped under the user ID ``''``.
    """
    plays, comments, gifts, payments = facts.on(days)
    measure_dfs = (
        play_measures(plays),
        comment_measures(comments),
        gift_measures(gifts),
        payment_measures(payments),
    )
    return filter_engaged(sum_measures(*measure_dfs))


def campaign_daily_summary(
    facts: EngagementFacts, campaign: Campaign, days: Days = HISTORY
) -> DataFrame:
    """Compute :func:`user_daily_summary` over the facts of one campaign."""
    return user_daily_summary(campaign_engagement(facts, campaign), days)


def campaign_summaries(
    facts: EngagementFacts, channels: DataFrame, casts: DataFrame, days: Days = HISTORY
) -> DataFrame:
    """Compute :func:`campaign_daily_summary` for every ``activity_id`` in ``channels`` in a single pass."""
    plays, comments, gifts, payments = facts.on(days)
    activity_channels = broadcast_if_few(channels).filter(F.isnotnull("activity_id"))
    activities = activity_channels.select("activity_id").distinct()
    cast_members = (
        broadcast_if_few(casts).selectExpr("activity_id", "uid AS to_uuid").distinct()
    )
    sources = activity_channels.selectExpr(
        "activity_id", "channel_id AS source_id"
    ).distinct()
    keys = ("activity_id", *SUMMARY_KEYS)
    engagement_totals = sum_measures(
        filter_identified(plays)
        .drop("activity_id")
        .join(sources, "source_id")
        .selectExpr(*keys, "1 AS vv_num"),
        comments.selectExpr(*keys, "1 AS barrage_num"),
        gifts.join(cast_members, "to_uuid")
        .withColumnRenamed("from_uuid", "uuid")
        .selectExpr(*keys, "1 AS gift_num", "total_price AS gift_price"),
        keys=keys,
    )
    payment_totals = sum_measures(payment_measures(payments))
    summaries = engagement_totals.join(activities, "activity_id").join(
        payment_totals, list(SUMMARY_KEYS), "left"
    )
    return summaries.withColumn("money", F.zeroifnull("money")).select(*keys, *MEASURES)
