"""Audience metrics for activities (shows and campaigns), and campaign acquisition and uplift reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from houselights.days import DAYS_PER_WEEK, Days
from houselights.defaults import HISTORY
from houselights.functions.numbers import sum_or_zero
from houselights.functions.text import fill_missing
from houselights.functions.times import day_index, week_index, week_start
from houselights.operators.comments import UNKNOWN_ID
from houselights.operators.planning import broadcast_if_few
from houselights.operators.sets import union_by_name
from houselights.operators.summary import filter_identified

FOLLOW_UP_DAYS = 7
UPLIFT_OUTCOMES = ("active_days", "money")


def join_events_to_activities(
    plays: DataFrame, comments: DataFrame, channels: DataFrame, days: Days = HISTORY
) -> DataFrame:
    """Return one row per play or comment and activity of its channel. Unmatched events get the unknown activity id."""
    activity_lookup = (
        broadcast_if_few(channels)
        .selectExpr("activity_id", "channel_id AS source_id")
        .dropna()
        .distinct()
    )
    tagged_plays = plays.selectExpr("source_id", "date", "uuid", "1 AS plays").join(
        activity_lookup, "source_id", "left"
    )
    return union_by_name(
        tagged_plays.withColumn(
            "activity_id", fill_missing("activity_id", UNKNOWN_ID)
        ).drop("source_id"),
        comments.select("activity_id", "date", "uuid", F.lit(1).alias("comments")),
    ).filter(days.covers("date"))


def activity_daily_audience(events: DataFrame) -> DataFrame:
    """Count plays, comments and distinct users per activity and day, from :func:`join_events_to_activities` output."""
    sums = [sum_or_zero(name).alias(name) for name in ("plays", "comments")]
    is_identified = F.col("uuid") != ""
    return (
        events.groupBy("activity_id", "date", "uuid")
        .agg(*sums)
        .groupBy("activity_id", "date")
        .agg(
            *sums,
            F.count_if(is_identified & (F.col("plays") > 0)).alias("viewers"),
            F.count_if(is_identified & (F.col("comments") > 0)).alias("commenters"),
            F.count_if(is_identified).alias("audience"),
        )
    )


def activity_audience_overlap(events: DataFrame) -> DataFrame:
    """Count the shared users of each overlapping pair of activities, from :func:`join_events_to_activities` output.

    To avoid a self-join, users are grouped by their exact set of activities, whose size is bounded by the number of
    activities. Each distinct set then adds its user count to every pair that it contains.
    """
    activity_sets = (
        filter_identified(events)
        .filter(F.col("activity_id") != UNKNOWN_ID)
        .groupBy("uuid")
        .agg(F.sort_array(F.collect_set("activity_id")).alias("activities"))
        .groupBy("activities")
        .agg(F.count("*").alias("users"))
    )
    # Include self-pairs: an activity's overlap with itself is its audience size.
    overlaps = (
        activity_sets.select(
            "*", F.posexplode("activities").alias("position", "activity_b")
        )
        .withColumn(
            "activity_a", F.explode(F.slice("activities", 1, F.col("position") + 1))
        )
        .groupBy("activity_a", "activity_b")
        .agg(F.sum("users").alias("shared_users"))
    )
    audience_size = F.max(
        F.when(F.col("activity_a") == F.col("activity_b"), F.col("shared_users"))
    )
    return (
        overlaps.select(
            "activity_a",
            "activity_b",
            audience_size.over(Window.partitionBy("activity_a")).alias("users_a"),
            audience_size.over(Window.partitionBy("activity_b")).alias("users_b"),
            "shared_users",
        )
        .filter(F.col("activity_a") < F.col("activity_b"))
        .withColumn(
            "jaccard", F.expr("shared_users / (users_a + users_b - shared_users)")
        )
    )


def campaign_acquisition(summary: DataFrame, campaign_summary: DataFrame) -> DataFrame:
    """Count the new and existing users who joined the campaign each day, with their 7-day retention and revenue."""
    combined = union_by_name(
        summary.select("uuid", "date", "money"),
        campaign_summary.selectExpr("uuid", "date AS campaign_date"),
    )
    days_since_join = day_index("date") - day_index("joined")
    users = (
        filter_identified(combined)
        .withColumn("joined", F.min("campaign_date").over(Window.partitionBy("uuid")))
        .filter(F.isnotnull("joined"))
        .groupBy("uuid", "joined")
        .agg(
            F.when(F.min("date") == F.col("joined"), "new")
            .otherwise("existing")
            .alias("origin"),
            F.bool_or(days_since_join.between(1, FOLLOW_UP_DAYS)).alias("returned"),
            F.sum(
                F.when(days_since_join.between(0, FOLLOW_UP_DAYS), F.col("money"))
            ).alias("money"),
        )
    )
    return users.groupBy(F.col("joined").alias("date"), "origin").agg(
        F.count("*").alias("user_count"),
        F.count_if("returned").alias("returned_users"),
        sum_or_zero("money").alias("money_7d"),
    )


def _weekly_activity_until_join(
    summary: DataFrame, campaign_summary: DataFrame, season: Days
) -> DataFrame:
    """Return each user's active weeks through the week they ``joined``, with the previous and next week's totals."""
    combined = union_by_name(
        summary.selectExpr("uuid", "date", "1 AS active_days", "money"),
        campaign_summary.selectExpr("uuid", "date", "true AS in_campaign"),
    )
    user_weeks = (
        filter_identified(combined.filter(season.covers("date")))
        .groupBy("uuid", week_index("date", season.first).alias("week"))
        .agg(
            *(F.sum(name).alias(name) for name in UPLIFT_OUTCOMES),
            (F.count("in_campaign") > 0).alias("joined"),
        )
    )
    user_window = Window.partitionBy("uuid").orderBy("week")
    adjacent_totals = {
        f"{name}_{suffix}": F.coalesce(
            F.sum(name).over(user_window.rangeBetween(offset, offset)), F.lit(0)
        )
        for suffix, offset in (("before", -1), ("after", 1))
        for name in UPLIFT_OUTCOMES
    }
    earlier_joins = F.count_if("joined").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return user_weeks.withColumns(
        {**adjacent_totals, "earlier_joins": earlier_joins}
    ).filter("earlier_joins = 0")


def campaign_uplift(
    summary: DataFrame, campaign_summary: DataFrame, season: Days
) -> DataFrame:
    """Compare next-week active days and spend between each week's campaign joiners and a matched control group.

    Highly engaged users are the most likely to join. To reduce this selection bias, joiners are matched with users who
    had not yet joined, on active days in that week and the previous one and on whether they paid in the previous week.
    Unmatched joiners are excluded from the means, as are the first and last weeks of the season.
    """
    joined = F.col("joined")
    joiners = F.col("joiners")
    groups = {"joiner": joined, "peer": ~joined}
    means = {
        f"{group}_{name}": F.avg(F.when(in_group, F.col(f"{name}_after")))
        for name in UPLIFT_OUTCOMES
        for group, in_group in groups.items()
    }
    num_full_weeks = len(list(season)) // DAYS_PER_WEEK
    strata = (
        _weekly_activity_until_join(summary, campaign_summary, season)
        .filter(F.col("week").between(1, num_full_weeks - 2))
        .groupBy("week", "active_days_before", "active_days", F.col("money_before") > 0)
        .agg(
            *(
                F.count_if(in_group).alias(f"{group}s")
                for group, in_group in groups.items()
            ),
            *(mean.alias(name) for name, mean in means.items()),
        )
        .filter("joiners > 0 AND peers > 0")
    )
    return strata.groupBy(
        week_start(F.col("week"), season.first).alias("week_start")
    ).agg(
        F.sum(joiners).alias("joiners"),
        F.sum("peers").alias("peers"),
        *(
            (F.sum(joiners * F.col(name)) / F.sum(joiners)).alias(name)
            for name in means
        ),
    )
