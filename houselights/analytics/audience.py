"""Audience reports: platform totals, the engagement funnel, sessions, demographics and app version adoption."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from houselights.days import Days
from houselights.defaults import HISTORY
from houselights.functions.log_lines import parse_app_version
from houselights.functions.numbers import sum_or_zero
from houselights.functions.text import null_to_empty
from houselights.functions.times import (
    day_number,
    minute_index_to_timestamp,
    minute_index,
    minute_of_day,
)
from houselights.operators.new_users import (
    NEW_USER_RULES,
    first_seen,
    new_user_candidates,
)
from houselights.operators.sets import union_by_name
from houselights.operators.summary import EngagementFacts, filter_identified
from houselights.operators.timelines import SESSION_GAP_MINUTES, sessionize

# Minimum age of each band, in descending order.
AGE_BANDS = {"35_plus": 35, "25_34": 25, "18_24": 18, "under_18": 0}


def platform_daily_totals(
    facts: EngagementFacts, live_views: DataFrame, days: Days = HISTORY
) -> DataFrame:
    """Aggregate activity, revenue and distinct users per day and platform, with daily totals under platform ``all``."""
    events = union_by_name(
        facts.plays.selectExpr(
            "date", "coalesce(bid, '') AS bid", "uuid", "1 AS plays"
        ),
        facts.comments.selectExpr("date", "bid", "uuid", "1 AS comments"),
        live_views.selectExpr("date", "string(bid) AS bid", "uuid", "1 AS live_views"),
        facts.gifts.selectExpr(
            "date", "bid", "from_uuid AS uuid", "total_price AS gift_price"
        ),
        facts.payments.select("date", "bid", "uuid", "money"),
    ).filter(days.covers("date"))
    sums = [
        sum_or_zero(name).alias(name)
        for name in ("plays", "comments", "live_views", "gift_price", "money")
    ]
    per_user = events.groupBy("date", "bid", "uuid").agg(*sums)
    across_platforms = (
        per_user.groupBy("date", "uuid").agg(*sums).withColumn("bid", F.lit("all"))
    )
    user_count = F.count_if(F.col("uuid") != "").alias("user_count")
    return (
        union_by_name(per_user, across_platforms)
        .groupBy("date", "bid")
        .agg(*sums, user_count)
    )


def engagement_funnel(facts: EngagementFacts, days: Days = HISTORY) -> DataFrame:
    """Count the users who reach each step of the ordered daily funnel: watch, comment, gift, pay.

    Greedily matching the earliest occurrence of each step finds a valid sequence if one exists. Step times are
    collected as sets of minutes, which hold at most 1,440 values regardless of the user's event volume.
    """
    plays, comments, gifts, payments = facts.on(days)
    minute = minute_of_day()
    events = union_by_name(
        plays.select("date", "uuid", minute.alias("play")),
        comments.select("date", "uuid", minute.alias("comment")),
        gifts.select("date", F.col("from_uuid").alias("uuid"), minute.alias("gift")),
        payments.filter(F.col("money") > 0).select(
            "date", "uuid", minute.alias("payment")
        ),
    )

    def first_at_or_after(step_col: str, min_minute: Column) -> Column:
        return F.array_min(
            F.filter(step_col, lambda step_minute: step_minute >= min_minute)
        )

    user_funnels = (
        filter_identified(events)
        .groupBy("date", "uuid")
        .agg(
            F.min("play").alias("play"),
            F.collect_set("comment").alias("comment"),
            F.collect_set("gift").alias("gift"),
            F.max("payment").alias("payment"),
        )
        .filter(F.isnotnull("play"))
        .withColumn("comment", first_at_or_after("comment", F.col("play")))
        .withColumn("gift", first_at_or_after("gift", F.col("comment")))
    )
    return user_funnels.groupBy("date").agg(
        F.count("*").alias("watched"),
        F.count("comment").alias("commented"),
        F.count("gift").alias("gifted"),
        F.count_if(F.col("payment") >= F.col("gift")).alias("paid"),
    )


def viewing_sessions(
    facts: EngagementFacts, days: Days = HISTORY, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize each user's plays, comments and gifts, splitting on inactivity gaps longer than ``gap_minutes``."""
    plays, comments, gifts, _ = facts.on(days)
    time_cols = ("date", "hour", "minute")
    events = union_by_name(
        plays.selectExpr("uuid", *time_cols, "1 AS plays"),
        comments.selectExpr("uuid", *time_cols, "1 AS comments"),
        gifts.selectExpr(
            "from_uuid AS uuid", *time_cols, "1 AS gifts", "total_price AS gift_price"
        ),
    ).withColumn("time", minute_index())
    measures = ("plays", "comments", "gifts", "gift_price")
    sessions = sessionize(
        filter_identified(events), "uuid", "time", gap_minutes, measures
    )
    return sessions.select(
        "uuid",
        minute_index_to_timestamp("start").alias("session_start"),
        minute_index_to_timestamp("end").alias("session_end"),
        *measures,
    )


def age_band(birthday: Column, day: Column) -> Column:
    """Return the age band on a ``yyyyMMdd`` day, or ``unknown`` for an invalid or future ``yyyy-MM-dd`` birthday."""
    birth_date = F.when(
        birthday.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        birthday.try_cast("date"),
    )
    # When subtracting yyyyMMdd integers, each completed year adds 10,000 to the difference.
    scaled_age = day - day_number(birth_date)
    return F.coalesce(
        *(
            F.when(scaled_age >= min_age * 10000, band)
            for band, min_age in AGE_BANDS.items()
        ),
        F.lit("unknown"),
    )


def new_user_demographics(summary: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count new users with a profile by province, sex and age band on their first day, with VIP and payer counts."""
    users = first_seen(summary, HISTORY, F.sum("money").alias("money"))
    new_users = NEW_USER_RULES.accepted(new_user_candidates(users, profiles), "money")
    return new_users.groupBy(
        null_to_empty("province").alias("province"),
        null_to_empty("sex").alias("sex"),
        age_band(F.col("birthday"), F.col("date")).alias("age_band"),
    ).agg(
        F.count("*").alias("user_count"),
        F.count_if(F.col("is_vip") == "1").alias("vip_users"),
        F.count_if(F.col("money") > 0).alias("paying_users"),
    )


def app_version_adoption(plays: DataFrame, days: Days = HISTORY) -> DataFrame:
    """Compute each app version's device share per day and platform, using each device's last play of the day."""
    platform, version = parse_app_version("aver")
    devices = (
        plays.filter(days.covers("date") & (F.col("did") != ""))
        .groupBy("date", platform.alias("platform"), "did")
        .agg(
            F.max(F.struct(minute_of_day(), version.alias("version")))["version"].alias(
                "version"
            )
        )
    )
    counts = devices.groupBy("date", "platform", "version").agg(
        F.count("*").alias("devices")
    )
    return counts.withColumn(
        "share",
        F.col("devices")
        / F.sum("devices").over(Window.partitionBy("date", "platform")),
    )
