"""Identify each day's new users and enrich them with profile attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.days import ALL_DAYS, Days
from houselights.operators.profiles import PROFILE_ATTRIBUTES, PII_COLUMNS
from houselights.operators.quality import TableRules
from houselights.operators.summary import filter_identified

NEW_USER_RULES = TableRules(
    columns={
        "date": "int",
        "uuid": "string",
        **dict.fromkeys(PROFILE_ATTRIBUTES, "string"),
    },
    widths={
        **dict.fromkeys(PROFILE_ATTRIBUTES, 50),
        "sex": 10,
        "mobile": 20,
        "is_vip": 10,
    },
    confidential=PII_COLUMNS,
)


def first_seen(
    summary: DataFrame, days: Days = ALL_DAYS, *extra_aggs: Column
) -> DataFrame:
    """Return ``uuid``, ``date`` and any extra aggregates for users whose first summary row is on the given days.

    The summary must cover the full history. A single aggregation then handles any number of days.
    """
    users = (
        filter_identified(summary)
        .groupBy("uuid")
        .agg(F.min("date").alias("date"), *extra_aggs)
    )
    return users.filter(days.covers("date"))


def new_user_candidates(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """:func:`first_seen` with their current profiles, checked. A user without a profile has no row."""
    joined = users.join(profiles.select("uuid", *PROFILE_ATTRIBUTES), "uuid")
    return NEW_USER_RULES.check(joined.withColumn("load_date", F.col("date")))


def new_user_profiles(
    summary: DataFrame, profiles: DataFrame, days: Days = ALL_DAYS
) -> DataFrame:
    """Return the valid rows for a new-user table. Given a campaign summary, these are the users new to that campaign."""
    return NEW_USER_RULES.accepted(
        new_user_candidates(first_seen(summary, days), profiles)
    )
