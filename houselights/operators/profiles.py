"""Parse user profiles from the profile service's JSON responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from houselights.functions import json_objects
from houselights.functions.times import day_number
from houselights.operators.planning import evaluate_once

# Maps each attribute's column name to its JSON field in the response.
PROFILE_ATTRIBUTES = {
    "birthday": "birthday",
    "sex": "sex",
    "province": "province",
    "city": "city",
    "nickname": "nickname",
    "mobile": "mobile",
    "is_vip": "isVip",
    "vip_expiretime": "vipExpiretime",
}

# PII is stored only where it is needed: in the current profiles and the new-user tables.
PII_COLUMNS = ("birthday", "mobile")

# Placeholder the service returns when a user has not provided a birthday.
DEFAULT_BIRTHDAY = "1970-01-01"

# Sort key for deduplication: a user's current entry is the one that sorts last by these columns.
RECENCY_COLUMNS = ("fetched_at", "response_id", "entry_key")

CURRENT_PROFILE_SCHEMA = (
    "uuid string, response_id bigint, fetched_at timestamp_ntz, first_fetched_at timestamp_ntz, entry_key string, "
    + ", ".join(f"{name} string" for name in PROFILE_ATTRIBUTES)
)


def parse_profiles(responses: DataFrame) -> DataFrame:
    """Explode each response ``body`` into one row per object under ``msg``, keeping the response's other columns.

    Missing fields become ``''`` and JSON nulls stay null. ``uuid`` comes from the profile, not from its key. For
    duplicate keys the last value is used, and a body that is not complete JSON produces no rows.
    """
    body = json_objects.preserve_number_literals(F.col("body"))
    parsed_df = evaluate_once(
        responses,
        json_objects.parse_nested_members(body, "msg").alias("_entries"),
        json_objects.parse_nested_members(
            json_objects.mask_object_like_strings(F.col("body")), "msg"
        ).alias("_masked"),
    )
    passthrough_cols = [name for name in responses.columns if name != "body"]
    objects = json_objects.filter_object_members(F.col("_entries"), F.col("_masked"))
    entries = parsed_df.select(
        *passthrough_cols, F.inline(objects).alias("entry_key", "_profile")
    )
    profiles = evaluate_once(entries, json_objects.members("_profile").alias("_fields"))
    fields = {"uuid": "uuid", **PROFILE_ATTRIBUTES}
    return profiles.select(
        *passthrough_cols,
        "entry_key",
        *(
            json_objects.get_member(F.col("_fields"), field, absent="").alias(name)
            for name, field in fields.items()
        ),
    )


def nullify_default_birthday(profiles: DataFrame) -> DataFrame:
    """Replace the service's placeholder birthday with null."""
    return profiles.withColumn(
        "birthday", F.nullif("birthday", F.lit(DEFAULT_BIRTHDAY))
    )


def current_profiles(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each user, with the time their profile was first fetched."""
    identified_df = nullify_default_birthday(entries.filter(F.col("uuid") != ""))
    return latest_profiles(
        identified_df.withColumn("first_fetched_at", F.col("fetched_at"))
    )


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Deduplicate a union of :func:`current_profiles` results by user. Merging is idempotent and order-independent."""
    latest_df = profiles.groupBy("uuid").agg(
        F.max(F.struct(*RECENCY_COLUMNS, *PROFILE_ATTRIBUTES)).alias("entry"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
    columns = (
        "uuid",
        "response_id",
        "fetched_at",
        "first_fetched_at",
        "entry_key",
        *PROFILE_ATTRIBUTES,
    )
    return latest_df.select("uuid", "first_fetched_at", "entry.*").select(*columns)


def profile_history(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 profile history, with each version valid for the days ``[valid_from, valid_until)``.

    ``valid_until`` is null for the current version. Only each day's latest entry is used, so a user has at most one
    row per day however often their profile was fetched. :data:`PII_COLUMNS` are not tracked.
    """
    version = F.struct(
        *(name for name in PROFILE_ATTRIBUTES if name not in PII_COLUMNS)
    ).alias("version")
    user_window = Window.partitionBy("uuid").orderBy("valid_from")
    return (
        entries.filter(F.col("uuid") != "")
        .groupBy("uuid", day_number("fetched_at").alias("valid_from"))
        .agg(F.max_by(version, F.struct(*RECENCY_COLUMNS)).alias("version"))
        .withColumn("previous", F.lag("version").over(user_window))
        .filter(~F.col("previous").eqNullSafe(F.col("version")))
        .select(
            "uuid",
            "valid_from",
            F.lead("valid_from").over(user_window).alias("valid_until"),
            "version.*",
        )
    )
