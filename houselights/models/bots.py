"""Bot detection: assign each account an anomaly score, so that the highest-scoring accounts can be reviewed.

Scoring is unsupervised because there are no labels. Most accounts are human, so the population serves as the baseline.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import Days
from houselights.defaults import HISTORY
from houselights.functions.numbers import sum_or_zero
from houselights.operators.sets import union_by_name
from houselights.operators.summary import EngagementFacts, filter_identified
from houselights.scratch import materialize, materialize_concurrently

# Behavioural signals. For each one, higher values are more bot-like.
SIGNALS = (
    "events_per_day",
    "peak_minute_events",
    "longest_day_hours",
    "devices",
    "top_comment_repeats",
    "unpaid_gifts_per_day",
    "accounts_on_address",
    "accounts_on_devices",
    "gifts_passed_on",
)

# Signal values up to this quantile of all accounts are considered normal.
BASELINE_QUANTILE = 0.9

# Lower bound on the log-scale spread, for signals where nearly all accounts have the same value.
MIN_SPREAD = 0.5

# Distance above the baseline, in units of spread, at which an account scores 0.5.
HALF_SCORE_UNITS = 3


def _count_posted_comments(comments: DataFrame) -> DataFrame:
    """Count the posts (``n``) of each comment, ignoring the duplicates stored for each activity of its channel."""
    hashed_comments = comments.withColumn("comment", F.xxhash64("barrage")).drop(
        "barrage"
    )
    activity_counts = hashed_comments.groupBy(hashed_comments.columns).count()
    return activity_counts.groupBy(hashed_comments.drop("activity_id").columns).agg(
        F.max("count").alias("n")
    )


def _count_accounts_per_device(devices: DataFrame) -> DataFrame:
    """Add ``device_crowd``, the number of accounts sharing the device, to each account-device pair."""
    return devices.join(
        materialize(devices.groupBy("did").agg(F.count("*").alias("device_crowd"))),
        "did",
    )


def account_signals(facts: EngagementFacts, days: Days = HISTORY) -> DataFrame:
    """Compute ``events`` and the :data:`SIGNALS` for each account that played, commented or sent a gift.

    ``accounts_on_devices`` uses the account's least shared device, so that a placeholder ID sent occasionally by many
    users is not mistaken for a bot farm. ``gifts_passed_on`` is the minimum of gifts sent and gifts received,
    because normal users do one or the other, while members of a gifting ring do both.
    """
    plays, comments, gifts, payments = facts.on(days)
    common_cols = ("date", "hour", "minute", "ip")
    all_events = union_by_name(
        plays.selectExpr("uuid", *common_cols, "1L AS n", "nullif(did, '') AS did"),
        _count_posted_comments(comments).select("uuid", *common_cols, "n", "comment"),
        gifts.selectExpr("from_uuid AS uuid", *common_cols, "1L AS n", "1 AS gifts"),
    )
    events = materialize(filter_identified(all_events), "account-events")
    daily_stats = (
        events.groupBy("uuid", "date", "hour", "minute")
        .agg(F.sum("n").alias("events"), F.sum("gifts").alias("gifts"))
        .groupBy("uuid", "date")
        .agg(
            F.sum("events").alias("events"),
            F.sum("gifts").alias("gifts"),
            F.max("events").alias("peak"),
            F.expr("bit_count(bit_or(shiftleft(1, hour)))").alias("hours"),
        )
    )
    repeats = (
        events.filter(F.isnotnull("comment"))
        .groupBy("uuid", "date", "comment")
        .agg(F.sum("n").alias("repeats"))
    )
    devices, account_ips = materialize_concurrently(
        events.select("uuid", "did").dropna().distinct(),
        events.filter(~F.col("ip").isin("", "-1"))
        .select("uuid", "date", "ip")
        .distinct(),
    )
    shared_ips = materialize(
        account_ips.groupBy("date", "ip")
        .agg(F.count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    observations = union_by_name(
        daily_stats,
        _count_accounts_per_device(devices),
        repeats.select("uuid", "repeats"),
        account_ips.join(shared_ips, ["date", "ip"]).select("uuid", "crowd"),
        payments.filter("money > 0").select("uuid", "money"),
        gifts.filter("from_uuid != to_uuid").selectExpr(
            "to_uuid AS uuid", "1 AS received"
        ),
    )
    accounts = observations.groupBy("uuid").agg(
        F.sum("events").alias("events"),
        F.avg("events").alias("events_per_day"),
        F.max("peak").alias("peak_minute_events"),
        F.max("hours").alias("longest_day_hours"),
        F.count("did").alias("devices"),
        F.coalesce(F.max("repeats"), F.lit(0)).alias("top_comment_repeats"),
        F.when(
            F.count("money") == 0, F.try_divide(sum_or_zero("gifts"), F.count("date"))
        )
        .otherwise(0.0)
        .alias("unpaid_gifts_per_day"),
        F.coalesce(F.max("crowd"), F.lit(1)).alias("accounts_on_address"),
        F.coalesce(F.min("device_crowd"), F.lit(1)).alias("accounts_on_devices"),
        F.least(sum_or_zero("gifts"), sum_or_zero("received")).alias("gifts_passed_on"),
    )
    return accounts.filter(F.isnotnull("events"))


def bot_account_scores(facts: EngagementFacts, days: Days = HISTORY) -> DataFrame:
    """Return each account's ``score`` from 0 (normal) toward 1, its top contributor ``main_signal`` and all signals.

    A signal's excess is its log-scale distance above the baseline quantile, divided by the spread between the median
    and that quantile. The score increases with the L2 norm of the excesses.
    """
    accounts = materialize(account_signals(facts, days), "account-signals")
    stats = accounts.agg(
        *(
            F.percentile_approx(F.log1p(name), [0.5, BASELINE_QUANTILE])
            for name in SIGNALS
        )
    ).first()
    excesses = {}
    for name, quantiles in zip(SIGNALS, stats):
        median, baseline = quantiles or (0.0, 0.0)
        excesses[name] = F.greatest(
            (F.log1p(name) - baseline) / max(baseline - median, MIN_SPREAD), F.lit(0.0)
        )
    l2_norm = F.sqrt(
        reduce(operator.add, (excess * excess for excess in excesses.values()))
    )
    named_excesses = (
        F.struct(excess.alias("by"), F.lit(name).alias("name"))
        for name, excess in excesses.items()
    )
    return accounts.select(
        "uuid",
        (l2_norm / (l2_norm + HALF_SCORE_UNITS)).alias("score"),
        F.when(l2_norm > 0, F.greatest(*named_excesses)["name"]).alias("main_signal"),
        "events",
        *SIGNALS,
    )
