"""Write the user and campaign summaries, reconcile them with the fact tables, and repair them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import ALL_DAYS, Days
from houselights.defaults import HISTORY, HISTORY_START
from houselights.operators.sets import union_with_label
from houselights.operators.summary import (
    MEASURES,
    SUMMARY_KEYS,
    EngagementFacts,
    gift_measures,
    play_measures,
    user_daily_summary,
)
from houselights.scratch import materialize
from houselights.sources.tables import DayTable, collect_distinct_days


def write_summary(
    facts: EngagementFacts, table: DayTable, days: Days = HISTORY
) -> None:
    """Recompute and overwrite the summary for the given days from the current facts, including late-arriving rows."""
    table.replace(user_daily_summary(facts, days.clip(first=HISTORY_START)), days)


def compute_summary_drift(
    facts: EngagementFacts, table: DayTable, days: Days = HISTORY
) -> DataFrame:
    """Compare the stored summary with the current facts, per day. Nothing is written.

    ``missing_rows`` are not stored, ``extra_rows`` can no longer be derived from the facts and ``stale_rows`` have
    different values. Each measure is the recomputed total minus the stored total. A day with any such rows needs a
    backfill.
    """
    return compare_summaries(
        user_daily_summary(facts, days.clip(first=HISTORY_START)), table.read(days)
    )


def compare_summaries(
    recomputed_df: DataFrame,
    stored_df: DataFrame,
    group_cols: Sequence[str] = ("date",),
) -> DataFrame:
    """Compute the :func:`compute_summary_drift` metrics for any two summaries, grouped by ``group_cols``.

    Each summary must have at most one row per user in each group.
    """
    sign = F.col("sign")
    diff_df = (
        union_with_label("sign", {1: recomputed_df, -1: stored_df})
        .groupBy(*group_cols, "uuid")
        .agg(
            F.sum(sign).alias("sign"),
            *(F.sum(sign * F.col(name)).alias(name) for name in MEASURES),
        )
    )
    measures_differ = F.expr(" OR ".join(f"{name} != 0" for name in MEASURES))
    return diff_df.groupBy(*group_cols).agg(
        F.count_if(sign > 0).alias("missing_rows"),
        F.count_if(sign < 0).alias("extra_rows"),
        F.count_if((sign == 0) & measures_differ).alias("stale_rows"),
        *(F.sum(name).alias(name) for name in MEASURES),
    )


def find_late_user_days(
    facts: EngagementFacts, load_days: Days = ALL_DAYS
) -> DataFrame:
    """Return the ``date`` and ``uuid`` of each late-arriving play and gift loaded on ``load_days``."""
    is_late = (
        load_days.covers("load_date")
        & HISTORY.covers("date")
        & (F.col("date") < F.col("load_date"))
    )
    plays_df = play_measures(facts.plays.filter(is_late))
    gifts_df = gift_measures(facts.gifts.filter(is_late))
    return plays_df.select(*SUMMARY_KEYS).unionByName(gifts_df.select(*SUMMARY_KEYS))


def find_summary_changes(
    stored_df: DataFrame,
    recomputed_df: DataFrame,
    join_keys: Sequence[str] = SUMMARY_KEYS,
) -> DataFrame:
    """Return the recomputed rows that are new (``action`` insert) or differ from the stored row (update)."""
    before_df = stored_df.select(*join_keys, F.struct(*MEASURES).alias("before"))
    return (
        recomputed_df.join(before_df, list(join_keys), "left")
        .filter(~F.col("before").eqNullSafe(F.struct(*MEASURES)))
        .select(
            *recomputed_df.columns,
            F.when(F.isnull("before"), "insert").otherwise("update").alias("action"),
        )
    )


def repair_summary(
    facts: EngagementFacts, table: DayTable, load_days: Days = ALL_DAYS
) -> DataFrame:
    """Upsert the user-days affected by late-arriving facts and return the changed rows.

    Rows are recomputed rather than incremented, so the repair is idempotent. Only partitions with late-arriving
    facts are read, and only those with changes are rewritten.
    """
    affected_keys_df = materialize(
        find_late_user_days(facts, load_days).distinct(), "late-users"
    )
    days = collect_distinct_days(affected_keys_df)
    recomputed_df, stored_df = (
        df.join(affected_keys_df, list(SUMMARY_KEYS), "left_semi")
        for df in (user_daily_summary(facts, days), table.read(days))
    )
    changes_df = materialize(
        find_summary_changes(stored_df, recomputed_df), "summary-changes"
    )
    table.upsert(changes_df, SUMMARY_KEYS, collect_distinct_days(changes_df))
    return changes_df
