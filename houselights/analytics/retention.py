"""User activity and retention metrics.

Per-user window functions run over the summary table, which has at most one row per user per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from houselights.days import DAYS_PER_WEEK, Days
from houselights.functions.numbers import sum_or_zero
from houselights.functions.times import day_at, day_index, week_index, week_start
from houselights.operators.sets import union_by_name
from houselights.operators.summary import MEASURES, filter_identified
from houselights.sources.literals import date_spine

DAYS_PER_MONTH = 30
GROWTH_STATES = ("new", "retained", "returned", "lapsed")


def rolling_active_users(summary: DataFrame, date_range: Days) -> DataFrame:
    """Compute exact DAU, WAU, MAU and new user counts for each day in ``date_range``.

    Each user is counted through their latest visit, so grouping visits by how long they remain the latest avoids a
    distinct count per rolling window. Only the aggregated counts, not user rows, are exploded over the following days.
    """
    user_window = Window.partitionBy("uuid").orderBy("day")
    days_as_latest = F.least(
        F.lead("day").over(user_window) - F.col("day"), F.lit(DAYS_PER_MONTH)
    )
    visit_counts = (
        filter_identified(summary)
        .select("uuid", day_index("date").alias("day"))
        .select(
            "day",
            days_as_latest.alias("days"),
            F.lag("day").over(user_window).isNull().alias("first"),
        )
        .groupBy("day", "days", "first")
        .agg(F.count("*").alias("users"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .withColumn("date", day_at(F.col("day") + F.col("age")))
        .filter(date_range.covers("date"))
    )
    conditions = {
        "dau": "age = 0",
        "wau": f"age < {DAYS_PER_WEEK}",
        "mau": f"age < {DAYS_PER_MONTH}",
        "new_users": "age = 0 AND first",
    }
    agg_exprs = (
        sum_or_zero(F.when(F.expr(condition), F.col("users"))).alias(name)
        for name, condition in conditions.items()
    )
    return (
        union_by_name(visit_counts, date_spine(summary.sparkSession, date_range))
        .groupBy("date")
        .agg(*agg_exprs)
    )


def cohort_retention(summary: DataFrame, last_day: int) -> DataFrame:
    """Compute retention by daily cohort and day offset through ``last_day``, including days with no active users."""
    visits = filter_identified(summary).filter(F.col("date") <= last_day)
    active_counts = (
        visits.withColumn("cohort_date", F.min("date").over(Window.partitionBy("uuid")))
        .groupBy("cohort_date", "date")
        .agg(
            F.struct(day_index("date") - day_index("cohort_date"), F.count("*")).alias(
                "entry"
            )
        )
    )
    counts_by_offset = active_counts.groupBy("cohort_date").agg(
        F.map_from_entries(F.collect_list("entry")).alias("users")
    )
    offsets = F.sequence(
        F.lit(0), day_index(F.lit(last_day)) - day_index("cohort_date")
    )
    return (
        counts_by_offset.withColumn("day_offset", F.explode(offsets))
        .selectExpr(
            "cohort_date",
            "day_offset",
            "users[0] AS cohort_size",
            "coalesce(users[day_offset], 0) AS active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def user_lifetime_totals(summary: DataFrame) -> DataFrame:
    """Return each user's first and last active date, active day count, longest streak and engagement totals."""
    # Gaps and islands: day index minus row number is constant across consecutive days, so it identifies the streak.
    streak_id = day_index("date") - F.row_number().over(
        Window.partitionBy("uuid").orderBy("date")
    )
    measure_sums = [F.sum(name).alias(name) for name in MEASURES]
    streaks = (
        filter_identified(summary)
        .withColumn("streak", streak_id)
        .groupBy("uuid", "streak")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("days"),
            *measure_sums,
        )
    )
    return streaks.groupBy("uuid").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("days").cast("int").alias("active_days"),
        F.max("days").cast("int").alias("longest_streak"),
        *measure_sums,
    )


def growth_accounting(summary: DataFrame, date_range: Days) -> DataFrame:
    """Count new, retained, returned and lapsed users per week, with weeks aligned to the start of ``date_range``.

    An active user is new, retained from the previous week, or returned after a gap. Users who were active in the
    previous week but not in the current one are lapsed.
    """
    week = F.col("week")
    user_window = Window.partitionBy("uuid").orderBy("week")
    week_gap = week - F.lag(week).over(user_window)
    state = (
        F.when(week_gap.isNull(), "new")
        .when(week_gap == 1, "retained")
        .otherwise("returned")
    )
    next_state = F.when(~F.lead(week).over(user_window).eqNullSafe(week + 1), "lapsed")
    weekly_states = (
        filter_identified(summary)
        .filter(date_range.covers("date"))
        .select("uuid", week_index("date", date_range.first).alias("week"))
        .distinct()
        .withColumns({"state": state, "next_state": next_state})
        .selectExpr("stack(2, week, state, week + 1, next_state) AS (week, state)")
        .withColumn("week_start", week_start(week, date_range.first))
        .filter(F.isnotnull("state") & date_range.covers("week_start"))
    )
    return weekly_states.groupBy("week_start").agg(
        *(
            F.count_if(F.col("state") == name).alias(f"{name}_users")
            for name in GROWTH_STATES
        )
    )
