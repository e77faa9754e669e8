"""Revenue analytics by product, payer and attributed channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from houselights.functions.numbers import clamp_non_negative, div
from houselights.functions.times import (
    MINUTES_PER_DAY,
    day_index,
    minute_index_to_timestamp,
    minute_index,
)
from houselights.operators.planning import broadcast_if_bounded
from houselights.operators.sets import union_by_name
from houselights.operators.summary import filter_identified
from houselights.operators.timelines import asof_join

# Salt buckets per account, to limit skew from accounts such as resellers that buy every product every day.
ACCOUNT_SALT_BUCKETS = 256

PERCENTILE_BUCKETS = 100

# Amounts are bucketed on a log scale with eight buckets per doubling, so 64-bit amounts need at most 512 buckets.
BUCKETS_PER_DOUBLING = 8


def payment_attribution(
    payments: DataFrame, plays: DataFrame, lookback_minutes: int = MINUTES_PER_DAY
) -> DataFrame:
    """Attribute each purchase to the payer's most recent play within the lookback window, if any."""
    purchases = payments.filter(F.col("money") > 0).select(
        "uuid", minute_index().alias("time"), "product_id", "money"
    )
    play_starts = (
        filter_identified(plays)
        .groupBy("uuid", minute_index().alias("time"))
        .agg(F.min("source_id").alias("source_id"))
    )
    return asof_join(
        purchases, play_starts, "uuid", "time", lookback_minutes, "play"
    ).select(
        "uuid",
        minute_index_to_timestamp("time").alias("paid_at"),
        "product_id",
        "money",
        minute_index_to_timestamp("play.time").alias("played_at"),
        "play.source_id",
    )


def product_revenue(payments: DataFrame) -> DataFrame:
    """Aggregate orders, gross and net revenue, refunds, payers and first-time payers per day and product."""
    account_totals = payments.groupBy("date", "product_id", "uuid").agg(
        F.pmod(F.hash("date", "product_id"), F.lit(ACCOUNT_SALT_BUCKETS)).alias("salt"),
        F.count("*").alias("order_count"),
        F.sum(clamp_non_negative("money")).alias("gross"),
        F.sum(clamp_non_negative(-F.col("money"))).alias("refunds"),
    )
    is_payer = (F.col("uuid") != "") & (F.col("gross") > 0)
    first_purchases = (
        account_totals.groupBy("uuid", "salt")
        .agg(F.min(F.when(is_payer, F.col("date"))).alias("first_purchase"))
        .withColumn(
            "first_purchase", F.min("first_purchase").over(Window.partitionBy("uuid"))
        )
    )
    return (
        account_totals.join(first_purchases, ["uuid", "salt"])
        .groupBy("date", "product_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("order_count", "gross", "refunds")),
            (F.sum("gross") - F.sum("refunds")).alias("net"),
            F.count_if(is_payer).alias("payers"),
            F.count_if(is_payer & (F.col("date") == F.col("first_purchase"))).alias(
                "first_time_payers"
            ),
        )
    )


def _rank_payer_totals(payments: DataFrame) -> DataFrame:
    """Return each distinct payer total with its rank range among all ``n`` payers, by descending total.

    The range runs from ``before`` (exclusive) to ``through`` (inclusive). Ranks are computed within buckets of similar
    amounts and offset by the payer count of the higher buckets, which avoids a global sort of payers.
    """
    amount_counts = (
        filter_identified(payments)
        .groupBy("uuid")
        .agg(F.sum("money").alias("amount"))
        .filter(F.col("amount") > 0)
        .groupBy("amount")
        .agg(F.count("*").alias("payers"))
        .withColumn("group", F.floor(F.log2("amount") * BUCKETS_PER_DOUBLING))
    )
    # An unpartitioned window is safe here because there is only one row per bucket.
    bucket_window = Window.orderBy(F.desc("group"))
    bucket_offsets = (
        amount_counts.groupBy("group")
        .agg(F.sum("payers").alias("size"))
        .select(
            "group",
            (F.sum("size").over(bucket_window) - F.col("size")).alias("offset"),
            F.sum("size")
            .over(
                bucket_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            )
            .alias("n"),
        )
    )
    last_rank = F.col("offset") + F.sum("payers").over(
        Window.partitionBy("group").orderBy(F.desc("amount"))
    )
    return (
        amount_counts.join(
            broadcast_if_bounded(bucket_offsets, 64 * BUCKETS_PER_DOUBLING), "group"
        )
        .withColumn("through", last_rank)
        .withColumn("before", F.col("through") - F.col("payers"))
    )


def spend_concentration(payments: DataFrame) -> DataFrame:
    """Compute revenue and cumulative revenue share per payer percentile band, starting from the top spenders."""
    total_payers = F.col("n")
    band = F.col("percent_band")
    first_band, last_band = (
        div(PERCENTILE_BUCKETS * rank + total_payers - 1, total_payers)
        for rank in (F.col("before") + 1, F.col("through"))
    )
    band_start = div((band - 1) * total_payers, PERCENTILE_BUCKETS)
    band_end = div(band * total_payers, PERCENTILE_BUCKETS)
    payers_in_band = F.least("through", band_end) - F.greatest("before", band_start)
    band_totals = (
        _rank_payer_totals(payments)
        .withColumn(
            "percent_band",
            F.explode(F.sequence(first_band.cast("int"), last_band.cast("int"))),
        )
        .filter(payers_in_band > 0)
        .groupBy("percent_band")
        .agg(
            F.sum(payers_in_band).alias("payers"),
            F.sum(payers_in_band * F.col("amount")).alias("money"),
            F.min("amount").alias("min_money"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per band.
    cumulative_window = Window.orderBy("percent_band")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return band_totals.withColumn(
        "cumulative_share",
        F.sum("money").over(cumulative_window) / F.sum("money").over(total_window),
    )


def time_to_first_payment(
    summary: DataFrame, payments: DataFrame, last_day: int
) -> DataFrame:
    """Estimate the share of users who pay within ``days`` of their first visit, by first-visit engagement level.

    Uses the Kaplan-Meier estimator: users who have not paid are right-censored at ``last_day`` and count as at risk
    (``waiting``) only until then, so recent users do not bias the share downward. A purchase before the first visit
    counts as day 0.
    """
    funnel_step_sql = "CASE WHEN gift_num > 0 THEN 'gifted' WHEN barrage_num > 0 THEN 'commented' ELSE 'watched' END"
    events = union_by_name(
        summary.selectExpr(
            "uuid", "date", "date AS visited", f"{funnel_step_sql} AS step"
        ),
        payments.filter(F.col("money") > 0).selectExpr("uuid", "date", "date AS paid"),
    )
    users = (
        filter_identified(events.filter(F.col("date") <= last_day))
        .groupBy("uuid")
        .agg(
            F.min("visited").alias("visited"),
            F.min("paid").alias("paid"),
            F.min_by("step", "visited").alias("step"),
        )
        .filter(F.isnotnull("visited"))
    )
    observed_days = clamp_non_negative(
        day_index(F.coalesce("paid", F.lit(last_day))) - day_index("visited")
    )
    segment_window = Window.partitionBy("first_visit")
    return (
        users.groupBy(F.col("step").alias("first_visit"), observed_days.alias("days"))
        .agg(F.count("*").alias("waiting"), F.count("paid").alias("first_payers"))
        .withColumn(
            "waiting", F.sum("waiting").over(segment_window.orderBy(F.desc("days")))
        )
        .withColumn(
            "paid_share",
            1
            - F.product(F.expr("1 - first_payers / waiting")).over(
                segment_window.orderBy("days")
            ),
        )
    )
