"""Approximate aggregations using fixed-size sketches, which merge across tasks and days without shuffling raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import Days
from houselights.defaults import HISTORY, HISTORY_START
from houselights.functions.times import as_date, day_number
from houselights.operators.planning import broadcast_if_bounded
from houselights.operators.summary import filter_identified
from houselights.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KiB.
SKETCH_PRECISION = 14
VIEWER_SKETCH_SCHEMA = "date int, source_id string, plays bigint, devices binary"

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_MEASURES = ("vv_num", "barrage_num", "gift_price", "money")


def daily_viewer_sketches(plays: DataFrame, days: Days = HISTORY) -> DataFrame:
    """Count plays from identified devices and build a HyperLogLog sketch of the device IDs per day and channel."""
    identified_plays = plays.filter(days.covers("date") & (F.col("did") != ""))
    return identified_plays.groupBy("date", "source_id").agg(
        F.count("*").alias("plays"),
        F.hll_sketch_agg("did", SKETCH_PRECISION).alias("devices"),
    )


def unique_viewers(
    sketches: DataFrame, history_start: int = HISTORY_START
) -> DataFrame:
    """Roll up sketches to plays and approximate distinct devices per channel by day, week (from Monday) and overall."""
    period_starts = {
        "day": F.col("date"),
        "week": day_number(F.trunc(as_date("date"), "week")),
        "all": F.lit(history_start),
    }
    periods = [
        F.struct(F.lit(name).alias("period"), start.alias("period_start"))
        for name, start in period_starts.items()
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("source_id", "period", "period_start")
        .agg(
            F.sum("plays").alias("plays"),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices"),
        )
    )


def engagement_quantiles(
    summary: DataFrame,
    measures: Sequence[str] = QUANTILE_MEASURES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the user count and approximate p50, p90 and p99 per day and measure, over positive values only."""
    positive_values = (
        filter_identified(summary)
        .unpivot("date", list(measures), "measure", "value")
        .filter(F.col("value") > 0)
    )
    percentiles = F.percentile_approx(
        "value", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return positive_values.groupBy("date", "measure").agg(
        F.count("*").alias("user_count"),
        *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def frequent_comments(audit: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the comment texts that account for at least ``min_share`` of all comments, with their counts.

    A Misra-Gries summary with ``2 / min_share`` counters finds candidates with no false negatives. A second pass counts
    the candidates exactly and groups all other texts under null, so the long tail is never shuffled.
    """
    comments = audit.filter(F.col("barrage_content") != "").select(
        F.col("barrage_content").alias("barrage")
    )
    candidates = comments.freqItems(["barrage"], min_share / 2).select(
        F.explode("barrage_freqItems").alias("candidate")
    )
    counts = materialize(
        comments.join(
            broadcast_if_bounded(candidates, math.ceil(2 / min_share)),
            F.expr("barrage = candidate"),
            "left",
        )
        .groupBy(F.col("candidate").alias("barrage"))
        .agg(F.count("*").alias("comments"))
    )
    counts_with_total = counts.withColumn(
        "total_comments", counts.agg(F.sum("comments")).scalar()
    )
    return counts_with_total.filter(
        F.isnotnull("barrage")
        & (F.col("comments") / F.col("total_comments") >= min_share)
    )
