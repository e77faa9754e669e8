"""Audience metrics for live streams and gift revenue for their hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import ALL_DAYS, Days
from houselights.functions.numbers import sum_or_zero
from houselights.functions.text import parse_numeric_id
from houselights.operators.live_views import HOST, HOST_SESSION, ROOM, STREAM_TYPES
from houselights.operators.names import host_accounts
from houselights.operators.sets import union_by_name, union_with_label
from houselights.operators.summary import filter_identified
from houselights.scratch import materialize

STREAM_DAY_KEYS = ["date", "type", "id"]


def live_audience(live_views: DataFrame) -> DataFrame:
    """Compute views, distinct viewers and the peak hour per stream and day in a single pass."""
    views = live_views.filter(F.col("type").isin(*STREAM_TYPES)).withColumn(
        "id", parse_numeric_id(F.col("vid"))
    )
    counts = (
        views.filter(F.isnotnull("id"))
        .groupingSets(
            [[*STREAM_DAY_KEYS, "uuid"], [*STREAM_DAY_KEYS, "hour"]],
            *STREAM_DAY_KEYS,
            "uuid",
            "hour",
        )
        .agg(F.count("*").alias("views"))
    )
    peak_sort_key = F.when(F.isnotnull("hour"), F.struct(-F.col("views"), "hour"))
    return counts.groupBy(STREAM_DAY_KEYS).agg(
        F.sum(F.when(F.isnotnull("uuid"), F.col("views"))).alias("view_count"),
        F.count_if(F.col("uuid") != "").alias("viewers"),
        F.min_by("hour", peak_sort_key).alias("peak_hour"),
    )


def named_live_audience(
    live_views: DataFrame, hosts: DataFrame, sessions: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Enrich :func:`live_audience` with each stream's minimum name in the three lookup tables, or null if unmatched."""
    host_names = hosts.select(
        F.lit(HOST).alias("type"), "id", F.col("name").alias("host_name")
    )
    daily_names = (
        union_with_label("type", {HOST_SESSION: sessions, ROOM: rooms})
        .groupBy(STREAM_DAY_KEYS)
        .agg(F.min("name").alias("daily_name"))
    )
    return (
        live_audience(live_views)
        .join(daily_names, STREAM_DAY_KEYS, "left")
        .join(host_names, ["type", "id"], "left")
        .select(
            *STREAM_DAY_KEYS,
            F.coalesce("host_name", "daily_name").alias("name"),
            "view_count",
            "viewers",
            "peak_hour",
        )
    )


def host_scorecard(
    live_views: DataFrame, gifts: DataFrame, directory: DataFrame, days: Days = ALL_DAYS
) -> DataFrame:
    """Compute audience, gift totals and the viewer-to-gifter conversion rate per day and ``host`` account.

    Views of a stream that the directory does not map to exactly one account are reported under ``stream:<vid>``.
    """
    # Materialize the accounts so Spark can broadcast them if small, or else split join partitions skewed by top hosts.
    hosts = materialize(
        host_accounts(directory).withColumnRenamed("uid", "host"), "host-accounts"
    )
    views = live_views.filter(F.col("type").isin(HOST, HOST_SESSION)).withColumn(
        "id", parse_numeric_id(F.col("vid"))
    )
    host_views = views.join(hosts, "id", "left").withColumn(
        "host", F.expr("coalesce(host, 'stream:' || vid)")
    )
    events = union_by_name(
        host_views.selectExpr("date", "host", "uuid", "1 AS view_count"),
        gifts.selectExpr(
            "date", "to_uuid AS host", "from_uuid AS uuid", "total_price AS gift_price"
        ),
    )
    per_user = (
        filter_identified(events.filter(days.covers("date")), "host")
        .groupBy("date", "host", "uuid")
        .agg(
            F.sum("view_count").alias("view_count"),
            F.sum("gift_price").alias("gift_price"),
        )
    )
    is_viewer, is_gifter = (
        (F.col("uuid") != "") & F.isnotnull(name)
        for name in ("view_count", "gift_price")
    )
    return per_user.groupBy("date", "host").agg(
        sum_or_zero("view_count").alias("view_count"),
        F.count_if(is_viewer).alias("viewers"),
        sum_or_zero("gift_price").alias("gift_price"),
        F.count_if(is_gifter).alias("gifters"),
        F.try_divide(F.count_if(is_viewer & is_gifter), F.count_if(is_viewer)).alias(
            "conversion"
        ),
    )
