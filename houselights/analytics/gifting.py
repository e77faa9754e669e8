"""Gifting reports: recipient rankings, top senders and fraud detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from houselights.days import Days
from houselights.functions.numbers import sum_or_zero
from houselights.functions.times import day_spine
from houselights.operators.ranking import top_n_with_share
from houselights.operators.sets import union_by_name
from houselights.operators.summary import filter_identified, filter_recipients


def cast_popularity_race(gifts: DataFrame, cast: DataFrame, days: Days) -> DataFrame:
    """Return each cast member's gift totals and rank by cumulative popularity for every day in the date range."""
    members = filter_identified(cast, "uid").select("uid").distinct()
    cast_gifts = filter_recipients(gifts.filter(days.covers("date")), members)
    member_date_spine = members.select(
        F.explode(day_spine(days.first, days.last)).alias("date"),
        F.col("uid").alias("to_uuid"),
    )
    return (
        union_by_name(
            cast_gifts.select("date", "to_uuid", "popularity_inc", "total_price"),
            member_date_spine,
        )
        .groupBy("date", "to_uuid")
        .agg(
            sum_or_zero("popularity_inc").alias("popularity"),
            sum_or_zero("total_price").alias("gift_price"),
        )
        .withColumn(
            "total_popularity",
            F.sum("popularity").over(Window.partitionBy("to_uuid").orderBy("date")),
        )
        .withColumn(
            "standing",
            F.rank().over(
                Window.partitionBy("date").orderBy(F.desc("total_popularity"))
            ),
        )
    )


def gift_pairs(gifts: DataFrame) -> DataFrame:
    """Aggregate ``gift_price`` and ``gift_num`` for each identified (sender, recipient) pair."""
    identified_gifts = filter_identified(
        filter_identified(gifts, "from_uuid"), "to_uuid"
    )
    return identified_gifts.groupBy("from_uuid", "to_uuid").agg(
        F.sum("total_price").alias("gift_price"), F.count("*").alias("gift_num")
    )


def top_fans(gifts: DataFrame, n: int = 10) -> DataFrame:
    """Return each recipient's top ``n`` senders by gift value, with their share of the recipient's total."""
    pairs = gift_pairs(gifts).filter(F.col("gift_price") > 0)
    fans = top_n_with_share(pairs, "to_uuid", "from_uuid", "gift_price", n, "fan_rank")
    return fans.select(
        "to_uuid", "fan_rank", "from_uuid", "gift_price", "gift_num", "share"
    )


def shared_ip_gifting(gifts: DataFrame, min_senders: int = 5) -> DataFrame:
    """Detect likely vote stuffing: many accounts gifting the same recipient from the same IP address on the same day.

    ``popularity_share`` is the IP address's share of the total popularity that the recipient gained that day.
    """
    sender_ip = F.when((F.col("from_uuid") != "") & (F.col("ip") != ""), F.col("ip"))
    ip_stats = (
        filter_identified(gifts.filter(F.isnotnull("date")), "to_uuid")
        .groupBy("date", sender_ip.alias("ip"), "to_uuid")
        .agg(
            F.count_distinct("from_uuid").alias("senders"),
            F.count("*").alias("gift_num"),
            F.sum("popularity_inc").alias("popularity"),
        )
    )
    totals = ip_stats.groupBy("date", "to_uuid").agg(F.sum("popularity").alias("total"))
    suspicious_ips = ip_stats.filter(
        F.isnotnull("ip") & (F.col("senders") >= min_senders)
    )
    share = F.try_divide("popularity", "total").alias("popularity_share")
    return suspicious_ips.join(totals, ["date", "to_uuid"]).select(
        *ip_stats.columns, share
    )
