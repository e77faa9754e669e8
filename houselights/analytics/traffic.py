"""App-wide page and video traffic analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from houselights.days import ALL_DAYS, Days, previous_day
from houselights.functions.numbers import clamp_non_negative, sum_or_zero
from houselights.functions.times import day_index, is_valid_day
from houselights.operators.ranking import top_n_per_key, top_n_with_share
from houselights.operators.sets import union_by_name


def filter_valid_transitions(edges: DataFrame) -> DataFrame:
    """Keep page transitions with non-null source and destination URLs and a positive page view count."""
    return edges.filter(F.isnotnull("ref_url") & F.isnotnull("url") & (F.col("pv") > 0))


def page_moves(edges: DataFrame) -> DataFrame:
    """Sum ``pv`` of valid transitions by ``page`` and ``next_page`` across all days and platforms."""
    transitions = filter_valid_transitions(edges).selectExpr(
        "ref_url AS page", "url AS next_page", "pv"
    )
    return transitions.groupBy("page", "next_page").agg(F.sum("pv").alias("pv"))


def page_next_steps(edges: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` next pages for each page, with their share of its outbound transitions."""
    top_next_pages = top_n_with_share(
        page_moves(edges), "page", "next_page", "pv", n, "step_rank"
    )
    return top_next_pages.select("page", "step_rank", "next_page", "pv", "share")


def page_traffic_reconciliation(
    edges: DataFrame, daily_page_views: DataFrame
) -> DataFrame:
    """Flag each day, platform and page where views and inbound transitions differ by over 10% or either is missing."""
    key_exprs = ("stat_date AS date", "bid", "url")
    combined = union_by_name(
        daily_page_views.selectExpr(*key_exprs, "coalesce(pv, 0) AS page_pv"),
        edges.selectExpr(*key_exprs, "coalesce(pv, 0) AS inbound_pv"),
    )
    page_pv = F.col("page_pv")
    inbound_pv = F.col("inbound_pv")
    status = (
        F.when(page_pv.isNull(), "no_page_row")
        .when(inbound_pv.isNull(), "no_inbound")
        .when(
            10 * F.abs(page_pv - inbound_pv) > F.greatest(page_pv, inbound_pv),
            "mismatch",
        )
    )
    return (
        combined.filter(F.isnotnull("bid") & F.isnotnull("url"))
        .groupBy("date", "bid", "url")
        .agg(F.sum(page_pv).alias("page_pv"), F.sum(inbound_pv).alias("inbound_pv"))
        .withColumn("status", status)
        .filter(F.isnotnull("status"))
    )


def catalog_view_rollup(daily_video_views: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up daily views and distinct videos by collection, class and total. Uncatalogued videos group under null.

    Pre-aggregating views per video reduces the join input and avoids a distinct count.
    """
    video_totals = daily_video_views.groupBy(
        F.col("stat_date").alias("date"), "vid"
    ).agg(sum_or_zero("vv").alias("vv"))
    level = (
        F.when(F.grouping("pid") == 0, "collection")
        .when(F.grouping("cid") == 0, "class")
        .otherwise("total")
    )
    return (
        video_totals.join(catalog.select("vid", "cid", "pid"), "vid", "left")
        .groupingSets(
            [["date", "cid", "pid"], ["date", "cid"], ["date"]], "date", "cid", "pid"
        )
        .agg(
            level.alias("level"),
            F.sum("vv").alias("vv"),
            F.count("vid").alias("videos"),
        )
        .select("level", "date", "cid", "pid", "vv", "videos")
    )


def trending_videos(
    daily_video_views: DataFrame, catalog: DataFrame, days: Days = ALL_DAYS, n: int = 5
) -> DataFrame:
    """Return the top ``n`` videos per day and class by the significance of their day-over-day view growth.

    ``rise`` is the increase in Poisson standard deviations, so neither minor fluctuations of popular videos nor jumps
    in tiny counts dominate the ranking. The table's first day has no prior day and is used only as a baseline.
    """
    prior_day_window = Window.partitionBy("vid").orderBy("place").rangeBetween(-1, -1)
    valid_views = daily_video_views.filter(is_valid_day("stat_date"))
    first_day = valid_views.agg(F.min("stat_date")).scalar()
    scan_range = (
        ALL_DAYS if days.is_open else Days.between(previous_day(days.first), days.last)
    )
    growing_videos = (
        valid_views.filter(scan_range.covers("stat_date"))
        .groupBy(F.col("stat_date").alias("date"), "vid")
        .agg(clamp_non_negative(F.sum("vv")).alias("vv"))
        .withColumn("place", day_index("date"))
        .withColumn(
            "prior_vv", F.coalesce(F.sum("vv").over(prior_day_window), F.lit(0))
        )
        .filter(
            days.covers("date")
            & (F.col("date") > first_day)
            & (F.col("vv") > F.col("prior_vv"))
        )
        .withColumn("rise", F.expr("(vv - prior_vv) / sqrt(vv + prior_vv)"))
    )
    top_videos = top_n_per_key(
        growing_videos.join(catalog, "vid"),
        ["date", "cid"],
        [F.desc("rise"), "vid"],
        n,
        "trend_rank",
    )
    return top_videos.select(
        "date", "cid", "trend_rank", "vid", "vid_title", "vv", "prior_vv", "rise"
    )
