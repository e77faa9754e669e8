"""Page flow analysis: inbound and outbound traffic for key pages.

``target`` and ``direction`` are columns, so a single query plan covers all key pages and both directions.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import Days
from houselights.functions import pages
from houselights.functions.numbers import rounded_quotient, sum_or_zero
from houselights.operators.catalog import resolve_video_ids
from houselights.operators.ranking import rank_by_weight, relabel_beyond_top_n
from houselights.operators.sets import union_by_name
from houselights.sources.literals import literal_table

SOURCE, DESTINATION = DIRECTIONS = ("source", "destination")
RANKING_KEYS = ("direction", "target", "date", "bid")

# Maps each direction to the (key page, neighbour page) columns of a transition.
_DIRECTION_COLUMNS = {SOURCE: ("url", "ref_url"), DESTINATION: ("ref_url", "url")}

# The key pages of the weekly report: five home channels and the featured shows.
KEY_PAGES = (
    "首页频道页||精选",
    "首页频道页||综艺",
    "首页频道页||电视剧",
    "首页频道页||电影",
    "首页频道页||动漫",
    "王牌强档",
)
REPORT_WEEK = Days.between(20161024, 20161030)
REPORT_PLATFORMS = {"9": "android", "12": "iphone"}


@dataclass(frozen=True)
class ReportScope:
    """The key pages, period and platforms of a report. Page tables use platform codes; video tables use names."""

    targets: Sequence[str] = KEY_PAGES
    days: Days = REPORT_WEEK
    platforms: Mapping[str, str] = field(default_factory=REPORT_PLATFORMS.copy)
    top_n: int = 100
    page_types: Mapping[str, Sequence[str]] = field(
        default_factory=pages.PAGE_TYPES.copy
    )

    def label(self, target: str) -> str:
        """Build a report name from the period and target page, replacing separators and removing newlines."""
        return f"{self.days.first}_{self.days.last}_{target.replace(pages.SEPARATOR, '_')}".replace(
            "\n", ""
        )


def filter_page_scope(df: DataFrame, days: Days, platforms: Sequence[str]) -> DataFrame:
    """Filter traffic rows to the given days and platforms, and rename ``stat_date`` to ``date``."""
    return df.filter(
        days.covers("stat_date") & F.col("bid").isin(*platforms)
    ).withColumnRenamed("stat_date", "date")


def target_transitions(
    edges: DataFrame, scope: ReportScope, directions: Sequence[str] = DIRECTIONS
) -> DataFrame:
    """Return the transitions into or out of the targets in a single scan. ``page`` is the neighbour page."""
    endpoints = [
        (direction, *map(F.col, _DIRECTION_COLUMNS[direction]))
        for direction in directions
    ]
    matches_target = reduce(
        operator.or_, (target.isin(*scope.targets) for _, target, _ in endpoints)
    )
    direction_structs = [
        F.struct(
            F.lit(direction).alias("direction"),
            target.alias("target"),
            page.alias("page"),
        )
        for direction, target, page in endpoints
    ]
    return (
        filter_page_scope(
            edges.filter(matches_target), scope.days, list(scope.platforms)
        )
        .select("date", "bid", "uv", "pv", F.inline(F.array(*direction_structs)))
        .filter(F.col("target").isin(*scope.targets))
        .select(*RANKING_KEYS, "page", "uv", "pv")
    )


def rank_neighbours(edges: DataFrame, scope: ReportScope) -> DataFrame:
    """Return every target transition with its ``pv_rank``, for drilling down into a report's "other pages" row."""
    return rank_by_weight(
        target_transitions(edges, scope), RANKING_KEYS, "pv", "pv_rank"
    )


def page_flows(
    edges: DataFrame, scope: ReportScope, directions: Sequence[str] = DIRECTIONS
) -> DataFrame:
    """Return and classify the top N neighbour pages per direction, target, day and platform.

    The remaining pages are rolled up into one row. This preserves the total ``pv``, but the summed ``uv`` counts a
    visitor once for each rolled-up page.
    """
    transitions = target_transitions(edges, scope, directions)
    max_groups = (
        len(directions)
        * len(scope.targets)
        * len(list(scope.days))
        * len(scope.platforms)
    )
    relabelled = relabel_beyond_top_n(
        transitions,
        RANKING_KEYS,
        "page",
        "pv",
        scope.top_n,
        pages.OTHER_PAGES,
        max_groups,
    )
    flows = relabelled.groupBy(*RANKING_KEYS, "page").agg(
        sum_or_zero("uv").alias("uv"), sum_or_zero("pv").alias("pv")
    )
    category, title = pages.split_page(F.col("page"))
    classified = flows.withColumns({"url_1": category, "vid_title": title})
    return classified.withColumn(
        "url_2", pages.page_type(F.col("url_1"), scope.page_types)
    )


def flow_details(flows: DataFrame, direction: str) -> DataFrame:
    """Return one direction of :func:`page_flows` as transitions from ``ref`` to ``url``."""
    ref_col, url_col = ("page", "target") if direction == SOURCE else ("target", "page")
    return flows.filter(F.col("direction") == direction).selectExpr(
        "target",
        "date",
        "bid",
        f"{ref_col} AS ref",
        f"{url_col} AS url",
        "uv",
        "pv",
        "url_1",
        "vid_title",
        "url_2",
    )


def page_sources(edges: DataFrame, scope: ReportScope) -> DataFrame:
    """Return the pages that each target's visitors came from."""
    return flow_details(page_flows(edges, scope, [SOURCE]), SOURCE)


def page_destinations(edges: DataFrame, scope: ReportScope) -> DataFrame:
    """Return the pages that each target's visitors went to next."""
    return flow_details(page_flows(edges, scope, [DESTINATION]), DESTINATION)


def page_stats(page_traffic: DataFrame, scope: ReportScope) -> DataFrame:
    """Return the daily traffic rows of the target pages, without aggregation."""
    stats = filter_page_scope(
        page_traffic.filter(F.col("url").isin(*scope.targets)),
        scope.days,
        list(scope.platforms),
    )
    return stats.select(
        F.col("url").alias("target"),
        "date",
        "bid",
        "pv",
        "entrypagecount",
        "exitpagecount",
        "uv",
    )


def exit_rate(stats: DataFrame) -> DataFrame:
    """Compute the share of page views that ended a visit, per target and day across all platforms."""
    totals = stats.groupBy("target", "date").agg(
        *(sum_or_zero(name).alias(name) for name in ("pv", "exitpagecount"))
    )
    return totals.withColumn(
        "exitpage_rate",
        rounded_quotient(F.col("exitpagecount"), F.col("pv"), 4).cast("double"),
    )


def flow_totals(flows: DataFrame, scope: ReportScope) -> DataFrame:
    """Sum the period's inbound and outbound page views per target, including targets with no traffic."""
    targets = literal_table(
        flows.sparkSession, [(target,) for target in scope.targets], "target string"
    )
    inbound, outbound = (
        sum_or_zero(F.when(F.col("direction") == direction, F.col("pv")))
        for direction in DIRECTIONS
    )
    return (
        union_by_name(flows, targets)
        .groupBy("target")
        .agg(
            F.lit(scope.days.first).alias("start_date"),
            F.lit(scope.days.last).alias("end_date"),
            inbound.alias("inbound_pv"),
            outbound.alias("outbound_pv"),
        )
    )


def flow_by_category(flows: DataFrame) -> DataFrame:
    """Sum the period's page views by target, direction and neighbour page category."""
    return flows.groupBy("target", "direction", "url_1").agg(F.sum("pv").alias("pv"))


def flow_by_page_type(flows: DataFrame) -> DataFrame:
    """Sum the period's page views by target, direction and neighbour page type."""
    return flows.groupBy("target", "direction", "url_2").agg(F.sum("pv").alias("pv"))


def neighbour_pages(flows: DataFrame) -> DataFrame:
    """Return each target's distinct neighbour pages (``url``), in either direction."""
    return (
        flows.filter(F.isnotnull("page"))
        .select("target", F.col("page").alias("url"))
        .distinct()
    )


def neighbour_videos(flows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct videos whose playback pages are neighbours of each target."""
    titles = (
        flows.filter(F.col("url_1").isin(*pages.VIDEO_PAGE_CATEGORIES))
        .select("target", "vid_title")
        .distinct()
    )
    return resolve_video_ids(titles, catalog).select("target", "vid", "vid_title")


def neighbour_page_views(
    flows: DataFrame, page_traffic: DataFrame, scope: ReportScope
) -> DataFrame:
    """Return all daily traffic rows for each target's neighbour pages."""
    traffic = filter_page_scope(page_traffic, scope.days, list(scope.platforms))
    return traffic.join(neighbour_pages(flows), "url").select(
        "target", *traffic.columns
    )


def neighbour_video_views(
    flows: DataFrame, catalog: DataFrame, video_views: DataFrame, scope: ReportScope
) -> DataFrame:
    """Return all daily view rows, with titles, for the videos played directly before or after each target."""
    views = filter_page_scope(video_views, scope.days, list(scope.platforms.values()))
    return views.join(neighbour_videos(flows, catalog), "vid").select(
        "target", *views.columns, "vid_title"
    )
