"""Predefined graph queries over a directory of raw tables or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from houselights.graphs import accounts, pages, similarity
from houselights.operators.live_views import stream_views
from houselights.views import DataSource, Views


def identity_clusters(spark: SparkSession, data: DataSource) -> DataFrame:
    """Cluster accounts that share devices into households or account farms."""
    views = Views.of(spark, data)
    return accounts.identity_clusters(views.plays, views.live_views)


def gift_rings(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find groups of accounts whose gifts to each other form cycles."""
    return accounts.gift_rings(Views.of(spark, data).gifts)


def page_importance(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the PageRank of each app page from browsing traffic."""
    return pages.page_importance(Views.of(spark, data).raw("page_edge_day"))


def page_click_depth(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the minimum number of clicks from the launch page to each page."""
    return pages.page_click_depth(Views.of(spark, data).raw("page_edge_day"))


def page_purchase_reach(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the probability of reaching the membership page from each page within ten transitions."""
    return pages.page_purchase_reach(Views.of(spark, data).raw("page_edge_day"))


def similar_live_streams(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find pairs of live streams whose audiences have a high Jaccard similarity."""
    return similarity.similar_streams(stream_views(Views.of(spark, data).live_views))
