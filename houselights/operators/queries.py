"""Predefined queries that apply the warehouse's transformations without writing any tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from houselights.days import Days
from houselights.operators import (
    gifts,
    monitoring,
    names,
    page_flow,
    plays,
    profiles,
    summary,
)
from houselights.operators.feeds import FEEDS, GIFT_FEED, PLAY_FEED
from houselights.operators.new_users import first_seen
from houselights.operators.page_flow import ReportScope
from houselights.scratch import materialize_concurrently
from houselights.views import DataSource, Views


def play_events(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return one row for each log line that has a valid play-start event."""
    return Views.of(spark, data).plays


def comment_events(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return one row per valid comment and activity of its channel."""
    return Views.of(spark, data).comments


def gift_minute_totals(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate gifts by minute and raw keys. Refunds still appear as negative amounts."""
    return gifts.gift_minute_totals(Views.of(spark, data).raw("gift_eventlist"))


def gift_events(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the valid per-minute gift aggregates."""
    return Views.of(spark, data).gifts


def payment_events(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the valid completed orders, with amounts in whole currency units."""
    return Views.of(spark, data).payments


def live_view_events(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the valid view records from the live app."""
    return Views.of(spark, data).live_views


def user_view_counts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count plays per identified user and day."""
    return summary.sum_measures(summary.play_measures(play_events(spark, data)))


def user_comment_counts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count comment rows per user and day."""
    return summary.sum_measures(summary.comment_measures(comment_events(spark, data)))


def user_gift_totals(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the count and total price of per-minute gift aggregates for each sender and day."""
    return summary.sum_measures(summary.gift_measures(gift_events(spark, data)))


def user_payment_totals(spark: SparkSession, data: DataSource) -> DataFrame:
    """Sum payments per user and day, including days on which the user had no other activity."""
    return summary.sum_measures(summary.payment_measures(payment_events(spark, data)))


def cast_gifts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the gifts sent to the campaign's cast members."""
    cast = summary.directory_cast(Views.of(spark, data).raw("live_directory"))
    return summary.filter_recipients(gift_events(spark, data), cast)


def new_users(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each user's first active day, whether or not they have a profile."""
    return first_seen(Views.of(spark, data).user_summary)


def play_line_outcomes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count log lines by load date and outcome (loaded, rejected or the drop reason)."""
    return plays.line_outcomes(Views.of(spark, data).sources.play_lines())


def profile_parse(spark: SparkSession, data: DataSource) -> DataFrame:
    """Flatten the profile service's archived responses to one row per profile."""
    return Views.of(spark, data).profile_entries


def profile_history(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return every version of each user's profile with its validity range, for point-in-time joins with facts."""
    return profiles.profile_history(Views.of(spark, data).profile_entries)


def late_rows(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the plays and gifts whose load date differs from their event date, grouped by both dates."""
    views = Views.of(spark, data)
    return monitoring.late_rows(
        {feed.name: views.facts(feed) for feed in (PLAY_FEED, GIFT_FEED)}
    )


def _hourly_row_counts(facts: Mapping[str, DataFrame], days: Days) -> DataFrame:
    return monitoring.hourly_row_counts(
        facts, {feed.name: feed.days_of(days) for feed in FEEDS}
    )


def feed_gaps(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find the ranges of consecutive hours during the season in which a feed had no rows."""
    views = Views.of(spark, data)
    return monitoring.feed_gaps(
        _hourly_row_counts(
            {feed.name: views.facts(feed) for feed in FEEDS}, views.season
        )
    )


def feed_volume_alerts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find the hours in which a feed's row count was well below or above its baseline for that hour."""
    views = Views.of(spark, data)
    event_time_dfs = materialize_concurrently(
        *(views.facts(feed).select("date", "hour") for feed in FEEDS)
    )
    facts = {feed.name: df for feed, df in zip(FEEDS, event_time_dfs)}
    return monitoring.volume_alerts(
        _hourly_row_counts(facts, views.days_reached_by(*event_time_dfs))
    )


def name_lookup_misses(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find the watched hosts, sessions and rooms that have no match in the directory."""
    views = Views.of(spark, data)
    return names.find_unmatched_streams(
        names.watched_streams(views.raw("live_hour_fact")), views.raw("live_directory")
    )


def host_names_row_purge(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the host-name table after the strict nightly purge, which deletes all rows of any duplicated ID."""
    views = Views.of(spark, data)
    return names.host_names_after_row_purge(
        views.raw("live_hour_fact"), views.raw("live_directory")
    )


def video_catalog(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return videos, collections and classes denormalized into one catalog."""
    return Views.of(spark, data).catalog


def _report_scope(spark: SparkSession, data: DataSource) -> ReportScope:
    return Views.of(spark, data).report_scope


def page_sources(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the top 100 source pages per key page, day and platform, with the rest aggregated into one row."""
    return page_flow.page_sources(
        Views.of(spark, data).raw("page_edge_day"), _report_scope(spark, data)
    )


def page_destinations(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the top 100 destination pages per key page, day and platform, with the rest aggregated into one row."""
    return page_flow.page_destinations(
        Views.of(spark, data).raw("page_edge_day"), _report_scope(spark, data)
    )


def page_flows(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the sources and destinations of the key pages as one table."""
    return page_flow.page_flows(
        Views.of(spark, data).raw("page_edge_day"), _report_scope(spark, data)
    )


def rank_neighbours(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank every transition into or out of a key page by views, without aggregating the long tail."""
    return page_flow.rank_neighbours(
        Views.of(spark, data).raw("page_edge_day"), _report_scope(spark, data)
    )


def flow_totals(spark: SparkSession, data: DataSource) -> DataFrame:
    """Sum the week's inbound and outbound views for each key page."""
    return page_flow.flow_totals(page_flows(spark, data), _report_scope(spark, data))


def flow_by_category(spark: SparkSession, data: DataSource) -> DataFrame:
    """Sum the week's inbound and outbound views for each key page by the neighbouring page's category."""
    return page_flow.flow_by_category(page_flows(spark, data))


def flow_by_page_type(spark: SparkSession, data: DataSource) -> DataFrame:
    """Sum the week's inbound and outbound views for each key page by the neighbouring page's type."""
    return page_flow.flow_by_page_type(page_flows(spark, data))


def neighbour_pages(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the distinct top sources and destinations of each key page."""
    return page_flow.neighbour_pages(page_flows(spark, data))


def neighbour_videos(spark: SparkSession, data: DataSource) -> DataFrame:
    """Look up the catalog videos for the playback pages that are sources or destinations of each key page."""
    return page_flow.neighbour_videos(
        page_flows(spark, data), video_catalog(spark, data)
    )


def page_stats(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return daily views, visitors, entries and exits per key page and platform."""
    return page_flow.page_stats(
        Views.of(spark, data).raw("page_day"), _report_scope(spark, data)
    )


def page_exit_rate(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute each key page's daily exit rate: the share of its views that ended the visit."""
    return page_flow.exit_rate(page_stats(spark, data))


def neighbour_page_views(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the daily traffic of every page that is a top source or destination of a key page."""
    daily_page_stats = Views.of(spark, data).raw("page_day")
    return page_flow.neighbour_page_views(
        page_flows(spark, data), daily_page_stats, _report_scope(spark, data)
    )


def neighbour_video_views(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the daily views of the videos played immediately before or after each key page."""
    flows = page_flows(spark, data)
    videos = video_catalog(spark, data)
    return page_flow.neighbour_video_views(
        flows,
        videos,
        Views.of(spark, data).raw("video_day"),
        _report_scope(spark, data),
    )
