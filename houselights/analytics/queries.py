"""Predefined reports that run against a directory of raw tables or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from houselights.analytics import (
    activities,
    audience,
    comments,
    gifting,
    live,
    playback,
    retention,
    revenue,
    sketches,
    traffic,
    watching,
)
from houselights.analytics.playback_sessions import reconstruct_plays
from houselights.days import ALL_DAYS
from houselights.defaults import HISTORY
from houselights.operators.summary import directory_cast
from houselights.scratch import materialize, new_scratch_folder
from houselights.sources.tables import DayTable
from houselights.views import DataSource, Views


def platform_daily_totals(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the daily dashboard metrics: activity, revenue and distinct users per platform and overall."""
    views = Views.of(spark, data)
    return audience.platform_daily_totals(views.engagement, views.live_views)


def rolling_active_users(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count daily, weekly and monthly active users, and new users, for every day of the season."""
    views = Views.of(spark, data)
    return retention.rolling_active_users(views.user_summary, views.season)


def cohort_retention(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the retention rate of each daily new-user cohort on each later day of the season."""
    views = Views.of(spark, data)
    return retention.cohort_retention(views.user_summary, views.season.last)


def growth_accounting(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count new, retained, reactivated and churned users per week."""
    views = Views.of(spark, data)
    user_days = materialize(views.user_summary.select("date", "uuid"), "visits")
    return retention.growth_accounting(user_days, views.days_reached_by(user_days))


def engagement_funnel(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count each day's viewers who go on to comment, gift and pay, in that order."""
    return audience.engagement_funnel(Views.of(spark, data).engagement)


def viewing_sessions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Sessionize each user's plays, comments and gifts."""
    return audience.viewing_sessions(Views.of(spark, data).engagement)


def user_lifetime_totals(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return one row per user with first and last active day, longest streak and lifetime engagement."""
    return retention.user_lifetime_totals(Views.of(spark, data).user_summary)


def new_user_demographics(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count new users by province, sex and age band, with VIP and payer counts."""
    views = Views.of(spark, data)
    return audience.new_user_demographics(views.user_summary, views.profiles)


def app_version_adoption(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute each app version's device share per day and platform."""
    return audience.app_version_adoption(Views.of(spark, data).plays)


def playback_quality(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count playback stalls and errors per day, channel and app version, with the share of devices affected."""
    views = Views.of(spark, data)
    return playback.playback_quality(
        views.sources.play_lines(), views.period or HISTORY
    )


def playback_sessions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Reconstruct plays from player events, with their end time, outcome, time to first frame and stalls."""
    return reconstruct_plays(Views.of(spark, data).raw("player_event"))


def peak_concurrent_viewers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute peak concurrent viewers, the time of the peak and minutes watched per channel and day."""
    return watching.peak_concurrent_viewers(
        watching.watch_spans(Views.of(spark, data).plays)
    )


def channel_switches(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the top five channels that each channel's viewers switch to."""
    return watching.channel_switches(watching.watch_spans(Views.of(spark, data).plays))


def anonymous_play_owners(spark: SparkSession, data: DataSource) -> DataFrame:
    """Attribute anonymous plays to an account when it is the only one that signs in on the device."""
    return watching.anonymous_play_owners(Views.of(spark, data).plays)


def host_scorecard(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute each host's daily audience, gift totals and viewer-to-gifter conversion rate."""
    views = Views.of(spark, data)
    return live.host_scorecard(
        views.live_views,
        views.gifts,
        views.raw("live_directory"),
        views.period or ALL_DAYS,
    )


def named_live_audience(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the daily audience and peak hour of every live stream, with the stream name."""
    views = Views.of(spark, data)
    return live.named_live_audience(views.live_views, *views.name_tables())


def _load_activity_events(spark: SparkSession, data: DataSource) -> DataFrame:
    views = Views.of(spark, data)
    return activities.join_events_to_activities(
        views.plays, views.comments, views.raw("live_channel")
    )


def activity_daily_audience(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count plays, comments and distinct users per activity and day."""
    return activities.activity_daily_audience(_load_activity_events(spark, data))


def activity_audience_overlap(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the pairwise audience overlap between activities."""
    return activities.activity_audience_overlap(_load_activity_events(spark, data))


def campaign_acquisition(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the new and existing users who join the campaign, with their retention and revenue."""
    return activities.campaign_acquisition(*Views.of(spark, data).summaries())


def campaign_uplift(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare the subsequent activity and spend of campaign joiners with those of a matched control group."""
    views = Views.of(spark, data)
    summary, campaign_summary = views.summaries()
    return activities.campaign_uplift(
        summary, campaign_summary, views.days_reached_by(summary)
    )


def cast_popularity_race(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank the campaign's cast members by cumulative gift popularity for each day."""
    views = Views.of(spark, data)
    return gifting.cast_popularity_race(
        views.gifts, directory_cast(views.raw("live_directory")), views.season
    )


def top_fans(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each recipient's top ten senders by gift value, with their share of the recipient's total."""
    return gifting.top_fans(Views.of(spark, data).gifts)


def shared_ip_gifting(spark: SparkSession, data: DataSource) -> DataFrame:
    """Detect likely vote stuffing: many accounts gifting the same recipient from the same IP on the same day."""
    return gifting.shared_ip_gifting(Views.of(spark, data).gifts)


def payment_attribution(spark: SparkSession, data: DataSource) -> DataFrame:
    """Attribute each payment to the last channel that the payer started watching in the preceding 24 hours."""
    views = Views.of(spark, data)
    return revenue.payment_attribution(views.payments, views.plays)


def product_revenue(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate daily revenue, refunds, buyers and first-time buyers per product."""
    return revenue.product_revenue(Views.of(spark, data).payments)


def spend_concentration(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the share of total revenue from each percentile of payers, starting with the top 1%."""
    return revenue.spend_concentration(Views.of(spark, data).payments)


def time_to_first_payment(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the share of users who pay within N days of their first visit, segmented by first-visit activity."""
    views = Views.of(spark, data)
    summary = materialize(views.user_summary, "summary")
    return revenue.time_to_first_payment(
        summary, views.payments, views.days_reached_by(summary, views.payments).last
    )


def comment_bursts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Detect highlights: minutes in which a channel's comment count spikes above its trailing average."""
    return comments.comment_bursts(Views.of(spark, data).comments)


def comment_floods(spark: SparkSession, data: DataSource) -> DataFrame:
    """Detect accounts that post the same comment many times within a minute."""
    return comments.comment_floods(Views.of(spark, data).raw("barrage_audit"))


def page_next_steps(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the five most common next pages for each page of the app."""
    return traffic.page_next_steps(Views.of(spark, data).raw("page_edge_day"))


def page_traffic_reconciliation(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the pages whose daily view counts do not match their inbound transition counts."""
    views = Views.of(spark, data)
    return traffic.page_traffic_reconciliation(
        views.raw("page_edge_day"), views.raw("page_day")
    )


def catalog_view_rollup(spark: SparkSession, data: DataSource) -> DataFrame:
    """Roll up daily video views by collection and class, with subtotals and a total."""
    views = Views.of(spark, data)
    return traffic.catalog_view_rollup(views.raw("video_day"), views.catalog)


def trending_videos(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the five videos with the most significant view growth per day and class."""
    views = Views.of(spark, data)
    return traffic.trending_videos(
        views.raw("video_day"), views.catalog, views.period or ALL_DAYS
    )


def approx_unique_viewers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate distinct devices per channel by day, by week and overall, from persisted daily sketches."""
    table = DayTable(
        spark,
        new_scratch_folder(spark, "viewer-sketches"),
        sketches.VIEWER_SKETCH_SCHEMA,
    )
    table.replace(sketches.daily_viewer_sketches(Views.of(spark, data).plays), HISTORY)
    return sketches.unique_viewers(table.read())


def approx_engagement_quantiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate the daily median and upper percentiles of per-user viewing, commenting, gifting and spend."""
    return sketches.engagement_quantiles(Views.of(spark, data).user_summary)


def approx_frequent_comments(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find the frequent phrases (heavy hitters) that make up at least 0.2% of all comments."""
    return sketches.frequent_comments(Views.of(spark, data).raw("barrage_audit"))
