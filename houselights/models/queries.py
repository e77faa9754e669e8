"""Entry points that run the models on raw tables or a warehouse. Artifacts are saved to a new scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from houselights.analytics.retention import user_lifetime_totals
from houselights.models import (
    bots,
    forecast,
    outlook,
    recommendations,
    segments,
    topics,
)
from houselights.operators.live_views import stream_views
from houselights.scratch import new_scratch_folder
from houselights.sources.tables import SnapshotTable
from houselights.views import DataSource, Views


def _propensity_scores(
    spark: SparkSession, data: DataSource, outcome: str
) -> DataFrame:
    views = Views.of(spark, data)
    model_path = new_scratch_folder(spark, f"{outcome}-model")
    return outlook.weekly_propensity_scores(
        views.user_summary, views.payments, views.cutoff, outcome, model_path
    )


def churn_prediction(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each user's predicted churn probability and actual outcome for the week after the cutoff."""
    return _propensity_scores(spark, data, "churned").select(
        "uuid", "idle_days", "churned", "score"
    )


def payer_propensity(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each user's predicted payment probability and actual outcome for the week after the cutoff."""
    return _propensity_scores(spark, data, "paid").select(
        "uuid", "prior_payments", "paid", "score"
    )


def audience_segments(spark: SparkSession, data: DataSource) -> DataFrame:
    """Cluster users into five segments by their viewing, commenting, gifting and payment behaviour."""
    centroids_table = SnapshotTable(
        spark, new_scratch_folder(spark, "segment-centres"), segments.CENTRE_SCHEMA
    )
    return segments.audience_segments(
        user_lifetime_totals(Views.of(spark, data).user_summary), centroids_table
    )


def live_recommendations(spark: SparkSession, data: DataSource) -> DataFrame:
    """Recommend ten live streams to each viewer that they have not watched yet."""
    table = SnapshotTable(
        spark,
        new_scratch_folder(spark, "recommendations"),
        recommendations.RECOMMENDATION_SCHEMA,
    )
    views = Views.of(spark, data)
    table.publish(
        recommendations.recommend_streams(stream_views(views.live_views), views.cutoff)
    )
    return table.read()


def hourly_play_forecast(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return forecast and actual hourly plays per platform for the week after the cutoff."""
    views = Views.of(spark, data)
    return forecast.hourly_play_forecast(views.plays, views.cutoff)


def comment_topics(spark: SparkSession, data: DataSource) -> DataFrame:
    """Extract topics from viewer comments and return their weights for each activity."""
    return topics.comment_topics(Views.of(spark, data).comments)


def bot_account_scores(spark: SparkSession, data: DataSource) -> DataFrame:
    """Score accounts by how bot-like their play, comment and gift activity is."""
    return bots.bot_account_scores(Views.of(spark, data).engagement)
