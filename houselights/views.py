"""Input tables for reports, graph queries and models, computed from the sources or read from the warehouse."""

from __future__ import annotations

from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession

from houselights.days import EPOCH_DAY_BOUNDS, Days, find_history_end
from houselights.defaults import (
    CAMPAIGN_ACTIVITY,
    HISTORY,
    HISTORY_START,
    MODEL_CUTOFF,
    SEASON,
)
from houselights.operators import feeds, names
from houselights.operators.catalog import video_catalog
from houselights.operators.page_flow import REPORT_WEEK, ReportScope
from houselights.operators.profiles import current_profiles, parse_profiles
from houselights.operators.sets import union_by_name
from houselights.operators.summary import (
    Campaign,
    EngagementFacts,
    campaign_daily_summary,
    user_daily_summary,
)
from houselights.plans.warehouse import Warehouse
from houselights.scratch import materialize
from houselights.session import repartition_small_scan
from houselights.sources.raw import Sources


@dataclass(frozen=True)
class Views:
    """Warehouse tables computed on the fly. Each has the same rows and columns as the stored table of the same name.

    ``period`` is the date range of dated reports, ``cutoff`` is the last day of model training data, and
    ``campaign_activity`` is the activity tracked by the campaign tables and reports.
    """

    sources: Sources
    _: KW_ONLY
    period: Days | None = None
    cutoff: int = MODEL_CUTOFF
    campaign_activity: str = CAMPAIGN_ACTIVITY

    @staticmethod
    def of(spark: SparkSession, data: DataSource) -> Views:
        """Create views over a directory of raw Parquet tables, or return existing views unchanged."""
        return data if isinstance(data, Views) else Views(Sources(spark, data))

    @property
    def season(self) -> Days:
        """The date range for reports that have one row per day of a fixed calendar."""
        return self.period or SEASON

    @property
    def report_scope(self) -> ReportScope:
        return ReportScope(days=self.period or REPORT_WEEK)

    @property
    def campaign(self) -> Campaign:
        return Campaign.from_sources(self.sources, self.campaign_activity)

    def days_reached_by(self, *tables: DataFrame) -> Days:
        """Return ``period`` if set, otherwise the full history, with its end inferred from the tables' ``date`` values."""
        if self.period:
            return self.period
        dates = union_by_name(*(table.select("date") for table in tables)).filter(
            HISTORY.clip(*EPOCH_DAY_BOUNDS).covers("date")
        )
        end = find_history_end(dict(dates.groupBy("date").count().collect()))
        return Days.between(HISTORY_START, end or HISTORY_START)

    def raw(self, name: str) -> DataFrame:
        """Return a raw source table by name."""
        return self.sources.table(name)

    def facts(self, feed: feeds.Feed) -> DataFrame:
        """Return the fact table for a feed."""
        return feed.rows(self.sources)

    @property
    def plays(self) -> DataFrame:
        return self.facts(feeds.PLAY_FEED)

    @property
    def comments(self) -> DataFrame:
        return self.facts(feeds.COMMENT_FEED)

    @property
    def gifts(self) -> DataFrame:
        return self.facts(feeds.GIFT_FEED)

    @property
    def payments(self) -> DataFrame:
        return self.facts(feeds.PAYMENT_FEED)

    @property
    def live_views(self) -> DataFrame:
        return self.facts(feeds.LIVE_VIEW_FEED)

    @property
    def engagement(self) -> EngagementFacts:
        return EngagementFacts(self.plays, self.comments, self.gifts, self.payments)

    @property
    def user_summary(self) -> DataFrame:
        return user_daily_summary(self.engagement)

    @property
    def campaign_summary(self) -> DataFrame:
        return campaign_daily_summary(self.engagement, self.campaign)

    @property
    def profile_entries(self) -> DataFrame:
        return parse_profiles(repartition_small_scan(self.raw("profile_response")))

    @property
    def profiles(self) -> DataFrame:
        return current_profiles(self.profile_entries)

    @property
    def catalog(self) -> DataFrame:
        return video_catalog(self.raw("media_catalog"))

    def summaries(self) -> tuple[DataFrame, DataFrame]:
        """Return the user and campaign summaries. Plays are materialized first, as they are too costly to parse twice."""
        plays = materialize(self.plays.select("date", "uuid", "source_id"), "plays")
        facts = EngagementFacts(plays, self.comments, self.gifts, self.payments)
        return user_daily_summary(facts), campaign_daily_summary(facts, self.campaign)

    def name_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the name lookup tables for hosts, host sessions and rooms."""
        inputs = self.raw("live_hour_fact"), self.raw("live_directory")
        return (
            names.host_names(*inputs),
            names.host_session_names(*inputs),
            names.room_names(*inputs),
        )


@dataclass(frozen=True)
class StoredViews(Views):
    """Views backed by stored warehouse tables, so that reports do not parse the logs again."""

    warehouse: Warehouse

    def facts(self, feed: feeds.Feed) -> DataFrame:
        return self.warehouse.facts(feed).read()

    @property
    def user_summary(self) -> DataFrame:
        return self.warehouse.user_summary.read()

    @property
    def campaign_summary(self) -> DataFrame:
        return self.warehouse.following(self.campaign_activity).campaign_summary.read()

    @property
    def profiles(self) -> DataFrame:
        return self.warehouse.profiles.read()

    def summaries(self) -> tuple[DataFrame, DataFrame]:
        return self.user_summary, self.campaign_summary

    def name_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        warehouse = self.warehouse
        return (
            warehouse.host_names.read(),
            warehouse.host_session_names.read(),
            warehouse.room_names.read(),
        )


# Input to a predefined query: a directory of raw Parquet tables, or views over any sources or a warehouse.
DataSource = str | Views
