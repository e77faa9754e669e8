"""Definitions of the warehouse's five feeds, each of which transforms raw sources into fact rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from houselights.days import ALL_DAYS, Days
from houselights.defaults import HISTORY, LIVE_HISTORY
from houselights.operators.comments import COMMENT_RULES, comment_candidates
from houselights.operators.gifts import GIFT_RULES, gift_candidates
from houselights.operators.live_views import LIVE_VIEW_RULES, live_view_candidates
from houselights.operators.payments import PAYMENT_RULES, payment_candidates
from houselights.operators.plays import PLAY_RULES, play_candidates
from houselights.operators.quality import TableRules
from houselights.sources.raw import Sources


@dataclass(frozen=True)
class Feed:
    """A fact table's name, validation rules, candidate row builder and valid range of load dates."""

    name: str
    rules: TableRules
    build: Callable[[Sources, Days], DataFrame]
    history: Days

    def widened(self, **widths: int) -> Feed:
        """Return a copy with the given column widths overridden, for revalidating quarantined rows."""
        return replace(
            self, rules=replace(self.rules, widths={**self.rules.widths, **widths})
        )

    def days_of(self, days: Days) -> Days:
        """Clip the given days to the feed's history."""
        return days.clip(self.history.first, self.history.last)

    def candidates(self, sources: Sources, days: Days = ALL_DAYS) -> DataFrame:
        """Return the rows for the given load dates with their validation results."""
        return self.build(sources, self.days_of(days))

    def rows(self, sources: Sources, days: Days = ALL_DAYS) -> DataFrame:
        """Return the valid rows that loading the given days would write, computed directly from the sources."""
        return self.rules.accepted(self.candidates(sources, days))


def _build_play_candidates(sources: Sources, days: Days) -> DataFrame:
    return play_candidates(sources.play_lines(days), sources.platforms.plays)


def _build_comment_candidates(sources: Sources, days: Days) -> DataFrame:
    audit = sources.table("barrage_audit")
    channels = sources.table("live_channel")
    return comment_candidates(
        audit, channels, days, sources.time_zone, sources.platforms.comments
    )


def _build_gift_candidates(sources: Sources, days: Days) -> DataFrame:
    return gift_candidates(
        sources.table("gift_eventlist"), days, sources.platforms.gifts
    )


def _build_payment_candidates(sources: Sources, days: Days) -> DataFrame:
    return payment_candidates(
        sources.table("pay_order"), days, sources.time_zone, sources.platforms.payments
    )


def _build_live_view_candidates(sources: Sources, days: Days) -> DataFrame:
    return live_view_candidates(sources.table("live_hour_fact"), days)


PLAY_FEED = Feed("plays", PLAY_RULES, _build_play_candidates, ALL_DAYS)
COMMENT_FEED = Feed("comments", COMMENT_RULES, _build_comment_candidates, HISTORY)
GIFT_FEED = Feed("gifts", GIFT_RULES, _build_gift_candidates, ALL_DAYS)
PAYMENT_FEED = Feed("payments", PAYMENT_RULES, _build_payment_candidates, HISTORY)
LIVE_VIEW_FEED = Feed(
    "live_views", LIVE_VIEW_RULES, _build_live_view_candidates, LIVE_HISTORY
)

ENGAGEMENT_FEEDS = (PLAY_FEED, COMMENT_FEED, GIFT_FEED, PAYMENT_FEED)
FEEDS = (*ENGAGEMENT_FEEDS, LIVE_VIEW_FEED)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
