"""Streaming jobs for gift events: the daily leaderboard, and matching top-ups to subsequent gifts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import EPOCH_DAY_BOUNDS
from houselights.defaults import HISTORY
from houselights.functions.numbers import sum_or_zero
from houselights.functions.times import (
    day_number,
    epoch_to_local_timestamp,
    timestamp_to_minute_index,
)
from houselights.operators.ranking import top_n_per_key
from houselights.operators.sets import union_by_name
from houselights.operators.summary import filter_identified
from houselights.session import cached
from houselights.sources.tables import DayTable, collect_distinct_ints
from houselights.streaming.inbox import Inbox
from houselights.streaming.job import StreamJob
from houselights.streaming.journal import Journal

LEADERBOARD_SIZE = 10
MATCH_MINUTES = 30


def _read_dated_gifts(inbox: Inbox) -> DataFrame:
    return (
        inbox.table("gift_eventlist")
        .filter(F.isnotnull("ctime"))
        .withColumn("date", day_number("ctime"))
    )


class GiftLeaderboard(StreamJob):
    """Publishes each day's most popular gift recipients.

    A refund can drop a recipient from the top N, so totals are kept for all recipients and affected days are re-ranked.
    """

    TOTALS = "to_uuid string, popularity bigint, gift_price bigint, gift_count bigint"

    @cached_property
    def standings(self) -> DayTable:
        return self._table("standings", f"date int, standing int, {self.TOTALS}")

    def arrivals(self, inbox: Inbox) -> DataFrame:
        gifts_df = filter_identified(_read_dated_gifts(inbox), "to_uid")
        metric_exprs = (
            "popularity_inc AS popularity",
            "total_price AS gift_price",
            "1 AS gift_count",
        )
        return gifts_df.selectExpr("date", "to_uid AS to_uuid", *metric_exprs)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        def aggregate_totals(gifts_df: DataFrame) -> DataFrame:
            sums = (
                sum_or_zero(name).alias(name)
                for name in ("popularity", "gift_price", "gift_count")
            )
            return gifts_df.groupBy("date", "to_uuid").agg(*sums)

        def rank_top_recipients(totals_df: DataFrame) -> DataFrame:
            return top_n_per_key(
                totals_df,
                ["date"],
                [F.desc("popularity"), "to_uuid"],
                LEADERBOARD_SIZE,
                "standing",
            )

        totals_journal = self._journal(
            "received", f"date int, {self.TOTALS}", combine=aggregate_totals
        )
        totals_journal.record_and_publish(
            batch_df, batch_id, self.standings, rank_top_recipients
        )

    def result(self) -> DataFrame:
        return self.standings.read()


def match_gifts(payments_df: DataFrame, gifts_df: DataFrame) -> DataFrame:
    """Join each payment to every gift sent by the same ``uuid`` within :data:`MATCH_MINUTES` after it.

    A matching gift falls in the payment's half-hour bucket or the next one. Adding the bucket to the join key spreads
    a high-volume account across many tasks and compares each payment only with gifts close in time.
    """
    payment_bucket, gift_bucket = (
        F.floor(timestamp_to_minute_index(column) / MATCH_MINUTES)
        for column in ("paid_at", "gifted_at")
    )
    candidate_buckets = F.explode(F.array(payment_bucket, payment_bucket + 1))
    return (
        payments_df.select(
            "date", "uuid", "paid_at", "paid_amount", candidate_buckets.alias("slot")
        )
        .join(
            gifts_df.select(
                "uuid", "gifted_at", "to_uid", "total_price", gift_bucket.alias("slot")
            ),
            ["uuid", "slot"],
        )
        .filter(
            f"gifted_at BETWEEN paid_at AND paid_at + INTERVAL {MATCH_MINUTES} MINUTES"
        )
        .drop("slot")
    )


class PaymentGiftMatch(StreamJob):
    """Matches top-ups to subsequent gifts. A pair is appended once both of its events have arrived.

    Both event types are partitioned by hour, and each micro-batch reads only its own hours and the adjacent ones.
    """

    COLUMNS = (
        "date int, uuid string, paid_at timestamp_ntz, paid_amount bigint, "
        "gifted_at timestamp_ntz, to_uid string, total_price bigint"
    )

    @cached_property
    def pairs(self) -> Journal:
        return self._journal("pairs", self.COLUMNS)

    def arrivals(self, inbox: Inbox) -> DataFrame:
        top_ups_df = inbox.payments("create_time", "paid_amount").filter(
            F.col("paid_amount") > 0
        )
        paid_at = epoch_to_local_timestamp("create_time", inbox.sources.time_zone)
        events_df = union_by_name(
            top_ups_df.select("date", "uuid", paid_at.alias("paid_at"), "paid_amount"),
            _read_dated_gifts(inbox).selectExpr(
                "date",
                "from_uid AS uuid",
                "ctime AS gifted_at",
                "to_uid",
                "total_price",
            ),
        )
        return filter_identified(events_df).filter(
            HISTORY.clip(*EPOCH_DAY_BOUNDS).covers("date")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        event_journal = self._journal(
            "hourly_events", f"hour_index int, {self.COLUMNS}", slot="hour_index"
        )
        is_payment = F.isnotnull("paid_at")
        is_gift = F.isnotnull("gifted_at")
        hour_index = F.floor(
            timestamp_to_minute_index(F.coalesce("paid_at", "gifted_at")) / 60
        ).cast("int")
        with cached(batch_df.withColumn("hour_index", hour_index)) as new_df:
            hours_to_read = {
                hour + offset
                for hour in collect_distinct_ints(new_df, "hour_index")
                for offset in (-1, 0, 1)
            }
            existing_df = event_journal.read(hours_to_read, before=batch_id)
            pairs_df = union_by_name(
                match_gifts(
                    new_df.filter(is_payment),
                    union_by_name(existing_df, new_df).filter(is_gift),
                ),
                match_gifts(existing_df.filter(is_payment), new_df.filter(is_gift)),
            )
            self.pairs.record(pairs_df, batch_id)
            event_journal.record(new_df, batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read().drop("date")
