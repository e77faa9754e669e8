"""Streaming jobs that process player logs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.days import ALL_DAYS, UNBOUNDED_START, Days
from houselights.functions.times import (
    hour_index,
    minute_index_to_timestamp,
    minute_index,
)
from houselights.operators.plays import PLAY_RULES
from houselights.operators.sets import union_by_name, union_with_label
from houselights.operators.summary import filter_identified
from houselights.operators.timelines import (
    SESSION_GAP_MINUTES,
    event_spans,
    merge_spans,
)
from houselights.plans.checked_table import ValidatedTable
from houselights.session import cached
from houselights.sources.tables import DayTable, collect_distinct_ints
from houselights.streaming.inbox import Inbox
from houselights.streaming.job import StreamJob
from houselights.streaming.journal import Journal


class PlayIngest(StreamJob):
    """Loads log lines into a dedicated play table, partitioned by load date, and quarantines rejected lines.

    The table has the same layout as the warehouse's. Each micro-batch appends small files, which :meth:`compact` merges.
    """

    @cached_property
    def plays(self) -> ValidatedTable:
        return ValidatedTable.below(
            self.spark, f"{self.root}/plays", PLAY_RULES, ("load_date", "date")
        )

    def arrivals(self, inbox: Inbox) -> DataFrame:
        return inbox.play_candidates()

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.plays.add_batch(batch_df, batch_id)

    def compact(self, last_closed_day: int, first_day: int = UNBOUNDED_START) -> Days:
        """Compact the files of closed load days and return the rewritten days. Safe to call while the stream runs."""
        return compact(self.plays, ALL_DAYS.clip(first_day, last_closed_day))

    def result(self) -> DataFrame:
        return self.plays.read()


class HourlyPlayCounts(StreamJob):
    """Counts plays per hour and channel, deduplicating redelivered log lines.

    Duplicate lines share an event time, so each line's SHA-256 is compared only with those from the same hour.
    """

    KEYS = ("date", "hour", "source_id")

    @cached_property
    def counts(self) -> DayTable:
        return self._table(
            "hourly_plays", "date int, hour int, source_id string, plays bigint"
        )

    def arrivals(self, inbox: Inbox) -> DataFrame:
        digest = F.unhex(F.sha2("line", 256))
        return inbox.plays("line").select(
            *self.KEYS, hour_index().alias("hour_index"), digest.alias("digest")
        )

    def _add_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self.KEYS).agg(F.sum("plays").alias("plays"))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        seen = self._journal(
            "seen_lines", "hour_index int, digest binary", slot="hour_index"
        )
        increments = self._journal(
            "additions", self.counts.schema, combine=self._add_up
        )
        with cached(batch_df.distinct()) as lines:
            # Finding duplicates with an inner join only scans the seen digests; a direct anti-join would shuffle them.
            seen_digests = seen.read(
                collect_distinct_ints(lines, "hour_index"), before=batch_id
            ).select("digest")
            duplicates = seen_digests.join(lines.select("digest"), "digest")
            with cached(lines.join(duplicates, "digest", "left_anti")) as new_lines:
                increments.record_and_publish(
                    new_lines.withColumn("plays", F.lit(1)), batch_id, self.counts
                )
                seen.record(new_lines, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class NewViewers(StreamJob):
    """Tracks each account's first play and updates it when an earlier play arrives late.

    Spark's state store holds one entry per account and looks up only the accounts in the current micro-batch. Each
    micro-batch writes the entries it inserted or updated to the journal, and reads return the earliest per account.
    """

    OUTPUT_MODE = "update"
    PLAY_ORDER = ("date", "first_played_at", "source_id", "did")

    @cached_property
    def viewers(self) -> Journal:
        schema = "date int, uuid string, first_played_at timestamp_ntz, source_id string, did string"
        return self._journal("viewers", schema)

    def arrivals(self, inbox: Inbox) -> DataFrame:
        # In a streaming query, current_timestamp() is the micro-batch timestamp, which stays the same on replay.
        time_cols = {
            "first_played_at": minute_index_to_timestamp(minute_index()),
            "arrived": F.current_timestamp(),
        }
        plays = filter_identified(inbox.plays()).withColumns(time_cols)
        return plays.groupBy("uuid").agg(
            F.min(F.struct(*self.PLAY_ORDER, "arrived")).alias("first"),
            F.max("arrived").alias("last_arrived"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.viewers.record(
            batch_df.filter("first.arrived = last_arrived").select("uuid", "first.*"),
            batch_id,
        )

    def result(self) -> DataFrame:
        earliest = (
            self.viewers.read()
            .groupBy("uuid")
            .agg(F.min(F.struct(*self.PLAY_ORDER)).alias("first"))
        )
        return earliest.select("uuid", "first.*").drop("date")


class DeviceSessions(StreamJob):
    """Sessionizes plays by device. A late play may extend a session or merge two sessions.

    Sessions are bucketed by end time (the ``stretch`` column), using the smallest bucket width that fits their
    duration: 1 hour, 8 hours, 64 hours, and so on. However late a play is, it can affect at most three buckets of each
    width. A micro-batch reads only those buckets and writes session retractions and insertions to the journal.
    """

    COLUMNS = ("stretch", "did", "start", "end", "plays")
    STRETCH_MINUTES = tuple(60 * 8**level for level in range(8))

    @cached_property
    def sessions(self) -> Journal:
        schema = "stretch int, did string, start bigint, end bigint, plays bigint, change bigint"
        return self._journal("sessions", schema, slot="stretch", combine=self._net)

    def _net(self, changes: DataFrame) -> DataFrame:
        """Sum the changes per session. Net-zero rows survive one compaction, so a compacted part is never empty."""
        return (
            changes.filter("change != 0")
            .groupBy(*self.COLUMNS)
            .agg(F.sum("change").alias("change"))
        )

    def _stretch(self, level: Column, minute: Column) -> Column:
        """Return a bucket ID encoding ``level`` and the index of the bucket that contains ``minute`` at that level."""
        bucket_index = F.floor(minute / F.lit(list(self.STRETCH_MINUTES))[level])
        return (bucket_index * len(self.STRETCH_MINUTES) + level).cast("int")

    def arrivals(self, inbox: Inbox) -> DataFrame:
        plays = inbox.plays().filter(F.col("did") != "")
        return plays.select(
            "did", minute_index().alias("time"), F.lit(1).alias("plays")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        start = F.col("start")
        end = F.col("end")
        level = F.col("size")
        n_levels = len(self.STRETCH_MINUTES)
        with cached(
            event_spans(batch_df, "did", "time", SESSION_GAP_MINUTES, ["plays"])
        ) as spans:
            span_levels = (
                spans.select(start, end)
                .distinct()
                .withColumn("size", F.explode(F.lit(list(range(n_levels)))))
            )
            first_bucket = self._stretch(level, start - SESSION_GAP_MINUTES)
            last_bucket = self._stretch(level, end + SESSION_GAP_MINUTES) + n_levels
            buckets = span_levels.select(
                F.explode(F.sequence(first_bucket, last_bucket, F.lit(n_levels))).alias(
                    "stretch"
                )
            )
            changelog = self.sessions.read(
                collect_distinct_ints(buckets, "stretch"), before=batch_id
            )
            existing = (
                self._net(changelog.join(spans.select("did"), "did", "left_semi"))
                .filter("change > 0")
                .drop("change")
            )
            merged = merge_spans(
                union_by_name(existing.drop("stretch"), spans),
                "did",
                SESSION_GAP_MINUTES,
                ["plays"],
            )
            session_level = sum(
                (end - start > minutes).cast("int")
                for minutes in self.STRETCH_MINUTES[:-1]
            )
            updated = merged.withColumn("stretch", self._stretch(session_level, end))
            self.sessions.record(
                self._net(
                    union_with_label("change", {-1: existing, 1: updated})
                ).filter("change != 0"),
                batch_id,
            )

    def result(self) -> DataFrame:
        time_cols = (
            minute_index_to_timestamp(bound).alias(f"session_{bound}")
            for bound in ("start", "end")
        )
        return (
            self._net(self.sessions.read())
            .filter("change > 0")
            .select("did", *time_cols, "plays")
        )
