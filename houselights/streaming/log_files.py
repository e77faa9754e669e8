"""Streaming ingestion of log files that may be corrupt.

A single truncated gzip file blocks a plain text stream permanently, because every restart replays its micro-batch.
Here the stream carries only the names of new files. Tasks inspect the files, the results are committed to a manifest,
and only then are the valid files read. A replayed micro-batch uses the manifest instead of inspecting again, so a file
that is repaired between the two attempts is neither lost nor loaded twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.days import ALL_DAYS, UNBOUNDED_START, Days
from houselights.operators.plays import play_candidates
from houselights.operators.sets import union_by_name
from houselights.plans.checked_table import LAST_BATCH_KEY, ValidatedTable
from houselights.plans.loads import with_stored_row_counts
from houselights.session import repartition_small_scan
from houselights.sources.log_files import DAMAGED
from houselights.sources.logs import FILE_SCHEMA, LogFiles, find_resized_files
from houselights.sources.publishing import retry_on_concurrent_write
from houselights.sources.tables import DayTable, collect_distinct_days
from houselights.streaming.inbox import Inbox
from houselights.streaming.plays import PlayIngest

FILE_KEYS = ["load_date", "file_name"]


def _get_latest_inspections(inspections: DataFrame) -> DataFrame:
    return (
        inspections.groupBy(FILE_KEYS)
        .agg(F.max_by(F.struct("*"), "batch").alias("last"))
        .select("last.*")
        .drop("troubled")
    )


class InspectedPlayIngest(PlayIngest):
    """A :class:`PlayIngest` that quarantines corrupt files and continues, at the cost of reading each file twice.

    No lines are loaded from a corrupt file. If it is redelivered with the same name and a different size, the next
    micro-batch picks it up. Empty files and names starting with ``_`` or ``.`` are treated as not yet delivered.
    """

    @cached_property
    def plays(self) -> ValidatedTable:
        return PlayIngest(self.spark, self.root).plays.with_columns(file_name="string")

    @cached_property
    def findings(self) -> DayTable:
        """The inspection history, partitioned so that files that were ever corrupt can be found without a full scan."""
        schema = f"{FILE_SCHEMA}, batch bigint, troubled int"
        return DayTable(
            self.spark, f"{self.root}/log_files", schema, ("load_date", "troubled")
        )

    def arrivals(self, inbox: Inbox) -> DataFrame:
        return inbox.log_files()

    def set_aside(self) -> DataFrame:
        """Return the files that were corrupt at their latest inspection."""
        return _get_latest_inspections(self._troubled()).filter(
            F.col("status") == DAMAGED
        )

    def manifest(self, days: Days = ALL_DAYS) -> DataFrame:
        """Return each file's latest inspection and its ``batch``, with stored and quarantined row counts."""
        return with_stored_row_counts(
            _get_latest_inspections(self.findings.read(days)),
            self.plays.candidates(days),
        )

    def compact(self, last_closed_day: int, first_day: int = UNBOUNDED_START) -> Days:
        compact(self.findings, ALL_DAYS.clip(first_day, last_closed_day))
        return super().compact(last_closed_day, first_day)

    def _troubled(self) -> DataFrame:
        return self.findings.read_partition("troubled", 1)

    def _batch_handler(self, inbox: Inbox) -> Callable[[DataFrame, int], None]:
        return partial(self._absorb_files, inbox)

    def _absorb_files(self, inbox: Inbox, batch_df: DataFrame, batch_id: int) -> None:
        root = inbox.folder("play_log")
        new_files = self.spark.createDataFrame(batch_df.toArrow())
        files = retry_on_concurrent_write(
            [self.findings.publisher], lambda: self._files_of(batch_id, new_files, root)
        )
        self.absorb(
            play_candidates(
                repartition_small_scan(files.lines()),
                inbox.sources.platforms.plays,
                ["file_name"],
            ),
            batch_id,
        )

    def _files_of(self, batch_id: int, new_files: DataFrame, root: str) -> LogFiles:
        """Return a micro-batch's inspected files: new files and redeliveries of corrupt ones."""
        if batch_id <= self.findings.publisher.settled(ALL_DAYS).notes.get(
            LAST_BATCH_KEY, -1
        ):
            days = collect_distinct_days(
                union_by_name(
                    new_files.select(FILE_KEYS), self._troubled().select(FILE_KEYS)
                ),
                "load_date",
            )
            return LogFiles.recorded(
                root, self.findings.read(days).filter(F.col("batch") == batch_id)
            )
        resent = find_resized_files(root, self.set_aside())
        files = LogFiles.inspect_listed(
            self.spark, root, union_by_name(new_files, resent).toArrow()
        )
        flagged = files.manifest().join(
            resent.select(*FILE_KEYS, F.lit(True).alias("resent")), FILE_KEYS, "left"
        )
        ever_corrupt = (F.isnotnull("resent") | (F.col("status") == DAMAGED)).cast(
            "int"
        )
        inspections = flagged.withColumns(
            {"batch": F.lit(batch_id).cast("long"), "troubled": ever_corrupt}
        )
        self.findings.publisher.publish(
            self.findings.edit(
                inspections, None, adds=True, notes={LAST_BATCH_KEY: batch_id}
            )
        )
        return files


def detect_play_ingest(spark: SparkSession, root: str) -> PlayIngest:
    """Return an ingest job of the type that wrote to ``root``."""
    inspected = InspectedPlayIngest(spark, root)
    return (
        inspected
        if inspected.findings.publisher.log.latest().number
        else PlayIngest(spark, root)
    )
