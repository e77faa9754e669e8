"""Streaming sources for the landing directories where feeds are delivered."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from houselights.defaults import HISTORY
from houselights.operators.feeds import COMMENT_FEED, PAYMENT_FEED
from houselights.operators.plays import PLAY_RULES, play_candidates
from houselights.sources.files import Folder
from houselights.sources.logs import read_log_file_stream, read_log_stream
from houselights.sources.raw import RAW_SCHEMAS, Sources


@dataclass(frozen=True)
class Inbox:
    """A landing zone with one directory per feed. ``options``, such as ``maxBytesPerTrigger``, go to Spark's file source.

    ``play_log`` receives text files in ``yyyy/MM/dd`` directories. The other feeds receive Parquet files, at any depth.
    Files must be complete when they appear. Static tables and the time zone come from ``sources``.
    """

    sources: Sources
    root: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def _file_options(self) -> dict[str, str]:
        # By default, Spark skips files last modified more than a week before the newest file.
        return {"maxFileAge": "36500d", **self.options}

    def folder(self, feed: str) -> str:
        """Return a feed's landing directory, creating it so that a job can start before the first file arrives."""
        path = f"{self.root}/{feed}"
        Folder(self.sources.spark, path).create()
        return path

    def table(self, feed: str) -> DataFrame:
        """Stream a Parquet feed with its declared schema."""
        reader = self.sources.spark.readStream.schema(RAW_SCHEMAS[feed]).options(
            **self._file_options
        )
        return reader.parquet(self.folder(feed), recursiveFileLookup=True)

    def log_files(self) -> DataFrame:
        """Stream one row per incoming log file, without reading its contents."""
        return read_log_file_stream(
            self.sources.spark, self.folder("play_log"), **self._file_options
        )

    def play_candidates(self, *keep: str) -> DataFrame:
        """Stream play-start candidates from the logs with validation checks applied, retaining the ``keep`` columns."""
        lines_df = read_log_stream(
            self.sources.spark, self.folder("play_log"), **self._file_options
        )
        return play_candidates(lines_df, self.sources.platforms.plays, keep)

    def plays(self, *keep: str) -> DataFrame:
        """Stream the valid rows of :meth:`play_candidates` whose date is within ``HISTORY``."""
        return PLAY_RULES.accepted(self.play_candidates(*keep), *keep).filter(
            HISTORY.covers("date")
        )

    def comments(self) -> DataFrame:
        """Stream incoming comments in the comment table's schema."""
        return COMMENT_FEED.rows(self._streaming("barrage_audit"))

    def payments(self, *extra_columns: str) -> DataFrame:
        """Stream incoming orders in the payment table's schema, plus ``extra_columns`` from the candidate rows."""
        return PAYMENT_FEED.rules.accepted(
            PAYMENT_FEED.candidates(self._streaming("pay_order")), *extra_columns
        )

    def _streaming(self, feed: str) -> Sources:
        """Return the sources with ``feed`` replaced by its stream, so that streaming and batch jobs share their logic."""
        return replace(
            self.sources, overrides={**self.sources.overrides, feed: self.table(feed)}
        )
