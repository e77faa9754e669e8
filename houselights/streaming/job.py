"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from houselights.sources.tables import DayTable
from houselights.streaming.inbox import Inbox
from houselights.streaming.journal import Journal


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its checkpoint, journals and tables under ``root``.

    With a trigger ``interval``, such as ``"5 minutes"``, it runs until stopped. Without one, it processes all available
    data and exits. In both cases the next run resumes from the checkpoint.
    """

    spark: SparkSession
    root: str
    interval: str | None = None

    OUTPUT_MODE = "append"

    @abstractmethod
    def arrivals(self, inbox: Inbox) -> DataFrame:
        """Return the job's input stream."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent when the latest batch is replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, inbox: Inbox) -> StreamingQuery:
        """Start the streaming query on the inbox."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = self.arrivals(inbox).writeStream.option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return (
            writer.outputMode(self.OUTPUT_MODE)
            .foreachBatch(self._batch_handler(inbox))
            .trigger(**trigger)
            .start()
        )

    def _batch_handler(self, inbox: Inbox) -> Callable[[DataFrame, int], None]:
        """Return the ``foreachBatch`` callback. Override this if the job needs the inbox before processing a batch."""
        return self.absorb

    def _table(self, name: str, schema: str) -> DayTable:
        return DayTable(self.spark, f"{self.root}/{name}", schema)

    def _journal(self, name: str, schema: str, **options) -> Journal:
        return Journal(self.spark, f"{self.root}/{name}", schema, **options)
