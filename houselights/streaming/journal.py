"""State for streaming jobs, kept on shared storage and partitioned by slot and micro-batch."""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.days import Days
from houselights.operators.sets import union_by_name
from houselights.session import cached, run_concurrently
from houselights.sources.files import Folder
from houselights.sources.tables import DayTable, Partitions, collect_distinct_ints

# Number of parts at one level that are compacted into a single part at the next level.
MERGED_PARTS = 8


class _JournalPart(NamedTuple):
    slot: int
    batch: int
    level: int


class Journal:
    """Stores rows partitioned by ``slot`` (a day or another small integer) and by micro-batch ID.

    Each micro-batch adds one part to every slot it touches. Periodically, the slot's most recent parts are compacted
    into the new part using ``combine``, and readers skip them from then on. After n micro-batches, a slot therefore
    has O(log n) parts to read, and each row is rewritten O(log n) times.

    On restart, Spark replays the unfinished micro-batch with the same ID and the same files. The replay overwrites
    its own parts with identical rows, so no data is lost or duplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        slot: str = "date",
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self._table = Partitions(
            spark, path, f"{schema}, batch bigint, level int", (slot, "batch", "level")
        )
        self._slot, self._combine = slot, combine

    def _current_parts(
        self, slots: Collection[int] | None, before: int | None
    ) -> dict[int, list[_JournalPart]]:
        """Return each slot's parts not superseded by compaction. Only the given slots' directories are listed."""
        slot_glob = "*" if slots is None else "{" + ",".join(map(str, slots)) + "}"
        names = Folder(self._table.spark, self._table.path).matching(
            f"{self._slot}={slot_glob}/batch=*/level=*"
        )
        active_parts = defaultdict(list)
        for part in sorted(
            _JournalPart(*map(int, re.findall(r"=(-?\d+)", name))) for name in names
        ):
            if before is None or part.batch < before:
                active_parts[part.slot] = [
                    *(
                        prev
                        for prev in active_parts[part.slot]
                        if prev.level >= part.level
                    ),
                    part,
                ]
        return active_parts

    def _read(self, parts: Iterable[_JournalPart]) -> DataFrame:
        partitions = [
            f"{self._slot}={slot}/batch={batch}/level={level}"
            for slot, batch, level in parts
        ]
        return self._table.read_folders(partitions).drop("batch", "level")

    def read(
        self, slots: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given slots (all by default), optionally limited to batch IDs less than ``before``."""
        return self._read(
            itertools.chain.from_iterable(self._current_parts(slots, before).values())
        )

    def record(self, rows: DataFrame, batch: int) -> None:
        """Write the rows of a micro-batch to the journal."""
        with cached(rows) as new_df:
            self._record(new_df, collect_distinct_ints(new_df, self._slot), batch)

    def _record(self, rows: DataFrame, slots: Collection[int], batch: int) -> None:
        parts_to_compact = []
        slots_by_level = defaultdict(list)
        for slot, parts in self._current_parts(slots, before=batch).items():
            level = next(
                n
                for n in itertools.count()
                if sum(part.level == n for part in parts) < MERGED_PARTS - 1
            )
            parts_to_compact += [part for part in parts if part.level < level]
            slots_by_level[level].append(slot)
        level_exprs = (
            F.when(F.col(self._slot).isin(level_slots), level)
            for level, level_slots in slots_by_level.items()
            if level
        )
        merged_df = (
            self._combine(union_by_name(self._read(parts_to_compact), rows))
            if parts_to_compact
            else rows
        )
        partition_columns = {
            "batch": F.lit(batch),
            "level": F.coalesce(*level_exprs, F.lit(0)),
        }
        self._table.overwrite_partitions(merged_df.withColumns(partition_columns))

    def record_and_publish(
        self,
        rows: DataFrame,
        batch: int,
        table: DayTable,
        finalize: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Record a micro-batch's aggregates by day, and rebuild those days of a small table from the running totals."""
        with cached(self._combine(rows)) as new_df:
            days = collect_distinct_ints(new_df, self._slot)
            result_df = finalize(
                self._combine(union_by_name(self.read(days, before=batch), new_df))
            )
            writes = [
                partial(self._record, new_df, days, batch),
                partial(table.replace, result_df, Days.found(days)),
            ]
            run_concurrently(table.spark, writes)
