"""Atomic updates to multiple day partitions of a Parquet table, with concurrent readers and writers.

A write has three phases. New rows are *staged* in a directory private to the run. A single update of the commit log
(:mod:`~houselights.sources.commit_log`) *commits* them, after which readers load those days from staging. Finally they
are *applied* to the regular partition directories, so that an idle table is plain Parquet with no old versions:
new partitions are moved into place, and existing ones are overwritten by Spark from the staged data.

If a run fails at any point, readers see either all old or all new data, and the next run that writes one of those days
finishes applying the change. A stalled run checks its lease before each step and stops writing once it has lost it.
"""

from __future__ import annotations

import random
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import KW_ONLY, dataclass, field, replace
from functools import cached_property, partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession

from houselights.days import ALL_DAYS, NO_DAYS, Days
from houselights.session import run_concurrently
from houselights.sources.commit_log import Change, CommitLog, Version
from houselights.sources.files import Folder, OwnedFolder
from houselights.sources.literals import literal_table

T = TypeVar("T")
DaysToSkipFn = Callable[[DataFrame], Days]

MAX_ATTEMPTS = 20
POLL_SECONDS = 0.1
# Staged data is deleted once applied, so readers wait this long for an active writer before reading from staging.
READER_TIMEOUT_SECONDS = 30.0


class WriteConflictError(RuntimeError):
    """Every attempt conflicted with a concurrent write to the same days. Nothing was committed."""


class StaleWriteError(RuntimeError):
    """A run lost its lease during an overwrite and may have overwritten newer data."""


@dataclass(frozen=True)
class TableEdit:
    """Rows to write to a table. They overwrite their day partitions, or are appended if ``adds`` is set.

    If ``days`` is given, those days are fully replaced in all partitions starting with ``prefix``, even those with no
    new rows. ``notes`` are committed atomically with the rows. If ``rebalance`` is false, the rows keep their current
    partitioning. ``hold_back`` receives the staged rows and returns the days to leave unchanged.
    """

    rows: DataFrame
    days: Days | None = None
    _: KW_ONLY
    prefix: str = ""
    adds: bool = False
    notes: Mapping[str, int] = field(default_factory=dict)
    rebalance: bool = True
    hold_back: DaysToSkipFn | None = None


@dataclass(frozen=True)
class Publisher:
    """Coordinates reads and writes of the table at ``root``. Partitions are replaced at the ``day_column`` level."""

    spark: SparkSession
    root: str
    schema: str
    partition_by: tuple[str, ...]
    day_column: str

    @cached_property
    def log(self) -> CommitLog:
        return CommitLog(self.spark, self.root)

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.root)

    @property
    def _day_depth(self) -> int:
        return self.partition_by.index(self.day_column) + 1

    @property
    def _day_pattern(self) -> str:
        return "/".join(
            f"{column}=*" for column in self.partition_by[: self._day_depth]
        )

    def _day_folder(self, name: str) -> str:
        return "/".join(name.split("/")[: self._day_depth])

    def _day_of(self, name: str) -> int:
        return int(self._day_folder(name).rpartition("=")[2])

    def _stage_path(self, change: Change) -> str:
        return f"{self.root}/_staged/{change.stage}"

    def _scan(self, base_path: str, partitions: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{partition}" for partition in partitions))

    def _quiet(self, days: Days) -> Version:
        deadline = time.monotonic() + READER_TIMEOUT_SECONDS
        while True:
            version = self.log.latest()
            if time.monotonic() > deadline or not any(
                change.is_held for change in version.pending_on(days)
            ):
                return version
            time.sleep(POLL_SECONDS)

    def observe(self, read_fn: Callable[[Version], T]) -> T:
        """Return the result of a short read, retrying if the table was modified while it ran."""
        while True:
            version = self._quiet(ALL_DAYS)
            result = retry_on_concurrent_write([self], partial(read_fn, version))
            if not self.log.latest().written_since(version):
                return result

    def scans(
        self, days: Days, columns: Sequence[Column | str], pattern: str | None = None
    ) -> list[DataFrame]:
        """Return scans that together cover the committed rows for ``days``, optionally limited by a partition glob.

        Only days modified during file listing are listed again, so a stream appending to the table cannot starve a
        reader of a long date range.
        """
        all_scans = []
        while days:
            version = self._quiet(days)
            listed = retry_on_concurrent_write(
                [self],
                lambda: self._list(
                    self.log.latest(), days, pattern or self._day_pattern
                ),
            )
            days &= self.log.latest().written_since(version)
            all_scans += (
                [scan.filter(~days.covers(self.day_column)) for scan in listed]
                if days
                else listed
            )
        return [scan.select(*columns) for scan in all_scans]

    def _list(self, version: Version, days: Days, pattern: str) -> list[DataFrame]:
        def scan_partitions(
            base_path: str, staged: Sequence[tuple[Change, set[str]]] = ()
        ) -> list[DataFrame]:
            partitions = [
                name
                for name in Folder(self.spark, base_path).matching(pattern)
                if self._day_of(name) in days
            ]
            for change, names in staged:
                partitions = [
                    name
                    for name in partitions
                    if not self._is_outdated(change, names, self._day_folder(name))
                ]
            return [self._scan(base_path, partitions)] if partitions else []

        # List the staging directories first. A concurrently moved file is then listed twice and fails the read,
        # whereas the reverse order would silently miss it.
        stages = [
            (change, self._stage_path(change)) for change in version.pending_on(days)
        ]
        pending = [
            (change, set(Folder(self.spark, path).matching(self._day_pattern)))
            for change, path in stages
        ]
        return [
            *(df for _, path in stages for df in scan_partitions(path)),
            *scan_partitions(self.root, pending),
        ]

    def _is_outdated(self, change: Change, staged: set[str], partition: str) -> bool:
        """Return whether a day partition still needs to be overwritten to apply ``change``."""
        if partition in staged:
            return not change.adds
        cleared = (
            change.clears is not None
            and partition.startswith(change.clears)
            and self._day_of(partition) in change.days
        )
        return cleared and partition not in change.filled

    def publish(self, edit: TableEdit) -> None:
        """Commit and apply an edit. If two runs replace the same day concurrently, the last writer wins."""
        with self._stage() as staging_dir:
            self._settle(self._commit(edit, staging_dir))

    def update(
        self, read_days: Days, build_edit: Callable[[Version], TableEdit | None]
    ) -> Days:
        """Commit and apply the edit that ``build_edit`` computes from ``read_days``, and return the days written.

        Uses optimistic concurrency: no lock is held, and the edit is rebuilt if another run writes one of those days first.
        """
        for attempt in range(MAX_ATTEMPTS):
            time.sleep(random.uniform(0, attempt * POLL_SECONDS))
            read_version = self.settled(read_days)
            with self._stage() as staging_dir:
                try:
                    if not (edit := build_edit(read_version)):
                        return NO_DAYS
                    change = self._commit(edit, staging_dir, read_version)
                except Exception:
                    if self.log.latest().written_since(read_version) & read_days:
                        continue
                    raise
                self._settle(change)
                return change.days
        raise WriteConflictError(
            f"{self.root} was changed by other runs during all {MAX_ATTEMPTS} attempts"
        )

    def settled(self, days: Days) -> Version:
        """Return a version with nothing pending on ``days``, waiting for active writes and finishing abandoned ones."""
        while pending := (version := self.log.latest()).pending_on(days):
            if pending[0].is_held:
                time.sleep(POLL_SECONDS)
            elif self.log.propose(
                version.with_pending(
                    pending[0].stage, leased_change := pending[0].leased()
                )
            ):
                self._settle(leased_change)
        return version

    def leftovers(self) -> list[str]:
        """List staging directories with no pending change. If no run is writing, they are orphaned and safe to delete."""
        pending_stages = {change.stage for change in self.log.latest().pending}
        return [
            f"{self.root}/_staged/{name}"
            for name in self._folder.names("_staged")
            if name not in pending_stages
        ]

    @contextmanager
    def _stage(self) -> Iterator[OwnedFolder]:
        staging_dir = OwnedFolder(self.spark, f"{self.root}/_staged")
        try:
            yield staging_dir
        finally:
            if staging_dir.name not in (
                change.stage for change in self.log.latest().pending
            ):
                staging_dir.remove()

    def _commit(
        self,
        edit: TableEdit,
        staging_dir: OwnedFolder,
        read_version: Version | None = None,
    ) -> Change:
        # Rebalancing splits a large day across many tasks and coalesces a small one into a single file.
        rows = (
            edit.rows.hint("rebalance", *self.partition_by)
            if edit.rebalance
            else edit.rows
        )
        self._write(rows, staging_dir.path, self.partition_by, "static", edit.notes)
        if edit.hold_back:
            edit = self._without_held_days(edit, staging_dir)
        staged = staging_dir.matching(self._day_pattern)
        if edit.days is None:
            change = Change(
                staging_dir.name,
                Days.found({*map(self._day_of, staged)}),
                staged,
                edit.adds,
                None,
            )
        else:
            change = Change(staging_dir.name, edit.days, staged, False, edit.prefix)
        while True:
            version = self.settled(change.days)
            if read_version and version.written_since(read_version) & change.days:
                raise WriteConflictError(self.root)
            if self.log.propose(
                version.with_change(change := change.leased(), edit.notes)
            ):
                return change

    def _without_held_days(
        self, edit: TableEdit, staging_dir: OwnedFolder
    ) -> TableEdit:
        partitions = staging_dir.matching(self._day_pattern)
        staged_df = (
            self._scan(staging_dir.path, partitions)
            if partitions
            else literal_table(self.spark, [], self.schema)
        )
        skipped_days = edit.hold_back(staged_df)
        staging_dir.discard(
            self._day_pattern, lambda partition: self._day_of(partition) in skipped_days
        )
        return replace(edit, days=edit.days and edit.days & skipped_days.others())

    def _settle(self, change: Change) -> None:
        """Apply a committed change to the table's partitions. Safe to rerun after an interruption at any point."""
        stage_path = self._stage_path(change)
        leaf_pattern = "/".join(f"{column}=*" for column in self.partition_by)
        staging_dir = Folder(self.spark, stage_path)
        with self.log.holding(change):
            existing = set(self._folder.matching(self._day_pattern))
            staged = set(staging_dir.matching(self._day_pattern))
            self._move_if_held(change, sorted(staged - existing))
            if change.adds:
                return self._move_if_held(
                    change, staging_dir.matching(f"{leaf_pattern}/part-*")
                )

            # A single dynamic overwrite handles all days, but would skip any subpartition that receives no rows.
            outdated = {
                partition
                for partition in existing
                if self._is_outdated(change, staged, partition)
            }
            suffix = leaf_pattern.removeprefix(self._day_pattern)
            old_leaves = (
                {
                    leaf
                    for partition in outdated
                    for leaf in self._folder.matching(partition + suffix)
                }
                if suffix
                else outdated
            )
            static_partitions = {
                self._day_folder(leaf)
                for leaf in old_leaves.difference(staging_dir.matching(leaf_pattern))
            }
            writes = [
                partial(self._overwrite_day, stage_path, partition, partition in staged)
                for partition in static_partitions
            ]
            if dynamic_partitions := sorted((outdated & staged) - static_partitions):
                rows = self._scan(stage_path, dynamic_partitions)
                writes.append(
                    partial(
                        self._write, rows, self.root, self.partition_by, "dynamic", {}
                    )
                )
            run_concurrently(
                self.spark,
                (partial(self._write_if_held, change, write_fn) for write_fn in writes),
            )

    def _move_if_held(self, change: Change, names: Sequence[str]) -> None:
        if self.log.still_holds(change):
            Folder(self.spark, self._stage_path(change)).move_into(self._folder, names)

    def _write_if_held(self, change: Change, write_fn: Callable[[], None]) -> None:
        start_version = self.log.latest()
        if self.log.still_holds(change):
            write_fn()
            conflicting_days = (
                self.log.latest().written_since(start_version) & change.days
            )
            if conflicting_days and not self.log.still_holds(change):
                raise StaleWriteError(
                    f"{self.root} may hold outdated rows on {conflicting_days}; write those days again"
                )

    def _overwrite_day(self, stage_path: str, partition: str, has_rows: bool) -> None:
        rows = (
            self._scan(stage_path, [partition])
            if has_rows
            else literal_table(self.spark, [], self.schema)
        )
        path_columns = self.partition_by[: self._day_depth]
        subpartition_columns = self.partition_by[self._day_depth :]
        self._write(
            rows.drop(*path_columns),
            f"{self.root}/{partition}",
            subpartition_columns,
            "static",
            {},
        )

    def _write(
        self,
        rows: DataFrame,
        path: str,
        partition_by: Sequence[str],
        mode: str,
        notes: Mapping[str, int],
    ) -> None:
        rows.write.partitionBy(*partition_by).mode("overwrite").option(
            "partitionOverwriteMode", mode
        ).parquet(path)


def retry_on_concurrent_write(
    inputs: Sequence[Publisher], action: Callable[[], T]
) -> T:
    """Run an idempotent action, retrying if it fails during a concurrent write to one of its input tables.

    Overwriting a partition deletes its old files, which fails any query that has listed but not yet read them.
    """
    for _ in range(MAX_ATTEMPTS - 1):
        start_versions = [table.log.latest().number for table in inputs]
        try:
            return action()
        except Exception:
            if start_versions == [table.log.latest().number for table in inputs]:
                raise
    return action()
