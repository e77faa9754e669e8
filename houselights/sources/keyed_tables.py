"""Tables hash-bucketed by key, so that small updates avoid a full rewrite and joins avoid a full shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import KW_ONLY, dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import ALL_DAYS, Days
from houselights.operators.sets import union_by_name, union_with_label
from houselights.scratch import ScratchWorkspace
from houselights.sources.commit_log import Version
from houselights.sources.files import Folder
from houselights.sources.publishing import TableEdit, Publisher
from houselights.sources.tables import DayTable, Table, collect_distinct_days

# The key in the notes of a table's version pointer that stores the bucket count.
BUCKETS = "buckets"
MIN_BUCKETS = 4
# Maximum rows per bucket for a shuffled hash join. Larger inputs use a sort-merge join.
HASHED_ROWS = 1_000_000


def compute_bucket_count(row_count: int, bucket_rows: int) -> int:
    """Return the smallest power of two, at least ``MIN_BUCKETS``, that keeps the mean bucket within ``bucket_rows``."""
    return max(MIN_BUCKETS, 1 << (max(row_count - 1, 0) // bucket_rows).bit_length())


@dataclass(frozen=True)
class KeyedTable(Table):
    """A table with one row per ``key``, hash-partitioned into ``bucket=n`` folders. Only changed buckets are rewritten.

    An insert-only change appends a file to each affected bucket instead, up to ``bucket_files`` files per bucket.
    The table is rebucketed when its buckets grow to twice ``bucket_rows``. That happens once per doubling,
    so the amortized cost of changing one row does not depend on the table size.
    """

    key: str
    bucket_rows: int = 250_000
    bucket_files: int = 16

    @cached_property
    def buckets(self) -> DayTable:
        return DayTable(
            self.spark, self.path, f"{self.schema}, bucket int", ("bucket",)
        )

    @property
    def publisher(self) -> Publisher:
        return self.buckets.publisher

    @property
    def notes(self) -> Mapping[str, int]:
        return self.publisher.log.latest().notes

    def _dealt(self, rows: DataFrame, count: int) -> DataFrame:
        key = F.col(self.key).cast(self.fields[self.key].dataType)
        return rows.withColumn(
            "bucket", F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
        )

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame before the first write."""
        return self.buckets.read().drop("bucket")

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the rows for the given keys, reading only the buckets they hash to."""

        def read_matching_rows(version: Version) -> DataFrame:
            bucket_ids = collect_distinct_days(
                self._dealt(keys, version.notes.get(BUCKETS, 1)), "bucket"
            )
            return (
                self.buckets.read(bucket_ids)
                .join(keys, self.key, "left_semi")
                .select(self.columns)
            )

        return self.publisher.observe(read_matching_rows)

    def _whole(self, rows: DataFrame, notes: Mapping[str, int]) -> TableEdit:
        bucket_count = compute_bucket_count(rows.count(), self.bucket_rows)
        return self.buckets.edit(
            self._dealt(rows, bucket_count),
            ALL_DAYS,
            notes={**notes, BUCKETS: bucket_count},
        )

    def rebuild(self, build_df: Callable[[], DataFrame], **notes: int) -> None:
        """Overwrite the table with the result of ``build_df``, which is called again if another run commits first."""
        with ScratchWorkspace(self.spark, "rebuild") as workspace:
            self.publisher.update(
                ALL_DAYS, lambda _: self._whole(workspace.store(build_df()), notes)
            )

    def merge(
        self, keys: DataFrame, combine: Callable[[DataFrame], DataFrame], **notes: int
    ) -> Days:
        """Replace the existing rows for ``keys`` with ``combine(existing_rows)`` and return the rewritten buckets.

        This can insert, update or delete rows. ``keys`` is read several times, so it should be materialized or cached.
        """

        def plan_merge(version: Version) -> TableEdit | None:
            if BUCKETS not in version.notes:
                return self._whole(workspace.store(combine(self.no_rows())), notes)
            bucket_count = version.notes[BUCKETS]
            old_df = self.look_up(keys)
            new_df = workspace.store(combine(old_df).select(self.columns))
            signed_df = union_with_label("_sign", {1: new_df, -1: old_df})
            net_counts_df = signed_df.groupBy(self.columns).agg(
                F.sum("_sign").alias("_sign")
            )
            diff_df = self._dealt(net_counts_df.filter("_sign != 0"), bucket_count)
            stats = (
                diff_df.groupBy("bucket")
                .agg(F.sum("_sign").alias("gain"), F.count("*").alias("n"))
                .collect()
            )
            if not stats and not notes:
                return None
            changed_buckets = Days.found([row.bucket for row in stats])
            net_added = sum(row.gain for row in stats)
            target_df = self.buckets.read(changed_buckets)
            if (
                net_added > 0
                and target_df.count() + net_added > 2 * self.bucket_rows * len(stats)
            ):
                return self._whole(
                    union_by_name(
                        self.buckets.read().join(keys, self.key, "left_anti"), new_df
                    ),
                    notes,
                )
            if all(row.gain == row.n for row in stats) and len(
                target_df.inputFiles()
            ) < self.bucket_files * len(stats):
                return self.buckets.edit(diff_df, None, adds=True, notes=notes)
            merged_df = union_by_name(
                target_df.join(keys, self.key, "left_anti"),
                self._dealt(new_df, bucket_count),
            )
            return self.buckets.edit(merged_df, changed_buckets, notes=notes)

        with ScratchWorkspace(self.spark, "merge") as workspace:
            return self.publisher.update(ALL_DAYS, plan_merge)

    def erase(self, keys: DataFrame) -> None:
        """Hard-delete the rows for the given keys. No older copies are retained."""
        self.merge(keys, lambda _: self.no_rows())


@dataclass(frozen=True)
class _BucketingPublisher(Publisher):
    """A publisher that writes with Spark's native bucketing, which requires a table in the session catalog."""

    key: str

    @contextmanager
    def catalogued(
        self,
        path: str,
        schema: str,
        partition_cols: Sequence[str],
        mode: str = "dynamic",
        count: int | None = None,
    ) -> Iterator[str]:
        """Register an external table over ``path`` and yield its name. It is dropped on exit, leaving files intact."""
        table_name = f"houselights_{uuid.uuid4().hex}"
        count = count or self.log.latest().notes.get(BUCKETS, MIN_BUCKETS)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
        )
        location = (
            Folder(self.spark, path).uri().replace("\\", "\\\\").replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet OPTIONS (partitionOverwriteMode '{mode}') {partition_clause} "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {count} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def _write(
        self,
        rows: DataFrame,
        path: str,
        partition_cols: Sequence[str],
        mode: str,
        notes: Mapping[str, int],
    ) -> None:
        bucket_count = {**self.log.latest().notes, **notes}.get(BUCKETS, MIN_BUCKETS)
        bucketed_df = rows.select(
            *rows.drop(*partition_cols).columns, *partition_cols
        ).repartition(bucket_count, self.key)
        with self.catalogued(
            path,
            ", ".join(map(" ".join, bucketed_df.dtypes)),
            partition_cols,
            mode,
            bucket_count,
        ) as table_name:
            bucketed_df.write.insertInto(table_name, overwrite=True)


@dataclass(frozen=True)
class BucketedDayTable(DayTable):
    """A day table with every partition bucketed identically by ``key``, so joins on that key do not shuffle it.

    Appending a day adds one file to each bucket without rewriting existing data.
    """

    _: KW_ONLY
    key: str
    bucket_rows: int = 4_000_000

    @cached_property
    def publisher(self) -> _BucketingPublisher:
        return _BucketingPublisher(
            self.spark,
            self.path,
            self.schema,
            self.partition_by,
            self.day_column,
            self.key,
        )

    @property
    def n_buckets(self) -> int:
        return self.publisher.log.latest().notes.get(BUCKETS, MIN_BUCKETS)

    @property
    def is_filled(self) -> bool:
        """Whether :meth:`refill` has ever been called."""
        return BUCKETS in self.publisher.log.latest().notes

    def _whole(self, rows: DataFrame) -> TableEdit:
        return self.edit(
            rows,
            ALL_DAYS,
            notes={BUCKETS: compute_bucket_count(rows.count(), self.bucket_rows)},
            rebalance=False,
        )

    def refill(self, rows: DataFrame) -> None:
        """Overwrite the table with materialized ``rows``, deriving the bucket count from the row count."""
        self.publisher.publish(self._whole(rows))

    def replace(self, rows: DataFrame, days: Days) -> None:
        """Overwrite the given day partitions, rebucketing ``rows`` if a concurrent run changes the bucket count."""
        self.publisher.update(days, lambda _: self.edit(rows, days, rebalance=False))

    def make_room(self) -> None:
        """Rebucket the table into more buckets if the mean bucket size exceeds twice ``bucket_rows``."""
        if self.read().count() > 2 * self.bucket_rows * self.n_buckets:
            self.publisher.update(ALL_DAYS, lambda _: self._whole(self.read()))

    @contextmanager
    def joined_with(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Yield the inner join with materialized ``rows``, valid only within the context. Only ``rows`` is shuffled."""
        self.publisher.settled(ALL_DAYS)
        join_hint = (
            "shuffle_hash" if rows.count() <= HASHED_ROWS * self.n_buckets else "merge"
        )
        with self.publisher.catalogued(
            self.path, self.schema, self.partition_by
        ) as table_name:
            if partitions := Folder(self.spark, self.path).matching(
                f"{self.day_column}=*"
            ):
                self.spark.sql(
                    f"ALTER TABLE {table_name} ADD "
                    + " ".join(f"PARTITION ({spec})" for spec in partitions)
                )
            yield self.spark.table(table_name).join(rows.hint(join_hint), self.key)
