"""Warehouse table types. All are stored as plain Parquet that any engine can read."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from houselights.days import ALL_DAYS, Days
from houselights.operators.sets import union_by_name
from houselights.sources.files import parse_partition_value
from houselights.sources.literals import literal_table
from houselights.sources.publishing import TableEdit, Publisher


def collect_distinct_ints(df: DataFrame, column: str) -> list[int]:
    """Collect the distinct days or hours in a column. The result size is bounded by the time range, not the row count."""
    return [value for (value,) in df.select(column).dropna().distinct().collect()]


def collect_distinct_days(df: DataFrame, column: str = "date") -> Days:
    """Collect the distinct days in a column, including out-of-range dates caused by faulty clocks."""
    return Days.found(collect_distinct_ints(df, column))


@dataclass(frozen=True)
class Table:
    spark: SparkSession
    path: str
    schema: str

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.fields.names

    def no_rows(self) -> DataFrame:
        return literal_table(self.spark, [], self.schema)


@dataclass(frozen=True)
class Partitions(Table):
    """A partitioned table where the caller tracks which partitions are active."""

    partition_by: tuple[str, ...]

    def read_folders(self, partitions: Sequence[str]) -> DataFrame:
        """Read the given partition directories, specified relative to the table path."""
        if not partitions:
            return self.no_rows()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{partition}" for partition in partitions)
        ).select(self.columns)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``. Spark commits them only after every task has succeeded."""
        writer = (
            df.select(self.columns)
            .hint("rebalance", *self.partition_by)
            .write.partitionBy(*self.partition_by)
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )


@dataclass(frozen=True)
class DayTable(Table):
    """A table partitioned by day. The first partition column is the day, which is the unit that jobs overwrite.

    Writes are atomic, and concurrent writers are supported (:mod:`~houselights.sources.publishing`).
    With a ``shared`` publisher, the table is a single partition under that publisher's root.
    """

    partition_by: tuple[str, ...] = ("date",)
    shared: Publisher | None = field(default=None, kw_only=True)

    @property
    def day_column(self) -> str:
        return self.partition_by[0]

    @cached_property
    def publisher(self) -> Publisher:
        return self.shared or Publisher(
            self.spark, self.path, self.schema, self.partition_by, self.day_column
        )

    @property
    def _prefix(self) -> str:
        return f"{self.path}/".removeprefix(f"{self.publisher.root}/")

    def _read(self, days: Days, subpartition_glob: str = "") -> DataFrame:
        scans = self.publisher.scans(
            days, self.columns, f"{self._prefix}{self.day_column}=*{subpartition_glob}"
        )
        return union_by_name(*scans) if scans else self.no_rows()

    def read(self, days: Days = ALL_DAYS) -> DataFrame:
        """Read the given day partitions without listing the files of other days."""
        return self._read(days)

    def read_partition(
        self, column: str, value: int, days: Days = ALL_DAYS
    ) -> DataFrame:
        """Read the rows with ``value`` in the second partition column, without listing any other files."""
        return self._read(days, f"/{column}={value}")

    def history_scan(self, days: Days) -> DataFrame:
        """Read the rows whose event ``date`` is in ``days``, regardless of load date."""
        if self.day_column == "date":
            return self.read(days)
        if days.is_open or self.partition_by[1:2] != ("date",):
            return self.read().filter(days.covers("date"))
        return self._read(ALL_DAYS, f"/date={{{','.join(map(str, days))}}}").filter(
            days.covers("date")
        )

    def edit(self, df: DataFrame, days: Days | None, **options) -> TableEdit:
        """Build a :class:`~houselights.sources.publishing.TableEdit` from ``df``, filtered to ``days`` if given."""
        output_df = (
            df if days is None else df.filter(days.covers(self.day_column))
        ).select(self.columns)
        if self.shared:
            output_df = output_df.withColumn(
                self.shared.partition_by[0],
                F.lit(parse_partition_value(self._prefix[:-1])),
            )
        return TableEdit(output_df, days, prefix=self._prefix, **options)

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        self.publisher.publish(self.edit(df, None, adds=True))

    def replace(self, df: DataFrame, days: Days) -> None:
        """Overwrite ``days`` with the matching rows of ``df``, clearing any that have none. Other days are unchanged."""
        self.publisher.publish(self.edit(df, days))

    def update(self, days: Days, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite ``days`` by applying ``transform`` to their rows, without losing concurrent writes."""
        self.publisher.update(
            days,
            lambda _: self.edit(transform(self.read(days)), days) if days else None,
        )

    def upsert(self, df: DataFrame, keys: Sequence[str], days: Days) -> None:
        """Insert or update rows by key. All rows must fall within ``days``, and only those days are rewritten."""
        self.update(
            days,
            lambda existing_df: union_by_name(
                existing_df.join(df, list(keys), "left_anti"), df
            ),
        )


@dataclass(frozen=True)
class SnapshotTable(Table):
    """A small table that is overwritten in full. A failed write keeps the old rows; a successful one retains no copy."""

    @cached_property
    def _whole(self) -> DayTable:
        return DayTable(self.spark, self.path, f"{self.schema}, part int", ("part",))

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first write."""
        return self._whole.read().drop("part")

    def publish(self, df: DataFrame) -> None:
        """Replace the snapshot with ``df``, which may be derived from :meth:`read`."""
        self._whole.replace(df.withColumn("part", F.lit(0)), ALL_DAYS)

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the snapshot by applying ``transform``. If another run commits first, retry on that run's result."""
        self._whole.update(
            ALL_DAYS,
            lambda existing_df: transform(existing_df.drop("part")).withColumn(
                "part", F.lit(0)
            ),
        )


@dataclass(frozen=True)
class DayLog(SnapshotTable):
    """One record per day, such as an audit or a status, stored in a single file instead of daily partitions."""

    day_column: str = "date"

    def logged_days(self) -> set[int]:
        """Return the days that have a record."""
        return set(
            self._whole.publisher.observe(
                lambda _: collect_distinct_ints(self.read(), self.day_column)
            )
        )

    def replace(self, df: DataFrame, days: Days) -> None:
        """Replace the records for ``days``, preserving concurrent writes to other days."""
        in_days = days.covers(self.day_column)
        self.update(
            lambda existing_df: existing_df.filter(~in_days).unionByName(
                df.filter(in_days).select(self.columns)
            )
        )
