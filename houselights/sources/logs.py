"""Read player log files, which are stored in ``yyyy/MM/dd`` folders by collection date.

Spark's text reader skips names starting with ``_`` or ``.``, infers compression from the extension, and fails the whole
job on one truncated file. Every file is therefore inspected in a task first. Spark then reads the valid files it
supports natively, and Python tasks read the remaining valid files. The log root must also be accessible to PyArrow.
"""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.days import ALL_DAYS, Days
from houselights.operators.sets import union_by_name
from houselights.session import run_concurrently
from houselights.shipping import ship_package
from houselights.sources.files import Folder, resolve_arrow_path
from houselights.sources.literals import literal_table
from houselights.sources.log_files import (
    DAMAGED,
    LOADED,
    TEXT,
    inspect_file,
    iter_line_blocks,
)

logger = logging.getLogger(__name__)

TASK_BYTES = 64 << 20
FILE_SCHEMA = "load_date int, file_name string, bytes bigint, format string, status string, reason string, line_count bigint"
_LISTING_SCHEMA = pa.schema(
    {"load_date": pa.int32(), "file_name": pa.string(), "bytes": pa.int64()}
)
_INSPECTION_SCHEMA = pa.schema(
    {
        "format": pa.string(),
        "status": pa.string(),
        "reason": pa.string(),
        "line_count": pa.int64(),
    }
)

# File names that Spark's reader accepts as is, and extensions from which it infers a compression codec.
_PLAIN_NAME_PATTERN = r"^[[:alnum:]][\w.=-]*(/[[:alnum:]][\w.=-]*)*$"
_COMPRESSED_NAME_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"


def get_day_folder(root: str, day: int) -> str:
    """Return the folder path for a load date."""
    return f"{root}/{day // 10000:04d}/{day // 100 % 100:02d}/{day % 100:02d}"


def list_log_days(spark: SparkSession, root: str) -> list[int]:
    """List the days that have a folder under the log root."""
    folder = Folder(spark, root)
    if not folder.has():
        raise FileNotFoundError(f"the log root {root} does not exist")

    def list_numeric_names(parent: str, digits: int) -> list[str]:
        return [
            name
            for name in folder.names(parent)
            if re.fullmatch("[0-9]" * digits, name)
        ]

    return [
        int(year + month + day)
        for year in list_numeric_names("", 4)
        for month in list_numeric_names(year, 2)
        for day in list_numeric_names(f"{year}/{month}", 2)
    ]


def _list_day_files(root: str, day: int) -> pa.Table:
    filesystem, folder = resolve_arrow_path(get_day_folder(root, day))
    file_infos = [
        info
        for info in filesystem.get_file_info(fs.FileSelector(folder, recursive=True))
        if info.is_file
    ]
    file_names = [info.path.removeprefix(f"{folder}/") for info in file_infos]
    return pa.table(
        [[day] * len(file_infos), file_names, [info.size for info in file_infos]],
        _LISTING_SCHEMA,
    )


def list_log_files(spark: SparkSession, root: str, days: Days = ALL_DAYS) -> pa.Table:
    """Recursively list ``load_date``, ``file_name`` and ``bytes`` for the given days' files, without opening them."""
    uri = Folder(spark, root).uri()
    listings = run_concurrently(
        spark,
        (
            partial(_list_day_files, uri, day)
            for day in list_log_days(spark, root)
            if day in days
        ),
    )
    return pa.concat_tables([_LISTING_SCHEMA.empty_table(), *listings]).combine_chunks()


def find_resized_files(root: str, listing_df: DataFrame) -> DataFrame:
    """Return previously listed files that still exist but changed size, with their new size. No file is opened."""
    spark = listing_df.sparkSession
    old_files = listing_df.select(_LISTING_SCHEMA.names).toArrow().to_pylist()
    filesystem, path = resolve_arrow_path(Folder(spark, root).uri())
    file_infos = filesystem.get_file_info(
        [
            f"{get_day_folder(path, file['load_date'])}/{file['file_name']}"
            for file in old_files
        ]
    )
    resized = [
        old | {"bytes": new.size}
        for old, new in zip(old_files, file_infos)
        if new.size not in (None, old["bytes"])
    ]
    return spark.createDataFrame(pa.Table.from_pylist(resized, _LISTING_SCHEMA))


def _inspect_file_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_arrow_path(root)
    for listing in (batch.to_pylist() for batch in batches):
        results = [
            file
            | inspect_file(
                filesystem, get_day_folder(path, file["load_date"]), file["file_name"]
            )
            for file in listing
        ]
        yield pa.RecordBatch.from_pylist(
            results, pa.unify_schemas([_LISTING_SCHEMA, _INSPECTION_SCHEMA])
        )


def _read_file_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_arrow_path(root)
    for day, file_name in (
        file
        for batch in batches
        for file in zip(batch["load_date"], batch["file_name"])
    ):
        for block in iter_line_blocks(
            filesystem, f"{get_day_folder(path, day.as_py())}/{file_name.as_py()}"
        ):
            lines = pc.split_pattern(pa.array([block[:-1]]), b"\n").flatten()
            source_cols = {
                "load_date": pa.repeat(day, len(lines)),
                "file_name": pa.repeat(file_name, len(lines)),
            }
            yield pa.record_batch({**source_cols, "line": lines})


def _dealt(spark: SparkSession, listing: pa.Table) -> DataFrame:
    """Repartition a file listing across enough tasks to keep all cores busy and each task short."""
    task_count = max(
        spark.sparkContext.defaultParallelism,
        math.ceil((pc.sum(listing["bytes"]).as_py() or 0) / TASK_BYTES),
    )
    return spark.createDataFrame(listing.select(_LISTING_SCHEMA.names)).repartition(
        max(1, min(task_count, len(listing)))
    )


def _with_source_file_columns(text_df: DataFrame, root: str) -> DataFrame:
    """Derive ``load_date`` from the three path segments after the root, and ``file_name`` from the rest of the path."""
    path = F.col("_metadata.file_path")
    day_folder = F.substring_index(
        path, "/", Folder(text_df.sparkSession, root).uri().count("/") + 4
    )
    load_date = F.replace(F.substring_index(day_folder, "/", -3), F.lit("/")).try_cast(
        "int"
    )
    file_name = F.substr(path, F.length(day_folder) + 2)
    return text_df.select(
        load_date.alias("load_date"),
        file_name.alias("file_name"),
        F.col("value").alias("line"),
    )


@dataclass(frozen=True)
class LogFiles:
    """A snapshot of the files in a set of day folders, with their inspection results. Later arrivals are excluded.

    ``files`` holds one small row per file, comparable to what the Spark driver holds for any file scan.
    """

    spark: SparkSession
    root: str
    files: pa.Table

    @classmethod
    def inspect(cls, spark: SparkSession, root: str, days: Days = ALL_DAYS) -> LogFiles:
        """Recursively list the given days' files and validate each by reading it in full on an executor."""
        return cls.inspect_listed(spark, root, list_log_files(spark, root, days))

    @classmethod
    def inspect_listed(
        cls, spark: SparkSession, root: str, listing: pa.Table
    ) -> LogFiles:
        """Validate files listed by :func:`list_log_files` by reading each in full on an executor."""
        ship_package(spark)
        uri = Folder(spark, root).uri()
        files = (
            _dealt(spark, listing)
            .mapInArrow(partial(_inspect_file_batches, uri), FILE_SCHEMA)
            .toArrow()
        )
        for file in files.filter(pc.field("status") == DAMAGED).to_pylist():
            logger.warning(
                "%(load_date)s: %(file_name)s is set aside: %(reason)s", file
            )
        return cls(spark, uri, files)

    @classmethod
    def recorded(cls, root: str, manifest_df: DataFrame) -> LogFiles:
        """Restore a snapshot from a stored :meth:`manifest` without inspecting the files again."""
        spark = manifest_df.sparkSession
        return cls(
            spark,
            Folder(spark, root).uri(),
            manifest_df.select(
                *_LISTING_SCHEMA.names, *_INSPECTION_SCHEMA.names
            ).toArrow(),
        )

    def of_days(self, days: Days) -> LogFiles:
        """Filter the files to the given load dates."""
        mask = pa.array(
            [day in days for day in self.files["load_date"].to_pylist()], pa.bool_()
        )
        return LogFiles(self.spark, self.root, self.files.filter(mask))

    def manifest(self) -> DataFrame:
        """Return each file's ``status``: loaded (with a ``line_count``), or damaged or skipped (with a ``reason``)."""
        return self.spark.createDataFrame(self.files, FILE_SCHEMA)

    def lines(self) -> DataFrame:
        """Read ``load_date``, ``file_name`` and ``line`` from the valid files. Corrupt files are excluded entirely."""
        file_name = pc.field("file_name")
        file_format = pc.field("format")
        is_plain_text = (file_format == TEXT) & ~pc.match_substring_regex(
            file_name, _COMPRESSED_NAME_PATTERN
        )
        is_gzip = (file_format == "gzip") & pc.ends_with(file_name, ".gz")
        is_spark_readable = pc.match_substring_regex(file_name, _PLAIN_NAME_PATTERN) & (
            is_plain_text | is_gzip
        )
        valid_files = self.files.filter(pc.field("status") == LOADED)
        scans = []
        if (
            native_files := valid_files.filter(is_spark_readable)
            .select(["load_date", "file_name"])
            .to_pylist()
        ):
            paths = [
                f"{get_day_folder(self.root, file['load_date'])}/{file['file_name']}"
                for file in native_files
            ]
            scans.append(
                _with_source_file_columns(
                    self.spark.read.text(paths, recursiveFileLookup=True), self.root
                )
            )
        if fallback_files := valid_files.filter(~is_spark_readable).combine_chunks():
            read_batches = partial(_read_file_batches, self.root)
            lines_df = _dealt(self.spark, fallback_files).mapInArrow(
                read_batches, "load_date int, file_name string, line binary"
            )
            scans.append(lines_df.withColumn("line", F.col("line").cast("string")))
        return (
            union_by_name(*scans)
            if scans
            else literal_table(
                self.spark, [], "load_date int, file_name string, line string"
            )
        )


def scan_logs(spark: SparkSession, root: str, days: Days = ALL_DAYS) -> DataFrame:
    """Read ``load_date`` and ``line`` from the given days' valid files. A day without a folder produces no rows."""
    return LogFiles.inspect(spark, root, days).lines().drop("file_name")


def read_log_file_stream(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """Stream ``load_date``, ``file_name`` and ``bytes`` for new files in the day folders, without opening them."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = spark.readStream.options(**options).load(
        root, "binaryFile", schema, recursiveFileLookup=True
    )
    relative_path = F.substr("path", F.lit(len(Folder(spark, root).uri()) + 2))
    return files_df.filter(relative_path.rlike("^[0-9]{4}/[0-9]{2}/[0-9]{2}/")).select(
        F.replace(F.substring_index(relative_path, "/", 3), F.lit("/"))
        .try_cast("int")
        .alias("load_date"),
        F.substr(relative_path, F.lit(len("yyyy/MM/dd/") + 1)).alias("file_name"),
        F.col("length").alias("bytes"),
    )


def read_log_stream(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """Stream the lines of new files. Options such as ``maxBytesPerTrigger`` are passed to Spark's file source.

    Files whose names start with ``_`` or ``.`` are treated as incomplete and skipped. Files are not inspected.
    """
    text_df = spark.readStream.options(**options).text(root, recursiveFileLookup=True)
    return (
        _with_source_file_columns(text_df, root)
        .drop("file_name")
        .filter(F.col("load_date").isNotNull())
    )
