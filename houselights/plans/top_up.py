"""Incremental, file-level loading that keeps loaded days in sync with their log folders.

Each day has thousands of files, a few of which arrive late or are resent. A full reload would inspect and parse all
of them. An incremental load opens only the files that are out of sync with the table and produces the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import ALL_DAYS, Days
from houselights.operators.feeds import PLAY_FEED
from houselights.operators.plays import play_candidates
from houselights.operators.sets import union_by_name
from houselights.plans.loads import (
    find_days_with_changed_files,
    record_audit,
    with_stored_row_counts,
)
from houselights.plans.warehouse import Warehouse
from houselights.scratch import materialize
from houselights.session import repartition_small_scan
from houselights.sources.logs import LogFiles, list_log_files
from houselights.sources.raw import Sources
from houselights.sources.tables import collect_distinct_days

NEW = "new"
RESENT = "resent"
WITHDRAWN = "withdrawn"
OUT_OF_STEP = "out_of_step"
FILE_KEYS = ["load_date", "file_name"]


def compare_files(
    listing_df: DataFrame, manifest_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return each file in the listing, manifest or table with its current ``bytes`` and stored ``old_rows`` count.

    ``change`` is null if the table is in sync with the file. Rows without a file name count as one withdrawn file.
    """
    recorded_df = manifest_df.selectExpr(
        *FILE_KEYS, "bytes AS old_bytes", "zeroifnull(candidate_rows) AS recorded_rows"
    )
    row_counts_df = stored_df.groupBy(FILE_KEYS).agg(F.count("*").alias("old_rows"))
    files_df = (
        listing_df.join(recorded_df, FILE_KEYS, "full")
        .join(row_counts_df, FILE_KEYS, "full")
        .fillna(0, "old_rows")
    )
    change_type = (
        F.when(F.isnull("bytes"), WITHDRAWN)
        .when(F.isnull("old_bytes"), NEW)
        .when(F.col("bytes") != F.col("old_bytes"), RESENT)
        .when(F.col("old_rows") != F.col("recorded_rows"), OUT_OF_STEP)
    )
    return files_df.select(*FILE_KEYS, "bytes", "old_rows", change_type.alias("change"))


def load_logs_incrementally(
    sources: Sources, warehouse: Warehouse, days: Days = ALL_DAYS
) -> DataFrame:
    """Load the files for the given days that are new or have changed size, and return each ``change`` applied.

    A partition that only gains rows keeps its Parquet files. One that loses rows, because a loaded file was resent or
    deleted, is rewritten from the table, not from the logs. A day with no log files has expired and is skipped.

    The manifest is written last, so the next run completes an interrupted load without creating duplicates.
    """
    spark = sources.spark
    table = warehouse.facts(PLAY_FEED).with_columns(file_name="string")
    listing = list_log_files(spark, sources.log_root, days)
    listing_df = spark.createDataFrame(listing)
    days = find_days_with_changed_files(
        listing_df, warehouse, Days.of(listing["load_date"].unique().to_pylist())
    )
    listing_df = listing_df.filter(days.covers("load_date"))
    files_df = materialize(
        compare_files(
            listing_df, warehouse.log_manifest.read(days), table.candidates(days)
        ),
        "log-files",
    )
    changed_df = files_df.filter(F.isnotnull("change"))
    unchanged_df = files_df.filter(F.isnull("change")).select(FILE_KEYS)
    if not days:
        return changed_df

    files_to_load = LogFiles.inspect_listed(
        spark,
        sources.log_root,
        changed_df.filter(F.col("change") != WITHDRAWN).toArrow(),
    )
    days_to_rewrite = collect_distinct_days(
        changed_df.filter("old_rows > 0"), "load_date"
    )
    for batch_days in filter(
        None, (days.missing_from(days_to_rewrite), days_to_rewrite)
    ):
        lines_df = repartition_small_scan(files_to_load.of_days(batch_days).lines())
        table.top_up(
            play_candidates(lines_df, sources.platforms.plays, keep=["file_name"]),
            unchanged_df,
            batch_days,
        )
    record_audit(PLAY_FEED, warehouse, days)
    new_entries_df = with_stored_row_counts(
        files_to_load.manifest(), table.candidates(days)
    )
    warehouse.log_manifest.update(
        days,
        lambda manifest_df: union_by_name(
            manifest_df.join(unchanged_df, FILE_KEYS, "left_semi"), new_entries_df
        ),
    )
    return changed_df
