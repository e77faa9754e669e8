"""Load the fact tables. The same entry point handles daily loads, reruns and backfills."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import ALL_DAYS, Days
from houselights.operators.feeds import FEEDS, PLAY_FEED, Feed
from houselights.operators.plays import play_candidates
from houselights.operators.sets import union_with_label
from houselights.plans.warehouse import Warehouse
from houselights.session import run_concurrently, repartition_small_scan
from houselights.sources.literals import literal_table
from houselights.sources.log_files import LOADED
from houselights.sources.logs import LogFiles, list_log_files
from houselights.sources.publishing import DaysToSkipFn
from houselights.sources.raw import Sources
from houselights.sources.tables import collect_distinct_days

logger = logging.getLogger(__name__)


def load_feed(
    feed: Feed,
    sources: Sources,
    warehouse: Warehouse,
    days: Days = ALL_DAYS,
    hold_back: DaysToSkipFn | None = None,
) -> None:
    """Overwrite the given load days in a feed's table, quarantine and audit, parsing the source once.

    Nothing is published until the source has been fully read, so a failed read changes nothing. The audit is written
    last and counts the stored rows. Concurrent runs may load other days. Days returned by ``hold_back`` are skipped.
    """
    if feed.name == PLAY_FEED.name and sources.log_root:
        loaded_days, manifest = _load_log_files(
            feed, sources, warehouse, days, hold_back
        )
        tasks = [partial(warehouse.log_manifest.replace, manifest, loaded_days)]
    else:
        loaded_days, tasks = (
            warehouse.facts(feed).load(
                feed.candidates(sources, days), days, hold_back=hold_back
            ),
            [],
        )
    audited_days, *_ = run_concurrently(
        warehouse.spark, [partial(record_audit, feed, warehouse, loaded_days), *tasks]
    )
    if empty_days := Days.of(
        day
        for day in feed.days_of(days).missing_from(audited_days)
        if day in loaded_days
    ):
        logger.warning("%s: no source rows on %s", feed.name, empty_days)


def load_feeds(sources: Sources, warehouse: Warehouse, days: Days = ALL_DAYS) -> None:
    """Run :func:`load_feed` for all five feeds concurrently."""
    run_concurrently(
        warehouse.spark,
        (partial(load_feed, feed, sources, warehouse, days) for feed in FEEDS),
    )


def _load_log_files(
    feed: Feed,
    sources: Sources,
    warehouse: Warehouse,
    days: Days,
    hold_back: DaysToSkipFn | None,
) -> tuple[Days, DataFrame]:
    """Load the valid log files, and return the overwritten days and the manifest. Each row keeps its ``file_name``."""
    files = LogFiles.inspect(sources.spark, sources.log_root, days)
    table = warehouse.facts(feed).with_columns(file_name="string")
    candidates = play_candidates(
        repartition_small_scan(files.lines()),
        sources.platforms.plays,
        keep=["file_name"],
    )
    # A single day's log files already split one partition evenly, so skip the rebalance shuffle.
    loaded_days = table.load(
        candidates,
        days,
        rebalance=not days or days.first != days.last,
        hold_back=hold_back,
    )
    return loaded_days, with_stored_row_counts(
        files.manifest(), table.candidates(loaded_days)
    )


def with_stored_row_counts(manifest: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``candidate_rows`` and ``loaded_rows``, counted from the stored data, to each loaded file in a manifest."""
    join_keys = ["load_date", "file_name"]
    aggs = {
        "candidate_rows": F.count("*"),
        "loaded_rows": F.count_if(F.isnull("reason")),
    }
    counts_df = candidates.groupBy(join_keys).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    joined_df = manifest.join(counts_df, join_keys, "left")
    return joined_df.withColumns(
        {name: F.when(F.col("status") == LOADED, F.zeroifnull(name)) for name in aggs}
    )


def find_days_with_changed_files(
    listing: DataFrame, warehouse: Warehouse, days: Days
) -> Days:
    """Return the subset of ``days`` whose listed files differ from the manifest in name or size."""
    manifest = warehouse.log_manifest.read(days).select(listing.columns)
    return collect_distinct_days(
        listing.union(manifest).groupBy(listing.columns).count().filter("count = 1"),
        "load_date",
    )


def reload_changed_logs(sources: Sources, warehouse: Warehouse, days: Days) -> Days:
    """Reload and return the subset of ``days`` whose files differ from the manifest in name or size.

    This picks up late-arriving files and files that were redelivered in full. Files for other days are not opened.
    """
    listing = sources.spark.createDataFrame(
        list_log_files(sources.spark, sources.log_root, days)
    )
    if changed_days := find_days_with_changed_files(listing, warehouse, days):
        load_feed(PLAY_FEED, sources, warehouse, changed_days)
    return changed_days


def record_audit(feed: Feed, warehouse: Warehouse, days: Days) -> list[int]:
    """Write a feed's stored row counts for ``days`` to its audit, tagged with this run, and return non-empty days."""
    audit = warehouse.audit(feed)
    records = [
        (*counts, warehouse.run)
        for counts in warehouse.facts(feed).audit(days).collect()
    ]
    audit.replace(literal_table(warehouse.spark, records, audit.schema), days)
    return [load_date for load_date, *_ in records]


def reconcile_loads(warehouse: Warehouse, days: Days = ALL_DAYS) -> DataFrame:
    """Join each feed's audit records to the actual ``stored_rows`` and ``rejected_rows`` counts of its tables.

    The counts match unless a run stopped between writing its rows and its audit, or accounts have since been erased.
    """

    def reconcile_feed(feed: Feed) -> DataFrame:
        count_exprs = (
            "loaded_rows AS stored_rows",
            "candidate_rows - loaded_rows AS rejected_rows",
        )
        actual_df = (
            warehouse.facts(feed).audit(days).selectExpr("load_date", *count_exprs)
        )
        audit_df = (
            warehouse.audit(feed)
            .read()
            .select("load_date", "run", "candidate_rows", "loaded_rows")
        )
        joined_df = audit_df.filter(days.covers("load_date")).join(
            actual_df, "load_date", "full"
        )
        return joined_df.fillna(0, ["stored_rows", "rejected_rows"])

    reports = run_concurrently(
        warehouse.spark, (partial(reconcile_feed, feed) for feed in FEEDS)
    )
    return union_with_label(
        "source", {feed.name: report for feed, report in zip(FEEDS, reports)}
    )


def replay_rejects(feed: Feed, warehouse: Warehouse, days: Days = ALL_DAYS) -> Days:
    """Load quarantined rows that now pass a feed's rules, without reading its source. Returns the changed load days."""
    changed_days = warehouse.facts(feed).replay(days)
    actual_df = warehouse.facts(feed).audit(days)
    audit_df = warehouse.audit(feed).read().select(actual_df.columns)
    record_audit(
        feed,
        warehouse,
        collect_distinct_days(actual_df.subtract(audit_df), "load_date"),
    )
    return changed_days
