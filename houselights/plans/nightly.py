"""Nightly pipeline: update every table through yesterday, resuming from where the previous run stopped."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import Days, previous_day
from houselights.defaults import HISTORY_START
from houselights.operators.feeds import GIFT_FEED, PLAY_FEED
from houselights.operators.sets import union_with_label
from houselights.operators.summary import MEASURES
from houselights.plans.jobs import (
    JOBS,
    LOAD_JOBS,
    NAME_JOBS,
    NEW_USER_JOBS,
    PROFILE_JOB,
    SUMMARY_JOBS,
    Job,
    get_input_publishers,
)
from houselights.plans.warehouse import Warehouse
from houselights.session import run_concurrently
from houselights.sources.literals import date_spine
from houselights.sources.publishing import retry_on_concurrent_write
from houselights.sources.raw import Sources
from houselights.sources.tables import DayTable, collect_distinct_days

logger = logging.getLogger(__name__)

# Stages run sequentially; the jobs within a stage run concurrently.
STAGES = {
    "loads": LOAD_JOBS,
    "summaries": (*SUMMARY_JOBS, *NAME_JOBS),
    "profiles": (PROFILE_JOB,),
    "new_users": NEW_USER_JOBS,
}


def get_days_to_write(
    job: Job, warehouse: Warehouse, pending_days: Days, completed_days: Days
) -> Days:
    """Return the pending days plus, for derived tables, completed days to which their loads added late rows."""
    if not job.needs or not completed_days:
        return pending_days
    plays, gifts = (
        warehouse.facts(feed).read(pending_days).select("date")
        for feed in (PLAY_FEED, GIFT_FEED)
    )
    return Days.of(
        [
            *pending_days,
            *collect_distinct_days(
                plays.union(gifts).filter(completed_days.covers("date"))
            ),
        ]
    )


def run_pending_days(
    job: Job, target_days: Days, sources: Sources, warehouse: Warehouse
) -> Days:
    """Run a job for the target days it has not yet completed, mark them complete, and return them."""
    progress = warehouse.progress(job.name, job.per_campaign)
    completed_days = Days.of(progress.logged_days())
    if pending_days := target_days.missing_from(completed_days):
        logger.info("%s: running %s", job.name, pending_days)
        run_job = partial(
            job.advance or job.run,
            sources,
            warehouse,
            get_days_to_write(job, warehouse, pending_days, completed_days),
        )
        retry_on_concurrent_write(get_input_publishers(job, warehouse), run_job)
        progress.replace(date_spine(warehouse.spark, pending_days), pending_days)
    return pending_days


def run_nightly(
    run_day: int,
    sources: Sources,
    warehouse: Warehouse,
    stop_after: str | None = None,
    first_day: int = HISTORY_START,
) -> dict[str, Days]:
    """Run every job for its pending days from ``first_day`` to the day before ``run_day``, and return them by job.

    Days are marked complete only after a job's tables are written, and writes are idempotent, so a run can be safely
    interrupted at any point. When a job fails, its downstream jobs are skipped until the next run and all others
    continue; failures are raised together at the end. ``stop_after`` ends the run after one of the :data:`STAGES`.
    """
    if stop_after not in (None, *STAGES):
        raise ValueError(
            f"unknown stage {stop_after!r}; choose from {', '.join(STAGES)}"
        )
    target_days = Days.since(first_day).clip(last=previous_day(run_day))
    results: dict[str, Days] = {}
    failures: dict[str, Exception] = {}

    def try_run_job(job: Job) -> None:
        try:
            results[job.name] = run_pending_days(job, target_days, sources, warehouse)
        except Exception as error:
            logger.error("%s failed with %s", job.name, type(error).__name__)
            failures[job.name] = error

    for stage, jobs in STAGES.items():
        run_concurrently(
            warehouse.spark,
            [
                partial(try_run_job, job)
                for job in jobs
                if results.keys() >= set(job.needs)
            ],
        )
        if stage == stop_after:
            break
    if failures:
        raise ExceptionGroup(
            f"failed jobs: {', '.join(failures)}", list(failures.values())
        )
    return results


def compute_stored_totals(
    warehouse: Warehouse, job_names: Sequence[str] = tuple(JOBS)
) -> DataFrame:
    """Return ``row_count`` and summary measure totals per job and day. ``day`` is null if a table has no day column."""

    def read_job_output(job: Job) -> DataFrame:
        table = job.table(warehouse)
        day = (
            F.col(table.day_column)
            if isinstance(table, DayTable)
            else F.lit(None).cast("int")
        )
        return table.read().select(
            day.alias("day"), *(MEASURES if job in SUMMARY_JOBS else ())
        )

    tables = run_concurrently(
        warehouse.spark, (partial(read_job_output, JOBS[name]) for name in job_names)
    )
    combined_df = union_with_label("job", dict(zip(job_names, tables)))
    sums = (F.sum(name).alias(name) for name in MEASURES if name in combined_df.columns)
    return combined_df.groupBy("job", "day").agg(F.count("*").alias("row_count"), *sums)
