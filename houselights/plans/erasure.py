"""Erase accounts from the warehouse, for right-to-be-forgotten requests and users whose data must not be stored."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import ALL_DAYS, to_date
from houselights.operators.gifts import GIFT_RULES
from houselights.operators.planning import broadcast_if_few
from houselights.operators.sets import union_by_name, union_with_label
from houselights.plans.checked_table import ValidatedTable
from houselights.plans.jobs import LOAD_JOBS, NEW_USER_JOBS, SUMMARY_JOBS
from houselights.plans.warehouse import Warehouse
from houselights.scratch import materialize
from houselights.session import run_concurrently
from houselights.sources.tables import DayTable, collect_distinct_days

logger = logging.getLogger(__name__)

ERASURE_JOBS = (*LOAD_JOBS, *SUMMARY_JOBS, *NEW_USER_JOBS)


def get_users_born_after(profiles: DataFrame, cutoff_day: int) -> DataFrame:
    """Return the ``uuid`` of users whose birthday is a valid ``yyyy-MM-dd`` date after ``cutoff_day``."""
    birthday = F.when(
        F.col("birthday").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        F.col("birthday").try_cast("date"),
    )
    return profiles.filter(birthday > to_date(cutoff_day)).select("uuid")


def _flag_accounts(
    rows: DataFrame, join_key: str, accounts: DataFrame, flag_column: str
) -> DataFrame:
    flags_df = accounts.select(
        F.col("uuid").alias(join_key), F.lit(True).alias(flag_column)
    )
    return rows.join(flags_df, join_key, "left").withColumn(
        flag_column, F.isnotnull(flag_column)
    )


def _mark_rows_for_erasure(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Flag the accounts' rows as ``deleted``, and others' gifts to them as ``blanked`` (``to_uuid`` set to ``''``)."""
    if "to_uuid" not in rows.columns:
        return _flag_accounts(rows, "uuid", accounts, "deleted").withColumn(
            "blanked", F.lit(False)
        )
    marked_df = _flag_accounts(
        _flag_accounts(rows, "from_uuid", accounts, "deleted"),
        "to_uuid",
        accounts,
        "blanked",
    )
    marked_df = marked_df.withColumn("blanked", F.expr("blanked AND NOT deleted"))
    marked_df = marked_df.withColumn("to_uuid", F.expr("if(blanked, '', to_uuid)"))
    if "record" not in rows.columns:
        return marked_df
    record = F.to_json(F.struct(*GIFT_RULES.columns), {"ignoreNullFields": "false"})
    return marked_df.withColumn(
        "record", F.when(F.col("blanked"), record).otherwise(F.col("record"))
    )


def _mark_calls_for_erasure(calls: DataFrame, accounts: DataFrame) -> DataFrame:
    """Calls to the profile service go as a whole if they name an account. The others' current profiles stay."""
    matched_df = calls.select(
        "date", "batch_id", F.explode("uuids").alias("uuid")
    ).join(accounts, "uuid")
    affected_batches = matched_df.selectExpr(
        "date", "batch_id", "true AS deleted"
    ).distinct()
    marked_df = calls.join(affected_batches, ["date", "batch_id"], "left")
    return marked_df.withColumns(
        {"deleted": F.isnotnull("deleted"), "blanked": F.lit(False)}
    )


def _erase_marked_rows(
    table: DayTable, mark: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Rewrite the day partitions that contain marked rows, and return deleted and blanked row counts per ``day``."""
    table.publisher.settled(ALL_DAYS)
    aggs = (F.count_if(name).alias(f"rows_{name}") for name in ("deleted", "blanked"))
    counts_df = materialize(
        mark(table.read()).groupBy(F.col(table.day_column).alias("day")).agg(*aggs),
        "erasure",
    )
    if days := collect_distinct_days(
        counts_df.filter("rows_deleted + rows_blanked > 0"), "day"
    ):
        table.replace(mark(table.read(days)).filter("NOT deleted"), days)
    return counts_df


def erase_accounts(warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
    """Erase accounts by ``uuid`` from the fact, summary, new-user, quarantine and profile tables, across all campaigns.

    Returns counts of deleted rows, gifts with a blanked recipient, and remaining rows per ``job`` and ``day``.
    Other users' totals and the audits are unchanged. Profiles are erased last, so an account list derived from them
    stays the same when an interrupted run is restarted.
    """
    accounts = materialize(
        accounts.select("uuid").filter("uuid != ''").distinct(), "erased-accounts"
    )
    # Anonymous plays all share one join key, so broadcast a small account list to avoid a skewed shuffle of the facts.
    lookup_df = broadcast_if_few(accounts)
    views = [warehouse, *map(warehouse.following, warehouse.campaigns())]
    tables = [job.table(view) for view in views for job in ERASURE_JOBS]
    tables += [
        table.quarantine for table in tables if isinstance(table, ValidatedTable)
    ]
    tables += [
        first_seen_table
        for view in views
        for first_seen_table in (view.first_days, view.campaign_first_days)
    ]
    tasks = {
        table.path: partial(
            _erase_marked_rows,
            table,
            partial(_mark_rows_for_erasure, accounts=lookup_df),
        )
        for table in tables
    }
    for calls in (warehouse.profile_requests, warehouse.profile_responses):
        tasks[calls.path] = partial(
            _erase_marked_rows,
            calls,
            partial(_mark_calls_for_erasure, accounts=lookup_df),
        )
    results = dict(zip(tasks, run_concurrently(warehouse.spark, tasks.values())))
    warehouse.profiles.erase(accounts)
    tables += [
        warehouse.profile_requests,
        warehouse.profile_responses,
        warehouse.profiles.buckets,
    ]
    for folder in sorted(
        {folder for table in tables for folder in table.publisher.leftovers()}
    ):
        logger.warning(
            "%s was left by a stopped run and may still name the accounts; remove it",
            folder,
        )

    def get_row_counts(table: DayTable) -> DataFrame:
        return union_by_name(
            results[table.path],
            table.read().selectExpr(f"{table.day_column} AS day", "1 AS rows_left"),
        )

    report = union_with_label(
        "job", {job.name: get_row_counts(job.table(warehouse)) for job in ERASURE_JOBS}
    )
    totals = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("rows_deleted", "rows_blanked", "rows_left")
    )
    return report.groupBy("job", "day").agg(*totals)
