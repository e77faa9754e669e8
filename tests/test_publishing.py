"""Tests that interrupted writes are atomic and that concurrent runs sharing only a directory lose no updates."""

import itertools
import threading
import time
from dataclasses import replace
from functools import partial
from unittest.mock import patch

import pytest

from houselights.cli import main
from houselights.days import ALL_DAYS, Days
from houselights.operators.feeds import GIFT_FEED, PAYMENT_FEED
from houselights.plans.jobs import JOBS
from houselights.plans.loads import load_feed, reconcile_loads
from houselights.plans.nightly import run_pending_days
from houselights.plans.warehouse import Warehouse
from houselights.session import run_concurrently
from houselights.sources import publishing
from houselights.sources.files import Folder
from houselights.sources.literals import literal_table
from houselights.sources.publishing import (
    Publisher,
    StaleWriteError,
    WriteConflictError,
)
from houselights.sources.tables import DayLog, DayTable
from tests.support import (
    SimulatedInterrupt,
    list_data_files,
    make_gift,
    make_order,
    rows,
    stopping_at,
)

SCHEMA = "load_date int, date int, value string"
D1, D2, D3, D4, D5 = range(20160801, 20160806)
# The write leaves D1 unchanged, overwrites D2, changes the subpartitions of D3, empties D4 and adds D5.
OLD_ROWS = [
    (D1, D1, "kept"),
    (D2, D2, "old"),
    (D3, D1, "old"),
    (D3, D3, "old"),
    (D4, D4, "old"),
]
NEW_ROWS = [(D1, D1, "kept"), (D2, D2, "new"), (D3, D3, "new"), (D5, D5, "new")]
WRITTEN_DAYS = Days.between(D2, D5)


@pytest.fixture
def records(spark):
    return lambda values: literal_table(spark, values, SCHEMA)


@pytest.fixture
def opened(spark, tmp_path):
    """Return a factory that opens a new table instance on each call, simulating a separate application."""
    return lambda name="table": DayTable(
        spark, str(tmp_path / name), SCHEMA, ("load_date", "date")
    )


def test_interrupted_write_does_not_block_other_days_and_is_recovered_by_overlapping_write(
    opened, records
):
    opened().append(records(OLD_ROWS))
    with stopping_at(Publisher, "_overwrite_day"):
        opened().replace(records(NEW_ROWS), WRITTEN_DAYS)
    assert rows(opened().history_scan(Days.of([D1]))) == [(D1, D1, "kept")]
    opened().replace(records([(D1, D1, "later")]), Days.of([D1]))
    assert (
        opened().publisher.log.latest().pending and not opened().publisher.leftovers()
    )
    opened().append(records([(D3, D3, "added")]))
    assert rows(opened().read()) == sorted(
        [(D1, D1, "later"), (D3, D3, "added"), *NEW_ROWS[1:]]
    )
    assert (
        not opened().publisher.log.latest().pending
        and len(opened().publisher.leftovers()) == 1
    )


def stall_before_call(method_name, concurrent_action):
    """Holds a run up before its first call of a method, until its lease has run out and something else has happened."""
    original_method = getattr(Publisher, method_name)
    pending_actions = [concurrent_action]

    def wrapper(publisher, *args):
        version = publisher.log.latest()
        if pending_actions and version.pending:
            expired = replace(version.pending[0], leased_until=0.0)
            publisher.log.propose(version.with_pending(expired.stage, expired))
            pending_actions.pop()()
        return original_method(publisher, *args)

    return patch.object(Publisher, method_name, wrapper)


def test_stalled_writer_does_not_overwrite_later_write_after_lease_takeover(
    opened, records
):
    opened().append(records(OLD_ROWS))
    later_rows = [(D2, D2, "later"), (D4, D4, "later")]
    with stall_before_call(
        "_settle", lambda: opened().replace(records(later_rows), WRITTEN_DAYS)
    ):
        opened().replace(records(NEW_ROWS), WRITTEN_DAYS)
    assert (
        rows(opened().read()) == [OLD_ROWS[0], *later_rows]
        and not opened().publisher.leftovers()
    )


def test_write_completes_when_lease_expires_without_takeover(spark, opened, records):
    opened().append(records(OLD_ROWS))
    with stall_before_call("_settle", lambda: None):
        opened().replace(records(NEW_ROWS), WRITTEN_DAYS)
    assert rows(spark.read.parquet(opened().path), *opened().columns) == NEW_ROWS


def test_lease_takeover_during_overwrite_raises_error_listing_affected_days(
    opened, records
):
    opened().append(records(OLD_ROWS))
    concurrent_write = partial(
        opened().replace, records([(D2, D2, "later")]), Days.of([D2])
    )
    with stall_before_call("_write", concurrent_write), pytest.raises(
        StaleWriteError, match=str(D2)
    ):
        opened().replace(records(NEW_ROWS), Days.of([D2]))


def test_append_interrupted_between_file_moves_exposes_each_row_once(opened, records):
    opened().append(records(OLD_ROWS))
    original_move_into = Folder.move_into

    def interrupt_after_first_move(source, target, names):
        original_move_into(source, target, names[:1])
        if len(names) > 1:
            raise SimulatedInterrupt

    with patch.object(Folder, "move_into", interrupt_after_first_move), pytest.raises(
        SimulatedInterrupt
    ):
        opened().append(records(NEW_ROWS))
    assert rows(opened().read()) == sorted(OLD_ROWS + NEW_ROWS)
    opened().publisher.settled(ALL_DAYS)
    assert rows(opened().read()) == sorted(OLD_ROWS + NEW_ROWS)


def test_reader_relists_only_partitions_written_during_listing(opened, records):
    opened().append(records(OLD_ROWS))
    original_list, listed_days = Publisher._list, []

    def list_with_concurrent_write(publisher, version, days, pattern):
        scans = original_list(publisher, version, days, pattern)
        if not listed_days:
            opened().replace(records(NEW_ROWS), WRITTEN_DAYS)
        listed_days.append(days)
        return scans

    with patch.object(Publisher, "_list", list_with_concurrent_write):
        assert rows(opened().read()) == NEW_ROWS and listed_days == [
            ALL_DAYS,
            WRITTEN_DAYS,
        ]


def test_nightly_job_restarts_when_input_is_backfilled_concurrently(
    make_sources, warehouse
):
    original_sources, corrected_sources = (
        make_sources(gift_eventlist=[make_gift("2016-08-01 10:00", price=price)])
        for price in (1, 5)
    )
    load_feed(GIFT_FEED, original_sources, warehouse)
    original_engagement = Warehouse.engagement
    pending_backfills = [corrected_sources]

    def read_with_concurrent_backfill(*args):
        facts = original_engagement(*args)
        if pending_backfills:
            load_feed(
                GIFT_FEED,
                pending_backfills.pop(),
                Warehouse(warehouse.spark, warehouse.root),
            )
        return facts

    with patch.object(Warehouse, "engagement", read_with_concurrent_backfill):
        run_pending_days(
            JOBS["user_daily_summary"], Days.of([D1]), original_sources, warehouse
        )
    assert rows(warehouse.user_summary.read(), "gift_price") == [(5,)]


def test_concurrent_log_writes_are_all_preserved_in_one_file(spark, tmp_path, records):
    days = (D2, D3, D4)
    original_commit = Publisher._commit
    barrier = threading.Barrier(len(days))
    attempts = itertools.count()

    def write_day(day):
        DayLog(spark, str(tmp_path), SCHEMA).replace(
            records([(day, day, "new")]), Days.of([day])
        )

    def commit_after_barrier(*args):
        if next(attempts) < len(days):
            barrier.wait(60)
        return original_commit(*args)

    write_day(D1)
    with patch.object(Publisher, "_commit", commit_after_barrier):
        run_concurrently(spark, (partial(write_day, day) for day in days))
    assert DayLog(spark, str(tmp_path), SCHEMA).logged_days() == {D1, *days}
    assert next(attempts) > len(days) and len(list_data_files(tmp_path)) == 1


def test_conflicting_update_fails_after_max_attempts_without_changing_table(
    opened, records, monkeypatch
):
    monkeypatch.setattr(publishing, "MAX_ATTEMPTS", 2)

    def update_with_conflict(existing_df):
        opened().append(records([(D1, D1, "other")]))
        return records([(D1, D1, "mine")])

    with pytest.raises(WriteConflictError):
        opened().update(Days.of([D1]), update_with_conflict)
    assert (
        rows(opened().read(), "value") == [("other",)] * 2
        and not opened().publisher.leftovers()
    )


def test_interrupted_backfill_leaves_daily_load_intact_and_can_be_rerun(
    make_sources, warehouse, tmp_path
):
    sources = make_sources(
        pay_order=[
            make_order(f"2016-08-0{n} 10:00", uuid)
            for n in (1, 2)
            for uuid in ("a", "x" * 51)
        ]
    )
    backfill_warehouse, daily_warehouse = (
        Warehouse(warehouse.spark, warehouse.root, run=name)
        for name in ("backfill", "daily")
    )
    with stopping_at(DayLog, "replace"):
        load_feed(PAYMENT_FEED, sources, backfill_warehouse, Days.of([D1]))
    load_feed(PAYMENT_FEED, sources, daily_warehouse, Days.of([D2]))
    daily_row = ("payments", D2, "daily", 2, 1, 1, 1)
    assert rows(reconcile_loads(warehouse)) == [
        ("payments", D1, None, None, None, 1, 1),
        daily_row,
    ]

    warehouse_args = ["--warehouse", warehouse.root]
    main(
        [
            "backfill",
            "payment_load",
            f"--first={D1}",
            f"--last={D1}",
            "--sources",
            sources.folder,
            *warehouse_args,
        ]
    )
    main(
        ["reconcile", *warehouse_args, "--out", report_path := str(tmp_path / "report")]
    )
    assert rows(warehouse.spark.read.parquet(report_path)) == [
        ("payments", D1, "backfill", 2, 1, 1, 1),
        daily_row,
    ]
