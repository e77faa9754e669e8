"""Streaming job tests. Each job gets out-of-order input and is interrupted between a write and its checkpoint."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from houselights.cli import main
from houselights.days import Days
from houselights.streaming import journal
from houselights.streaming.comments import CommentRate
from houselights.streaming.gifts import GiftLeaderboard, PaymentGiftMatch
from houselights.streaming.inbox import Inbox
from houselights.streaming.plays import (
    DeviceSessions,
    HourlyPlayCounts,
    NewViewers,
    PlayIngest,
)
from houselights.streaming.summary import LiveUserSummary
from houselights.views import Views
from tests.support import (
    make_comment,
    list_data_files,
    make_gift,
    parse_datetime,
    make_order,
    make_play,
    rows,
    corrupt_files,
    write_log,
    write_table,
)

D1, D2 = 20160801, 20160802


@pytest.fixture
def inbox(make_sources, tmp_path):
    channels = [{"activity_id": activity, "channel_id": "7"} for activity in ("x", "y")]
    return Inbox(make_sources(live_channel=channels), str(tmp_path / "inbox"))


def write_to_inbox(inbox, file_number, records_by_feed):
    for feed, records in records_by_feed.items():
        if feed == "play_log":
            write_log(Path(inbox.folder(feed)), f"{file_number}.log", records)
        else:
            write_table(
                Path(inbox.folder(feed), f"{file_number}.parquet"), feed, records
            )


@pytest.fixture
def run(spark, inbox, tmp_path):
    """Return a helper that runs a job after writing each input batch to the inbox.

    The last batch is processed twice because its first attempt fails before the checkpoint is committed.
    """

    def run_job(job_type, *input_batches):
        class InterruptedJob(job_type):
            def absorb(self, batch_df, batch_id):
                super().absorb(batch_df, batch_id)
                raise InterruptedError("stopped by the test")

        job = job_type(spark, str(tmp_path / "job"))
        for file_number, records_by_feed in enumerate(input_batches, start=1):
            write_to_inbox(inbox, file_number, records_by_feed)
            if file_number == len(input_batches):
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    InterruptedJob(spark, job.root).start(inbox).awaitTermination()
            job.start(inbox).awaitTermination()
        return job

    return run_job


def test_ingest_keeps_duplicate_and_late_rows_and_quarantines_invalid_rows(run, inbox):
    on_time = make_play("2016-08-01 10:00")
    second_batch = [
        on_time,
        make_play("2016-07-17 10:00", "late", D2),
        make_play("2016-08-02 10:00", "bad", idx="n/a"),
    ]
    job = run(PlayIngest, {"play_log": [on_time]}, {"play_log": second_batch})
    assert rows(job.result(), "load_date", "date", "uuid") == [
        (D1, D1, "a"),
        (D1, D1, "a"),
        (D2, 20160717, "late"),
    ]
    assert rows(job.plays.rejects(), "load_date", "reason", "uuid") == [
        (D2, "bad_value", "bad")
    ]
    assert rows(job.plays.history_scan(Days.between(20160717, 20160731)), "uuid") == [
        ("late",)
    ]

    files_before = list_data_files(job.root)
    main(
        [
            "stream",
            "play_ingest",
            "--sources",
            inbox.sources.folder,
            "--inbox",
            inbox.root,
            "--out",
            job.root,
        ]
    )
    assert list_data_files(job.root) == files_before


def test_hourly_counts_deduplicate_lines_resent_days_later(run):
    line = make_play("2016-08-01 10:00:00", lid="7")
    next_second = make_play("2016-08-01 10:00:01", lid="7")
    resent = {**line, "load_date": 20160809}
    job = run(
        HourlyPlayCounts,
        {"play_log": [line, line]},
        {"play_log": [resent, next_second]},
    )
    assert rows(job.result()) == [(D1, 10, "7", 2)]


def test_late_arriving_earlier_play_updates_existing_viewer(run):
    first_batch = [
        make_play("2016-08-02 10:00", "moved", lid="1"),
        make_play("2016-08-01 10:00", "tied", lid="2", did="d"),
    ]
    second_batch = [
        make_play("2016-08-01 09:00", "moved", 20160803, lid="3"),
        make_play("2016-08-01 10:00:30", "tied", lid="2", did="c"),
    ]
    job = run(
        NewViewers,
        {"play_log": first_batch},
        {"play_log": [*second_batch, make_play("2016-08-03 10:00", "tied")]},
    )
    assert rows(job.result()) == [
        ("moved", parse_datetime("2016-08-01 09:00"), "3", ""),
        ("tied", parse_datetime("2016-08-01 10:00"), "2", "c"),
    ]


def test_late_play_merges_two_sessions_across_midnight(run):
    times = (
        "2016-07-20 10:00",
        "2016-08-01 23:40",
        "2016-08-02 00:40",
        "2016-08-02 01:11",
    )
    first_batch = [make_play(time, did="d") for time in times]
    job = run(
        DeviceSessions,
        {"play_log": first_batch},
        {"play_log": [make_play("2016-08-02 00:10", "", 20160805, did="d")] * 2},
    )
    assert rows(job.result()) == [
        (
            "d",
            parse_datetime("2016-07-20 10:00"),
            parse_datetime("2016-07-20 10:00"),
            1,
        ),
        (
            "d",
            parse_datetime("2016-08-01 23:40"),
            parse_datetime("2016-08-02 00:40"),
            4,
        ),
        (
            "d",
            parse_datetime("2016-08-02 01:11"),
            parse_datetime("2016-08-02 01:11"),
            1,
        ),
    ]


@pytest.mark.parametrize("job_type", [NewViewers, DeviceSessions])
def test_superseded_rows_are_dropped_when_broadcast_is_disabled(
    run, large_table_plans, job_type
):
    def make_batch_at(time):
        return {"play_log": [make_play(time, f"u{n}", did=f"d{n}") for n in range(20)]}

    last_batch = {"play_log": [make_play("2016-08-05 10:00", "other", did="other")]}
    job = run(
        job_type,
        make_batch_at("2016-08-01 10:10"),
        make_batch_at("2016-08-01 10:00"),
        last_batch,
    )
    assert job.result().count() == 21


def test_comment_counts_in_two_windows_per_activity_regardless_of_lateness(run):
    first_batch = [
        make_comment("2016-08-02 00:04:59"),
        make_comment("2016-08-20 10:00", video_id="unlisted"),
    ]
    job = run(
        CommentRate,
        {"barrage_audit": first_batch},
        {"barrage_audit": [make_comment("2016-08-02 00:05", "")]},
    )
    windows = [
        (parse_datetime("2016-08-01 23:55"), 1, 0),
        (parse_datetime("2016-08-02 00:00"), 2, 1),
        (parse_datetime("2016-08-02 00:05"), 1, 1),
    ]
    assert rows(job.result()) == [
        ("-1", parse_datetime("2016-08-20 09:55"), 1, 0),
        ("-1", parse_datetime("2016-08-20 10:00"), 1, 0),
        *((activity, *window) for activity in "xy" for window in windows),
    ]


def test_refund_promotes_eleventh_recipient_to_leaderboard(run):
    first_batch = [
        make_gift("2016-08-01 10:00", recipient=f"h{n:02}", popularity_inc=20 - n)
        for n in range(11)
    ]
    refund = make_gift(
        "2016-08-01 11:00",
        recipient="h00",
        price=None,
        popularity_inc=-20,
        load_date=D2,
    )
    job = run(
        GiftLeaderboard, {"gift_eventlist": first_batch}, {"gift_eventlist": [refund]}
    )
    assert rows(job.result()) == [
        (D1, n, f"h{n:02}", 20 - n, 1, 1) for n in range(1, 11)
    ]


def test_payments_and_gifts_join_regardless_of_arrival_order(run):
    paid_at = "2016-08-01 23:50:10"
    window_end = "2016-08-02 00:20:10"
    unmatched_gifts = [
        make_gift("2016-08-01 23:50:09"),
        make_gift("2016-08-02 00:20:10.5"),
    ]
    job = run(
        PaymentGiftMatch,
        {
            "pay_order": [make_order(paid_at, "a")],
            "gift_eventlist": [make_gift(window_end, "b"), *unmatched_gifts],
        },
        {
            "pay_order": [make_order(paid_at, "b"), make_order(paid_at, "c")],
            "gift_eventlist": [
                make_gift(window_end, "a"),
                *[make_gift(paid_at, "c")] * 2,
            ],
        },
    )
    expected = [
        ("a", parse_datetime(window_end)),
        ("b", parse_datetime(window_end)),
        ("c", parse_datetime(paid_at)),
        ("c", parse_datetime(paid_at)),
    ]
    assert rows(job.result(), "uuid", "gifted_at") == expected


def test_live_summary_defers_payment_only_users_and_merges_gift_groups_across_batches(
    run,
):
    time = "2016-08-01 10:00"
    job = run(
        LiveUserSummary,
        {
            "pay_order": [make_order(time, "a", 300), make_order(time, "only pays")],
            "gift_eventlist": [make_gift(time, "g", price=-8)],
        },
        {
            "play_log": [make_play(time, "a")],
            "gift_eventlist": [make_gift(f"{time}:30", "g", price=10)],
        },
        {"barrage_audit": [make_comment("2016-08-02 10:00", "")]},
    )
    assert rows(job.result()) == [
        (D1, "a", 1, 0, 0, 0, 3),
        (D1, "g", 0, 0, 1, 2, 0),
        (D2, "", 0, 2, 0, 0, 0),
    ]


def test_batch_size_limit_splits_backlog_into_micro_batches(spark, inbox, tmp_path):
    job = GiftLeaderboard(spark, str(tmp_path / "job"))
    for file_number in range(3):
        write_to_inbox(
            inbox, file_number, {"gift_eventlist": [make_gift("2016-08-01 10:00")]}
        )
    path_args = [
        "--sources",
        inbox.sources.folder,
        "--inbox",
        inbox.root,
        "--out",
        job.root,
    ]
    main(["stream", "gift_leaderboard", *path_args, "--batch-bytes=1"])
    assert len(list(Path(job.root, "received", f"date={D1}").glob("batch=*"))) == 3
    assert rows(job.result()) == [(D1, 1, "host", 3, 3, 3)]


def test_job_with_trigger_interval_processes_new_files_while_running(
    spark, inbox, tmp_path
):
    job = GiftLeaderboard(spark, str(tmp_path / "job"), interval="1 second")
    query = job.start(inbox)
    try:
        write_table(
            tmp_path / "complete.parquet",
            "gift_eventlist",
            [make_gift("2016-08-01 10:00")],
        )
        Path(inbox.folder("gift_eventlist"), "1.parquet").hardlink_to(
            tmp_path / "complete.parquet"
        )
        # Wait twice: the first call may return after an inbox listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive and rows(job.result()) == [(D1, 1, "host", 1, 1, 1)]
    finally:
        query.stop()


def test_far_future_gift_is_counted_consistently_with_batch_jobs(spark, run, inbox):
    # Epoch microseconds for a date in the year 12016, which is outside Python's datetime range.
    far_future_gift = {
        **make_gift("2016-08-01 10:00"),
        "ctime": (25 * 146_097 + 17_014) * 86_400 * 10**6,
    }
    input_batch = {"gift_eventlist": [far_future_gift, make_gift("2016-08-01 10:00")]}
    assert rows(run(GiftLeaderboard, input_batch).result(), "date") == [
        (D1,),
        (120160801,),
    ]
    summary_job = LiveUserSummary(spark, f"{inbox.root}-summary")
    summary_job.start(inbox).awaitTermination()
    overrides = {"gift_eventlist": spark.read.parquet(inbox.folder("gift_eventlist"))}
    nightly_rows = rows(Views(replace(inbox.sources, overrides=overrides)).user_summary)
    assert rows(summary_job.result()) == nightly_rows and len(nightly_rows) == 2


@pytest.mark.parametrize(
    ("job_type", "large_tables"),
    [
        (HourlyPlayCounts, ["seen_lines"]),
        (NewViewers, ["viewers"]),
        (DeviceSessions, ["sessions"]),
        (LiveUserSummary, ["user_summary", "gift_parts"]),
    ],
)
def test_processing_late_rows_does_not_read_or_rewrite_other_hours(
    spark, inbox, tmp_path, job_type, large_tables
):
    times = [f"2016-08-0{day} {hour}:00" for day in (1, 2) for hour in (10, 20)]
    plays = [make_play(time, f"u{n}", did=f"d{n}") for time in times for n in range(50)]
    job = job_type(spark, str(tmp_path / "job"))
    write_to_inbox(
        inbox,
        1,
        {
            "play_log": plays,
            "gift_eventlist": [
                make_gift(time, f"u{n}") for time in times for n in range(50)
            ],
        },
    )
    job.start(inbox).awaitTermination()
    files_before = list_data_files(job.root)
    assert (
        corrupted_files := {
            name for name in files_before if name.split("/")[0] in large_tables
        }
    )
    corrupt_files(job.root, corrupted_files)

    late_plays = [
        make_play("2016-08-01 15:00", uuid, 20160809, did="d1")
        for uuid in ("u1", "new")
    ]
    write_to_inbox(
        inbox,
        2,
        {
            "play_log": late_plays,
            "gift_eventlist": [make_gift("2016-08-01 15:00", "u1")],
        },
    )
    job.start(inbox).awaitTermination()
    rows_written = sum(
        pq.read_metadata(Path(job.root, name)).num_rows
        for name in list_data_files(job.root) - files_before
    )
    assert corrupted_files <= list_data_files(job.root) and 0 < rows_written <= (
        1 if job_type is NewViewers else 6
    )


def test_sessions_spanning_many_micro_batches_are_preserved_by_compaction(
    run, monkeypatch
):
    monkeypatch.setattr(journal, "MERGED_PARTS", 2)
    all_day_plays = [
        make_play(f"2016-08-01 {hour:02}:{minute}", did="long")
        for hour in range(24)
        for minute in ("00", "30")
    ]
    batches = [
        [make_play(f"2016-08-01 {time}", did=did) for did in ("long", "d")]
        for time in ("03:40", "03:50", "04:10", "04:20")
    ]
    job = run(
        DeviceSessions,
        {"play_log": all_day_plays + batches[0]},
        *({"play_log": batch} for batch in batches[1:]),
    )
    assert rows(job.result()) == [
        (
            "d",
            parse_datetime("2016-08-01 03:40"),
            parse_datetime("2016-08-01 04:20"),
            4,
        ),
        (
            "long",
            parse_datetime("2016-08-01 00:00"),
            parse_datetime("2016-08-01 23:30"),
            52,
        ),
    ]


def test_journal_compaction_limits_number_of_files_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "MERGED_PARTS", 3)
    batch_journal = journal.Journal(spark, str(tmp_path), "date int, n int")
    for batch_id in [*range(9), 8, 9]:
        batch_journal.record(
            spark.sql(f"SELECT {D1} AS date, {batch_id} AS n"), batch_id
        )
    assert (
        rows(batch_journal.read(), "n") == [(n,) for n in range(10)]
        and len(batch_journal.read().inputFiles()) == 2
    )
    assert (
        rows(batch_journal.read([D1, D2], before=8), "n") == [(n,) for n in range(8)]
        and batch_journal.read([]).isEmpty()
    )


def test_processing_late_payment_reads_only_adjacent_hours(spark, inbox, tmp_path):
    job = PaymentGiftMatch(spark, str(tmp_path / "job"))
    write_to_inbox(
        inbox,
        1,
        {
            "gift_eventlist": [
                make_gift(f"2016-08-01 {hour}:10") for hour in range(10, 15)
            ]
        },
    )
    job.start(inbox).awaitTermination()
    earliest_file, *_, latest_file = sorted(
        list_data_files(f"{job.root}/hourly_events")
    )
    corrupt_files(f"{job.root}/hourly_events", [earliest_file, latest_file])
    write_to_inbox(inbox, 2, {"pay_order": [make_order("2016-08-01 12:50")]})
    job.start(inbox).awaitTermination()
    assert rows(job.result(), "gifted_at") == [(parse_datetime("2016-08-01 13:10"),)]
