from pathlib import Path

import pytest

from houselights.cli import main
from houselights.days import Days
from houselights.defaults import CAMPAIGN_ACTIVITY
from houselights.plans.jobs import JOBS
from houselights.plans.nightly import run_nightly
from houselights.query_index import get_builtin_queries
from houselights.views import Views
from tests.support import (
    list_data_files,
    make_gift,
    make_listing,
    make_play,
    make_reply,
    rows,
    corrupt_files,
    view,
)

TABLES = {
    "play_log": [
        make_play("2016-07-17 10:00", "a"),
        make_play("2016-07-18 10:00", "b"),
        make_play("2016-07-19 10:00", "a"),
        make_play("2016-07-17 23:00", "b", load_date=20160719),
    ],
    "gift_eventlist": [make_gift("2016-07-17 10:00", "a", load_date=20160719)],
    "profile_response": [make_reply(1, {"uuid": "a"}, {"uuid": "b"})],
}


def test_incremental_run_loads_new_day_and_merges_late_rows(
    make_sources, warehouse, capsys
):
    sources = make_sources(**TABLES)
    run_nightly(20160719, sources, warehouse)
    assert rows(warehouse.new_users.read(), "uuid", "date") == [
        ("a", 20160717),
        ("b", 20160718),
    ]

    assert run_nightly(20160720, sources, warehouse) == dict.fromkeys(
        JOBS, Days.of([20160719])
    )
    assert rows(warehouse.user_summary.read()) == rows(Views(sources).user_summary)
    assert rows(warehouse.new_users.read(), "uuid", "date") == [
        ("a", 20160717),
        ("b", 20160717),
    ]

    files_before_rerun = list_data_files(warehouse.root)
    main(
        [
            "nightly",
            "20160720",
            "--sources",
            sources.folder,
            "--warehouse",
            warehouse.root,
        ]
    )
    assert capsys.readouterr().out.count("up to date") == len(JOBS)
    assert list_data_files(warehouse.root) == files_before_rerun


def test_backfilled_history_moves_first_seen_dates_earlier(make_sources, warehouse):
    sources = make_sources(**TABLES)
    run_nightly(20160720, sources, warehouse, first_day=20160718)
    assert rows(warehouse.new_users.read(), "uuid", "date") == [
        ("a", 20160719),
        ("b", 20160718),
    ]
    assert run_nightly(20160720, sources, warehouse) == dict.fromkeys(
        JOBS, Days.of([20160717])
    )
    assert rows(warehouse.new_users.read(), "uuid", "date") == [
        ("a", 20160717),
        ("b", 20160717),
    ]


def test_reports_from_warehouse_match_reports_from_sources(
    spark, make_sources, warehouse, tmp_path
):
    live_tables = {
        "live_hour_fact": [view(20160801, "1")],
        "live_directory": [make_listing("user", 1, "Host", "host")],
    }
    channels = [{"activity_id": CAMPAIGN_ACTIVITY, "channel_id": ""}]
    sources = make_sources(**TABLES, **live_tables, live_channel=channels)
    run_nightly(20160802, sources, warehouse)
    empty_sources = make_sources()
    for name in (
        "new_user_demographics",
        "campaign_acquisition",
        "named_live_audience",
        "late_rows",
    ):
        main(
            [
                "query",
                name,
                "--sources",
                empty_sources.folder,
                "--warehouse",
                warehouse.root,
                "--out",
                str(tmp_path / name),
            ]
        )
        expected = rows(get_builtin_queries()[name](spark, sources.folder))
        assert expected and rows(spark.read.parquet(str(tmp_path / name))) == expected


def test_failed_load_blocks_downstream_jobs_until_rerun(make_sources, warehouse):
    corrupt_sources = make_sources(**TABLES)
    Path(corrupt_sources.folder, "gift_eventlist.parquet").write_text(
        "deliberately not Parquet"
    )
    with pytest.raises(ExceptionGroup, match="failed jobs: gift_load"):
        run_nightly(20160720, corrupt_sources, warehouse)
    assert warehouse.user_summary.read().isEmpty()

    play_files = list_data_files(f"{warehouse.root}/plays")
    days_by_job = run_nightly(20160720, make_sources(**TABLES), warehouse)
    downstream_jobs = {name for name, job in JOBS.items() if job.needs}
    assert {name for name, days in days_by_job.items() if days} == {
        "gift_load",
        *downstream_jobs,
    }
    assert play_files and list_data_files(f"{warehouse.root}/plays") == play_files
    assert warehouse.user_summary.read().count() == 4


def test_incremental_run_reads_only_summary_partitions_with_new_or_late_rows(
    make_sources, warehouse
):
    sources = make_sources(**TABLES)
    run_nightly(20160719, sources, warehouse)
    unaffected_partition = f"{warehouse.user_summary.path}/date=20160718"
    corrupt_files(unaffected_partition, list_data_files(unaffected_partition))
    run_nightly(20160720, sources, warehouse)
    assert rows(warehouse.first_days.read()) == rows(
        warehouse.new_users.read(), "date", "uuid"
    )
    assert rows(warehouse.first_days.read()) == [(20160717, "a"), (20160717, "b")]


def test_catch_up_report_shows_changes_from_nightly_run(spark, make_sources):
    report_df = get_builtin_queries()["nightly_catch_up"](
        spark, make_sources(**TABLES).folder, 20160720
    )
    null_totals = (None,) * 5
    assert rows(report_df) == [
        ("gift_load", 20160719, 0, 1, *null_totals),
        ("new_user_profiles", 20160717, 1, 2, *null_totals),
        ("new_user_profiles", 20160718, 1, 0, *null_totals),
        ("play_log_load", 20160717, 1, 1, *null_totals),
        ("play_log_load", 20160718, 1, 1, *null_totals),
        ("play_log_load", 20160719, 0, 2, *null_totals),
        ("user_daily_summary", 20160717, 1, 2, 2, 0, 1, 1, 0),
        ("user_daily_summary", 20160718, 1, 1, 1, 0, 0, 0, 0),
        ("user_daily_summary", 20160719, 0, 1, 1, 0, 0, 0, 0),
    ]
