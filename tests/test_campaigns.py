"""Tests for multiple campaigns sharing one warehouse."""

import pytest

from houselights.cli import main
from houselights.defaults import CAMPAIGN_ACTIVITY
from houselights.plans.jobs import backfill
from houselights.plans.nightly import run_nightly
from tests.support import (
    list_data_files,
    make_gift,
    make_listing,
    make_order,
    make_play,
    make_reply,
    rows,
)

D1, D2, D3 = 20160717, 20160718, 20160719
OTHER_ACTIVITY_ID = "a/b 007"


def test_campaign_rows_are_isolated_and_check_and_repair_cover_all_campaigns(
    make_sources, warehouse, capsys
):
    activity_channels = [
        (CAMPAIGN_ACTIVITY, "1"),
        (OTHER_ACTIVITY_ID, "2"),
        (CAMPAIGN_ACTIVITY, "3"),
        (OTHER_ACTIVITY_ID, "3"),
        ("unfollowed", "3"),
    ]
    sources = make_sources(
        live_channel=[
            {"activity_id": activity, "channel_id": channel}
            for activity, channel in activity_channels
        ],
        live_directory=[make_listing("actor", 1, "Star", "star")],
        play_log=[
            make_play("2016-07-17 10:00", "a", lid="1"),
            make_play("2016-07-17 10:00", "b", lid="2"),
            make_play("2016-07-18 10:00", "late", D3, lid="3"),
        ],
        gift_eventlist=[make_gift("2016-07-17 10:00", "a", "star", 5)],
        pay_order=[make_order("2016-07-18 11:00", "late", 200)],
        profile_response=[make_reply(1, {"uuid": "a"}, {"uuid": "b"})],
    )
    other_campaign = warehouse.following(OTHER_ACTIVITY_ID)
    run_nightly(D3, sources, warehouse)
    processed_days_by_job = run_nightly(D3, sources, other_campaign)
    assert {job for job, days in processed_days_by_job.items() if days} == {
        "campaign_daily_summary",
        "campaign_new_user_profiles",
    }
    assert rows(warehouse.campaign_summary.read()) == [(D1, "a", 1, 0, 1, 5, 0)]
    assert rows(other_campaign.campaign_summary.read()) == [(D1, "b", 1, 0, 0, 0, 0)]
    assert [
        rows(view.campaign_new_users.read(), "uuid")
        for view in (warehouse, other_campaign)
    ] == [[("a",)], [("b",)]]

    backfill("play_log_load", D3, D3, sources, warehouse)
    cli_args = [
        "--sources",
        sources.folder,
        "--warehouse",
        warehouse.root,
        f"--first={D1}",
        f"--last={D3}",
    ]
    files_before_repair = list_data_files(warehouse.campaign_summaries_root)
    with pytest.raises(
        SystemExit, match=f"campaign {OTHER_ACTIVITY_ID} differs from the facts on {D2}"
    ):
        main(["check", *cli_args])
    assert list_data_files(warehouse.campaign_summaries_root) == files_before_repair

    main(["repair", *cli_args])
    files_after_repair = list_data_files(warehouse.campaign_summaries_root)
    assert files_before_repair < files_after_repair
    assert [
        rows(view.campaign_summary.read())[1:] for view in (warehouse, other_campaign)
    ] == [[(D2, "late", 1, 0, 0, 0, 2)]] * 2
    main(["repair", *cli_args])
    main(["check", *cli_args])
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if "campaign rows" in line
    ] == ["2", "0"]
    assert list_data_files(warehouse.campaign_summaries_root) == files_after_repair
