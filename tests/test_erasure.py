"""Tests that erasure removes an account from every warehouse file. All users and birthdays are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq

from houselights.cli import main
from houselights.operators.feeds import GIFT_FEED
from houselights.plans.erasure import get_users_born_after, erase_accounts
from houselights.plans.nightly import run_nightly
from houselights.sources.literals import literal_table
from tests.support import (
    make_comment,
    list_data_files,
    make_gift,
    make_play,
    make_reply,
    rows,
)

D1, D2, D3 = 20160717, 20160718, 20160719


def find_files_with_account(root, account):
    return {
        name
        for name in list_data_files(root)
        if account in str(pq.ParquetFile(Path(root, name)).read().to_pylist())
    }


def test_users_born_after_matches_only_valid_dates_after_cutoff(spark):
    birthdays = [
        "2002-08-21",
        "2002-08-22",
        "2003-02-29",
        "2003-1-1",
        "2003-01-01 ",
        "",
        None,
    ]
    profiles_df = literal_table(
        spark, [(str(day), day) for day in birthdays], "uuid string, birthday string"
    )
    assert rows(get_users_born_after(profiles_df, 20020821)) == [("2002-08-22",)]


def test_account_is_erased_from_all_tables_and_not_restored_by_next_run(
    spark, make_sources, warehouse, tmp_path
):
    sources = make_sources(
        live_channel=[{"activity_id": "other", "channel_id": ""}],
        play_log=[
            *[make_play("2016-07-17 10:00", "child")] * 2,
            make_play("2016-07-17 10:00", "child", idx="n/a"),
            make_play("2016-07-18 10:00", "adult"),
        ],
        barrage_audit=[make_comment("2016-07-17 10:00", "child", barrage_content=None)],
        gift_eventlist=[
            make_gift("2016-07-18 10:00", "child", "child"),
            make_gift("2016-07-18 10:00", "adult", "child", 7),
            make_gift("2016-07-18 10:00", "adult", "child", gift_type="too long"),
        ],
        profile_response=[
            make_reply(
                1, {"uuid": "child", "birthday": "2010-01-01"}, {"uuid": "adult"}
            )
        ],
    )
    for view in (warehouse, warehouse.following("other")):
        run_nightly(D3, sources, view)
    unaffected_files = list_data_files(
        f"{warehouse.root}/plays/outcome=loaded/load_date={D2}"
    )

    assert rows(
        erase_accounts(
            warehouse, get_users_born_after(warehouse.profiles.read(), 20020821)
        )
    ) == [
        ("gift_load", D2, 1, 1, 1),
        ("new_user_profiles", D1, 1, 0, 0),
        ("new_user_profiles", D2, 0, 0, 1),
        ("play_log_load", D1, 2, 0, 0),
        ("play_log_load", D2, 0, 0, 1),
        ("user_daily_summary", D1, 1, 0, 0),
        ("user_daily_summary", D2, 1, 0, 1),
    ]
    assert find_files_with_account(
        warehouse.root, "adult"
    ) and not find_files_with_account(warehouse.root, "child")
    assert rows(
        warehouse.facts(GIFT_FEED).read(), "from_uuid", "to_uuid", "total_price"
    ) == [("adult", "", 7)]
    assert (
        list_data_files(f"{warehouse.root}/plays/outcome=loaded/load_date={D2}")
        == unaffected_files
    )

    files_after_erasure = list_data_files(warehouse.root)
    literal_table(spark, [("child",), ("",), (None,)], "uuid string").write.parquet(
        str(tmp_path / "accounts")
    )
    main(["erase", str(tmp_path / "accounts"), "--warehouse", warehouse.root])
    assert list_data_files(warehouse.root) == files_after_erasure
    run_nightly(D3 + 1, sources, warehouse)
    assert not find_files_with_account(warehouse.root, "child")
