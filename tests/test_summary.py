from dataclasses import replace

import pytest

from houselights.days import Days
from houselights.operators.summary import (
    Campaign,
    campaign_daily_summary,
    directory_cast,
)
from houselights.plans.summaries import (
    repair_summary,
    compute_summary_drift,
    write_summary,
)
from houselights.views import Views
from tests.support import (
    make_comment,
    list_data_files,
    make_gift,
    make_listing,
    make_order,
    make_play,
    rows,
)

NOON = "2016-07-17 12:00"


def test_user_summary_follows_aggregation_rules(make_sources):
    sources = make_sources(
        play_log=[
            make_play(NOON),
            make_play(NOON),
            make_play(NOON, ""),
            make_play("2016-07-16 23:59", "early"),
        ],
        barrage_audit=[
            make_comment(NOON, "b"),
            make_comment(NOON, "", video_id="other"),
            make_comment(NOON, None),
        ],
        live_channel=[
            {"activity_id": activity, "channel_id": "7"} for activity in ("1", "1", "2")
        ],
        gift_eventlist=[
            make_gift(NOON, "g", price=5),
            make_gift(f"{NOON}:30", "g", price=-8),
            make_gift("2016-07-17 12:01", "g", price=2),
        ],
        pay_order=[
            make_order(NOON, "a", 150),
            make_order(NOON, "a", 150),
            make_order(NOON, "only pays"),
        ],
    )
    assert rows(Views(sources).user_summary) == [
        (20160717, "", 0, 1, 0, 0, 0),
        (20160717, "a", 2, 0, 0, 0, 4),
        (20160717, "b", 0, 2, 0, 0, 0),
        (20160717, "g", 0, 0, 2, 2, 0),
    ]


def test_comment_and_payment_dates_use_configured_time_zone(make_sources):
    sources = make_sources(
        barrage_audit=[make_comment("2016-07-16 16:00")],
        pay_order=[make_order("2016-07-17 15:59")],
    )
    assert rows(Views(replace(sources, time_zone="Asia/Shanghai")).user_summary) == [
        (20160717, "a", 0, 1, 0, 0, 1)
    ]


def test_campaign_summary_accepts_cast_as_list_or_dataframe(make_sources):
    sources = make_sources(
        play_log=[
            make_play(NOON, lid="7"),
            make_play(NOON, lid="8"),
            make_play(NOON, "elsewhere", lid="8"),
        ],
        live_channel=[{"activity_id": "show", "channel_id": "7"}] * 2,
        gift_eventlist=[
            make_gift(NOON, recipient="star", price=5),
            make_gift(NOON, recipient="other"),
        ],
        live_directory=[make_listing("actor", 1, "Star", "star")] * 2,
        pay_order=[make_order(NOON)],
    )
    facts = Views(sources).engagement
    campaign = Campaign.from_sources(sources, "show")
    assert rows(campaign_daily_summary(facts, campaign)) == [
        (20160717, "a", 1, 0, 0, 0, 1)
    ]
    for cast in (directory_cast(sources.table("live_directory")), ["star"]):
        assert rows(campaign_daily_summary(facts, replace(campaign, cast=cast))) == [
            (20160717, "a", 1, 0, 1, 5, 1)
        ]


@pytest.fixture
def late_facts(make_sources, warehouse):
    """Write a summary of on-time facts and return views that add late-arriving rows for July 17 and 19."""
    on_time_plays = [
        make_play(NOON),
        make_play(NOON, "steady"),
        make_play("2016-07-18 12:00"),
    ]
    late_plays = [
        make_play(NOON, load_date=20160719),
        make_play("2016-07-19 12:00", load_date=20160720),
    ]
    orders = [make_order(NOON, "payer", 300)]
    write_summary(
        Views(make_sources(play_log=on_time_plays, pay_order=orders)).engagement,
        warehouse.user_summary,
    )
    gifts = [make_gift(NOON, "payer", load_date=20160719)]
    return Views(
        make_sources(
            play_log=on_time_plays + late_plays, gift_eventlist=gifts, pay_order=orders
        )
    )


def test_repair_upserts_late_facts_idempotently_and_preserves_other_partitions(
    late_facts, warehouse
):
    table = warehouse.user_summary
    unaffected_files = list_data_files(f"{table.path}/date=20160718")
    assert rows(repair_summary(late_facts.engagement, table)) == [
        (20160717, "a", 2, 0, 0, 0, 0, "update"),
        (20160717, "payer", 0, 0, 1, 1, 3, "insert"),
        (20160719, "a", 1, 0, 0, 0, 0, "insert"),
    ]
    assert rows(table.read()) == rows(late_facts.user_summary)
    assert list_data_files(f"{table.path}/date=20160718") == unaffected_files

    files_after_repair = list_data_files(table.path)
    assert repair_summary(late_facts.engagement, table).isEmpty()
    assert list_data_files(table.path) == files_after_repair


def test_summary_drift_reports_missing_extra_and_stale_rows(
    late_facts, make_sources, warehouse
):
    assert rows(
        compute_summary_drift(late_facts.engagement, warehouse.user_summary)
    ) == [
        (20160717, 1, 0, 1, 1, 0, 1, 1, 3),
        (20160718, 0, 0, 0, 0, 0, 0, 0, 0),
        (20160719, 1, 0, 0, 1, 0, 0, 0, 0),
    ]
    drift_df = compute_summary_drift(
        Views(make_sources()).engagement, warehouse.user_summary, Days.of([20160718])
    )
    assert rows(drift_df) == [(20160718, 0, 1, 0, -1, 0, 0, 0, 0)]


def test_backfill_recomputes_only_requested_date_range(late_facts, warehouse):
    write_summary(
        late_facts.engagement, warehouse.user_summary, Days.between(20160718, 20160725)
    )
    assert rows(warehouse.user_summary.read(), "date", "uuid", "vv_num") == [
        (20160717, "a", 1),
        (20160717, "steady", 1),
        (20160718, "a", 1),
        (20160719, "a", 1),
    ]
