"""Tests for the semantics of reports with inferred metrics, using cases small enough to verify by hand."""

import pytest

from houselights.analytics import activities, retention, revenue, watching
from houselights.days import Days
from houselights.operators.monitoring import volume_alerts
from houselights.sources.literals import literal_table
from houselights.views import Views
from tests.support import make_play, rows

THREE_WEEKS = Days.between(20160801, 20160821)


def make_visit_summary(spark, **days_by_user):
    """Build a summary of users active on the given days of August 2016, with no comments, gifts or payments."""
    records = [
        (uuid, 20160800 + day, 0, 0, 0)
        for uuid, days in days_by_user.items()
        for day in days
    ]
    return literal_table(
        spark,
        records,
        "uuid string, date int, barrage_num int, gift_num int, money int",
    )


def test_watch_spans_do_not_overlap_per_device_and_can_cross_midnight(make_sources):
    lines = [
        make_play("2016-08-01 23:40", did="d1", lid="news"),
        make_play("2016-08-01 23:45", did="d2", lid="news"),
        make_play("2016-08-01 23:50", did="d2", lid="show"),
        make_play("2016-08-02 00:21", did="d2", lid="news"),
    ]
    spans = watching.watch_spans(Views(make_sources(play_log=lines * 2)).plays)
    assert rows(watching.peak_concurrent_viewers(spans)) == [
        ("news", 20160801, 2, 23, 45, 20 + 5),
        ("news", 20160802, 1, 0, 0, 10 + 30),
        ("show", 20160801, 1, 23, 50, 10),
        ("show", 20160802, 1, 0, 0, 20),
    ]
    assert rows(watching.channel_switches(spans)) == [("news", 1, "show", 1, 1.0)]


def test_users_sharing_device_id_count_as_separate_viewers_without_channel_switches(
    make_sources,
):
    lines = [
        make_play(f"2016-08-01 10:0{n}", uuid, did="000", lid=lid)
        for n, (uuid, lid) in enumerate(["an", "bs", "cn"])
    ]
    spans = watching.watch_spans(Views(make_sources(play_log=lines)).plays)
    assert rows(
        watching.peak_concurrent_viewers(spans), "source_id", "peak_viewers"
    ) == [("n", 2), ("s", 1)]
    assert watching.channel_switches(spans).isEmpty()


def test_channel_switch_within_same_minute_counts_but_adds_no_watch_time(make_sources):
    lines = [
        make_play("2016-08-02 00:00:10", did="d", lid="news"),
        make_play("2016-08-02 00:00:20", did="d", lid="show"),
    ]
    spans = watching.watch_spans(Views(make_sources(play_log=lines)).plays)
    assert rows(watching.channel_switches(spans)) == [("news", 1, "show", 1, 1.0)]
    assert rows(watching.peak_concurrent_viewers(spans)) == [
        ("show", 20160802, 1, 0, 0, 30)
    ]


def test_anonymous_plays_on_shared_device_are_not_attributed(make_sources):
    device_users = [
        ("own", "a"),
        ("own", ""),
        ("own", ""),
        ("shared", "a"),
        ("shared", "b"),
        ("shared", ""),
        ("new", ""),
    ]
    plays = Views(
        make_sources(
            play_log=[
                make_play("2016-08-01 10:00", uuid, did=did)
                for did, uuid in device_users
            ]
        )
    ).plays
    assert rows(watching.anonymous_play_owners(plays)) == [(20160801, "a", 2, 1)]


def test_growth_accounting_classifies_users_week_over_week(spark):
    summary = make_visit_summary(spark, loyal=[1, 7, 8, 15], back=[2, 21], once=[9])
    assert rows(retention.growth_accounting(summary, THREE_WEEKS)) == [
        (20160801, 2, 0, 0, 0),
        (20160808, 1, 1, 0, 1),
        (20160815, 0, 1, 1, 1),
    ]


def test_right_censored_users_do_not_lower_conversion_rate(spark):
    summary = make_visit_summary(spark, payer=[1], never=[1], recent=[9])
    orders = [("payer", 20160806, 5), ("never", 20160802, -5)]
    payments = literal_table(spark, orders, "uuid string, date int, money int")
    assert rows(revenue.time_to_first_payment(summary, payments, 20160810)) == [
        ("watched", 1, 3, 0, 0.0),
        ("watched", 5, 2, 1, 0.5),
        ("watched", 9, 1, 0, 0.5),
    ]


def test_campaign_uplift_controls_for_prior_activity(spark):
    high_activity = [1, 2, 8, 9, 15, 16]
    low_activity = [8]
    summary = make_visit_summary(
        spark,
        joiner=[*high_activity, 17],
        peer=high_activity,
        early_joiner=high_activity,
        **{f"c{n}": low_activity for n in range(5)},
    )
    campaign = make_visit_summary(spark, joiner=[9], early_joiner=[1])
    assert rows(activities.campaign_uplift(summary, campaign, THREE_WEEKS)) == [
        (20160808, 1, 1, 3.0, 2.0, 0.0, 0.0)
    ]


@pytest.mark.parametrize(
    "usual, last, alerts",
    [
        (90, 10, [("drop",)]),
        (90, 400, [("surge",)]),
        (100_000, 200_000, [("surge",)]),
        (100_000, 50_000, [("drop",)]),
        (100_000, 130_000, []),
        (20, 10, []),
        (4, 0, []),
    ],
)
def test_only_significant_volume_changes_trigger_alerts(spark, usual, last, alerts):
    counts = [usual, 100 * usual, *[usual] * 5, last]
    records = [("plays", 20160801 + day, 20, count) for day, count in enumerate(counts)]
    hourly_counts = literal_table(
        spark, records, "source string, date int, hour int, row_count bigint"
    )
    assert rows(volume_alerts(hourly_counts), "alert") == alerts
