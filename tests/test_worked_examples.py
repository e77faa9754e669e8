"""Edge-case tests for the built-in reports, using small raw inputs and hand-calculated expected results."""

import datetime as dt

import pytest

from houselights.defaults import CAMPAIGN_ACTIVITY
from houselights.query_index import get_builtin_queries
from tests.support import (
    make_comment,
    to_epoch_seconds,
    make_gift,
    make_listing,
    parse_datetime,
    make_order,
    make_play,
    make_reply,
    rows,
    view,
)

D1, D2, D3 = 20160801, 20160802, 20160803
NOON = "2016-08-01 12:00"


@pytest.fixture
def run(spark, make_sources):
    return lambda name, **tables: rows(
        get_builtin_queries()[name](spark, make_sources(**tables).folder)
    )


def make_daily_plays(**days_by_user):
    return [
        make_play(f"2016-{day} 12:00", uuid)
        for uuid, days in days_by_user.items()
        for day in days.split()
    ]


def channels(*pairs):
    return [
        {"activity_id": activity, "channel_id": channel} for activity, channel in pairs
    ]


def catalog(*videos):
    """Build catalog records from (video ID, collection ID) pairs. Collections 10 and 11 both belong to class 1."""
    parent_records = [
        {"kind": kind, "id": n, "title": kind}
        for kind, n in (("collection", 10), ("collection", 11), ("class", 1))
    ]
    return [
        *parent_records,
        *(
            {"kind": "video", "id": vid, "title": f"v{vid}", "pid": pid, "rootid": 1}
            for vid, pid in videos
        ),
    ]


def make_video_day_records(*records):
    return [
        {"stat_date": day, "bid": "iphone", "vid": vid, "vv": vv}
        for day, vid, vv in records
    ]


def test_overall_total_deduplicates_users_across_platforms(run):
    assert run(
        "platform_daily_totals",
        play_log=[
            make_play(NOON, "a"),
            make_play(NOON, ""),
            make_play(NOON, "b", aver="app-tv-1"),
            make_play("2016-07-16 12:00"),
        ],
        barrage_audit=[make_comment(NOON, "a")],
        gift_eventlist=[make_gift(NOON, "c", price=7)],
        pay_order=[make_order(NOON, "a", 300)],
        live_hour_fact=[view(D1, "1", uid="a")] * 2,
    ) == [
        (D1, "", 1, 0, 0, 0, 0, 1),
        (D1, "12", 2, 0, 0, 0, 0, 1),
        (D1, "13", 0, 1, 0, 7, 0, 2),
        (D1, "14", 0, 0, 2, 0, 0, 1),
        (D1, "15", 0, 0, 0, 0, 3, 1),
        (D1, "all", 3, 1, 2, 7, 3, 3),
    ]


def test_rolling_active_users_uses_7_and_30_day_windows(run):
    counts_by_day = {
        day: counts
        for day, *counts in run(
            "rolling_active_users",
            play_log=make_daily_plays(a="07-17", b="08-20 08-20"),
        )
    }
    assert len(counts_by_day) == 35
    assert [
        counts_by_day[day]
        for day in (20160717, 20160723, 20160724, 20160815, 20160816, 20160820)
    ] == [
        [1, 1, 1, 1],
        [0, 1, 1, 0],
        [0, 0, 1, 0],
        [0, 0, 1, 0],
        [0, 0, 0, 0],
        [1, 1, 1, 1],
    ]


def test_cohort_retention_includes_every_day_through_season_end(run):
    assert run(
        "cohort_retention",
        play_log=make_daily_plays(a="08-18 08-20 08-21", b="08-18", c="08-21"),
    ) == [
        (20160818, 0, 2, 2, 1.0),
        (20160818, 1, 2, 0, 0.0),
        (20160818, 2, 2, 1, 0.5),
    ]


def test_funnel_steps_must_come_in_order_but_may_share_a_minute(run):
    before = "2016-08-01 11:59"
    after = "2016-08-01 12:01"
    assert run(
        "engagement_funnel",
        play_log=[
            make_play(NOON, user) for user in ("all", "early", "second try", "refund")
        ],
        barrage_audit=[
            make_comment(NOON, "all"),
            make_comment(before, "early"),
            make_comment(before, "second try"),
        ]
        + [make_comment(after, "second try"), make_comment(NOON, "refund")],
        gift_eventlist=[
            make_gift(NOON, user) for user in ("all", "early", "second try", "refund")
        ],
        pay_order=[make_order(NOON, "all"), make_order(after, "refund", -100)],
    ) == [(D1, 4, 3, 2, 1)]


def test_activity_streak_crosses_month_boundary(run):
    orders = [make_order(NOON, "a", 500), make_order("2016-08-03 12:00", "a", 900)]
    assert run(
        "user_lifetime_totals",
        play_log=make_daily_plays(a="07-20 07-30 07-31 08-01 08-01"),
        pay_order=orders,
    ) == [("a", 20160720, D1, 4, 3, 5, 0, 0, 0, 5)]


def test_leap_day_birthday_increments_age_on_march_1(run):
    birthdays = {
        "eve": "2000-02-29",
        "day": "2000-02-29",
        "old": "1983-03-01",
        "odd": "2001-02-29",
        "unborn": "2018-03-02",
    }
    profiles = [
        {"uuid": uuid, "birthday": day, "sex": None, "isVip": int(uuid == "old")}
        for uuid, day in birthdays.items()
    ]
    plays = [
        make_play("2018-02-28 12:00" if uuid == "eve" else "2018-03-01 12:00", uuid)
        for uuid in birthdays
    ]
    tables = {
        "play_log": plays,
        "profile_response": [make_reply(1, *profiles)],
        "pay_order": [make_order("2018-03-01 13:00", "day")],
    }
    assert run("new_user_demographics", **tables) == [
        ("", "", "18_24", 1, 0, 1),
        ("", "", "35_plus", 1, 1, 0),
        ("", "", "under_18", 1, 0, 0),
        ("", "", "unknown", 2, 0, 0),
    ]


def test_version_adoption_uses_latest_version_per_device_with_lexicographic_tiebreak(
    run,
):
    version_events = [
        ("12:00", "d1", "9"),
        ("12:01", "d1", "10"),
        ("12:00", "d2", "9"),
        ("12:00", "d2", "10"),
        ("12:00", "d3", "9"),
    ]
    plays = [
        make_play(f"2016-08-01 {time}", did=did, aver=f"a-tv-{version}")
        for time, did, version in [*version_events, ("12:00", "", "1")]
    ]
    assert run("app_version_adoption", play_log=plays) == [
        (D1, "tv", "10", 1, 1 / 3),
        (D1, "tv", "9", 2, 2 / 3),
    ]


def test_ambiguous_stream_names_do_not_affect_audience_counts(run):
    views = [
        view(D1, "01", view_hour=21),
        view(D1, "1", uid=""),
        view(D1, "2"),
        view(D1, "1", 3, view_hour=None),
        view(D1, "x"),
    ]
    listings = [
        ("user", 1, "Ann"),
        ("user", 2, "Bo"),
        ("user", 2, "Cy"),
        ("room", 1, "Red"),
        ("room", 1, "Blue"),
    ]
    assert run(
        "named_live_audience",
        live_hour_fact=views,
        live_directory=[make_listing(*listing) for listing in listings],
    ) == [
        (D1, 1, 1, "Ann", 2, 1, 20),
        (D1, 1, 2, None, 1, 1, 20),
        (D1, 3, 1, "Blue", 1, 1, None),
    ]


ACTIVITY_TABLES = {
    "live_channel": channels(
        ("x", "1"), ("x", "1"), ("y", "1"), ("y", "2"), (None, "3")
    ),
    "play_log": [
        make_play(NOON, "a", lid="1"),
        make_play(NOON, "", lid="1"),
        make_play(NOON, "b", lid="2"),
        make_play(NOON, "a", lid="3"),
    ],
    "barrage_audit": [
        make_comment(NOON, "b", video_id="2"),
        make_comment(NOON, "c", video_id="2"),
    ],
}


def test_play_is_counted_once_per_channel_activity(run):
    assert run("activity_daily_audience", **ACTIVITY_TABLES) == [
        ("-1", D1, 1, 0, 1, 0, 1),
        ("x", D1, 2, 0, 1, 0, 1),
        ("y", D1, 3, 2, 2, 2, 3),
    ]
    assert run("activity_audience_overlap", **ACTIVITY_TABLES) == [
        ("x", "y", 1, 3, 1, 1 / 3)
    ]


def test_campaign_retention_window_includes_day_7_and_excludes_day_8(run):
    campaign_plays = [
        make_play(NOON, user, lid="1") for user in ("seven", "eight", "known")
    ]
    orders = [
        make_order(NOON, "eight", 100),
        make_order("2016-08-08 12:00", "seven", 200),
        make_order("2016-08-09 12:00", "eight", 400),
    ]
    plays = [
        *campaign_plays,
        *make_daily_plays(seven="08-08", eight="08-09", known="07-31"),
    ]
    assert run(
        "campaign_acquisition",
        play_log=plays,
        pay_order=orders,
        live_channel=channels((CAMPAIGN_ACTIVITY, "1")),
    ) == [
        (D1, "existing", 1, 0, 0),
        (D1, "new", 2, 1, 3),
    ]


def test_tied_cast_members_have_same_rank(run):
    cast = [
        make_listing("actor", n, None, uid)
        for n, uid in enumerate(["p", "p", "q", "r", ""])
    ]
    votes = [
        ("07-16", "r", 9),
        ("08-01", "p", 5),
        ("08-02", "q", 5),
        ("08-02", "other", 9),
    ]
    gifts = [
        make_gift(f"2016-{day} 12:00", None, host, 2, popularity_inc=n)
        for day, host, n in votes
    ]
    ranking = run("cast_popularity_race", gift_eventlist=gifts, live_directory=cast)
    assert len(ranking) == 3 * 35
    assert [row for row in ranking if row[0] in (D1, D2)] == [
        (D1, "p", 5, 2, 5, 1),
        (D1, "q", 0, 0, 0, 2),
        (D1, "r", 0, 0, 0, 2),
        (D2, "p", 0, 0, 5, 1),
        (D2, "q", 5, 2, 5, 1),
        (D2, "r", 0, 0, 0, 3),
    ]


def test_top_fans_returns_top_10_with_shares_computed_over_all_fans(run):
    gifts = [make_gift(NOON, f"f{n:02}") for n in range(11)] + [
        make_gift("2016-08-02 12:00", "f10", price=9)
    ]
    assert run(
        "top_fans",
        gift_eventlist=[
            *gifts,
            make_gift(NOON, "", price=50),
            make_gift(NOON, "a", "poor", 0),
        ],
    ) == [
        ("host", 1, "f10", 10, 2, 0.5),
        *(("host", n + 2, f"f{n:02}", 1, 1, 0.05) for n in range(9)),
    ]


def test_shared_ip_gifting_requires_at_least_five_senders(run):
    gifts_at_threshold, gifts_below_threshold = (
        [make_gift(NOON, f"s{n}", ip=ip) for n in range(count)]
        for ip, count in (("192.0.2.5", 5), ("192.0.2.4", 4))
    )
    assert run(
        "shared_ip_gifting",
        gift_eventlist=[
            *gifts_at_threshold,
            *gifts_below_threshold,
            make_gift(NOON, "", ip="192.0.2.4"),
        ],
    ) == [(D1, "192.0.2.5", "host", 5, 5, 5, 0.5)]


def test_first_day_buyers_count_as_new_for_each_product_excluding_refunds(run):
    transactions = [
        ("01", "a", 1, 300),
        ("01", "a", 2, 100),
        ("01", "b", 1, -200),
        ("02", "a", 1, 100),
        ("02", "b", 1, 100),
    ]
    orders = [
        make_order(f"2016-08-{day} 12:00", user, cents, product_id=product)
        for day, user, product, cents in transactions
    ]
    assert run("product_revenue", pay_order=orders) == [
        (D1, "1", 2, 3, 2, 1, 1, 1),
        (D1, "2", 1, 1, 0, 1, 1, 1),
        (D2, "1", 2, 2, 0, 2, 2, 1),
    ]


def test_tied_payers_are_split_across_percentile_buckets(run):
    # Of 150 payers, the first is in bucket 1, the next two in bucket 2, the fourth in bucket 3, and so on.
    buckets = run(
        "spend_concentration",
        pay_order=[
            make_order(NOON, f"p{n}", 2600 if n < 2 else 100) for n in range(150)
        ],
    )
    assert buckets[:3] == [
        (1, 1, 26, 26, 0.13),
        (2, 2, 27, 1, 0.265),
        (3, 1, 1, 1, 0.27),
    ]
    assert len(buckets) == 100 and buckets[-1] == (100, 2, 2, 1, 1.0)


def test_comment_burst_baseline_uses_preceding_30_minutes(run):
    def make_comments(time, channel, count):
        return [make_comment(f"2016-08-{time}", video_id=channel)] * count

    earlier_comments = [
        *make_comments("01 23:45", "1", 51),
        *make_comments("01 23:44", "2", 51),
        *make_comments("01 23:45", "3", 50),
    ]
    later_comments = [
        *make_comments("02 00:15", "1", 5),
        *make_comments("02 00:15", "2", 5),
        *make_comments("02 00:15", "3", 5),
        *make_comments("02 00:15", "4", 4),
    ]
    assert [
        row
        for row in run(
            "comment_bursts", barrage_audit=earlier_comments + later_comments
        )
        if row[2] == D2
    ] == [
        ("-1", "2", D2, 0, 15, 5, 0, 1),
        ("-1", "3", D2, 0, 15, 5, 50, 1),
    ]


def test_comment_flood_window_includes_second_59_and_excludes_second_60(run):
    def make_comments(user, *offset_seconds):
        return [
            make_comment(
                NOON,
                user,
                create_time=to_epoch_seconds(NOON) + n,
                barrage_content=" Hi"[n % 2 :],
            )
            for n in offset_seconds
        ]

    comments = [
        *make_comments("quick", -300, 30, 31, 40, 50, 89),
        *make_comments("slow", 30, 31, 40, 50, 90),
    ]
    assert run("comment_floods", barrage_audit=comments) == [
        ("quick", "hi", 5, to_epoch_seconds(NOON) + 30, 6)
    ]


def test_page_traffic_reconciliation_tolerates_exactly_10_percent_difference(run):
    def make_traffic_records(**views_by_url):
        return [
            {"stat_date": D1, "bid": "9", "url": url, "pv": pv}
            for url, pv in views_by_url.items()
        ]

    tables = {
        "page_day": make_traffic_records(a=100, b=100, c=None),
        "page_edge_day": make_traffic_records(a=45, b=89, d=1)
        + make_traffic_records(a=45),
    }
    assert run("page_traffic_reconciliation", **tables) == [
        (D1, "9", "b", 100, 89, "mismatch"),
        (D1, "9", "c", 0, None, "no_inbound"),
        (D1, "9", "d", None, 1, "no_page_row"),
    ]


def test_uncatalogued_views_roll_up_under_null(run):
    views = make_video_day_records(
        (D1, 1, 1), (D1, 1, 2), (D1, 2, 4), (D1, 9, 8), (D1, None, 16), (D1, 2, None)
    )
    assert run(
        "catalog_view_rollup", video_day=views, media_catalog=catalog((1, 10), (2, 11))
    ) == [
        ("class", D1, 1, None, 7, 2),
        ("class", D1, None, None, 24, 1),
        ("collection", D1, 1, 10, 3, 1),
        ("collection", D1, 1, 11, 4, 1),
        ("collection", D1, None, None, 24, 1),
        ("total", D1, None, None, 31, 3),
    ]


def test_feed_gaps_span_midnight_and_use_event_time_for_late_rows(run):
    plays = [
        make_play("2016-07-17 00:10"),
        make_play("2016-07-18 02:00", load_date=D1),
        make_play("2016-08-20 22:59"),
    ]
    assert run("feed_gaps", play_log=plays) == [
        ("comments", 20160717, 0, 35 * 24),
        ("gifts", 20160717, 0, 35 * 24),
        ("live_views", D1, 0, 20 * 24),
        ("payments", 20160717, 0, 35 * 24),
        ("plays", 20160717, 1, 25),
        ("plays", 20160718, 3, 21 + 32 * 24 + 22),
        ("plays", 20160820, 23, 1),
    ]


def test_row_purge_keeps_ids_seen_on_odd_number_of_days(run):
    days_by_id = {"1": [D1, D1], "2": [D1, D2], "3": [D1, D2, D3], "4": [D1]}
    directory = [make_listing("user", n, f"host {n}") for n in (1, 2, 3, 4, 4)]
    views = [view(day, vid) for vid, days in days_by_id.items() for day in days]
    assert run(
        "host_names_row_purge", live_hour_fact=views, live_directory=directory
    ) == [(1, "host 1", D1), (3, "host 3", D3)]


def test_profile_history_creates_version_when_end_of_day_state_changes(run):
    city_updates = [
        ("01 09:00", "draft"),
        ("01 10:00", "first"),
        ("02 10:00", "first"),
        ("03 10:00", "second"),
    ]
    responses = [
        make_reply(n, {"uuid": "a", "city": city, "mobile": n}, time=f"2016-08-{time}")
        for n, (time, city) in enumerate(city_updates)
    ]
    assert run("profile_history", profile_response=responses) == [
        ("a", D1, D3, "", "", "first", "", "", ""),
        ("a", D3, None, "", "", "second", "", "", ""),
    ]


def test_identity_clusters_ignore_devices_with_more_than_20_accounts(run):
    plays = [
        make_play(NOON, f"{did}{n:02}", did=did)
        for did, account_count in (("home", 20), ("kiosk", 21))
        for n in range(account_count)
    ]
    assert run("identity_clusters", play_log=plays) == [
        *((f"home{n:02}", "home00", 20, 1) for n in range(20)),
        *((f"kiosk{n:02}", f"kiosk{n:02}", 1, 0) for n in range(21)),
    ]


def test_host_scorecard_includes_gifts_before_live_app_launch_and_views_without_account(
    run,
):
    directory = [
        make_listing("user", 1, "Ann", "ann"),
        make_listing("user", 2, "Bo", "bo"),
        make_listing("user", 2, "Cy", "cy"),
    ]
    views = [
        view(D1, "1", uid="a"),
        view(D1, "1", 2, uid="b"),
        view(D1, "1", uid=""),
        view(D1, "2"),
        view(D1, "1", 3),
    ]
    gifts = [
        make_gift("2016-07-20 12:00", "a", "ann", 5),
        make_gift(NOON, "a", "ann", 3),
        make_gift(NOON, "c", "ann", 4),
    ]
    assert run(
        "host_scorecard",
        live_directory=directory,
        live_hour_fact=views,
        gift_eventlist=gifts,
    ) == [
        (20160720, "ann", 0, 0, 5, 1, None),
        (D1, "ann", 3, 2, 7, 2, 0.5),
        (D1, "stream:2", 1, 1, 0, 0, 0.0),
    ]


def test_trending_videos_rank_by_growth_significance_through_latest_date(run):
    views = make_video_day_records(
        (20161031, 1, 18),
        (20161101, 1, 82),
        (20161031, 2, 4950),
        (20161101, 2, 5050),
        (20161102, 3, 4),
    )
    assert run(
        "trending_videos",
        video_day=[*views, *make_video_day_records((20161399, 1, 7))],
        media_catalog=catalog((1, 10), (2, 10), (3, 11)),
    ) == [
        (20161101, 1, 1, 1, "v1", 82, 18, 6.4),
        (20161101, 1, 2, 2, "v2", 5050, 4950, 1.0),
        (20161102, 1, 1, 3, "v3", 4, 0, 2.0),
    ]


def test_reports_without_fixed_calendar_derive_date_range_from_data(run):
    plays = [
        *make_daily_plays(a="08-28 09-04 09-17", b="08-28 09-04"),
        make_play("2016-09-04 13:00", "a", lid="1"),
        make_play("9999-12-31 12:00"),
        make_play("2030-01-01 12:00"),
    ]
    orders = [make_order("2016-09-17 12:00"), make_order("2031-01-01 12:00", "b")]
    tables = {
        "play_log": plays,
        "pay_order": orders,
        "live_channel": channels((CAMPAIGN_ACTIVITY, "1")),
    }
    assert run("growth_accounting", **tables) == [
        (20160828, 2, 0, 0, 0),
        (20160904, 0, 2, 0, 0),
        (20160911, 0, 1, 0, 1),
    ]
    assert run("campaign_uplift", **tables) == [(20160904, 1, 1, 1.0, 0.0, 1.0, 0.0)]
    assert run("time_to_first_payment", **tables) == [("watched", 20, 2, 1, 0.5)]


def test_playback_quality_deduplicates_resent_lines_and_counts_each_event(run):
    header = '{"aver": "a-tv-1-beta", "lid": "7", "did": "d1"}'
    line = (
        make_play(NOON)["line"].rpartition("\t")[0]
        + f'\t[{header}, {{"act": "buffer"}}, {{"act": "buffer"}}, {{"act": "error"}}]'
    )
    duplicate_lines = [
        {"load_date": day, "file_name": "a.log", "line": line} for day in (D1, D2)
    ]
    other_lines = [
        make_play(NOON, did=did, lid="7", aver="a-tv-1", idx="n/a")
        for did in ("d2", "")
    ] + [make_play(NOON, act="beat")]
    assert run("playback_quality", play_log=duplicate_lines + other_lines) == [
        (D1, "", "iphone", "4.5", 0, 0, 0, 0, 0, None),
        (D1, "7", "tv", "1", 2, 2, 1, 2, 1, 0.5),
    ]


def test_playback_session_spans_30_minute_blocks_until_end_event_or_timeout(run):
    def make_events(play_id, event_spec, **fields):
        steps = (step.split("@") for step in event_spec.split())
        events = (
            {
                "act": act,
                "event_ms": 1000 * to_epoch_seconds(NOON)
                + round(60_000 * float(minutes)),
            }
            for act, minutes in steps
        )
        return [
            {"load_date": D1, "play_id": play_id, **event, **fields} for event in events
        ]

    def offset_from_noon(minutes):
        return parse_datetime(NOON) + dt.timedelta(minutes=minutes)

    buffering_spec = "stop@-1 aplay@0 buffer@1 frame@2 buffer@20 buffer@50 frame@55 heartbeat@80 buffer@81 buffer@81 error@85"
    assert run(
        "playback_sessions",
        player_event=[
            *make_events(1, f"{buffering_spec} stop@85 resume@86", did="d"),
            *make_events(
                2,
                "aplay@0 frame@0 buffer@0 resume@0 buffer@29 frame@31 resume@61.00002",
                did="b",
                source_id="1",
            ),
            *make_events(2, "aplay@0", did="B", source_id="2"),
            *make_events(3, "frame@-1 aplay@0 buffer@1 STOP@2 stop@3 frame@4"),
            *make_events(4, "frame@0 stop@1"),
        ],
    ) == [
        (
            1,
            "d",
            "",
            offset_from_noon(0),
            offset_from_noon(85),
            "error",
            120_000,
            2,
            64 * 60_000,
        ),
        (
            2,
            "B",
            "2",
            offset_from_noon(0),
            offset_from_noon(31),
            "silent",
            0,
            2,
            2 * 60_000,
        ),
        (3, "", "", offset_from_noon(0), offset_from_noon(3), "stop", None, 0, 0),
    ]
