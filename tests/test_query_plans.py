"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from houselights.analytics import gifting, traffic
from houselights.days import Days
from houselights.operators import planning
from houselights.operators.feeds import (
    COMMENT_FEED,
    ENGAGEMENT_FEEDS,
    LIVE_VIEW_FEED,
    PAYMENT_FEED,
)
from houselights.operators.page_flow import ReportScope, page_flows
from houselights.operators.plays import play_events
from houselights.operators.summary import user_daily_summary
from houselights.plans.loads import load_feed
from houselights.sources.raw import Sources
from tests.support import to_epoch_seconds, get_physical_plan

DAY = Days.of([20160806])


def steps(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), flags=re.MULTILINE)


@pytest.fixture
def sources(spark, odd_dir):
    return Sources(spark, odd_dir)


def test_log_lines_are_parsed_once_in_jvm_without_shuffle(sources):
    plays = play_events(sources.table("play_log")).filter(
        "uuid != '' AND date >= 20160717"
    )
    assert get_physical_plan(plays).count("from_json") == 1
    assert not [node for node in steps(plays) if "Exchange" in node or "Python" in node]


def test_daily_summary_prunes_partitions_and_shuffles_once(sources, warehouse):
    for feed in ENGAGEMENT_FEEDS:
        load_feed(feed, sources, warehouse, Days.between(20160801, 20160807))
    summary = user_daily_summary(warehouse.engagement(DAY), DAY)
    assert [
        node for node in steps(summary) if "Exchange" in node or "Join" in node
    ] == ["Exchange"]
    plan = get_physical_plan(summary)
    assert len(re.findall(r"PartitionFilters: .*20160806", plan)) == 4
    assert plan.count("ReadSchema: struct<uuid:string>") == 2


def test_date_filters_are_pushed_down_to_raw_scans(sources):
    assert (
        f"GreaterThanOrEqual(create_time,{to_epoch_seconds('2016-08-06')})"
        in get_physical_plan(PAYMENT_FEED.rows(sources, DAY))
    )
    assert "EqualTo(view_day,6)" in get_physical_plan(LIVE_VIEW_FEED.rows(sources, DAY))


def test_rankings_apply_window_group_limit_before_shuffle(sources):
    edges = sources.table("page_edge_day")
    gifts = sources.table("gift_eventlist").selectExpr(
        "from_uid AS from_uuid", "to_uid AS to_uuid", "total_price"
    )
    for ranking in (
        page_flows(edges, ReportScope()),
        traffic.page_next_steps(edges),
        gifting.top_fans(gifts),
    ):
        assert steps(ranking).count("Window") == 1
        assert re.search(r"row_number\(\), \d+, Partial", get_physical_plan(ranking))


@pytest.mark.parametrize(
    "limit, join", [(1000, "BroadcastHashJoin"), (3, "SortMergeJoin")]
)
def test_channel_table_is_broadcast_only_within_row_limit(
    sources, large_table_plans, monkeypatch, limit, join
):
    monkeypatch.setattr(planning, "MAX_BROADCAST_ROWS", limit)
    assert [node for node in steps(COMMENT_FEED.rows(sources)) if "Join" in node] == [
        join
    ]
