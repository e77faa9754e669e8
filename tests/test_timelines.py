"""Tests for time-series and ranking operators, including brute-force comparisons on random data with one hot key."""

import random

import pytest
from pyspark.sql import functions as F

from houselights.operators.ranking import add_global_row_number, rank_by_weight
from houselights.operators.timelines import (
    asof_join,
    merge_spans,
    sessionize,
    sliding_sum,
    with_next_point,
)
from houselights.sources.literals import literal_table
from tests.support import rows

SCHEMA = "key string, time bigint, n bigint"


def make_random_events(count, seed=0):
    rng = random.Random(seed)
    return [
        (rng.choice("aaaabcde"), rng.randrange(-200, 200), rng.randrange(5))
        for _ in range(count)
    ]


def deduplicate_by_key_and_time(events):
    return sorted({row[:2]: row for row in events}.values())


def test_sessionize_splits_only_when_gap_exceeds_threshold(spark):
    expected = []
    for key, time, n in sorted(make_random_events(400)):
        if expected and expected[-1][0] == key and time - expected[-1][2] <= 5:
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + n)
        else:
            expected.append((key, time, time, n))
    assert (
        rows(
            sessionize(
                literal_table(spark, make_random_events(400), SCHEMA),
                "key",
                "time",
                5,
                ["n"],
            )
        )
        == expected
    )


def test_merge_spans_handles_nested_spans(spark):
    spans = [
        ("a", 0, 100, 1),
        ("a", 0, 1, 1),
        ("a", 10, 11, 1),
        ("a", 105, 106, 1),
        ("a", 112, 112, 1),
    ]
    df = literal_table(spark, spans, "key string, start int, end int, n int")
    assert rows(merge_spans(df, "key", 5, ["n"])) == [
        ("a", 0, 106, 4),
        ("a", 112, 112, 1),
    ]


@pytest.mark.parametrize("frame, block", [((-7, -1), 10), ((0, 9), 10), ((-25, 12), 4)])
def test_sliding_sum_crosses_block_boundaries(spark, frame, block):
    points = deduplicate_by_key_and_time(make_random_events(500))
    expected = [
        (
            key,
            time,
            n,
            sum(
                m
                for other_key, ts, m in points
                if other_key == key and frame[0] <= ts - time <= frame[1]
            ),
        )
        for key, time, n in points
    ]
    df = literal_table(spark, points, SCHEMA)
    assert rows(sliding_sum(df, ["key"], "time", "n", frame, "sum", block)) == expected


@pytest.mark.parametrize("block", [2, 10])
def test_next_point_lookup_crosses_block_boundaries(spark, block):
    points = deduplicate_by_key_and_time(make_random_events(500))
    expected = [
        (
            key,
            time,
            min(
                (
                    ts
                    for other_key, ts, _ in points
                    if other_key == key and 0 < ts - time <= 4
                ),
                default=None,
            ),
        )
        for key, time, _ in points
    ]
    result_df = with_next_point(
        literal_table(spark, points, SCHEMA), "key", "time", 4, "next", block
    )
    assert rows(result_df.selectExpr("key", "time", "next.time AS at")) == expected


def test_asof_join_matches_latest_state_within_tolerance(spark):
    events = make_random_events(400, seed=1)
    states = deduplicate_by_key_and_time(make_random_events(200, seed=2))

    def get_latest_state(key, time):
        return max(
            (
                (ts, n)
                for state_key, ts, n in states
                if state_key == key and 0 <= time - ts <= 6
            ),
            default=(None, None),
        )

    input_dfs = (literal_table(spark, data, SCHEMA) for data in (events, states))
    joined_df = asof_join(*input_dfs, "key", "time", 6, "state")
    assert rows(
        joined_df.selectExpr("key", "time", "n", "state.time AS at", "state.n AS m")
    ) == [
        (key, time, n, *get_latest_state(key, time)) for key, time, n in sorted(events)
    ]


def test_ranks_leave_gaps_after_ties_and_put_nulls_last(spark):
    df = literal_table(
        spark,
        [("a", 0, n) for n in (5, None, 9, 5, None, 1)] + [("b", 0, None)],
        SCHEMA,
    )
    ranked_df = rank_by_weight(df, ["key"], "n", "rank")
    assert [rank for _, _, rank in rows(ranked_df, "key", "n", "rank")] == [
        4,
        2,
        2,
        1,
        5,
        5,
        1,
    ]


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    padded_df = spark.range(40_000).withColumn("padding", F.expr("sha1(string(id))"))
    numbered_df = add_global_row_number(padded_df, [F.desc("id")], "place")
    assert len(numbered_df.inputFiles()) > 1
    assert rows(numbered_df.groupBy(F.col("id") + F.col("place")).count()) == [
        (40_000, 40_000)
    ]
