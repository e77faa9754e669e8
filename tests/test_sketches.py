"""Tests that compare sketch estimates with exact results."""

import math

import pytest
from pyspark.sql import functions as F

from houselights.analytics import queries, sketches
from houselights.sql_specs import build_standalone_sql
from tests.support import assert_matches_sql, rows

EXACT_VIEWERS_SQL = """
    SELECT source_id, period, period_start, count(*) AS plays, count(DISTINCT did) AS devices
    FROM (
        SELECT *, unnest(['day', 'week', 'all']) AS period,
            unnest([date, strftime(date_trunc('week', strptime(date::VARCHAR, '%Y%m%d')), '%Y%m%d')::INT, 20160717])
                AS period_start
        FROM play_events
        WHERE date >= 20160717 AND did <> ''
    )
    GROUP BY ALL
"""
SORTED_VALUES_SQL = """
    SELECT date, measure, list(value ORDER BY value)
    FROM user_daily_summary UNPIVOT (value FOR measure IN (vv_num, barrage_num, gift_price, money))
    WHERE uuid <> '' AND value > 0
    GROUP BY ALL
"""
EXACT_TOP_COMMENTS_SQL = """
    SELECT barrage_content AS barrage, count(*) AS comments, (sum(count(*)) OVER ())::BIGINT AS total_comments
    FROM barrage_audit
    WHERE barrage_content <> ''
    GROUP BY barrage
    QUALIFY 500 * comments >= total_comments
"""


def test_unique_viewer_counts_are_exact_at_low_cardinality(spark, odd_dir):
    assert_matches_sql(
        queries.approx_unique_viewers(spark, odd_dir),
        odd_dir,
        build_standalone_sql(EXACT_VIEWERS_SQL),
    )


def test_high_cardinality_sketches_have_bounded_size_and_merge_across_days(spark):
    plays = spark.range(300_000).selectExpr(
        "int(20160807 + id div 100000) AS date",
        "'c' AS source_id",
        "string(id % 150000) AS did",
    )
    daily_sketches = sketches.daily_viewer_sketches(plays)
    assert daily_sketches.agg(F.max(F.length("devices"))).first()[0] < 17_000
    estimates = {
        (period, start): devices
        for _, period, start, _, devices in rows(
            sketches.unique_viewers(daily_sketches)
        )
    }
    expected = {("day", 20160807 + n): 100_000 for n in range(3)}
    expected |= {
        ("week", 20160801): 100_000,
        ("week", 20160808): 150_000,
        ("all", 20160717): 150_000,
    }
    assert estimates == pytest.approx(expected, rel=0.03)


def test_quantiles_on_large_input_stay_within_rank_error(spark):
    summary = (
        spark.range(1, 200_001)
        .selectExpr("20160801 AS date", "'u' AS uuid", "id AS money")
        .repartition(16)
    )
    ((_, _, user_count, *estimates),) = rows(
        sketches.engagement_quantiles(summary, ["money"])
    )
    assert user_count == 200_000 and estimates == pytest.approx(
        [100_000, 180_000, 198_000], abs=200
    )


def test_frequent_comments_are_found_when_distinct_texts_exceed_counters(
    spark, sample_dir
):
    assert_matches_sql(
        queries.approx_frequent_comments(spark, sample_dir),
        sample_dir,
        EXACT_TOP_COMMENTS_SQL,
    )


def test_frequent_comments_use_exact_text_matching(spark, odd_dir):
    assert_matches_sql(
        queries.approx_frequent_comments(spark, odd_dir),
        odd_dir,
        EXACT_TOP_COMMENTS_SQL,
    )
