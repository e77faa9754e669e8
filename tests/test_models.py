"""Model tests: accuracy against baselines on holdout weeks, synthetic pattern recovery, and no temporal leakage."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from houselights.days import Days, days_between
from houselights.defaults import HISTORY_START, MODEL_CUTOFF, SEASON
from houselights.models import forecast, queries, recommendations, segments, topics
from houselights.sources.literals import literal_table
from houselights.sources.tables import SnapshotTable
from houselights.sql_specs import build_standalone_sql
from tests.support import (
    make_comment,
    evaluate_expression,
    make_gift,
    make_play,
    rows,
    fetch_sql_rows,
)

OUTCOMES_SQL = """
    SELECT uuid, (DATE '2016-08-13' - max(day) FILTER (date <= 20160813))::INT AS idle_days,
        NOT bool_or(date BETWEEN 20160814 AND 20160820) AS churned,
        (SELECT count(*) FROM payment_events p WHERE p.uuid = u.uuid AND money > 0 AND date <= 20160813)
            AS prior_payments,
        uuid IN (SELECT uuid FROM payment_events WHERE money > 0 AND date BETWEEN 20160814 AND 20160820) AS paid
    FROM user_days u
    GROUP BY uuid
    HAVING min(date) <= 20160813
"""
VIEWS_SQL = """
    SELECT DISTINCT date > 20160813, uuid, type || ':' || vid
    FROM live_view_events
    WHERE type IN (1, 2, 3) AND uuid <> '' AND vid <> ''
"""


def compute_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    "query, outcome, baseline",
    [
        (queries.churn_prediction, "churned", "idle_days"),
        (queries.payer_propensity, "paid", "prior_payments"),
    ],
)
def test_classifier_beats_baseline_auc_on_holdout_week(
    spark, sample_dir, query, outcome, baseline
):
    users = query(spark, sample_dir).toPandas()
    assert users["score"].between(0, 1).all()
    assert compute_auc(users["score"], users[outcome]) > compute_auc(
        users[baseline], users[outcome]
    )


def test_each_distinct_feature_vector_gets_own_segment_when_fewer_than_k(
    spark, tmp_path
):
    users = [("a", 1, 1, 0, 0, 0), ("refunded", 1, 1, 0, 0, -9), ("b", 9, 90, 5, 5, 50)]
    totals_df = literal_table(
        spark,
        users,
        "uuid string, " + ", ".join(f"{name} int" for name in segments.DIMENSIONS),
    )
    centres = SnapshotTable(spark, str(tmp_path), segments.CENTRE_SCHEMA)
    a, b, refunded = rows(segments.audience_segments(totals_df, centres))
    assert a[1:] == refunded[1:] != b[1:] and a[2] == b[2] == 0
    assert rows(centres.read(), "users") == [(1,), (2,)]


def test_empty_segments_raise_after_max_restarts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(segments, "MAX_RESTARTS", 0)
    totals_df = spark.range(9).selectExpr(
        "string(id) AS uuid", *(f"id AS {name}" for name in segments.DIMENSIONS)
    )
    with pytest.raises(RuntimeError, match="ask for fewer"):
        segments.audience_segments(
            totals_df, SnapshotTable(spark, str(tmp_path), segments.CENTRE_SCHEMA)
        )


def test_recommendations_beat_popularity_baseline_on_holdout_week(spark, sample_dir):
    history = defaultdict(set)
    holdout = defaultdict(set)
    recs_by_user = defaultdict(list)
    for is_holdout, uuid, stream in fetch_sql_rows(
        sample_dir, build_standalone_sql(VIEWS_SQL)
    ):
        (holdout if is_holdout else history)[uuid].add(stream)
    for uuid, *rec in rows(queries.live_recommendations(spark, sample_dir)):
        recs_by_user[uuid].append(rec)
    viewer_counts = Counter(
        stream for streams in history.values() for stream in streams
    )
    popular_streams = sorted(
        viewer_counts, key=lambda stream: (-viewer_counts[stream], stream)
    )
    hits = baseline_hits = 0
    assert recs_by_user.keys() == history.keys()
    for uuid, recs in recs_by_user.items():
        ranks, streams, scores = zip(*recs)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(streams) & (viewer_counts.keys() - history[uuid])) == 10
        hits += bool(holdout[uuid] & set(streams))
        baseline_hits += bool(
            holdout[uuid]
            & set(
                [stream for stream in popular_streams if stream not in history[uuid]][
                    :10
                ]
            )
        )
    assert hits > 1.5 * baseline_hits


def test_recommends_all_unseen_streams_when_fewer_than_top_n_remain(spark):
    history = {"everything": range(40), "most": range(37), "one": [0]}
    views = [
        (MODEL_CUTOFF, uuid, f"s{n:02}")
        for uuid, streams in history.items()
        for n in streams
    ]
    views_df = literal_table(
        spark,
        [*views, (SEASON.last, "later", "new")],
        "date int, uuid string, stream string",
    )
    recs = rows(
        recommendations.recommend_streams(views_df, MODEL_CUTOFF), "uuid", "stream"
    )
    assert recs[:3] == [("most", "s37"), ("most", "s38"), ("most", "s39")]
    assert Counter(uuid for uuid, _ in recs) == {"most": 3, "one": 10}


def test_sixth_viewed_stream_affects_recommendations(spark):
    def get_recommendations(sixth_stream):
        popular_streams = [f"hit{n}" for n in range(5)]
        history = {
            f"{genre} fan {n}": [
                *popular_streams,
                *[f"{genre}{k}" for k in range(6)] * 3,
            ]
            for genre in "ab"
            for n in range(3)
        }
        history |= {
            f"{stream} fan {n}": [stream] * 9
            for stream in popular_streams
            for n in range(60)
        } | {"me": [*popular_streams, *popular_streams, sixth_stream]}
        views = [
            (MODEL_CUTOFF, uuid, stream)
            for uuid, streams in history.items()
            for stream in streams
        ]
        views_df = literal_table(spark, views, "date int, uuid string, stream string")
        return rows(
            recommendations.recommend_streams(views_df, MODEL_CUTOFF, 2).where(
                "uuid = 'me'"
            ),
            "stream",
        )

    assert [get_recommendations("a0"), get_recommendations("b0")] == [
        [("a1",), ("a2",)],
        [("b1",), ("b2",)],
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    count_rows = fetch_sql_rows(
        sample_dir,
        build_standalone_sql(
            "SELECT bid, date, hour, count(*) FROM play_events GROUP BY ALL"
        ),
    )
    counts = Counter({row[:3]: row[3] for row in count_rows})
    forecast_rows = rows(queries.hourly_play_forecast(spark, sample_dir))
    assert len(forecast_rows) == 3 * 7 * 24 and all(
        row[3] == counts[row[:3]] and row[4] >= 0 for row in forecast_rows
    )
    error = sum(abs(actual - predicted) for *_, actual, predicted in forecast_rows)
    assert error < sum(
        abs(actual - counts[bid, date - 7, hour])
        for bid, date, hour, actual, _ in forecast_rows
    )


def test_forecast_fits_trend_and_weekly_seasonality_despite_spike_and_outages(spark):
    def compute_base_count(day, hour):
        day_index = days_between(HISTORY_START, day)
        return int((50 + 5 * hour) * 1.01**day_index * (2 if day_index % 7 == 0 else 1))

    anomaly_factors = {(20160806, hour): 4 for hour in range(24)} | {
        (20160809, hour): 0 for hour in range(24)
    }
    anomaly_factors |= {(20160811, hour): 0 for hour in (20, 21, 22)}
    counts = [
        (
            "9",
            day,
            hour,
            compute_base_count(day, hour) * anomaly_factors.get((day, hour), 1),
        )
        for day in SEASON
        for hour in range(24)
    ]
    hourly_df = literal_table(spark, counts, "bid string, date int, hour int, n int")
    plays_df = hourly_df.selectExpr("*", "explode(array_repeat(1, n))")
    forecast_rows = rows(
        forecast.hourly_play_forecast(plays_df, MODEL_CUTOFF, platforms=["9", "unused"])
    )
    assert [row[4] for row in forecast_rows] == pytest.approx(
        [row[3] for row in forecast_rows], rel=0.03
    )


def test_forecast_trains_on_full_history(spark):
    def forecast_active_hours(historical_hour):
        days = Days.between(HISTORY_START, 20161130)
        plays = [("9", day, historical_hour if day < 20160801 else 20) for day in days]
        plays_df = literal_table(spark, plays, "bid string, date int, hour int")
        forecast_df = forecast.hourly_play_forecast(plays_df, days.last, 1, ["9"])
        return rows(forecast_df.where("forecast > 0"), "hour")

    assert [forecast_active_hours(20), forecast_active_hours(8)] == [
        [(20,)],
        [(8,), (20,)],
    ]


def test_extract_terms_returns_character_bigrams_words_and_emoji(spark):
    terms = evaluate_expression(
        spark, topics.extract_terms("x"), "string", ["你好世界！Wow 666👍", "好", ""]
    )
    assert terms == [["你好", "好世", "世界", "wow", "666", "👍"], [], []]


def test_topic_model_recovers_synthetic_topics(spark):
    # Generate synthetic comments from three disjoint vocabularies.
    vocabularies = {
        "sport": "goal team match score",
        "food": "rice soup spicy tasty",
        "music": "song voice drum chorus",
    }
    rng = random.Random(0)
    comments = [
        (
            activity,
            "channel",
            day,
            " ".join([*rng.choices(vocabulary.split(), k=3), "666"]),
        )
        for activity, vocabulary in vocabularies.items()
        for day in Days.between(20160801, 20160820)
        for _ in range(10)
    ]
    comments_df = literal_table(
        spark,
        comments,
        "activity_id string, channel_id string, date int, barrage string",
    )
    weights = rows(topics.comment_topics(comments_df, topics=3, top_terms=4))
    dominant_terms = {
        activity: set(terms.split())
        for activity, _, weight, terms in weights
        if weight > 0.8
    }
    assert dominant_terms == {
        activity: set(vocabulary.split())
        for activity, vocabulary in vocabularies.items()
    }
    assert sum(weight for _, _, weight, _ in weights) == pytest.approx(
        len(vocabularies)
    )


def test_uniformly_distributed_terms_are_not_topical(spark):
    term_counts = [
        ("a", "1", "goal", 30),
        ("a", "1", "hello", 30),
        ("b", "2", "soup", 10),
        ("b", "2", "hello", 10),
    ]
    counts_df = literal_table(
        spark,
        term_counts,
        "activity_id string, channel_id string, term string, count bigint",
    )
    assert rows(topics.build_vocabulary(counts_df)) == [
        ("goal", 30, True),
        ("hello", 40, False),
        ("soup", 10, True),
    ]


def test_topic_model_recovers_rare_topic_in_large_vocabulary(spark):
    # Synthetic comments: two large activities with 1,200 terms each, and a small one whose terms are all less frequent.
    def make_daily_comments(activity, terms, n_days):
        return [
            (activity, "1", 20160801 + day, " ".join(terms)) for day in range(n_days)
        ]

    rare_terms = ["kiln", "glaze", "clay", "wheel"]
    background_comments = [
        row
        for name in "ab"
        for row in make_daily_comments(name, [f"{name}{n}" for n in range(1200)], 12)
    ]
    comments = [
        *background_comments,
        *make_daily_comments("pottery", rare_terms, 10),
        *make_daily_comments("quiet", ["hello"], 1),
    ]
    comments_df = literal_table(
        spark,
        comments,
        "activity_id string, channel_id string, date int, barrage string",
    )
    weights = rows(topics.comment_topics(comments_df, topics=6, top_terms=4))
    assert len(weights) == 4 * 6
    assert [
        set(terms.split())
        for name, _, weight, terms in weights
        if name == "pottery" and weight > 0.5
    ] == [set(rare_terms)]


def test_synthetic_bots_get_highest_scores(spark, make_sources):
    rng = random.Random(0)

    def sample_evening_time():
        return f"2016-08-{rng.randrange(1, 9):02} {rng.randrange(19, 23)}:{rng.randrange(60):02}"

    humans = [f"person{n}" for n in range(80)]
    sources = make_sources(
        play_log=[
            *(
                make_play(sample_evening_time(), user, did=user)
                for user in humans
                for _ in range(rng.randrange(1, 12))
            ),
            *(make_play(sample_evening_time(), "farm", did=f"d{n}") for n in range(60)),
        ],
        barrage_audit=[
            *(make_comment(sample_evening_time(), user, ip=user) for user in humans),
            *[make_comment("2016-08-02 20:00", "flooder", ip="192.0.2.99")] * 50,
        ],
        gift_eventlist=[
            make_gift(f"2016-08-03 03:{minute:02}", "voter", ip=None)
            for minute in range(60)
        ],
    )
    ranked = rows(
        queries.bot_account_scores(spark, sources.folder),
        "score",
        "uuid",
        "main_signal",
    )
    assert (
        len(ranked) == len(humans) + 3
        and ranked[-4][0] < 0.5 < ranked[-3][0]
        and ranked[-1][0] < 1
    )
    signals = {uuid: signal for _, uuid, signal in ranked[-3:]}
    assert signals.pop("flooder") in ("top_comment_repeats", "peak_minute_events")
    assert signals == {"farm": "devices", "voter": "unpaid_gifts_per_day"}


def test_bot_scores_flag_device_farms_and_gift_rings_without_double_counting_comments(
    spark, make_sources
):
    event_time = "2016-08-01 20:00"
    humans, device_farm, gift_ring = (
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in zip("pfr", (400, 15, 3))
    )
    sources = make_sources(
        live_channel=[
            {"activity_id": activity, "channel_id": "7"} for activity in "xy"
        ],
        play_log=[
            *(
                make_play(event_time, user, did=did)
                for user in humans
                for did in (user, "0000")
            ),
            *(make_play(event_time, account, did="rack") for account in device_farm),
        ],
        barrage_audit=[make_comment(event_time, "once")],
        gift_eventlist=[
            make_gift(f"2016-08-{day:02} 20:00", gift_ring[n], gift_ring[n - 1])
            for n in range(3)
            for day in range(1, 9)
        ],
    )
    scores_df = queries.bot_account_scores(spark, sources.folder)
    assert dict(rows(scores_df.where("score > 0.5"), "uuid", "main_signal")) == {
        **dict.fromkeys(device_farm, "accounts_on_devices"),
        **dict.fromkeys(gift_ring, "gifts_passed_on"),
    }
    assert rows(scores_df.where("uuid = 'once'"), "events", "peak_minute_events") == [
        (1, 1)
    ]
