"""Tests that shuffles stay balanced when a third of all rows share one account, device, channel, host or page."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from houselights import scratch
from houselights.analytics import (
    audience,
    comments,
    gifting,
    live,
    revenue,
    traffic,
    watching,
)
from houselights.graphs import accounts, links, similarity
from houselights.models import bots, recommendations
from houselights.operators.profiles import (
    PROFILE_ATTRIBUTES,
    current_profiles,
    profile_history,
)
from houselights.operators.summary import EngagementFacts, user_daily_summary
from tests.support import measure_shuffle_sizes, measure_task_read_sizes

ROW_COUNT = 150_000


def hot(column, value="hot"):
    """Return SQL for a skewed key that equals `value` in a third of the rows and has high cardinality in the rest."""
    hash_expr = f"abs(xxhash64(id, '{column}'))"
    return (
        f"if({hash_expr} % 3 = 0, '{value}', string({hash_expr} % 49999)) AS {column}"
    )


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed DataFrame that combines the columns of all fact tables."""
    keys = (
        "uuid",
        "did",
        "source_id",
        "channel_id",
        "from_uuid",
        "to_uuid",
        "ip",
        "ref_url",
        "url",
        "product_id",
    )
    numeric_columns = ("total_price", "popularity_inc", "money", "pv", "response_id")
    return spark.range(0, ROW_COUNT, 1, 2).selectExpr(
        *map(hot, keys),
        hot("vid", "1"),
        *(f"abs(hash(id, '{name}')) AS {name}" for name in numeric_columns),
        *(
            f"string(hash(id, '{name}')) AS {name}"
            for name in ("entry_key", *PROFILE_ATTRIBUTES)
        ),
        "20160801 AS date",
        "int(id % 24) AS hour",
        "int(id % 59) AS minute",
        "TIMESTAMP_NTZ '2016-08-01 10:00:00' AS fetched_at",
        "'show' AS activity_id",
        "'app-iphone-1' AS aver",
        "1 AS type",
        "string(id) AS barrage",
    )


def max_partition_share(df):
    """Return the largest fraction of any shuffle held by a single partition, ignoring small shuffles."""
    return max(
        max(sizes) / sum(sizes)
        for sizes in measure_shuffle_sizes(df)
        if sum(sizes) > ROW_COUNT
    )


REPORTS = {
    "summary": lambda facts: user_daily_summary(EngagementFacts(*[facts] * 4)),
    "sessions": lambda facts: audience.viewing_sessions(EngagementFacts(*[facts] * 4)),
    "funnel": lambda facts: audience.engagement_funnel(EngagementFacts(*[facts] * 4)),
    "app versions": audience.app_version_adoption,
    "concurrency": lambda facts: watching.peak_concurrent_viewers(
        watching.watch_spans(facts)
    ),
    "attribution": lambda facts: revenue.payment_attribution(facts, facts),
    "product revenue": revenue.product_revenue,
    "top fans": gifting.top_fans,
    "shared addresses": gifting.shared_ip_gifting,
    "bursts": comments.comment_bursts,
    "live audience": live.live_audience,
    "next pages": traffic.page_next_steps,
    "current profiles": current_profiles,
    "profile history": profile_history,
}


def test_skew_check_detects_naive_window_by_account(facts):
    ranked_df = facts.select(
        "*", F.rank().over(Window.partitionBy("uuid").orderBy("money"))
    )
    assert max_partition_share(ranked_df) > 1 / 3


@pytest.mark.parametrize("name", REPORTS)
def test_shuffle_partitions_stay_below_twice_the_mean_size(facts, name):
    assert max_partition_share(REPORTS[name](facts)) < 2 / 8


def pairs(facts, **columns):
    """Return unit-weight pairs with a skewed first column (one value in a third of rows) and a high-cardinality second."""
    first, second = columns
    return facts.selectExpr(
        f"{columns[first]} AS {first}",
        f"string({columns[second]} % 99991) AS {second}",
        "1 AS weight",
    )


GRAPHS_AND_MODELS = {
    "gift rings": lambda facts: accounts.gift_rings(
        facts.selectExpr("'fan' || pv AS from_uuid", "to_uuid", "total_price").union(
            facts.sparkSession.sql("VALUES ('hot', '1', 1), ('1', 'hot', 1)")
        )
    ),
    "identity clusters": lambda facts: accounts.identity_clusters(
        facts.selectExpr("uuid", "string(pv) AS did"),
        facts.selectExpr("string(money) AS uuid", "did"),
    ),
    "page chances": lambda facts: links.with_transition_probabilities(
        scratch.materialize(pairs(facts, src="ref_url", dst="pv"))
    ),
    "similar streams": lambda facts: similarity.similar_streams(
        pairs(facts, stream="vid", uuid="pv"), min_audience=2
    ),
    "recommendations": lambda facts: recommendations.recommend_streams(
        pairs(facts, stream="vid", uuid="pv").withColumn("date", F.lit(20160801)),
        20160801,
        count=2,
    ),
    "bot signals": lambda facts: bots.account_signals(
        EngagementFacts(*[facts.withColumn("uuid", F.col("pv").cast("string"))] * 4)
    ),
    "host scorecard": lambda facts: live.host_scorecard(
        facts,
        facts,
        facts.sparkSession.range(50_000).selectExpr(
            "id", "'user' AS kind", "string(id) AS uid", "uid AS display_name"
        ),
    ),
}


@pytest.fixture
def stored_steps(spark, large_table_plans, monkeypatch):
    """Capture each materialized DataFrame and lower size thresholds so Spark splits partitions as it would at scale."""
    materialized_dfs = []
    write_and_read = scratch._write_and_read
    monkeypatch.setattr(
        scratch,
        "_write_and_read",
        lambda df, path: materialized_dfs.append(df) or write_and_read(df, path),
    )
    size_conf_keys = (
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    settings = {
        **dict.fromkeys(size_conf_keys, "16k"),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    settings |= {
        "spark.sql.files.maxRecordsPerFile": "5000",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield materialized_dfs
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("name", GRAPHS_AND_MODELS)
def test_graph_and_model_joins_are_balanced_or_split_by_aqe(facts, stored_steps, name):
    result_df = GRAPHS_AND_MODELS[name](facts.repartition(16))
    for df in [*stored_steps, result_df]:
        shares = [
            max(sizes) / sum(sizes)
            for sizes in measure_task_read_sizes(df)
            if sum(sizes) > ROW_COUNT
        ]
        assert max(shares, default=0) < 2 / 8, df.columns
