"""Recommend live streams based on what viewers with similar tastes watch.

Taste groups are learned from the full history by label propagation on the viewer-stream graph, so the data determines
the number of groups. Each group ranks all streams watched by its members. Every step is linear in the size of the
history: there is no self-join of a viewer's streams and no cross join of viewers with streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.operators.planning import broadcast_if_bounded
from houselights.operators.ranking import add_global_row_number, top_n_per_key
from houselights.operators.sets import union_by_name
from houselights.scratch import materialize

RECOMMENDATION_SCHEMA = "uuid string, rec_rank int, stream string, score double"

# Every viewer belongs to this group in addition to their own. No stream has this name, so no other group can either.
GLOBAL_GROUP = ""

# Smoothing term added to audience sizes to down-weight evidence from very few viewers.
SHRINKAGE = 20

# Number of top ranks treated as hot join keys, because nearly every member of a group requests them.
RANKING_HEAD_SIZE = 64


def _weighted_majority_vote(votes: DataFrame, key_col: str) -> DataFrame:
    """Select the ``taste`` with the highest total ``weight`` per key. Integer weights keep ties deterministic."""
    totals = votes.groupBy(key_col, "taste").agg(F.sum("weight").alias("weight"))
    return materialize(
        top_n_per_key(
            totals, [key_col], [F.desc("weight"), "taste"], 1, "place"
        ).select(key_col, "taste")
    )


def assign_taste_groups(history: DataFrame, num_iterations: int = 2) -> DataFrame:
    """Assign each viewer a ``taste`` label, which is the name of a stream, by label propagation.

    Viewers are initialized with their highest-weight stream. In each iteration, streams take the weighted majority
    label of their viewers, and viewers then take that of their streams. Popular streams are down-weighted.
    """
    audience_sizes = materialize(
        history.groupBy("stream").agg(F.count("*").alias("audience"))
    )
    weight = (1e9 * F.log1p("count") / F.sqrt(F.col("audience") + SHRINKAGE)).cast(
        "bigint"
    )
    edges = materialize(
        history.join(audience_sizes, "stream").select(
            "uuid", "stream", weight.alias("weight")
        )
    )
    viewer_labels = _weighted_majority_vote(
        edges.withColumnRenamed("stream", "taste"), "uuid"
    )
    for _ in range(num_iterations):
        stream_labels = _weighted_majority_vote(
            edges.join(viewer_labels, "uuid"), "stream"
        )
        viewer_labels = _weighted_majority_vote(
            edges.join(stream_labels, "stream"), "uuid"
        )
    return viewer_labels


def _rank_streams_by_group(history: DataFrame, members: DataFrame) -> DataFrame:
    """Rank each group's streams (``place``) by the smoothed fraction of members who watched them (``score``)."""
    viewer_counts = (
        history.join(members, "uuid")
        .groupBy("taste", "stream")
        .agg(F.count("*").alias("fans"))
    )
    ranked = materialize(
        add_global_row_number(
            viewer_counts, ["taste", F.desc("fans"), "stream"], "position"
        )
    )
    groups = union_by_name(
        members.select("taste", "uuid"), ranked.select("taste", "position")
    ).groupBy("taste")
    groups = materialize(
        groups.agg(F.count("uuid").alias("members"), F.min("position").alias("first"))
    )
    ranking_exprs = (
        "position - first + 1 AS place",
        f"fans / (members + {SHRINKAGE}) AS score",
    )
    return materialize(
        ranked.join(groups, "taste").selectExpr("taste", "stream", *ranking_exprs)
    )


def _generate_candidates(members: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the top ``depth`` streams from each of a viewer's groups.

    The top ranks are hot keys requested by all members of a group, so they are broadcast if small enough. Otherwise,
    joining on group and rank limits skew by spreading even the global group over one key per candidate rank.
    """
    requests = members.select(
        "uuid",
        "taste",
        F.explode(F.sequence(F.lit(1).cast("bigint"), "depth")).alias("place"),
    )
    in_head = F.col("place") <= RANKING_HEAD_SIZE
    top_ranks = broadcast_if_bounded(
        rankings.filter(in_head), rankings.filter(in_head).count()
    )
    join_keys = ["taste", "place"]
    return union_by_name(
        requests.filter(in_head).join(top_ranks, join_keys),
        requests.filter(~in_head).join(rankings.filter(~in_head), join_keys),
    )


def recommend_streams(views: DataFrame, cutoff: int, count: int = 10) -> DataFrame:
    """Recommend the top ``count`` unwatched streams to each viewer, using only views up to the cutoff date.

    A stream's score is the smoothed fraction of the viewer's taste group or of all viewers who watched it, whichever
    is higher. Both rankings are read to a depth of the viewer's history size plus ``count``, which always includes
    the top unwatched streams.
    """
    history = materialize(
        views.filter(F.col("date") <= cutoff).groupBy("uuid", "stream").count(),
        "viewing-history",
    )
    depths = history.groupBy("uuid").agg((F.count("*") + count).alias("depth"))
    both_groups = F.explode(F.array("taste", F.lit(GLOBAL_GROUP)))
    members = materialize(
        assign_taste_groups(history)
        .join(depths, "uuid")
        .withColumn("taste", both_groups)
    )
    candidates = union_by_name(
        _generate_candidates(members, _rank_streams_by_group(history, members)),
        history.selectExpr("uuid", "stream", "true AS watched"),
    )
    scored = candidates.groupBy("uuid", "stream").agg(
        F.max("score").alias("score"), F.count("watched").alias("watched")
    )
    top_streams = top_n_per_key(
        scored.filter("watched = 0"),
        ["uuid"],
        [F.desc("score"), "stream"],
        count,
        "rec_rank",
    )
    return top_streams.select("uuid", "rec_rank", "stream", "score")
