"""Exact Jaccard similarity join on live stream audiences, using prefix filtering to avoid comparing all pairs.

Viewers are sorted by the number of streams they watch, ascending. Two audiences can only reach the threshold if their
prefixes in that order intersect, so accounts that watch everything never generate a candidate pair. They are still
counted when the candidates are verified.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from houselights.functions.numbers import div
from houselights.scratch import materialize

TIERS_PER_BREADTH = 64


def _ceil_share(share: Fraction, count: Column) -> Column:
    """Compute ``ceil(share * count)`` in integer arithmetic."""
    return div(count * share.numerator + (share.denominator - 1), share.denominator)


def _build_memberships(views: DataFrame, min_audience: int) -> DataFrame:
    """Return the distinct viewers of each stream that has at least ``min_audience`` viewers.

    ``breadth`` is the number of such streams a viewer watches. The sort key ``tier`` splits it into hash buckets.
    """
    memberships = materialize(views.select("stream", "uuid").distinct(), "audiences")
    small_streams = (
        memberships.groupBy("stream").count().filter(F.col("count") < min_audience)
    )
    memberships = memberships.join(materialize(small_streams), "stream", "left_anti")
    breadths = materialize(
        memberships.groupBy("uuid").agg(F.count("*").alias("breadth"))
    )
    tier = F.col("breadth") * TIERS_PER_BREADTH + F.pmod(
        F.xxhash64("uuid"), F.lit(TIERS_PER_BREADTH)
    )
    return materialize(
        memberships.join(breadths, "uuid").withColumn("tier", tier), "audiences"
    )


def _aggregate_tiers(memberships: DataFrame) -> DataFrame:
    """Count viewers per stream and tier: in the tier (``viewers``), in higher tiers (``rest``) and in all (``size``)."""
    tier_desc_window = Window.partitionBy("stream").orderBy(F.desc("tier"))
    return (
        memberships.groupBy("stream", "tier")
        .agg(F.count("*").alias("viewers"))
        .withColumn("size", F.sum("viewers").over(Window.partitionBy("stream")))
        .withColumn("rest", F.sum("viewers").over(tier_desc_window) - F.col("viewers"))
    )


def _prefixes(
    memberships: DataFrame, tiers: DataFrame, min_overlap_ratio: Fraction, side: str
) -> DataFrame:
    """Return each stream's prefix: its lowest tiers, until the remaining viewers are fewer than the minimum overlap."""
    min_overlap = _ceil_share(min_overlap_ratio, F.col("size"))
    cutoff_tiers = tiers.filter(
        (F.col("rest") < min_overlap)
        & (F.col("rest") + F.col("viewers") >= min_overlap)
    )
    return (
        memberships.filter("breadth > 1")
        .join(cutoff_tiers.withColumnRenamed("tier", "cutoff"), "stream")
        .filter("tier <= cutoff")
        .select(
            "uuid",
            *(
                F.col(name).alias(f"{name}_{side}")
                for name in ("stream", "size", "cutoff", "rest")
            ),
        )
    )


def similar_streams(
    views: DataFrame, min_jaccard: float = 0.3, min_audience: int = 10
) -> DataFrame:
    """Find all pairs of streams with at least ``min_audience`` viewers each and a similarity >= ``min_jaccard``."""
    threshold = Fraction(str(min_jaccard))
    memberships = _build_memberships(views, min_audience)
    tiers = materialize(_aggregate_tiers(memberships))
    # Stream a is the smaller of the pair, so a larger fraction of its audience must overlap.
    prefixes_a = _prefixes(memberships, tiers, 2 * threshold / (1 + threshold), "a")
    prefixes_b = _prefixes(memberships, tiers, threshold, "b")
    pair_cols = ["stream_a", "stream_b", "size_a", "size_b"]
    min_overlap = _ceil_share(
        threshold / (1 + threshold), F.col("size_a") + F.col("size_b")
    )
    # The prefix join finds all shared viewers up to the lower cutoff, so that stream's `rest` bounds any extra overlap.
    candidates = (
        prefixes_a.join(prefixes_b, "uuid")
        .filter("size_a < size_b OR size_a = size_b AND stream_a < stream_b")
        .filter(F.col("size_a") >= min_overlap)
        .groupBy(
            *pair_cols,
            F.expr("if(cutoff_a <= cutoff_b, rest_a, rest_b)").alias("unseen"),
        )
        .agg(F.count("*").alias("seen"))
        .filter(F.col("seen") + F.col("unseen") >= min_overlap)
    )
    multi_stream_viewers = memberships.filter("breadth > 1")
    overlaps = (
        materialize(candidates.select(pair_cols))
        .join(multi_stream_viewers.selectExpr("stream AS stream_a", "uuid"), "stream_a")
        .join(
            multi_stream_viewers.selectExpr("stream AS stream_b", "uuid"),
            ["stream_b", "uuid"],
            "left_semi",
        )
        .groupBy(pair_cols)
        .agg(F.count("*").alias("shared_viewers"))
    )
    return overlaps.filter(F.col("shared_viewers") >= min_overlap).selectExpr(
        "least(stream_a, stream_b) AS stream_a",
        "greatest(stream_a, stream_b) AS stream_b",
        "shared_viewers",
        "shared_viewers / (size_a + size_b - shared_viewers) AS jaccard",
    )
