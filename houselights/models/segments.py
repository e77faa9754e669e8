"""K-means segmentation of users by their viewing, commenting, gifting and payment activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.functions.numbers import clamp_non_negative
from houselights.operators.planning import broadcast_if_bounded
from houselights.scratch import materialize
from houselights.sources.tables import SnapshotTable

DIMENSIONS = ("active_days", "vv_num", "barrage_num", "gift_num", "money")
CENTRE_SCHEMA = "segment int, users bigint, " + ", ".join(
    f"{name} double" for name in DIMENSIONS
)

MAX_RESTARTS = 5


def _assign_segments(users: DataFrame, num_segments: int) -> DataFrame:
    """Add each user's ``segment``. Most feature vectors repeat, so fit on distinct points weighted by user count."""
    points = materialize(
        users.groupBy(*DIMENSIONS).agg(F.count("*").alias("users")), "segment-points"
    )
    num_points = points.count()
    if num_points < 2:
        return users.withColumn("segment", F.lit(0))
    k = min(num_segments, num_points)
    features = array_to_vector(F.array(*DIMENSIONS))
    for seed in range(MAX_RESTARTS):
        kmeans = KMeans(
            k=k,
            seed=seed,
            maxIter=100,
            tol=0.002,
            weightCol="users",
            predictionCol="segment",
        )
        model = kmeans.fit(points.withColumn("features", features))
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(users.withColumn("features", features)).drop(
                "features"
            )
    raise RuntimeError(
        f"{MAX_RESTARTS} starts of k-means each left one of {k} segments empty; ask for fewer"
    )


def audience_segments(
    lifetime_totals: DataFrame, centroids: SnapshotTable, num_segments: int = 5
) -> DataFrame:
    """Return each user's ``segment`` and Euclidean ``distance`` from its centroid.

    Also publishes the centroids and segment sizes to ``centroids``. The :data:`DIMENSIONS` are log-transformed with
    ``ln(1 + x)`` so that a few heavy users do not dominate the scale.
    """
    features = (F.log1p(clamp_non_negative(name)).alias(name) for name in DIMENSIONS)
    users = _assign_segments(
        materialize(lifetime_totals.select("uuid", *features), "segment-users"),
        num_segments,
    )
    centroids.publish(
        users.groupBy("segment").agg(
            F.count("*").alias("users"), *(F.avg(d).alias(d) for d in DIMENSIONS)
        )
    )
    means = broadcast_if_bounded(
        centroids.read().select("segment", F.struct(*DIMENSIONS).alias("centre")),
        num_segments,
    )
    distance = F.expr(
        "sqrt("
        + " + ".join(f"pow({name} - centre.{name}, 2)" for name in DIMENSIONS)
        + ")"
    )
    return users.join(means, "segment").select(
        "uuid", "segment", distance.alias("distance")
    )
