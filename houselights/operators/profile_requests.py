"""Batch user IDs into signed requests to the profile service."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from houselights.functions import signing
from houselights.functions.numbers import div
from houselights.sources.literals import literal_table
from houselights.sources.profile_service import ClientCredentials

MAX_IDS_PER_REQUEST = 50
BATCHES_PER_BUCKET = 40

REQUEST_SCHEMA = (
    "date int, batch_id bigint, uuids array<string>, sign string, query string"
)


def filter_requestable_users(users: DataFrame) -> DataFrame:
    """Drop users whose ID contains the pipe character, which delimits IDs in a request."""
    return users.filter(~F.col("uuid").contains(signing.ID_SEPARATOR))


def batch_ids(users: DataFrame, batch_size: int = MAX_IDS_PER_REQUEST) -> DataFrame:
    """Group each day's users into sorted ``uuids`` arrays of at most ``batch_size`` IDs.

    ``batch_id`` is unique within a day. Users are hashed into buckets of about forty batches, and each bucket is
    numbered independently. This avoids processing a whole day in one task and leaves at most one partial batch
    per bucket.
    """
    bucket_counts = users.groupBy("date").agg(
        F.ceil(F.count("uuid") / (batch_size * BATCHES_PER_BUCKET)).alias("buckets")
    )
    # Safe to broadcast: there is only one row per day.
    joined_df = users.join(F.broadcast(bucket_counts), "date")
    bucketed_df = joined_df.withColumn(
        "bucket", F.pmod(F.xxhash64("uuid"), F.col("buckets"))
    )
    row_index = (
        F.row_number().over(Window.partitionBy("date", "bucket").orderBy("uuid")) - 1
    )
    return (
        bucketed_df.withColumn(
            "batch_id", div(row_index, batch_size) * F.col("buckets") + F.col("bucket")
        )
        .groupBy("date", "bucket", "batch_id")
        .agg(F.sort_array(F.collect_list("uuid")).alias("uuids"))
        .drop("bucket")
    )


def sign_requests(
    users: DataFrame,
    credentials: ClientCredentials,
    batch_size: int = MAX_IDS_PER_REQUEST,
) -> DataFrame:
    """Batch ``date`` and ``uuid`` rows into one row per request, with its signature ``sign`` and ``query`` string."""
    # Pass the secret as a scalar subquery: a literal would be exposed in query plans and event logs.
    secret = literal_table(
        users.sparkSession, [(credentials.secret,)], "secret string"
    ).scalar()
    params = {"invoker": F.lit(credentials.invoker), "data": F.col("data")}
    return (
        batch_ids(filter_requestable_users(users), batch_size)
        .withColumn(
            "data",
            signing.build_request_data(
                F.col("uuids"), credentials.address, credentials.origin
            ),
        )
        .withColumn("sign", signing.sign_params(params, secret))
        .withColumn(
            "query", signing.build_query_string({**params, "sign": F.col("sign")})
        )
        .drop("data")
    )
