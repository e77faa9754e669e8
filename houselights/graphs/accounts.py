"""Detect clusters of accounts that share devices, and rings of accounts that send gifts in cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from houselights.analytics.gifting import gift_pairs
from houselights.functions.numbers import sum_or_zero
from houselights.graphs.components import (
    connected_components,
    strongly_connected_components,
)
from houselights.operators.planning import broadcast_if_few
from houselights.operators.sets import union_by_name
from houselights.scratch import materialize, materialize_concurrently

MAX_PERSONAL_LINKS = 20


def _filter_low_degree_edges(edges: DataFrame, max_degree: int) -> DataFrame:
    """Drop edges with a high-degree endpoint, which indicates a shared placeholder ID such as a kiosk account."""
    hubs = (
        edges.groupBy(endpoint).count().filter(F.col("count") > max_degree)
        for endpoint in ("uuid", "did")
    )
    shared_accounts, shared_devices = map(
        broadcast_if_few, materialize_concurrently(*hubs)
    )
    # Filter devices first: Spark does not split a skewed key in a join whose partitioning the next step would reuse.
    return edges.join(shared_devices, "did", "left_anti").join(
        shared_accounts, "uuid", "left_anti"
    )


def identity_clusters(
    plays: DataFrame, live_views: DataFrame, max_degree: int = MAX_PERSONAL_LINKS
) -> DataFrame:
    """Cluster accounts that are transitively connected by shared devices, such as households or account farms.

    The cluster ID is the minimum account ID. Accounts and devices with over ``max_degree`` edges create no connections.
    """
    account_devices = union_by_name(
        plays.select("uuid", "did"), live_views.select("uuid", "did")
    )
    device_edges = materialize(
        account_devices.filter("uuid != '' AND did != ''").distinct(), "device-links"
    )
    # Link each device's accounts to its minimum account ID. The resulting self-loop counts the device once per cluster.
    min_uuid = F.min("uuid").over(Window.partitionBy("did"))
    account_edges = materialize(
        _filter_low_degree_edges(device_edges, max_degree).select(
            F.col("uuid").alias("src"), min_uuid.alias("dst")
        )
    )
    device_counts = account_edges.filter("src = dst").selectExpr(
        "src AS uuid", "1 AS devices"
    )
    members = materialize(
        union_by_name(device_edges.select("uuid"), device_counts)
        .groupBy("uuid")
        .agg(sum_or_zero("devices").alias("devices"))
        .join(
            connected_components(account_edges).withColumnRenamed("node", "uuid"),
            "uuid",
            "left",
        )
        .withColumn("component", F.coalesce("component", "uuid"))
    )
    clusters = members.groupBy("component").agg(
        F.min("uuid").alias("cluster_id"),
        F.count("*").alias("accounts"),
        F.sum("devices").alias("devices"),
    )
    return (
        members.drop("devices")
        .join(materialize(clusters), "component")
        .drop("component")
    )


def gift_rings(gifts: DataFrame) -> DataFrame:
    """Return accounts in gift rings (strongly connected components), with coins sent and received within the ring."""
    pairs = gift_pairs(gifts).filter("from_uuid != to_uuid")
    edges = materialize(
        pairs.selectExpr("from_uuid AS src", "to_uuid AS dst", "gift_price"),
        "gift-links",
    )
    components = materialize(strongly_connected_components(edges))
    ring_edges = edges.join(components.withColumnRenamed("node", "src"), "src").join(
        components.withColumnRenamed("node", "dst"), ["dst", "component"]
    )
    members = materialize(
        ring_edges.selectExpr(
            "component",
            "stack(2, src, gift_price, 0L, dst, 0L, gift_price) AS (uuid, sent, received)",
        )
        .groupBy("component", "uuid")
        .agg(
            F.sum("sent").alias("sent_inside"),
            F.sum("received").alias("received_inside"),
        )
    )
    rings = members.groupBy("component").agg(
        F.min("uuid").alias("ring_id"), F.count("*").alias("ring_size")
    )
    joined = members.join(materialize(rings), "component")
    return joined.select(
        "uuid", "ring_id", "ring_size", "sent_inside", "received_inside"
    )
