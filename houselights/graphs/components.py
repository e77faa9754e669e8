"""Connected and strongly connected components.

Every step is an aggregation or a join of two materialized tables, so a giant component is handled by map-side
aggregation or Spark's skew join optimization. Nodes are prioritized by hash, which makes the number of iterations
independent of their IDs.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.graphs.links import reverse_edges
from houselights.operators.sets import union_by_name, union_with_label
from houselights.scratch import materialize, materialize_concurrently

FORWARD, BACKWARD = 0, 1


def _random_priority(node: str, seed: int) -> Column:
    """Return a (hash, node ID) sort key that orders nodes pseudo-randomly."""
    return F.struct(
        F.xxhash64(node, F.lit(seed)).alias("draw"), F.col(node).alias("holder")
    )


def _join_endpoint_column(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join a column of ``nodes`` onto both endpoints of each edge, as ``src_<column>`` and ``dst_<column>``."""
    for endpoint in ("src", "dst"):
        edges = edges.join(
            nodes.selectExpr(f"node AS {endpoint}", f"{column} AS {endpoint}_{column}"),
            endpoint,
        )
    return edges


def _empty_components(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("src AS node", "src AS component").limit(0)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has a neighbor with its ``component`` (a member's ID), ignoring edge direction.

    Uses randomized contraction: each node merges into the minimum-priority node in its neighborhood until no edges
    remain. The graph shrinks by a constant factor per iteration, so a chain of n nodes takes about log n iterations.
    """
    leader_mappings = []
    edges = materialize(edges.filter("src != dst").select("src", "dst"))
    while not edges.isEmpty():
        min_priority = F.least(
            _random_priority("src", len(leader_mappings)),
            _random_priority("dst", len(leader_mappings)),
        )
        candidates = edges.select(
            F.explode(F.array("src", "dst")).alias("node"), min_priority.alias("ticket")
        )
        leaders = materialize(
            candidates.groupBy("node").agg(F.min("ticket")["holder"].alias("leader"))
        )
        leader_mappings.append(leaders)
        endpoint_exprs = (
            "least(src_leader, dst_leader) AS src",
            "greatest(src_leader, dst_leader) AS dst",
        )
        contracted = _join_endpoint_column(edges, leaders, "leader").selectExpr(
            *endpoint_exprs
        )
        edges = materialize(contracted.filter("src != dst").distinct())
    components = _empty_components(edges)
    for leaders in reversed(leader_mappings):
        resolved = leaders.join(
            components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = resolved.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Repeatedly drop the edges of source and sink nodes until an iteration fails to halve the edge count."""
    edge_count = edges.count()
    while edge_count:
        endpoints = (
            edges.selectExpr(expr).distinct() for expr in ("src AS dst", "dst AS src")
        )
        senders, receivers = materialize_concurrently(*endpoints)
        edges = materialize(
            edges.join(receivers, "src", "left_semi").join(senders, "dst", "left_semi")
        )
        previous_count = edge_count
        edge_count = edges.count()
        if 2 * edge_count > previous_count:
            break
    return edges


def _propagate_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Update each node to the minimum ``label`` among itself, its predecessors, its ``jump`` and its label's node.

    ``jump`` points to a distant ancestor. Pointer jumping doubles that distance in each iteration.
    """
    propagation_edges = union_by_name(
        edges,
        labels.selectExpr("way", "label.holder AS src", "node AS dst"),
        labels.selectExpr("way", "jump AS src", "node AS dst", "label AS previous"),
    )
    candidates = propagation_edges.join(
        labels.withColumnRenamed("node", "src"), ["way", "src"]
    )
    min_label = F.least(F.min("label"), F.min("previous"))
    return candidates.groupBy("way", F.col("dst").alias("node")).agg(
        min_label.alias("label"),
        F.min(F.when(F.isnotnull("previous"), F.col("jump"))).alias("jump"),
        (min_label != F.min("previous")).alias("changed"),
    )


def _best_ancestor_and_descendant(edges: DataFrame, seed: int) -> DataFrame:
    """Return the minimum-priority ancestor and descendant of each ``node``, including itself, as ``relatives``."""
    bidirectional_edges = union_with_label(
        "way", {FORWARD: edges, BACKWARD: reverse_edges(edges)}
    )
    self_loops = bidirectional_edges.selectExpr("way", "src", "src AS dst")
    labels = materialize(
        union_by_name(bidirectional_edges, self_loops)
        .groupBy("way", F.col("dst").alias("node"))
        .agg(
            F.min(_random_priority("src", seed)).alias("label"),
            F.coalesce(F.min(F.nullif("src", "dst")), F.min("dst")).alias("jump"),
            F.lit(True).alias("changed"),
        )
    )
    while not labels.filter("changed").isEmpty():
        labels = materialize(_propagate_labels(bidirectional_edges, labels))
    ancestor, descendant = (
        F.max(F.when(F.col("way") == direction, F.col("label.holder")))
        for direction in (FORWARD, BACKWARD)
    )
    relatives = F.struct(ancestor.alias("ancestor"), descendant.alias("descendant"))
    return labels.groupBy("node").agg(relatives.alias("relatives"))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a cycle with a ``component`` shared by all mutually reachable nodes.

    If a node's minimum-priority ancestor and descendant are the same node, it belongs to that node's component. Nodes
    with different (ancestor, descendant) pairs cannot share a component, so the edges between them are removed and
    the remaining graph is processed again. Some nodes that are not on a cycle may be returned as singleton components.
    """
    components = _empty_components(edges)
    for seed in itertools.count():
        edges = _trim_sources_and_sinks(edges.select("src", "dst"))
        if edges.isEmpty():
            return components
        nodes = _best_ancestor_and_descendant(edges, seed)
        resolved = nodes.filter("relatives.ancestor = relatives.descendant")
        components = components.union(resolved.select("node", "relatives.ancestor"))
        unresolved = nodes.filter("relatives.ancestor != relatives.descendant")
        edges = materialize(
            _join_endpoint_column(edges, unresolved, "relatives").filter(
                "src_relatives = dst_relatives"
            )
        )
