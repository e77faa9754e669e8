"""Shortest paths and random-walk hitting probabilities over directed edges (``src``, ``dst``, ``weight``)."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.graphs.links import (
    reverse_edges,
    sharded_links,
    with_transition_probabilities,
)
from houselights.graphs.numbering import index_graph
from houselights.scratch import ScratchWorkspace, materialize, new_scratch_folder
from houselights.sources.literals import literal_table


def shortest_path_lengths(edges: DataFrame, start: str) -> DataFrame:
    """Return the minimum hop count (``depth``) from ``start`` to each ``node``, or null if it is unreachable.

    Runs a breadth-first search. Each level writes only its newly visited nodes, as a new partition of the depth table.
    """
    graph = index_graph(edges)
    depths_path = new_scratch_folder(edges.sparkSession, "depths")
    reader = edges.sparkSession.read.schema("node bigint, depth int")
    new_nodes = graph.nodes.filter(F.col("name") == start).select("node")
    with sharded_links(graph.links.drop("weight")) as sharded:
        for depth in itertools.count():
            new_nodes.write.parquet(f"{depths_path}/depth={depth}")
            visited = reader.parquet(depths_path)
            frontier = visited.filter(F.col("depth") == depth).select("node")
            if frontier.isEmpty():
                return graph.named(visited)
            new_nodes = (
                sharded.leaving(frontier)
                .selectExpr("dst AS node")
                .distinct()
                .join(visited, "node", "left_anti")
            )


def reach_probability(edges: DataFrame, target: str, max_steps: int) -> DataFrame:
    """Return the exact ``probability`` that a random walk from each ``node`` hits ``target`` within ``max_steps``.

    Probabilities propagate backward from the target, so each iteration covers all start nodes. The target is absorbing.
    """
    spark = edges.sparkSession
    graph = index_graph(edges)
    target_id = graph.find(target)
    if target_id is None:
        return graph.nodes.selectExpr("name AS node", "0D AS probability")
    self_loop = literal_table(
        spark, [(target_id, target_id, 1.0)], "src bigint, dst bigint, chance double"
    )
    reversed_edges = reverse_edges(
        with_transition_probabilities(graph.links.filter(F.col("src") != target_id))
    ).union(self_loop)
    probabilities = literal_table(
        spark, [(target_id, 1.0)], "node bigint, amount double"
    )
    with sharded_links(reversed_edges) as sharded, ScratchWorkspace(
        spark, "moves"
    ) as workspace:
        for steps_left in reversed(range(max_steps)):
            probabilities = (workspace.store if steps_left else materialize)(
                sharded.pass_on(probabilities)
            )
    return graph.named(probabilities).selectExpr(
        "node", "least(coalesce(amount, 0D), 1D) AS probability"
    )
