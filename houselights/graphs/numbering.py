"""Assign 64-bit integer IDs to graph nodes, making joins, sorts and shuffles several times faster than with names."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.scratch import materialize_concurrently


@dataclass(frozen=True)
class IndexedGraph:
    """Materialized tables of nodes (``node``, ``name``) and distinct edges (``src``, ``dst``, ``weight``)."""

    nodes: DataFrame
    links: DataFrame

    def find(self, name: str) -> int | None:
        """Look up a node's ID by name, or return ``None`` if it does not exist."""
        row = self.nodes.filter(F.col("name") == name).first()
        return row.node if row else None

    def named(self, values: DataFrame) -> DataFrame:
        """Left join ``values`` onto all nodes and replace each ``node`` ID with its name."""
        return (
            self.nodes.join(values, "node", "left")
            .drop("node")
            .withColumnRenamed("name", "node")
        )


def _number(name: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), name)


def index_graph(links: DataFrame) -> IndexedGraph:
    """Replace node names with integer IDs and sum the ``weight`` of duplicate edges.

    IDs are hashes of the names, so edges are mapped without a join. On a hash collision, indexing is retried with
    another seed.
    """
    names = links.select(F.explode(F.array("src", "dst")).alias("name")).distinct()
    for seed in itertools.count():
        nodes = names.withColumn("node", _number("name", seed))
        endpoint_ids = (
            _number(endpoint, seed).alias(endpoint) for endpoint in ("src", "dst")
        )
        aggregated_edges = links.groupBy(*endpoint_ids).agg(
            F.sum("weight").alias("weight")
        )
        graph = IndexedGraph(*materialize_concurrently(nodes, aggregated_edges))
        if graph.nodes.groupBy("node").count().filter("count > 1").isEmpty():
            return graph
