"""Directed edges, partitioned and cached for repeated joins in iterative algorithms."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.functions.numbers import clamp_non_negative, sum_or_zero
from houselights.scratch import materialize
from houselights.session import cached

# Minimum number of edges that justifies a separate partition. A node with a higher out-degree is a hub.
EDGES_PER_SHARD = 100_000


@dataclass(frozen=True)
class ShardedEdges:
    """Edges from ``src`` to ``dst``, partitioned by ``src`` and a ``shard`` salt that is 0 for non-hub nodes."""

    rows: DataFrame
    hubs: Sequence[int]
    shards: int

    def leaving(self, nodes: DataFrame) -> DataFrame:
        """Join each ``node`` and its other columns to its outgoing edges, without shuffling the edges."""
        last_shard = F.when(F.col("node").isin(*self.hubs), self.shards - 1).otherwise(
            0
        )
        salted_nodes = (
            nodes.withColumn("shard", F.explode(F.sequence(F.lit(0), last_shard)))
            if self.hubs
            else nodes
        )
        # The edges are already sorted, so a sort-merge join costs no more than broadcasting the nodes every iteration.
        return self.rows.join(
            salted_nodes.withColumnRenamed("node", "src").hint("merge"),
            _join_keys(self.hubs),
        )

    def pass_on(self, amounts: DataFrame) -> DataFrame:
        """Propagate ``amount`` along outgoing edges, weighted by ``chance``, and sum it per destination ``node``."""
        contributions = self.leaving(amounts).selectExpr(
            "dst AS node", "amount * chance AS amount"
        )
        return contributions.groupBy("node").agg(F.sum("amount").alias("amount"))


def _join_keys(hubs: Sequence[int]) -> list[str]:
    return ["src", "shard"] if hubs else ["src"]


@contextmanager
def sharded_links(
    links: DataFrame, hub_degree: int = EDGES_PER_SHARD
) -> Iterator[ShardedEdges]:
    """Partition and cache edges for the duration of the context, salting hub edges across all partitions.

    The number of hubs is capped at the partition count, since no more nodes than that can each exceed the average
    partition size.
    """
    spark = links.sparkSession
    degrees = links.groupBy("src").agg(F.count("*").alias("degree"))
    edge_count, max_degree = degrees.agg(
        sum_or_zero("degree"), clamp_non_negative(F.max("degree"))
    ).first()
    target_shards = max(
        spark.sparkContext.defaultParallelism, edge_count // EDGES_PER_SHARD
    )
    num_shards = min(target_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    hubs = []
    if max_degree > hub_degree:
        hubs = [
            hub.src
            for hub in degrees.filter(F.col("degree") > hub_degree)
            .orderBy(F.desc("degree"))
            .take(num_shards)
        ]
        shard = F.when(
            F.col("src").isin(*hubs), F.pmod(F.hash("dst"), F.lit(num_shards))
        ).otherwise(0)
        links = links.withColumn("shard", shard)
    join_keys = _join_keys(hubs)
    with cached(
        links.repartition(num_shards, *join_keys).sortWithinPartitions(*join_keys)
    ) as cached_edges:
        yield ShardedEdges(cached_edges, hubs, num_shards)


def reverse_edges(links: DataFrame) -> DataFrame:
    """Swap the ``src`` and ``dst`` of each edge."""
    return links.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def with_transition_probabilities(links: DataFrame) -> DataFrame:
    """Replace each edge's ``weight`` with ``chance``, its random-walk transition probability from ``src``."""
    totals = materialize(links.groupBy("src").agg(F.sum("weight").alias("total")))
    return links.join(totals, "src").selectExpr(
        "src", "dst", "weight / total AS chance"
    )
