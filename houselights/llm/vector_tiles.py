"""Compare queries against vector shards in bounded-size tiles distributed across tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.llm.batches import ArrowColumn
from houselights.operators.planning import broadcast_if_bounded
from houselights.scratch import ScratchWorkspace

VALUES_PER_BATCH = 1 << 20
# With more tiles than this, each task processes several tiles sequentially.
_MAX_TASKS = 100_000


def is_finite(vector: str) -> Column:
    """Return true if the vector has no null, infinite or NaN component, and false or null otherwise."""
    return F.forall(vector, lambda x: F.abs(x) < float("inf"))


def as_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix."""
    values = np.asarray(pc.list_flatten(vectors), np.float64)
    return values.reshape(len(vectors), len(values) // len(vectors))


def batch_by_dimension(
    batches: Iterable[pa.RecordBatch], min_row_width: int = 1
) -> Iterator[pa.RecordBatch]:
    """Yield small batches whose ``embedding`` vectors all have the same dimension.

    When sizing a batch, each row counts as at least ``min_row_width`` values.
    """
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"]).to_numpy()
        for dim in np.unique(dims):
            group, batch_size = batch.filter(dims == dim), max(
                1, VALUES_PER_BATCH // max(int(dim), min_row_width)
            )
            yield from (
                group.slice(start, batch_size)
                for start in range(0, len(group), batch_size)
            )


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, best first, breaking ties by lowest index."""
    if len(scores) > k:
        candidates = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
    return np.argsort(-scores, kind="stable")


def apply_in_tiles(
    vectors: DataFrame,
    probes: DataFrame,
    block_rows: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Compare the vectors in each ``shard`` with the queries that probe it, in blocks of about ``block_rows`` queries.

    Each probe holds the target ``shard`` and its query's unique ``row``. A shard is replicated once per block of its
    queries, so a hot shard produces more tiles rather than larger ones.
    """
    block_counts = workspace.store(
        probes.groupBy("shard").agg(F.ceil(F.count("*") / block_rows).alias("n_blocks"))
    )
    n_shards, n_tiles = block_counts.agg(F.count("*"), F.sum("n_blocks")).first()
    block_counts = broadcast_if_bounded(block_counts, n_shards)

    def group_by_tile(df: DataFrame, block: Column):
        with_block = (
            df.join(block_counts, "shard")
            .select(*df.columns, block)
            .toDF(*df.columns, "block")
        )
        return with_block.repartition(
            min(n_tiles or 1, _MAX_TASKS), "shard", "block"
        ).groupBy("shard", "block")

    all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
    tiles = group_by_tile(vectors, all_blocks).cogroup(
        group_by_tile(probes, F.pmod(F.xxhash64("row"), F.col("n_blocks")))
    )
    return tiles.applyInArrow(
        lambda shard, block: compare(shard, block) if shard and block else pa.table({}),
        schema,
    )
