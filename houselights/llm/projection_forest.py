"""Near-duplicate detection for embeddings, using a forest of random-projection spill trees.

Each tree node splits its vectors by its own random hyperplane, and vectors close to the hyperplane go to both
children. Hyperplanes are derived from the node ids, so every task builds the same trees.
Vectors first descend to the depth that a balanced tree would need. Spark then computes the node sizes, and oversized
nodes are split again until they are small enough or stop shrinking, as happens with a cluster of near duplicates.

All pairs within a leaf are compared, and large leaves are divided into tiles that run in different tasks. A vector
belongs to about twenty leaves, so at first only its four-bit quantized code is shuffled (see :mod:`vector_codes`).
The full vector is sent only to leaves where the codes cannot rule out a match, and is verified in double precision.
A pair that shares several leaves is counted only in the first, and a task returns one row per vector, not per pair.

The hyperplanes pass through the centre of the unit vectors, so that a direction common to all vectors does not put
them all on one side. The centre is the only fitted parameter. Centring widens the angle between near duplicates, so
the number of trees is chosen to reach a target recall for pairs exactly at the threshold. For uniformly distributed
vectors, a split separates 4% of the pairs with cosine similarity 0.95. Ten trees then miss about one such pair in
300,000 at depth 8 (130,000 vectors) and one in 100 at depth 24 (8 billion), and far fewer of the more similar pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from houselights.llm import arrays, groups, vector_codes
from houselights.llm.batches import ArrowColumn
from houselights.llm.frames import MAX_ID
from houselights.llm.vector_tiles import batch_by_dimension
from houselights.operators.sets import union_by_name
from houselights.scratch import ScratchWorkspace, materialize
from houselights.shipping import ship_package

# Size of the hyperplane pool that tree nodes select from. Every worker generates the same pool.
_NUM_HYPERPLANES = 1 << 12
# The centre is pulled back from the vectors so that a pair at the threshold keeps at least this cosine after centring.
_MIN_CENTRED_COSINE = 0.75


@lru_cache(maxsize=4)
def _random_normals(seed: int, dimension: int) -> np.ndarray:
    return np.random.default_rng([seed, dimension]).standard_normal(
        (_NUM_HYPERPLANES, dimension), np.float32
    )


def _to_scaled_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert same-dimension vectors to a float64 matrix, scaling each by a power of two so squares cannot overflow."""
    values = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: ArrowColumn) -> np.ndarray:
    scaled = _to_scaled_matrix(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _sum_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batch_by_dimension(batches):
        yield pa.record_batch(
            {
                "count": [len(batch)],
                "sums": [_to_unit_vectors(batch["embedding"]).sum(axis=0)],
            }
        )


def _with_leaf_sizes(members: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
    """Add the ``size`` of each row's ``leaf`` to a materialized DataFrame."""
    return members.join(
        workspace.store(members.groupBy("leaf").agg(F.count("*").alias("size"))), "leaf"
    )


def _join_leaf_vectors(leaves: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return one row per vector and leaf, with the vector's ``earlier_leaves`` in a globally consistent order."""
    leaf_lists = leaves.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("size", "leaf"))).alias("homes")
    )
    members = vectors.join(leaf_lists, "node").select(
        "*", F.posexplode("homes").alias("place", "home")
    )
    earlier_leaves = F.slice("homes.leaf", 1, F.col("place")).alias("earlier_leaves")
    return members.select("node", "copies", "embedding", "home.*", earlier_leaves)


def _tile_block_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the row indices of a tile's two blocks, and whether they are the same block."""
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    return np.flatnonzero(block == low), np.flatnonzero(block == high), low == high


class _ReferenceFrame(NamedTuple):
    """The point that all hyperplanes pass through, and the root mean square distance of the unit vectors from it."""

    centre: np.ndarray
    radius: float


def _encode_vectors(
    frames: dict[int, _ReferenceFrame], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Quantize the unit vectors after centring them, so that no bits are spent on their common component."""
    for batch in batch_by_dimension(batches):
        unit_vectors = _to_unit_vectors(batch["embedding"])
        codes = vector_codes.encode(unit_vectors - frames[unit_vectors.shape[1]].centre)
        yield pa.record_batch({"node": batch["node"], "code": codes})


@dataclass(frozen=True)
class ProjectionForest:
    """Links vectors with cosine similarity of at least ``threshold``. Every link is verified, but a few may be missed.

    ``spill`` is the half-width of the overlap around a hyperplane, in standard deviations of a projection. At 0.1,
    each split sends 8% of the vectors to both children. ``trees`` is a minimum; more are built if ``recall`` needs it.
    """

    threshold: float = 0.95
    trees: int = 10
    spill: float = 0.1
    leaf_size: int = 512
    seed: int = 0
    recall: float = 0.95

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Find connected components, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

        ``component_id`` is the smallest id in the component. An ``embedding`` that is null, empty or all zeros, or
        contains a null or non-finite value, has no links. Embeddings of different dimensions are never linked.
        Duplicate rows link to each other. Exactly one row per component is kept: one with the smallest id, with nulls
        ordered last. Other columns are ignored.
        """
        is_valid = F.forall("embedding", lambda x: F.abs(x) < float("inf")) & F.exists(
            "embedding", lambda x: x != 0
        )
        vec_id = F.col("vec_id").cast("long")
        row_key = F.struct("id_order", "row", "vec_id")
        with ScratchWorkspace(embeddings.sparkSession, "forest") as workspace:
            ship_package(embeddings.sparkSession)
            rows = workspace.store(
                embeddings.select(
                    vec_id.alias("vec_id"),
                    F.coalesce(vec_id, F.lit(MAX_ID)).alias("id_order"),
                    F.monotonically_increasing_id().alias("row"),
                    F.when(
                        is_valid,
                        F.unhex(F.sha2(F.col("embedding").cast("string"), 256)),
                    ).alias("fingerprint"),
                    "embedding",
                )
            )
            nodes = workspace.store(
                rows.filter("fingerprint IS NOT NULL")
                .groupBy("fingerprint")
                .agg(F.min(row_key).alias("first"), F.count("*").alias("copies"))
                .withColumn("node", F.col("first.row"))
            )
            deduplicated = rows.selectExpr("row AS node", "embedding").join(
                nodes.select("node", "copies"), "node"
            )
            vectors = workspace.store(deduplicated)
            tiles = self._tiles(
                _join_leaf_vectors(self._suspects(vectors, workspace), vectors)
            )
            summaries = tiles.applyInArrow(
                lambda tile: self._compare(tile), groups.SUMMARY_SCHEMA
            )
            resolved = groups.resolve_groups(nodes, summaries, workspace).select(
                "fingerprint", "n_links", "leader"
            )
            invalid = rows.filter("fingerprint IS NULL").withColumns(
                {"n_links": F.lit(0).cast("long"), "leader": row_key}
            )
            columns = (
                "vec_id",
                "n_links",
                "leader.vec_id AS component_id",
                "leader.row = row AS kept",
            )
            return materialize(
                rows.join(resolved, "fingerprint")
                .unionByName(invalid)
                .selectExpr(*columns),
                "components",
            )

    def _frames(self, vectors: DataFrame) -> dict[int, _ReferenceFrame]:
        """Fit one reference frame per embedding dimension."""
        sums = vectors.select("embedding").mapInArrow(
            _sum_unit_vectors, "count long, sums array<double>"
        )
        exploded = sums.select(
            "count",
            F.size("sums").alias("dimension"),
            F.posexplode("sums").alias("place", "sum"),
        )
        # Round so that the floating-point summation order does not affect the trees.
        means = (
            exploded.groupBy("dimension", "place")
            .agg(F.round(F.sum("sum") / F.sum("count"), 4))
            .collect()
        )
        frames = {}
        min_radius_sq = min(1.0, (1 - self.threshold) / (1 - _MIN_CENTRED_COSINE))
        for dimension, components in groupby(
            sorted(means), key=lambda row: row.dimension
        ):
            mean = np.array([component for *_, component in components], np.float32)
            mean_norm = max(float(np.linalg.norm(mean)), 1e-9)
            radius_sq = max(1 - mean_norm**2, min_radius_sq, 1e-6)
            centre_offset = math.sqrt(max(0.0, radius_sq - 1 + mean_norm**2))
            frames[dimension] = _ReferenceFrame(
                mean * (1 - centre_offset / mean_norm), math.sqrt(radius_sq)
            )
        return frames

    def _trees_needed(self, n_vectors: int, radius: float) -> int:
        """Estimate the tree count from the probability that a split separates a threshold pair despite the spill."""
        distance = min(math.sqrt(2 * (1 - self.threshold)) / radius, math.sqrt(2))
        parallel, orthogonal = np.abs(
            np.random.default_rng(self.seed).standard_normal((2, 100_000))
        )
        separation_prob = np.mean(
            orthogonal * distance / 2
            > parallel * math.sqrt(1 - distance**2 / 4) + self.spill
        )
        miss_prob = 1 - (1 - separation_prob) ** math.ceil(
            math.log2(max(1, n_vectors / self.leaf_size))
        )
        return max(
            self.trees,
            math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 0,
        )

    def _suspects(self, vectors: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
        """Return the rows of :meth:`_leaves` whose vector has a candidate match in that leaf, with updated sizes."""
        frames = self._frames(vectors)
        codes = vectors.select("node", "embedding").mapInArrow(
            partial(_encode_vectors, frames), "node long, code binary"
        )
        members = (
            self._leaves(vectors, frames, workspace)
            .select("node", "leaf", "size")
            .join(workspace.store(codes), "node")
        )
        candidates = self._tiles(members).applyInArrow(
            lambda tile: self._screen(tile), "node long, leaf long"
        )
        return _with_leaf_sizes(workspace.store(candidates.distinct()), workspace)

    def _leaves(
        self,
        vectors: DataFrame,
        frames: dict[int, _ReferenceFrame],
        workspace: ScratchWorkspace,
    ) -> DataFrame:
        """Assign vectors to leaves, returning one row per ``node`` and ``leaf`` with the ``size`` of that leaf."""
        n_vectors = vectors.count()
        n_trees = self._trees_needed(
            n_vectors, min((frame.radius for frame in frames.values()), default=1.0)
        )
        descend = partial(self._descend, frames)
        root_ids = F.transform(
            F.sequence(F.lit(1), F.lit(n_trees)),
            lambda tree: F.xxhash64(F.lit(self.seed), tree, F.size("embedding")),
        )
        pending = vectors.withColumns(
            {"leaf": F.explode(root_ids), "size": F.lit(n_vectors).cast("long")}
        )
        finished = []
        while True:
            assignments = workspace.store(
                pending.mapInArrow(descend, "node long, leaf long, size_above long")
            )
            with_sizes = workspace.store(_with_leaf_sizes(assignments, workspace))
            needs_split = (F.col("size") > 4 * self.leaf_size) & (
                2 * F.col("size") < F.col("size_above")
            )
            finished.append(with_sizes.filter(~needs_split))
            if with_sizes.filter(needs_split).isEmpty():
                return union_by_name(*finished)
            pending = with_sizes.filter(needs_split).join(vectors, "node")

    def _descend(
        self, frames: dict[int, _ReferenceFrame], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (self._split(members, frames) for members in batch_by_dimension(batches))

    def _split(
        self, members: pa.RecordBatch, frames: dict[int, _ReferenceFrame]
    ) -> pa.RecordBatch:
        """Route vectors down as many levels as balanced splits would need to reduce their nodes to ``leaf_size``."""
        vectors = _to_unit_vectors(members["embedding"])
        sizes = members["size"].to_numpy()
        centre, radius = frames[vectors.shape[1]]
        vectors = ((vectors - centre) / radius).astype(np.float32)
        normals = _random_normals(self.seed, vectors.shape[1])
        depths = np.ceil(np.log2(sizes / self.leaf_size)).astype(int)
        row_idx = np.arange(len(members))
        leaf_ids = members["leaf"].to_numpy().view(np.uint64)
        for depth in range(depths.max()):
            active = depths[row_idx] > depth
            projection = np.einsum(
                "ij,ij->i", vectors[row_idx], normals[leaf_ids % _NUM_HYPERPLANES]
            )
            left = active & (projection < self.spill)
            right = active & (projection >= -self.spill)
            row_idx = np.concatenate([row_idx[~active], row_idx[left], row_idx[right]])
            leaf_ids = np.concatenate(
                [
                    leaf_ids[~active],
                    arrays.mix(leaf_ids[left] + 1),
                    arrays.mix(leaf_ids[right] + 2),
                ]
            )
        assignments = {
            "node": members["node"].take(row_idx),
            "leaf": leaf_ids.view(np.int64),
            "size_above": sizes[row_idx],
        }
        return pa.record_batch(assignments)

    def _tiles(self, members: DataFrame) -> GroupedData:
        """Hash-partition each leaf into blocks and group by block pair, replicating members to their block's tiles."""
        n_blocks = F.ceil(F.col("size") / (2 * self.leaf_size))
        replicated = members.select(
            "*",
            F.pmod(F.xxhash64("node"), n_blocks).alias("block"),
            F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)).alias("partner"),
        )
        tiled = replicated.withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        return tiled.drop("size", "partner").groupBy("leaf", "low", "high")

    def _screen(self, tile: pa.Table) -> pa.Table:
        balls, (rows, columns, same_block) = vector_codes.BoundingBalls.decode(
            tile["code"]
        ), _tile_block_indices(tile)
        is_candidate = balls.take(rows).may_lie_within(
            balls.take(columns), math.sqrt(2 * (1 - self.threshold))
        )
        if same_block:
            np.fill_diagonal(is_candidate, False)
        return tile.select(["node", "leaf"]).take(
            np.union1d(
                rows[is_candidate.any(axis=1)], columns[is_candidate.any(axis=0)]
            )
        )

    def _compare(self, tile: pa.Table) -> pa.Table:
        vectors, (rows, columns, same_block) = _to_scaled_matrix(
            tile["embedding"]
        ), _tile_block_indices(tile)
        norms = np.linalg.norm(vectors, axis=1)
        is_match = (
            vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
            >= self.threshold
        )
        row_idx, col_idx = np.nonzero(np.triu(is_match, 1) if same_block else is_match)
        left, right = rows[row_idx], columns[col_idx]
        is_new_pair = ~groups.lists_overlap(
            tile["earlier_leaves"].combine_chunks(), left, right
        )
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        return pa.table(
            groups.summarise_edges(nodes, copies, left[is_new_pair], right[is_new_pair])
        )
