"""Hard negative mining for contrastive training: rows with another label that score just below an anchor's positives.

Vectors are quantised to integers and packed into bit planes once, and only this encoding, a quarter of the original
size, is stored and shuffled. Scores are computed exactly using lookup tables (:mod:`~houselights.llm.bit_planes`).

Rows are grouped by label and split into equal-sized shards, so a large label spans many shards and small labels share
one. Each anchor is first scored against its label's shards to find positives, then against all shards to find the top
negatives within each positive's score range. Each tile emits only its top-k rows rather than all scored pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from houselights.llm import arrays, bit_planes
from houselights.llm.batches import pack, to_values_and_offsets
from houselights.llm.vector_tiles import (
    VALUES_PER_BATCH,
    apply_in_tiles,
    as_matrix,
    top_k_indices,
    is_finite,
    batch_by_dimension,
)
from houselights.operators.planning import broadcast_if_few
from houselights.operators.ranking import top_n_per_key
from houselights.scratch import ScratchWorkspace, materialize
from houselights.shipping import ship_package

# Number of hash buckets for labels, which bounds the size of the bucket offset table.
LABEL_CELLS = 1 << 14
# The inner product of two vectors fits in 64 bits if both squared norms are below this limit.
SQUARED_NORM_LIMIT = 2.0**63 * (1 - 1e-9)

_PACKED_SCHEMA = "vec_id long, label long, is_anchor boolean, dimension long, base long, planes binary"
_MATCH_SCHEMA = "anchor long, range long, vec_id long, score long"


def _unpack_planes(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["base"].to_numpy(), bit_planes.stack_planes(
        *to_values_and_offsets(rows["planes"]), rows["dimension"][0].as_py()
    )


def _score_rows(shard: pa.Table, anchors: pa.Table) -> Iterator[np.ndarray]:
    """Yield each anchor's scores against all rows of the shard."""
    candidates = _unpack_planes(shard)
    dimension = shard["dimension"][0].as_py()
    for chunk in arrays.slice_by_weight(
        np.full(len(anchors), max(len(shard), 32 * dimension)), 2 * VALUES_PER_BATCH
    ):
        yield from bit_planes.inner_products(
            bit_planes.from_planes(*_unpack_planes(anchors[chunk]), dimension),
            *candidates,
        )


def _build_match_table(
    shard: pa.Table, matches: list[tuple[int, int, np.ndarray, np.ndarray]]
) -> pa.Table:
    """Flatten (anchor, range index, shard row indices, scores) tuples into a table with one row per match."""
    anchor_rows, range_indices, indices, scores = zip(*matches)
    counts = [len(top_indices) for top_indices in indices]
    key_cols = {
        "anchor": np.repeat(anchor_rows, counts),
        "range": np.repeat(range_indices, counts),
    }
    return pa.table(
        {
            **key_cols,
            "vec_id": shard["vec_id"].take(np.concatenate(indices)),
            "score": np.concatenate(scores),
        }
    )


@dataclass(frozen=True)
class HardNegativeMiner:
    """Finds each anchor's top ``positives`` same-label rows and, for each, the top ``negatives`` rows of other labels.

    Each component ``x`` is quantised to ``floor(scale * x)``, and a score is the integer inner product with the anchor.
    A negative must score between ``least_percent`` and ``most_percent`` of its positive's score: lower scores provide
    little training signal, and higher ones are likely to be mislabelled.
    """

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    scale: float = 256
    shard_rows: int = 32_768
    block_rows: int = 2048

    def mine(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        """Mine triplets for the anchor rows of a DataFrame with ``vec_id``, an integer ``label`` and ``embedding``.

        Returns ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``, ``positive_score`` and
        ``negative_score``. Ranking is by descending score, with ties broken by the smaller id. A positive with no
        negative in its score range, such as one that scores below zero, produces no rows.

        A row is skipped if its id, label or vector is null, a component is null or non-finite, or its squared norm
        would overflow 64 bits. Zero and empty vectors are included. Vectors may have any dimension, but only those of
        equal dimension are compared. Duplicate rows are kept, so they count as positives for each other. Other columns
        are ignored, and empty input produces an empty result.
        """
        ship_package(embeddings.sparkSession)
        valid = embeddings.filter(
            F.isnotnull("vec_id") & F.isnotnull("label") & is_finite("embedding")
        )
        id_cols = (F.col(name).cast("long").alias(name) for name in ("vec_id", "label"))
        packed = valid.select(
            *id_cols, is_anchor.alias("is_anchor"), "embedding"
        ).mapInArrow(self._pack, _PACKED_SCHEMA)
        with ScratchWorkspace(embeddings.sparkSession, "hard-negatives") as workspace:
            sharded = self._with_shards(
                workspace.store(
                    packed.withColumn("row", F.monotonically_increasing_id())
                ),
                workspace,
            )
            vector_cols = ("row", "label", "dimension", "base", "planes")
            candidates = sharded.select("shard", "vec_id", *vector_cols)
            anchors = workspace.store(sharded.filter("is_anchor"))

            def find_top_k(
                queries: DataFrame,
                shard_range_col: str,
                select_fn,
                k: int,
                *extra_cols: str,
            ) -> DataFrame:
                shard_col = F.explode(
                    F.sequence(f"{shard_range_col}.first", f"{shard_range_col}.last")
                ).alias("shard")
                shard_queries = queries.select(shard_col, *vector_cols, *extra_cols)
                matches = apply_in_tiles(
                    candidates,
                    shard_queries,
                    self.block_rows,
                    select_fn,
                    _MATCH_SCHEMA,
                    workspace,
                )
                return top_n_per_key(
                    matches, ["anchor", "range"], [F.desc("score"), "vec_id"], k, "rank"
                )

            positives = find_top_k(
                anchors, "own_shards", self._pick_positives, self.positives
            )
            positives_agg = F.sort_array(
                F.collect_list(F.struct("rank", "vec_id", "score"))
            ).alias("positives")
            with_positives = workspace.store(
                anchors.join(
                    positives.groupBy(F.col("anchor").alias("row")).agg(positives_agg),
                    "row",
                )
            )
            negatives = find_top_k(
                with_positives,
                "all_shards",
                self._pick_negatives,
                self.negatives,
                "positives",
            )
            pairs = with_positives.selectExpr(
                "row AS anchor",
                "vec_id AS anchor_id",
                "posexplode(positives) AS (range, match)",
            )
            triplets = negatives.join(pairs, ["anchor", "range"]).selectExpr(
                "anchor_id",
                "match.vec_id AS positive_id",
                "rank",
                "vec_id AS negative_id",
                "match.score AS positive_score",
                "score AS negative_score",
            )
            return materialize(triplets, "hard-negatives")

    def _pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_by_dimension(batches):
            with np.errstate(over="ignore"):
                vectors = np.floor(self.scale * as_matrix(batch["embedding"]))
                fits_int64 = np.square(vectors).sum(axis=1) < SQUARED_NORM_LIMIT
            if fits_int64.any():
                bases, planes, offsets = bit_planes.to_planes(
                    vectors[fits_int64].astype(np.int64)
                )
                valid_rows = batch.drop_columns("embedding").filter(fits_int64)
                columns = [
                    *valid_rows.columns,
                    np.full(len(valid_rows), vectors.shape[1]),
                    bases,
                    pack(planes, offsets),
                ]
                yield pa.record_batch(
                    columns, [*valid_rows.schema.names, "dimension", "base", "planes"]
                )

    def _with_shards(self, df: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
        """Add each row's ``shard`` and the ``first``-``last`` ranges ``own_shards`` (its label) and ``all_shards``."""

        def shard_at(position: Column) -> Column:
            return F.shiftleft("dimension", 32) + F.floor(position / self.shard_rows)

        def shard_range(start: Column, count: Column) -> Column:
            return F.struct(
                shard_at(start).alias("first"),
                shard_at(start + count - 1).alias("last"),
            )

        df = df.withColumn("cell", F.pmod(F.xxhash64("label"), F.lit(LABEL_CELLS)))
        start = F.col("start")
        count = F.col("count")
        by_dimension = Window.partitionBy("dimension")
        offset_cols = {
            "start": F.sum(count).over(by_dimension.orderBy("cell")) - count,
            "total": F.sum(count).over(by_dimension),
        }
        bucket_offsets = workspace.store(
            df.groupBy("dimension", "cell").count().withColumns(offset_cols)
        )
        return df.join(
            broadcast_if_few(bucket_offsets), ["dimension", "cell"]
        ).withColumns(
            {
                "shard": shard_at(start + F.pmod(F.xxhash64("row"), count)),
                "own_shards": shard_range(start, count),
                "all_shards": shard_range(F.lit(0), F.col("total")),
            }
        )

    def _pick_positives(self, shard: pa.Table, anchors: pa.Table) -> pa.Table:
        shard, matches = shard.sort_by("vec_id"), []
        row_ids = shard["row"].to_numpy()
        labels = shard["label"].to_numpy()
        for anchor, scores in zip(
            anchors.select(["row", "label"]).to_pylist(), _score_rows(shard, anchors)
        ):
            candidate_indices = np.flatnonzero(
                (labels == anchor["label"]) & (row_ids != anchor["row"])
            )
            top_indices = candidate_indices[
                top_k_indices(scores[candidate_indices], self.positives)
            ]
            matches.append((anchor["row"], 0, top_indices, scores[top_indices]))
        return _build_match_table(shard, matches)

    def _pick_negatives(self, shard: pa.Table, anchors: pa.Table) -> pa.Table:
        shard, matches = shard.sort_by("vec_id"), []
        labels = shard["label"].to_numpy()
        anchor_records = anchors.select(["row", "label", "positives"]).to_pylist()
        for anchor, scores in zip(anchor_records, _score_rows(shard, anchors)):
            label_differs = labels != anchor["label"]
            for range_index, positive in enumerate(anchor["positives"]):
                min_score = -(-self.least_percent * positive["score"] // 100)
                max_score = self.most_percent * positive["score"] // 100
                candidate_indices = np.flatnonzero(
                    label_differs & (scores >= min_score) & (scores <= max_score)
                )
                top_indices = candidate_indices[
                    top_k_indices(scores[candidate_indices], self.negatives)
                ]
                matches.append(
                    (anchor["row"], range_index, top_indices, scores[top_indices])
                )
        return _build_match_table(shard, matches)
