"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is represented by an ordered list of its nearest pivots and added to each of those pivots' posting lists. A
query reads the posting lists of its own nearest pivots, ranks the vectors by the footrule distance between their pivot
lists and its own, and reranks the top candidates by exact inner product (Amato and Savino, 2008).

The index is partitioned into shards, each with its own inverted file. A shard holds vectors of similar norm, since
pivot lists capture only direction, and covers few *home* pivots (a vector's home is its nearest pivot). A home with
many vectors is split across many shards. A query is routed to the shards of its nearest home pivots.

The number of homes to probe and of candidates to rerank depends on the data, so both are calibrated at build time:
sampled rows (the *trial* queries) are compared with all rows, and the index records the home and footrule ranks of
their true neighbours. Clustered vectors need few shards per query. Uniformly distributed vectors need most of them, as
with any index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.llm import arrays
from houselights.llm.batches import pack, to_values_and_offsets
from houselights.llm.permutations import InvertedFile, Pivots, normalise_vectors
from houselights.llm.vector_tiles import (
    VALUES_PER_BATCH,
    apply_in_tiles,
    as_matrix,
    top_k_indices,
    is_finite,
    batch_by_dimension,
)
from houselights.operators.ranking import top_n_per_key
from houselights.operators.sets import union_with_label
from houselights.scratch import ScratchWorkspace, materialize
from houselights.shipping import ship_package
from houselights.sources.literals import literal_table

_HEADER_SCHEMA = (
    "vector_type string, query_pivots int, shard_rows int, centre array<float>, axes array<array<float>>, "
    "strata array<struct<dimension:int, band:int, offsets:array<long>>>"
)
# The index is a single table partitioned by ``part``: vectors, posting lists and trial (calibration) results.
_ENTRY_SCHEMA = (
    "shard long, vec_id long, embedding {}, member long, pivot long, members binary, positions binary, "
    "trial long, score double, home_rank long, footrule_rank long, part string"
)
_MATCH_SCHEMA = "row long, query_id long, vec_id long, score double"


class SearchParams(NamedTuple):
    """The number of nearest pivots whose shards a query probes, and the number of candidates reranked per shard."""

    probes: int
    candidates: int


def _filter_searchable(df: DataFrame) -> DataFrame:
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite("embedding")
        & F.exists("embedding", lambda x: x != 0)
    )
    return df.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    )


def _norm_bands(vectors: np.ndarray) -> np.ndarray:
    """Bucket vectors by ``round(2 * log2(norm))``. Unit vectors fall in the middle of a band."""
    return np.rint(2 * normalise_vectors(vectors)[1]).astype(np.int64)


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products. Unlike matmul, this sums every row in the same order, so equal vectors tie exactly."""
    return np.nan_to_num(
        np.einsum("ij,j->i", vectors, query),
        copy=False,
        nan=-np.inf,
        posinf=np.inf,
        neginf=-np.inf,
    )


def _count_nearest_pivots(
    pivots: Pivots, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batch_by_dimension(batches, len(pivots)):
        vectors = as_matrix(batch["embedding"])
        dimension = np.full(len(vectors), vectors.shape[1])
        home = pivots.nearest(vectors, 1).ravel()
        yield pa.record_batch(
            {"dimension": dimension, "band": _norm_bands(vectors), "home": home}
        )


@dataclass(frozen=True)
class _ShardLayout:
    """Maps vectors to shards. The size of the layout does not grow with the number of vectors.

    Vectors are range-partitioned into shards by dimension, norm band and home pivot. For each dimension and band,
    ``strata`` holds the start offset of each home pivot in that global ordering.
    """

    pivots: Pivots
    strata: dict[tuple[int, int], np.ndarray]
    shard_rows: int

    @classmethod
    def of(cls, vectors: DataFrame, pivots: Pivots, shard_rows: int) -> _ShardLayout:
        homes = vectors.mapInArrow(
            partial(_count_nearest_pivots, pivots),
            "dimension long, band long, home long",
        )
        sizes: dict[tuple[int, int], np.ndarray] = {}
        for dimension, band, home, count in (
            homes.groupBy(homes.columns).count().collect()
        ):
            sizes.setdefault((dimension, band), np.zeros(len(pivots), np.int64))[
                home
            ] = count
        strata, start = {}, 0
        for stratum in sorted(sizes):
            strata[stratum] = start + arrays.lengths_to_offsets(sizes[stratum])
            start = (strata[stratum][-1] // shard_rows + 1) * shard_rows
        return cls(pivots, strata, shard_rows)

    @property
    def n_shards(self) -> int:
        return (
            1
            + int(max((offsets[-1] for offsets in self.strata.values()), default=0))
            // self.shard_rows
        )

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each vector a ``shard``, using the hash in ``lot`` to pick a slot within its home pivot's range."""
        for batch in batch_by_dimension(batches, len(self.pivots)):
            vectors = as_matrix(batch["embedding"])
            hashes = batch["lot"].to_numpy()
            homes = self.pivots.nearest(vectors, 1).ravel()
            bands = _norm_bands(vectors)
            slots = np.empty(len(batch), np.int64)
            for band in np.unique(bands):
                offsets = self.strata[vectors.shape[1], band]
                mask = bands == band
                slots[mask] = (
                    offsets[homes[mask]]
                    + hashes[mask] % np.maximum(np.diff(offsets), 1)[homes[mask]]
                )
            yield batch.drop_columns("lot").append_column(
                "shard", pa.array(slots // self.shard_rows)
            )

    def shards_of(self, dimension: int, homes: np.ndarray) -> np.ndarray:
        """Return the shards that hold vectors of the given dimension whose home pivot is in ``homes``."""
        homes = np.sort(homes)
        shard_ids = [np.empty(0, np.int64)]
        for offsets in (
            offsets
            for stratum, offsets in self.strata.items()
            if stratum[0] == dimension
        ):
            ends = (
                np.maximum(offsets[homes], offsets[homes + 1] - 1) // self.shard_rows
                + 1
            )
            starts = np.maximum(
                offsets[homes] // self.shard_rows, np.append(0, ends[:-1])
            )
            shard_ids.append(arrays.expand_ranges(starts, ends - starts))
        return np.concatenate(shard_ids)


@dataclass(frozen=True)
class PermutationIndex:
    """A persisted index written by :meth:`PermutationIndexer.build`."""

    entries: DataFrame
    layout: _ShardLayout
    query_pivots: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PermutationIndex:
        ship_package(spark)
        header = spark.read.schema(_HEADER_SCHEMA).parquet(f"{path}/header").first()
        pivots = Pivots(
            np.array(header.centre, np.float32), np.array(header.axes, np.float32)
        )
        strata = {
            (dimension, band): np.array(offsets)
            for dimension, band, offsets in header.strata
        }
        entries = spark.read.schema(_ENTRY_SCHEMA.format(header.vector_type)).parquet(
            f"{path}/entries"
        )
        return cls(
            entries,
            _ShardLayout(pivots, strata, header.shard_rows),
            header.query_pivots,
        )

    def effort(self, k: int, recall: float) -> SearchParams:
        """Return the smallest search parameters that reach the target ``recall`` at ``k`` on the trial queries.

        The allowed misses are split evenly between probing and reranking.
        """
        trial_results = self.entries.filter("part = 'trial'")
        nearest = top_n_per_key(
            trial_results, ["trial"], [F.desc("score"), "vec_id"], k, "rank"
        )
        ranks = np.array(
            nearest.select("home_rank", "footrule_rank", "rank").collect()
            or [(0, 0, k)]
        )
        probes, candidates, _ = (
            np.quantile(ranks, (1 + recall) / 2, axis=0, method="higher") + 1
        )
        # Scale the parameters linearly when k exceeds the number of neighbours recorded per trial query.
        return SearchParams(
            *(
                max(k, int(count * k // ranks[:, 2].max()))
                for count in (probes, candidates)
            )
        )

    def search(
        self, queries: DataFrame, k: int, recall: float = 0.96, block_rows: int = 4096
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        The score is the exact inner product in double precision, with ties broken by the smaller id. A query never
        matches a row with its own ``vec_id`` or a vector of a different dimension. Queries that are invalid for
        indexing return no rows, and duplicate queries return duplicate results. Other columns are ignored.
        """
        return self._search(queries, k, self.effort(k, recall), block_rows)

    def measure_recall(
        self, queries: DataFrame, results: DataFrame, k: int, block_rows: int = 4096
    ) -> DataFrame:
        """Count the ``true_neighbours`` of each ``query_id`` and the ``hits`` among them in the search results.

        Calibration only applies to queries distributed like the indexed rows. This validates any other queries against
        brute force, comparing each with every row in tiles. Neighbours are matched by score, so tied neighbours are
        interchangeable. Queries that share an id are aggregated together, and queries with no neighbours are omitted.
        """
        exhaustive = SearchParams(probes=len(self.layout.pivots), candidates=2**16)
        labelled = union_with_label(
            "side",
            {
                "true": self._search(queries, k, exhaustive, block_rows),
                "found": results,
            },
        )
        counts = (
            F.count_if(F.col("side") == side).alias(f"n_{side}")
            for side in ("true", "found")
        )
        totals = F.sum("n_true").alias("true_neighbours"), F.sum(
            F.least("n_true", "n_found")
        ).alias("hits")
        by_score = (
            labelled.groupBy("query_id", "score").agg(*counts).filter("n_true > 0")
        )
        return by_score.groupBy("query_id").agg(*totals)

    def _search(
        self, queries: DataFrame, k: int, params: SearchParams, block_rows: int
    ) -> DataFrame:
        with ScratchWorkspace(queries.sparkSession, "neighbours") as workspace:
            numbered = workspace.store(
                _filter_searchable(queries).withColumn(
                    "row", F.monotonically_increasing_id()
                )
            )
            route_fn = partial(
                _route_queries, self.layout, self.query_pivots, params.probes
            )
            routed = numbered.mapInArrow(
                route_fn, f"{numbered.schema.toDDL()}, pivots binary, shard long"
            )
            shards = self.entries.filter("part != 'trial'").drop(
                "trial", "score", "home_rank", "footrule_rank", "part"
            )
            search_fn = partial(
                _search_shard, len(self.layout.pivots), params.candidates, k
            )
            matches = apply_in_tiles(
                shards, routed, block_rows, search_fn, _MATCH_SCHEMA, workspace
            )
            nearest = top_n_per_key(
                matches, ["row"], [F.desc("score"), "vec_id"], k, "rank"
            )
            return materialize(
                nearest.select("query_id", "rank", "vec_id", "score"), "neighbours"
            )


def _route_queries(
    layout: _ShardLayout,
    query_pivots: int,
    probes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each query with its pivot list, once per shard that it probes."""
    for batch in batch_by_dimension(batches, max(len(layout.pivots), layout.n_shards)):
        vectors = as_matrix(batch["embedding"])
        nearest = layout.pivots.nearest(vectors, max(query_pivots, probes))
        pivot_lists = nearest[:, :query_pivots].astype(np.uint16)
        with_pivots = batch.append_column(
            "pivots",
            pack(
                pivot_lists.ravel(),
                np.arange(len(pivot_lists) + 1) * pivot_lists.shape[1],
            ),
        )
        probed = [
            layout.shards_of(vectors.shape[1], homes[:probes]) for homes in nearest
        ]
        query_idx = arrays.owners(np.array([len(shards) for shards in probed]))
        shard_ids = np.concatenate(probed)
        for chunk in arrays.slice_by_weight(
            np.full(len(shard_ids), vectors.shape[1] + query_pivots), VALUES_PER_BATCH
        ):
            yield with_pivots.take(query_idx[chunk]).append_column(
                "shard", pa.array(shard_ids[chunk])
            )


def _search_shard(
    n_pivots: int, n_candidates: int, k: int, shard: pa.Table, queries: pa.Table
) -> pa.Table:
    members = shard.filter(shard["member"].is_valid()).sort_by("member")
    postings = shard.filter(shard["pivot"].is_valid()).sort_by("pivot")
    (member_idx, offsets), (positions, _) = to_values_and_offsets(
        postings["members"], np.uint16
    ), to_values_and_offsets(postings["positions"])
    offsets = offsets[
        np.searchsorted(postings["pivot"].to_numpy(), np.arange(n_pivots + 1))
    ]
    inverted_file = InvertedFile(offsets, member_idx, positions, len(members))
    ids = members["vec_id"].to_numpy()
    vectors = as_matrix(members["embedding"])
    query_ids = queries["vec_id"]
    pivot_lists = (
        to_values_and_offsets(queries["pivots"], np.uint16)[0]
        .reshape(len(queries), -1)
        .astype(np.int64)
    )
    neighbour_ids, scores = [], []
    for query_id, query, pivots in zip(
        query_ids.to_numpy(), as_matrix(queries["embedding"]), pivot_lists
    ):
        approx_scores = np.where(
            ids == query_id, -np.inf, -inverted_file.footrule(pivots)
        )
        candidates = np.sort(top_k_indices(approx_scores, n_candidates))
        candidates = candidates[ids[candidates] != query_id]
        exact_scores = _inner_products(vectors[candidates], query)
        top_k = top_k_indices(exact_scores, k)
        neighbour_ids.append(ids[candidates[top_k]])
        scores.append(exact_scores[top_k])
    query_idx = arrays.owners(
        np.array([len(neighbours) for neighbours in neighbour_ids])
    )
    matches = {"vec_id": np.concatenate(neighbour_ids), "score": np.concatenate(scores)}
    return pa.table(
        {
            "row": queries["row"].take(query_idx),
            "query_id": query_ids.take(query_idx),
            **matches,
        }
    )


@dataclass(frozen=True)
class PermutationIndexer:
    """Builds a :class:`PermutationIndex` over all rows.

    Fitting uses only a sample of ``pivots + trial_queries`` rows. Each vector is indexed under its ``vector_pivots``
    nearest pivots, and each query looks up its ``query_pivots`` nearest. Calibration records ``trial_neighbours``
    neighbours per trial query.
    """

    pivots: int = 2048
    vector_pivots: int = 32
    query_pivots: int = 128
    shard_rows: int = 8192
    trial_queries: int = 200
    trial_neighbours: int = 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.vector_pivots <= min(self.query_pivots, 256):
            raise ValueError(
                "vector_pivots must be positive and exceed neither query_pivots nor 256"
            )
        if not (0 < self.pivots < 2**16 and 0 < self.shard_rows <= 2**15):
            raise ValueError(
                "pivots and members are numbered in 16 bits, so pivots < 65536 and shard_rows <= 32768"
            )

    def build(self, embeddings: DataFrame, path: str) -> PermutationIndex:
        """Index rows of ``vec_id`` and ``embedding`` in a new directory. The input is scanned more than once.

        A row is skipped if its id is null, or its vector is null, empty, zero or contains a null or non-finite value.
        Rows are deduplicated on id and vector together, so equal vectors with different ids are all indexed. Vectors
        may differ in dimension. Other columns are ignored, and empty input produces an index that returns no results.
        """
        spark = embeddings.sparkSession
        vectors = _filter_searchable(embeddings)
        ship_package(spark)
        vector_type = vectors.schema["embedding"].dataType.simpleString()
        row_hash = F.col("lot")
        hashed = vectors.withColumn(
            "lot",
            F.shiftrightunsigned(
                F.xxhash64(F.lit(self.seed), "vec_id", "embedding"), 1
            ),
        )
        sample_size = self.pivots + self.trial_queries
        oversampled = hashed.filter(
            row_hash <= 2.0**64 * sample_size / max(1, vectors.count())
        )
        sample = oversampled.orderBy(row_hash).limit(sample_size).toArrow()
        sample_ids = sample["vec_id"].to_pylist()
        sample_vectors = [
            np.asarray(vector.values, np.float64) for vector in sample["embedding"]
        ]
        pivots = Pivots.among(sample_vectors[: self.pivots] or [np.ones(1)])
        layout = _ShardLayout.of(vectors, pivots, self.shard_rows)

        trial_sample = list(zip(sample_ids, sample_vectors))[-self.trial_queries :]
        sharded = hashed.mapInArrow(
            layout.deal, f"vec_id long, embedding {vector_type}, shard long"
        )
        shards = (
            sharded.repartition(layout.n_shards, "shard").distinct().groupBy("shard")
        )
        entries = shards.applyInArrow(
            lambda shard: self._post(pivots, trial_sample, shard),
            _ENTRY_SCHEMA.format(vector_type),
        )
        # Embedding values rarely repeat, so dictionary encoding would only add overhead.
        writer = entries.write.partitionBy("part").option(
            "parquet.enable.dictionary#embedding.list.element", False
        )
        writer.parquet(f"{path}/entries", compression="zstd")

        strata = [
            (*stratum, offsets.tolist()) for stratum, offsets in layout.strata.items()
        ]
        header = (
            vector_type,
            self.query_pivots,
            self.shard_rows,
            pivots.centre.tolist(),
            pivots.axes.tolist(),
            strata,
        )
        literal_table(spark, [header], _HEADER_SCHEMA).write.parquet(f"{path}/header")
        return PermutationIndex.open(spark, path)

    def _post(
        self,
        pivots: Pivots,
        trial_sample: list[tuple[int, np.ndarray]],
        shard: pa.Table,
    ) -> pa.Table:
        """Build the index entries for one shard: its vectors, posting lists and trial results."""
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        vectors = as_matrix(shard["embedding"])
        chunks = arrays.slice_by_weight(
            np.full(len(vectors), len(pivots)), VALUES_PER_BATCH
        )
        pivot_lists = np.vstack(
            [pivots.nearest(vectors[chunk], self.vector_pivots) for chunk in chunks]
        )
        inverted_file = InvertedFile.of(pivot_lists, len(pivots))
        used_pivots = np.flatnonzero(np.diff(inverted_file.offsets))
        offsets = np.append(inverted_file.offsets[used_pivots], pivot_lists.size)
        postings = {
            "members": pack(inverted_file.members, offsets),
            "positions": pack(inverted_file.positions, offsets),
        }

        trial_results = [np.empty((0, 5))]
        for trial_idx, (query_id, query) in enumerate(trial_sample):
            if len(query) == vectors.shape[1]:
                candidates = np.flatnonzero(ids != query_id)
                pivot_order = pivots.nearest(query[None], len(pivots))[0]
                exact_scores = _inner_products(vectors, query)[candidates]
                by_footrule = np.argsort(
                    inverted_file.footrule(pivot_order[: self.query_pivots])[
                        candidates
                    ],
                    kind="stable",
                )
                top_k = top_k_indices(exact_scores, self.trial_neighbours)
                top_k_ranks = (
                    np.argsort(pivot_order)[pivot_lists[candidates[top_k], 0]],
                    np.argsort(by_footrule)[top_k],
                )
                trial_results.append(
                    np.column_stack(
                        [
                            np.full(len(top_k), trial_idx),
                            candidates[top_k],
                            *top_k_ranks,
                            exact_scores[top_k],
                        ]
                    )
                )
        *int_columns, score = np.vstack(trial_results).T
        trial_idx, member_idx, home_rank, footrule_rank = (
            column.astype(np.int64) for column in int_columns
        )
        ranks = {"home_rank": home_rank, "footrule_rank": footrule_rank}

        parts = {
            "vectors": pa.table(
                {
                    "vec_id": ids,
                    "embedding": shard["embedding"],
                    "member": np.arange(len(ids)),
                }
            ),
            "postings": pa.table({"pivot": used_pivots, **postings}),
            "trial": pa.table(
                {"vec_id": ids[member_idx], "trial": trial_idx, "score": score, **ranks}
            ),
        }
        entries = pa.concat_tables(parts.values(), promote_options="default")
        entries = entries.append_column(
            "part", pa.array(np.repeat(list(parts), list(map(len, parts.values()))))
        )
        return entries.add_column(
            0, "shard", pa.repeat(shard["shard"][0], len(entries))
        )
