"""Tests that compare the permutation index with brute-force nearest neighbour search."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from houselights.llm import queries
from houselights.llm.permutation_index import PermutationIndex, PermutationIndexer
from houselights.llm.permutations import InvertedFile
from tests.llm.corpora import documents, sort_rows, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"
SMALL_INDEXER = PermutationIndexer(
    pivots=256, vector_pivots=16, query_pivots=48, shard_rows=500, trial_neighbours=10
)


def table(spark, vectors):
    return documents(spark, enumerate(np.asarray(vectors).tolist()), SCHEMA)


def compute_recall(result_df, vectors, query_ids, k):
    """Validate the scores and ranking of each query's results, then return the mean recall@k."""
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sort_rows(result_df.collect()):
        assert rank == len(neighbours_by_query[query_id]) + 1 and vec_id != query_id
        assert score == pytest.approx(
            vectors[query_id] @ vectors[vec_id], rel=1e-12, abs=1e-14
        )
        neighbours_by_query[query_id].append((-score, vec_id))
    assert list(neighbours_by_query) == list(query_ids)
    assert all(
        len(set(top_k)) == k and top_k == sorted(top_k)
        for top_k in neighbours_by_query.values()
    )
    hits = 0
    for query_id, top_k in neighbours_by_query.items():
        scores = np.einsum("ij,j->i", vectors, vectors[query_id])
        scores[query_id] = -np.inf
        hits += len(
            {vec_id for _, vec_id in top_k}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / k / len(neighbours_by_query)


def test_inverted_file_computes_footrule_distance_over_all_pivots():
    rng = np.random.default_rng(0)
    rankings = np.array([rng.permutation(30)[:5] for _ in range(40)])
    query = rng.permutation(30)[:9]

    def get_rank(ranking, pivot):
        return list(ranking).index(pivot) if pivot in ranking else len(query)

    expected = [
        sum(abs(get_rank(ranking, p) - get_rank(query, p)) for p in range(30))
        for ranking in rankings
    ]
    assert InvertedFile.of(rankings, 30).footrule(query).tolist() == expected


VECTOR_DISTRIBUTIONS = {
    "evenly spread": lambda noise, rng: noise,
    "common direction": lambda noise, rng: noise
    + 2 * rng.standard_normal(noise.shape[1]),
    "norms of all sizes": lambda noise, rng: noise
    * rng.lognormal(0, 1, (len(noise), 1)),
    "a third copies": lambda noise, rng: np.where(
        np.c_[: len(noise)] % 3, noise, noise[0]
    ),
    "a third near copies": lambda noise, rng: np.where(
        np.c_[: len(noise)] % 3, noise, noise[0] + noise / 50
    ),
}


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_meets_recall_target_without_shard_skew_across_distributions(
    spark, tmp_path, shape
):
    rng = np.random.default_rng(1)
    vectors = VECTOR_DISTRIBUTIONS[shape](rng.standard_normal((3000, 24)), rng)
    vectors_df = table(spark, vectors)
    index = SMALL_INDEXER.build(vectors_df, str(tmp_path))
    result_df = index.search(vectors_df.filter("vec_id % 20 = 0"), k=10, block_rows=60)
    assert compute_recall(result_df, vectors, range(0, 3000, 20), 10) >= 0.9
    shard_sizes = [
        size
        for _, size in index.entries.filter("part = 'vectors'")
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert (
        sum(shard_sizes) == 3000 and max(shard_sizes) < 1.2 * SMALL_INDEXER.shard_rows
    )


def test_reloaded_index_serves_unseen_queries_and_probes_few_shards_on_clustered_data(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    vectors = (
        rng.standard_normal((100, 24))[np.arange(4100) % 100]
        + rng.standard_normal((4100, 24)) / 3
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = table(spark, vectors)
    replace(SMALL_INDEXER, shard_rows=50).build(
        vectors_df.filter("vec_id >= 100"), str(tmp_path)
    )
    index = PermutationIndex.open(spark, str(tmp_path))
    assert (
        compute_recall(
            index.search(vectors_df.filter("vec_id < 100"), k=10),
            vectors,
            range(100),
            10,
        )
        >= 0.9
    )
    probed_pivots = index.layout.pivots.nearest(
        vectors[:100], index.effort(10, 0.96).probes
    )
    assert (
        np.mean([len(index.layout.shards_of(24, pivots)) for pivots in probed_pivots])
        < index.layout.n_shards / 4
    )


def test_measure_recall_matches_brute_force_for_low_recall_search(spark, tmp_path):
    vectors = np.random.default_rng(3).standard_normal((1500, 24))
    vectors_df = table(spark, vectors)
    index = SMALL_INDEXER.build(vectors_df, str(tmp_path))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = index.search(queries_df, k=10, recall=0.3)
    recall_df = index.measure_recall(
        queries_df, result_df, k=10, block_rows=40
    ).selectExpr("sum(hits)", "sum(true_neighbours)")
    hits, true_neighbours = recall_df.first()
    assert 0 < hits < true_neighbours == 750
    assert hits / true_neighbours == pytest.approx(
        compute_recall(result_df, vectors, range(0, 1500, 20), 10)
    )


def test_measure_recall_counts_any_tied_neighbour_as_hit(spark, tmp_path):
    vectors_df = documents(
        spark,
        [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, [2.0, -1.0]), (4, None), (5, [1.0])],
        SCHEMA,
    )
    result_df = documents(
        spark, [(1, 3, 2.0), (2, 1, 2.0)], "query_id long, vec_id long, score double"
    )
    recall_df = (
        PermutationIndexer()
        .build(vectors_df, str(tmp_path))
        .measure_recall(vectors_df, result_df, k=1)
    )
    assert sort_rows(recall_df.collect()) == [(1, 1, 1), (2, 1, 0), (3, 1, 0)]


def test_handles_edge_case_rows_ties_and_duplicates(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    high_dim_vector = [0.0] * 20_000 + [2.0]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (2, [2.0, -5.0]),
        (4, [-1e150, 0.0]),
        (None, [9.0, 0.0]),
        (5, high_dim_vector),
        (6, high_dim_vector),
        (7, [1.0, 1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    df = with_clashing_columns(documents(spark, rows, SCHEMA)).selectExpr(
        "*", "0 AS row", "0 AS lot", "0 AS score"
    )
    result_df = (
        PermutationIndexer()
        .build(df, str(tmp_path))
        .search(df.filter("vec_id NOT IN (3, 4, 6)"), k=5)
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sort_rows(result_df.collect()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1e150),
        *[(2, 1, 1, 2.0)] * 2,
        *[(2, 2, 3, -21.0)] * 2,
        *[(2, 3, 4, -2e150)] * 2,
        (5, 1, 6, 4.0),
    ]


def test_empty_index_or_empty_queries_return_no_rows(spark, tmp_path):
    empty_df = table(spark, [])
    single_row_df = table(spark, [[1.0, 2.0]])
    assert (
        PermutationIndexer()
        .build(empty_df, str(tmp_path / "empty"))
        .search(single_row_df, k=3)
        .isEmpty()
    )
    assert (
        PermutationIndexer()
        .build(single_row_df, str(tmp_path / "one"))
        .search(empty_df, k=3)
        .isEmpty()
    )


def test_rejects_settings_outside_file_format_limits():
    for settings in ({"pivots": 2**16}, {"vector_pivots": 200}, {"shard_rows": 0}):
        with pytest.raises(ValueError):
            PermutationIndexer(**settings)


def test_nearest_embeddings_meets_recall_target_on_sample_data(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in rows])
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, sample_dir),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.9
    )
