"""Tests that the projection forest finds the same links as an all-pairs comparison, with no false positives."""

import numpy as np
import pytest

from houselights.llm import vector_codes
from houselights.llm.projection_forest import ProjectionForest
from houselights.scratch import ScratchWorkspace
from houselights.shipping import ship_package
from tests.llm import corpora
from tests.llm.corpora import documents, sort_rows

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    vectors, noise = normalize_vectors(vectors), rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def components(spark, vectors, forest):
    return sort_rows(
        forest.components(
            documents(spark, enumerate(vectors.tolist()), SCHEMA)
        ).collect()
    )


def test_dense_cluster_with_duplicates_matches_brute_force(spark, large_table_plans):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((500, 32))
    cluster = make_vectors_at_cosine(np.tile(base[0], (300, 1)), 0.99, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base,
                cluster,
                cluster[:20],
                3 * make_vectors_at_cosine(base[:80], 0.97, rng),
            ]
        )
    )
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    n_links, component_ids = corpora.brute_force_components(
        len(vectors), lambda a, b: adjacency[a, b]
    )
    expected = [
        (n, n_links[n], component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]
    assert components(spark, vectors, ProjectionForest(leaf_size=24)) == expected


def test_recall_at_threshold_with_deep_trees_and_anisotropic_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((2000, 64)) + 1
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(base[:1000], 0.9501, rng),
            make_vectors_at_cosine(base[1000:], 0.9499, rng),
        ]
    )
    true_links = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ).sum(axis=1) - 1
    detected_links = np.array(
        [row[1] for row in components(spark, vectors, ProjectionForest(leaf_size=16))]
    )
    assert (
        detected_links <= true_links
    ).all() and detected_links.sum() >= 0.99 * true_links.sum() >= 1980


def test_nonzero_mean_adds_little_cost_and_preserves_recall(spark):
    rng = np.random.default_rng(2)
    forest = ProjectionForest(leaf_size=32)
    costs = []
    for shift in (0, 2):
        base = rng.standard_normal((3500, 64)) + shift
        vectors = np.vstack([base, make_vectors_at_cosine(base[:500], 0.9501, rng)])
        with ScratchWorkspace(spark, "test") as workspace:
            ship_package(spark)
            nodes = workspace.store(
                documents(
                    spark,
                    enumerate(vectors.tolist()),
                    "node long, embedding array<double>",
                )
            )
            leaves = forest._leaves(nodes, forest._frames(nodes), workspace)
            costs.append(np.array(leaves.selectExpr("count(*)", "sum(size)").first()))
    assert (costs[1] < 1.5 * costs[0]).all()
    assert (
        np.mean(
            [
                row[2] == row[0] - 3500
                for row in components(spark, vectors, forest)[3500:]
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize("dimension", [1, 2, 5, 64, 1001])
@pytest.mark.parametrize("length", [0, 1e-9, 0.01, 1, 2])
def test_vector_code_filter_has_no_false_negatives(dimension, length):
    points = length * normalize_vectors(
        np.random.default_rng(dimension).standard_cauchy((60, dimension))
    )
    balls = vector_codes.BoundingBalls.decode(vector_codes.encode(points))
    assert (
        np.linalg.norm(points - balls.centres[:, :dimension], axis=1) <= balls.radii
    ).all()
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    assert all(
        balls.may_lie_within(balls, limit)[distances <= limit].all()
        for limit in distances[0]
    )


@pytest.mark.parametrize("shift", [0, 2])
def test_candidate_filter_keeps_near_duplicates_with_few_false_positives(spark, shift):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((1500, 64)) + shift
    vectors = np.vstack([make_vectors_at_cosine(base[:50], 0.99, rng), base])
    with ScratchWorkspace(spark, "test") as workspace:
        ship_package(spark)
        nodes = workspace.store(
            documents(
                spark, enumerate(vectors.tolist()), "node long, embedding array<double>"
            )
        )
        candidates = {
            row.node
            for row in ProjectionForest(leaf_size=128)
            ._suspects(nodes, workspace)
            .collect()
        }
    assert candidates >= set(range(100)) and len(candidates) < 130


def test_cosine_threshold_is_inclusive(spark):
    # The second vector has norm 20, giving a cosine of exactly 0.95 with the first. The third's norm is slightly larger.
    vectors = np.array(
        [[1.0, 0, 0, 0, 0], [19, 6, 1, 1, 1], [19, -6, -1, -1, -1.000001]]
    )
    assert components(spark, vectors, ProjectionForest()) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_handles_edge_case_vectors_ids_and_clashing_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [(20 + n, vector) for n, vector in enumerate(invalid_vectors)] + [
        (1, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (None, [1.0, 0.01]),
        (3, [1.0, 0.0, 0.0]),
        (4, [-1.0, 0.0]),
        (5, [0.0, 1.0]),
        (5, [0.0, 1.0]),
        (None, None),
    ]
    result_df = ProjectionForest().components(
        corpora.with_clashing_columns(documents(spark, rows, SCHEMA))
    )
    assert sort_rows(result_df.collect()) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
        (5, 1, 5, False),
        (5, 1, 5, True),
        *((20 + n, 0, 20 + n, True) for n in range(len(invalid_vectors))),
        (None, 0, None, True),
        (None, 2, 1, False),
    ]


def test_handles_empty_input(spark):
    result_df = ProjectionForest().components(documents(spark, [], SCHEMA))
    assert (result_df.columns, result_df.count()) == (
        ["vec_id", "n_links", "component_id", "kept"],
        0,
    )
