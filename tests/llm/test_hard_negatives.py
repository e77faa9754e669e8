"""Tests for hard negative mining against a brute-force reference that uses arbitrary-precision integers."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from houselights.llm import bit_planes
from houselights.llm.hard_negatives import HardNegativeMiner
from tests.llm.corpora import documents, sort_rows, with_clashing_columns

SCHEMA = "vec_id long, label int, embedding array<double>"


def brute_force_triples(rows, anchor_every):
    items = [
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
    ]
    triples = []
    for anchor in (item for item in items if item[0] % anchor_every == 0):
        candidates = [
            item
            for item in items
            if item is not anchor and len(item[2]) == len(anchor[2])
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor[2], vector)), n, label)
            for n, label, vector in candidates
        )
        for positive_score, positive_id in [
            (-s, n) for s, n, label in ranked if label == anchor[1]
        ][:5]:
            negatives = [
                (n, -s)
                for s, n, label in ranked
                if label != anchor[1]
                and 3 * positive_score <= -10 * s <= 9 * positive_score
            ]
            triples += [
                (anchor[0], positive_id, rank, n, positive_score, s)
                for rank, (n, s) in enumerate(negatives[:10], 1)
            ]
    return sort_rows(triples)


@given(
    st.integers(0, 20), st.integers(0, 28), st.integers(0, 28), st.integers(0, 2**32)
)
def test_lookup_table_inner_products_are_exact(
    dimension, anchor_bits, candidate_bits, seed
):
    rng = np.random.default_rng(seed)
    anchors = rng.integers(
        -(2**anchor_bits), 2**anchor_bits, (3, dimension), endpoint=True
    )
    candidates = (
        rng.integers(-(2**candidate_bits), 2**candidate_bits, (7, dimension))
        >> np.arange(7)[:, None] * 4
    )
    bases, packed, offsets = bit_planes.to_planes(candidates)
    planes = bit_planes.stack_planes(packed, offsets, dimension)
    assert np.array_equal(bit_planes.from_planes(bases, planes, dimension), candidates)
    assert np.array_equal(
        bit_planes.inner_products(anchors, bases, planes), anchors @ candidates.T
    )


@pytest.mark.parametrize(
    "miner", [HardNegativeMiner(), HardNegativeMiner(shard_rows=70, block_rows=16)]
)
def test_tiling_preserves_results_with_label_skew_duplicates_and_tied_scores(
    spark, miner
):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (400, 11)) / 256 + rng.random((400, 11)) / 300
    vectors[::3] = vectors[0]
    labels = np.where(rng.random(400) < 0.4, 0, rng.integers(-2, 60, 400))
    rows = list(zip(rng.permutation(400).tolist(), labels.tolist(), vectors.tolist()))
    expected = brute_force_triples(rows, 10)
    assert len(expected) > 1000
    assert (
        sort_rows(
            miner.mine(
                documents(spark, rows, SCHEMA), F.expr("vec_id % 10 = 0")
            ).collect()
        )
        == expected
    )


def test_score_range_is_inclusive_and_positives_scoring_below_zero_have_no_negatives(
    spark,
):
    scores = {1: 100, 2: 0, 3: -10, 10: 91, 11: 90, 12: 30, 13: 29, 14: 0, 15: -5}
    rows = [
        (0, 0, [1 / 256]),
        *((vec_id, vec_id // 10, [score / 256]) for vec_id, score in scores.items()),
    ]
    triples = HardNegativeMiner().mine(
        documents(spark, rows, SCHEMA), F.expr("vec_id = 0")
    )
    assert sort_rows(triples.collect()) == [
        (0, 1, 1, 11, 100, 90),
        (0, 1, 2, 12, 100, 30),
        (0, 2, 1, 14, 0, 0),
    ]


def test_handles_edge_case_rows_duplicates_and_column_name_collisions(spark):
    valid_rows = [
        (0, 1, [1.0, 0.5]),
        (0, 1, [1.0, 0.5]),
        (1, 2, [0.5, -0.001]),
        (2, 1, [0.0, 0.0]),
        (3, 2, [-0.5, 1.0]),
        (4, 1, [9e6, 0.0]),
        (5, 1, [8e6, 1.0]),
        (6, 2, [7e6, -3.0]),
        (7, 1, []),
        (8, 1, []),
        (9, 2, []),
        (10, 1, [1.0] * 5000),
        (11, 1, [1.0] * 5000),
        (12, 2, [0.5] * 5000),
    ]
    vectors = [
        None,
        [0.5, None],
        [0.5, float("nan")],
        [float("-inf"), 0.0],
        [2e7, 0.0],
        [1e308, 1e308],
    ]
    invalid_rows = [
        (None, 2, [0.5, 0.0]),
        (20, None, [0.5, 0.0]),
        *((21 + n, 1, v) for n, v in enumerate(vectors)),
    ]
    df = with_clashing_columns(documents(spark, valid_rows + invalid_rows, SCHEMA))
    triples = HardNegativeMiner().mine(
        df.selectExpr("*", "0 AS row", "0 AS is_anchor", "0 AS rank"), F.lit(True)
    )
    expected = brute_force_triples(valid_rows, 1)
    assert (
        sort_rows(triples.collect()) == expected
        and max(row[4] for row in expected) > 2**62
    )


def test_empty_input_returns_no_triples(spark):
    triples = HardNegativeMiner().mine(documents(spark, [], SCHEMA), F.lit(True))
    names = (
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )
    assert triples.isEmpty() and triples.dtypes == [
        (name, "int" if name == "rank" else "bigint") for name in names
    ]
