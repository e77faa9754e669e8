"""Weighted PageRank with a guaranteed error bound for each score.

Scores are proportional to the solution of ``x = 1 + damping * (x propagated along the edges)``, which needs no special
handling for dangling nodes. A node's *residual* is the right-hand side of that equation minus its current score. If no
residual exceeds ``e`` in magnitude, the relative error of every score is at most ``e``.

Each cycle propagates the residual for several passes. Fixed-point iteration would add every pass to the scores. Adding
the linear combination of passes that minimizes the residual (restarted GMRES) takes about half as many cycles.
"""

from __future__ import annotations

import itertools
import math
import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.functions.numbers import sum_or_zero
from houselights.graphs.links import (
    ShardedEdges,
    sharded_links,
    with_transition_probabilities,
)
from houselights.graphs.numbering import index_graph
from houselights.operators.sets import union_by_name
from houselights.scratch import ScratchWorkspace, materialize

PASSES_PER_CYCLE = 12
PASS_COLUMNS = tuple(f"pass_{n}" for n in range(PASSES_PER_CYCLE + 1))


def _propagate_residual(sharded_edges: ShardedEdges, state: DataFrame) -> DataFrame:
    """Return each node's ``score`` and, as ``pass_n``, the residual it receives in the n-th propagation pass."""
    amounts = state.selectExpr("node", "residual AS amount")
    pass_dfs = [state.selectExpr("node", "score", f"residual AS {PASS_COLUMNS[0]}")]
    with ScratchWorkspace(state.sparkSession, "passes") as workspace:
        for name in PASS_COLUMNS[1:]:
            amounts = workspace.store(sharded_edges.pass_on(amounts))
            pass_dfs.append(amounts.withColumnRenamed("amount", name))
        agg_exprs = (sum_or_zero(name).alias(name) for name in ("score", *PASS_COLUMNS))
        return materialize(union_by_name(*pass_dfs).groupBy("node").agg(*agg_exprs))


def _weighted_sum(weights: np.ndarray, terms: Sequence[str]) -> Column:
    return reduce(
        operator.add,
        (float(weight) * F.expr(term) for weight, term in zip(weights, terms)),
    )


def _solve_least_squares(df: DataFrame, terms: list[str], target: str) -> np.ndarray:
    """Fit least-squares weights of ``terms`` against ``target``. Only the Gram matrix is collected to the driver."""
    columns = [*terms, target]
    upper_indices = np.triu_indices(len(columns))
    gram_matrix = np.zeros((len(columns), len(columns)))
    dot_products = df.selectExpr(
        *(f"sum({columns[i]} * {columns[j]})" for i, j in zip(*upper_indices))
    ).first()
    gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = tuple(dot_products)
    return np.linalg.lstsq(gram_matrix[:-1, :-1], gram_matrix[:-1, -1], rcond=1e-14)[0]


def _run_cycle(
    sharded_edges: ShardedEdges, state: DataFrame, extrapolate: bool
) -> DataFrame:
    """Add the residual passes to the scores, using least-squares weights if ``extrapolate`` is set, else unit weights."""
    passes = _propagate_residual(sharded_edges, state)
    residual_deltas = [
        f"({current_col} - {next_col})"
        for current_col, next_col in itertools.pairwise(PASS_COLUMNS)
    ]
    weights = (
        _solve_least_squares(passes, residual_deltas, PASS_COLUMNS[0])
        if extrapolate
        else np.ones(PASSES_PER_CYCLE)
    )
    return passes.select(
        "node",
        (F.col("score") + _weighted_sum(weights, PASS_COLUMNS)).alias("score"),
        (F.col(PASS_COLUMNS[0]) - _weighted_sum(weights, residual_deltas)).alias(
            "residual"
        ),
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node`` with a relative error of at most ``tolerance``."""
    graph = index_graph(edges)
    state = graph.nodes.selectExpr("node", "0D AS score", "1D AS residual")
    if state.isEmpty():
        return graph.named(state.drop("residual"))
    damped_edges = with_transition_probabilities(graph.links).withColumn(
        "chance", damping * F.col("chance")
    )
    best_residual, extrapolate = math.inf, True
    with sharded_links(damped_edges) as sharded_edges:
        while True:
            state = _run_cycle(sharded_edges, state, extrapolate)
            residual, total_score = state.agg(
                F.max(F.abs("residual")), F.sum("score")
            ).first()
            # Normalizing by the total score can double the error.
            if residual <= tolerance / (2 + tolerance):
                return graph.named(
                    state.select("node", (F.col("score") / total_score).alias("score"))
                )
            # Fixed-point iteration always converges, so fall back to it whenever a cycle fails to halve the residual.
            best_residual, extrapolate = (
                min(best_residual, residual),
                residual <= best_residual / 2,
            )
