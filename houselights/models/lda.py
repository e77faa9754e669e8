"""Latent Dirichlet allocation for long documents, using online variational Bayes (Hoffman, Blei and Bach, 2010).

Each document is a row with two arrays: ``slots`` (distinct term indices) and ``uses`` (their positive weights). Each
pass is one Spark job: tasks infer the topics of their documents, and Spark sums the statistics by term index. The
driver holds only the model, a term-topic matrix.

Priors, learning rate, tolerance and sampling match ``pyspark.ml.clustering.LDA``, so the same seed gives the same
model up to floating-point error. That estimator is slow on long documents: it scans all their entries in each of
thousands of iterations, repeats inference each time a document is sampled, and shuffles a full model per partition in
every pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from houselights.shipping import ship_package

Entries = list[tuple[np.ndarray, np.ndarray]]

# A document has converged once the mean absolute change in its topic counts is at most this value.
TOLERANCE = 1e-3

# The learning rate of the n-th pass is (1 + n) ** -LEARNING_DECAY.
LEARNING_DECAY = 0.51

# The seed that Spark's fitted LDA model uses for inference, regardless of the training seed.
INFERENCE_SEED = 1421925485

# Inference is vectorized over blocks of documents with about this many entries, which fit in the CPU cache.
BLOCK_ENTRIES = 16_384

# Maximum relative drift in a slow document's term probabilities before its entries are rescanned.
MAX_DRIFT = 1e-3

# A document is slow to converge if it has at least SLOW_ENTRIES entries and the relative change per iteration of
# every term probability is below SLOW_DRIFT.
SLOW_ENTRIES, SLOW_DRIFT = 256, 3e-4

# Number of iterations between checks for slow documents.
CHECK_INTERVAL = 30

# Target entries per task. Each task emits statistics as large as the model, so it needs enough input to amortize that.
TASK_ENTRIES = 2_000_000


@dataclass(frozen=True)
class TopicModel:
    """An LDA model: the term-topic matrix ``slot_weights`` (one column per topic) and the document-topic ``prior``."""

    slot_weights: np.ndarray
    prior: np.ndarray

    def affinities(self) -> np.ndarray:
        """Return exp(E[log beta]), the geometric mean of each term's probability under each topic."""
        return np.exp(
            _digamma(self.slot_weights) - _digamma(self.slot_weights.sum(axis=0))
        )


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma using the asymptotic series at x + 10 and the recurrence relation back to x."""
    shifted = x + 10.0
    f = 1 / (shifted * shifted)
    series = f * (1 / 12 - f * (1 / 120 - f * (1 / 252 - f * (1 / 240 - f / 132))))
    return (
        np.log(shifted)
        - 0.5 / shifted
        - series
        - (1 / np.add.outer(np.arange(10.0), x)).sum(axis=0)
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of digamma by complex-step differentiation, which avoids cancellation error."""
    return _digamma(x + 1e-30j).imag / 1e-30


def _dirichlet_expectation(counts: np.ndarray) -> np.ndarray:
    """Compute E[log theta] for theta ~ Dirichlet(counts), along the last axis."""
    return _digamma(counts) - _digamma(counts.sum(axis=-1, keepdims=True))


def _random_initial_values(
    spark: SparkSession, seeds: Iterable[int], size: int
) -> np.ndarray:
    """Sample one row of gamma-distributed values near 1 per 64-bit seed, using the same RNG as Spark's estimator."""
    jvm = spark._jvm
    distributions = spark._jvm.breeze.stats.distributions
    gamma = distributions.Gamma
    rand_basis = distributions.RandBasis
    mersenne_twister = jvm.org.apache.commons.math3.random.MersenneTwister
    seed_array = spark._sc._gateway.new_array(jvm.int, 2)

    def sample_row(seed: int) -> list[str]:
        seed_array[0], seed_array[1] = np.array([seed], ">i8").view(">i4").tolist()
        return (
            gamma(100.0, 0.01, rand_basis(mersenne_twister(seed_array)))
            .sample(size)
            .mkString(" ")
            .split()
        )

    return np.array([sample_row(seed) for seed in seeds], float)


def _has_moved(before: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.abs(counts - before).sum(axis=1) > TOLERANCE * counts.shape[1]


def _settle(
    exp_elog_beta: np.ndarray,
    term_weights: np.ndarray,
    prior: np.ndarray,
    start: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the E-step on a block of documents. Return their topic counts and a mask of slow, unconverged documents."""
    final_counts = np.empty_like(start)
    is_slow = np.zeros(len(term_weights), bool)
    rows, active, iteration = (
        np.arange(len(term_weights)),
        np.ones(len(term_weights), bool),
        0,
    )
    digamma_totals = _digamma(term_weights.sum(axis=1, keepdims=True) + prior.sum())
    counts = start
    exp_elog_theta = np.exp(_dirichlet_expectation(start))
    while len(rows):
        term_probs = (exp_elog_theta[:, None] @ exp_elog_beta)[:, 0] + 1e-100
        prev_counts = counts
        counts = (
            exp_elog_theta
            * (exp_elog_beta @ (term_weights / term_probs)[:, :, None])[:, :, 0]
            + prior
        )
        exp_elog_theta = np.exp(_digamma(counts) - digamma_totals)
        iteration = iteration + 1
        done = active & ~_has_moved(prev_counts, counts)
        if iteration % CHECK_INTERVAL == 0 and term_weights.shape[1] >= SLOW_ENTRIES:
            drift = np.abs(
                ((exp_elog_theta[:, None] @ exp_elog_beta)[:, 0] + 1e-100) / term_probs
                - 1
            ).max(axis=1)
            newly_slow = (
                active
                & ~done
                & (drift < SLOW_DRIFT)
                & (term_weights[:, SLOW_ENTRIES - 1] > 0)
            )
            is_slow[rows[newly_slow]] = True
            done |= newly_slow
        if done.any():
            final_counts[rows[done]] = counts[done]
            active &= ~done
            # Compacting the block copies it, so wait until at least a quarter of its documents are done.
            if active.sum() <= 0.75 * len(active):
                state = (
                    rows,
                    exp_elog_beta,
                    term_weights,
                    digamma_totals,
                    counts,
                    exp_elog_theta,
                    active,
                )
                (
                    rows,
                    exp_elog_beta,
                    term_weights,
                    digamma_totals,
                    counts,
                    exp_elog_theta,
                    active,
                ) = [array[active] for array in state]
    return final_counts, is_slow


def _converge_long_documents(
    entries: Entries, exp_elog_beta: np.ndarray, prior: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Iterate long documents to convergence using a linear approximation of the update.

    Longer documents and more similar topics need more iterations with smaller steps. The log-likelihood gradient is
    then linear in the topic proportions, with error quadratic in the drift. A topic-by-topic (negative) Hessian
    replaces the entries between rescans, so the cost of most iterations is independent of document length.
    """
    final_counts = np.empty_like(counts)
    rows = np.arange(len(counts))
    doc_lengths = np.array([term_weights.sum() for _, term_weights in entries])
    digamma_totals = _digamma(doc_lengths[:, None] + prior.sum())
    ref_points = np.zeros_like(counts)
    gradients = np.zeros_like(counts)
    hessians = np.zeros((*counts.shape, len(prior)))
    while len(rows):
        exp_elog_theta = np.exp(_digamma(counts) - digamma_totals)
        deltas = exp_elog_theta - ref_points
        corrections = (hessians @ deltas[:, :, None])[:, :, 0]
        drifted = (deltas * corrections).sum(axis=1) >= MAX_DRIFT**2 * doc_lengths
        for row in np.flatnonzero(
            drifted | (np.abs(corrections) >= MAX_DRIFT * gradients).any(axis=1)
        ):
            term_ids, term_weights = entries[rows[row]]
            scaled = exp_elog_beta.take(term_ids, axis=0)
            scaled *= (np.sqrt(term_weights) / (scaled @ exp_elog_theta[row] + 1e-100))[
                :, None
            ]
            hessians[row] = scaled.T @ scaled
            ref_points[row], gradients[row], corrections[row] = (
                exp_elog_theta[row],
                hessians[row] @ exp_elog_theta[row],
                0,
            )
        prev_counts = counts
        counts = exp_elog_theta * (gradients - corrections) + prior
        active = _has_moved(prev_counts, counts)
        if not active.all():
            final_counts[rows] = counts
            state = (
                rows,
                doc_lengths,
                digamma_totals,
                ref_points,
                gradients,
                hessians,
                counts,
            )
            (
                rows,
                doc_lengths,
                digamma_totals,
                ref_points,
                gradients,
                hessians,
                counts,
            ) = [array[active] for array in state]
    return final_counts


def _entries(documents: pa.RecordBatch) -> Entries:
    pairs = zip(documents["slots"], documents["uses"])
    return [
        (term_ids.values.to_numpy(), term_weights.values.to_numpy())
        for term_ids, term_weights in pairs
    ]


def _infer_topic_counts(
    entries: Entries, exp_elog_beta: np.ndarray, prior: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Infer each document's expected topic counts plus the prior, batching documents of similar length into blocks."""
    sizes = np.array([len(term_ids) for term_ids, _ in entries])
    pending = np.argsort(-sizes)
    counts = np.empty_like(start)
    is_slow = np.zeros(len(entries), bool)
    while len(pending):
        width = sizes[pending[0]]
        block, pending = np.split(pending, [max(1, BLOCK_ENTRIES // max(1, width))])
        block_beta = np.zeros((len(block), len(prior), width))
        term_weights = np.zeros((len(block), width))
        for row, doc_index in enumerate(block):
            term_ids, term_weights[row, : sizes[doc_index]] = entries[doc_index]
            block_beta[row, :, : len(term_ids)] = exp_elog_beta.take(term_ids, axis=0).T
        counts[block], is_slow[block] = _settle(
            block_beta, term_weights, prior, start[block]
        )
    counts[is_slow] = _converge_long_documents(
        list(compress(entries, is_slow)), exp_elog_beta, prior, counts[is_slow]
    )
    return counts


def _task_count(documents: DataFrame) -> int:
    """Size the task count to the entries, as a multiple of the core count so that no core idles in the last wave."""
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    num_entries = documents.agg(F.zeroifnull(F.sum(F.size("slots")))).first()[0]
    return num_cores * (1 + num_entries // (num_cores * TASK_ENTRIES))


def _compute_sufficient_stats(
    sampled_docs: DataFrame, model: TopicModel, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the sample's expected term-topic counts, summed log topic proportions and document count."""
    exp_elog_beta = model.affinities()
    prior = model.prior
    broadcast_params = sampled_docs.sparkSession.sparkContext.broadcast(
        (exp_elog_beta, starts)
    )
    # Store the log topic proportions and the document count in two extra rows of the statistics matrix.
    shape = (len(exp_elog_beta) + 2, len(prior))
    topic_cols = [f"topic_{topic}" for topic in range(len(prior))]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (beta, initial_counts), stats = broadcast_params.value, np.zeros(shape)
        for batch in batches:
            _, first_indices, sample_counts = np.unique(
                batch["id"].to_numpy(), return_index=True, return_counts=True
            )
            unique_docs = batch.take(first_indices)
            entries = _entries(unique_docs)
            elog_theta = _dirichlet_expectation(
                _infer_topic_counts(
                    entries,
                    beta,
                    prior,
                    initial_counts[unique_docs["partition"].to_numpy()],
                )
            )
            for (term_ids, term_weights), exp_elog_theta, sample_count in zip(
                entries, np.exp(elog_theta), sample_counts
            ):
                stats[term_ids] += np.outer(
                    sample_count
                    * term_weights
                    / (beta.take(term_ids, axis=0) @ exp_elog_theta + 1e-100),
                    exp_elog_theta,
                )
            stats[-2] += sample_counts @ elog_theta
            stats[-1] += sample_counts.sum()
        nonzero_rows = np.flatnonzero(stats.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *stats[nonzero_rows].T], ["slot", *topic_cols]
        )

    try:
        partial_stats = sampled_docs.mapInArrow(
            aggregate_partition,
            ", ".join(["slot long", *(f"{name} double" for name in topic_cols)]),
        )
        merged_stats = partial_stats.groupBy("slot").sum(*topic_cols).toArrow()
    finally:
        broadcast_params.destroy()
    totals = np.zeros(shape)
    totals[merged_stats["slot"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in merged_stats.columns[1:]]
    )
    return totals[:-2] * exp_elog_beta, totals[-2], totals[-1, 0]


def _update_prior(
    prior: np.ndarray, mean_elog_theta: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take a damped Newton step toward the maximum-likelihood prior, unless it makes any component non-positive."""
    gradient = mean_elog_theta - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    shift = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    new_prior = prior - learning_rate * (gradient - shift) / hessian_diag
    return new_prior if (new_prior > 0).all() else prior


def fit_topics(
    documents: DataFrame, vocab_size: int, topics: int, passes: int, seed: int = 0
) -> TopicModel:
    """Fit a topic model on cached documents. Each pass samples about the full corpus size, with replacement."""
    spark = documents.sparkSession
    ship_package(spark)
    num_tasks = _task_count(documents)
    num_partitions = documents.rdd.getNumPartitions()
    indexed_docs = documents.select(
        "slots",
        "uses",
        F.monotonically_increasing_id().alias("id"),
        F.spark_partition_id().alias("partition"),
    )
    next_seed = spark._jvm.java.util.Random(seed).nextLong
    weights = (
        _random_initial_values(spark, [next_seed()], topics * vocab_size)
        .reshape(topics, vocab_size)
        .T.copy()
    )
    model = TopicModel(weights, np.full(topics, 1 / topics))
    num_updates = 0
    sample_seed = next_seed()
    for _ in range(passes):
        init_seed = next_seed()
        initial_counts = _random_initial_values(
            spark, range(init_seed, init_seed + num_partitions), topics
        )
        term_topic_counts, elog_theta_sum, num_sampled = _compute_sufficient_stats(
            indexed_docs.sample(True, 1.0, sample_seed).coalesce(num_tasks),
            model,
            initial_counts,
        )
        if not num_sampled:
            sample_seed = init_seed
            continue
        num_updates = num_updates + 1
        sample_seed = next_seed()
        learning_rate = (1 + num_updates) ** -LEARNING_DECAY
        weights = (1 - learning_rate) * weights + learning_rate * (
            term_topic_counts + 1 / topics
        )
        model = TopicModel(
            weights,
            _update_prior(model.prior, elog_theta_sum / num_sampled, learning_rate),
        )
    return model


def infer_topic_shares(
    documents: DataFrame, model: TopicModel, seed: int = INFERENCE_SEED
) -> DataFrame:
    """Replace ``slots`` and ``uses`` with ``shares``, an array of each document's topic proportions summing to 1."""
    spark = documents.sparkSession
    prior = model.prior
    passthrough_schema = documents.drop("slots", "uses").schema
    ship_package(spark)
    broadcast_beta = spark.sparkContext.broadcast(model.affinities())
    initial_counts = _random_initial_values(spark, [seed], len(prior))

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _infer_topic_counts(
                _entries(batch),
                broadcast_beta.value,
                prior,
                initial_counts.repeat(len(batch), axis=0),
            )
            shares = pa.array(
                list(counts / counts.sum(axis=1, keepdims=True)), pa.list_(pa.float64())
            )
            yield batch.select(passthrough_schema.names).append_column("shares", shares)

    schema = StructType(
        [*passthrough_schema, StructField("shares", ArrayType(DoubleType()))]
    )
    return documents.coalesce(_task_count(documents)).mapInArrow(
        infer_partition, schema
    )
