"""Tests that the LDA model matches Spark ML's estimator and its cost scales with the corpus, not the partition count."""

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from houselights.models import lda, topics
from houselights.session import cached
from houselights.sources.literals import literal_table

SLOTS, TOPICS = 900, 6


def sample_document_entries(lengths):
    """Sample (term indices, counts) for documents of the given lengths, each from its own mixture of three topics."""
    rng = np.random.default_rng(0)
    topic_term_probs = rng.dirichlet(np.full(SLOTS, 0.5), 3)
    counts = [
        rng.multinomial(length, rng.dirichlet(np.full(3, 0.3)) @ topic_term_probs)
        for length in lengths
    ]
    return [(np.flatnonzero(row), row[row > 0].astype(float)) for row in counts]


@pytest.mark.parametrize(
    "lengths, passes, error",
    [
        ([1, 5, 40, 200] * 10, 4, 1e-6),
        ([3, 2000, 50_000] * 8, 4, 1e-4),
        ([20], 8, 1e-6),
    ],
    ids=["short", "long", "one that some passes do not draw"],
)
def test_model_and_topic_distributions_match_spark_lda(spark, lengths, passes, error):
    document_rows = [
        (
            doc_id,
            term_indices.tolist(),
            term_counts.tolist(),
            Vectors.sparse(SLOTS, term_indices, term_counts),
        )
        for doc_id, (term_indices, term_counts) in enumerate(
            sample_document_entries(lengths)
        )
    ]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(document_rows, 3),
        ["number", "slots", "uses", "features"],
    )
    with cached(df) as documents_df:
        reference_model = LDA(
            k=TOPICS, maxIter=passes, subsamplingRate=1.0, learningOffset=1.0, seed=0
        ).fit(documents_df)
        expected_distributions = [
            row.topicDistribution.toArray()
            for row in reference_model.transform(documents_df).collect()
        ]
        model = lda.fit_topics(documents_df, SLOTS, TOPICS, passes)
        distributions = [
            row.shares
            for row in sorted(
                lda.infer_topic_shares(documents_df.drop("features"), model).collect()
            )
        ]
    expected_weights = reference_model.topicsMatrix().toArray()
    assert (
        np.abs(model.slot_weights - expected_weights).sum()
        < error * expected_weights.sum()
    )
    np.testing.assert_allclose(
        model.prior, reference_model.estimatedDocConcentration().toArray(), rtol=error
    )
    np.testing.assert_allclose(distributions, expected_distributions, atol=error)


def test_long_document_is_read_in_small_fraction_of_iterations(monkeypatch):
    iterations = []
    reads = []
    original_has_moved = lda._has_moved

    class ReadTrackingList(list):
        def __getitem__(self, index):
            reads.append(index)
            return super().__getitem__(index)

    def record_iteration(previous_counts, counts):
        iterations.append(len(counts))
        return original_has_moved(previous_counts, counts)

    monkeypatch.setattr(lda, "_has_moved", record_iteration)
    model = lda.TopicModel(
        np.random.default_rng(0).gamma(100, 0.01, (SLOTS, TOPICS)),
        np.full(TOPICS, 1 / TOPICS),
    )
    initial_counts = np.full((1, TOPICS), 1_000_000 / TOPICS)
    counts = lda._converge_long_documents(
        ReadTrackingList(sample_document_entries([1_000_000])),
        model.affinities(),
        model.prior,
        initial_counts,
    )
    assert counts.sum() == pytest.approx(1_000_001, rel=1e-5)
    assert 0 < 20 * len(reads) < len(iterations)


@pytest.fixture
def many_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    partitions = max(200, 25 * spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    yield partitions
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_training_does_not_launch_a_task_per_partition_per_iteration(
    spark, many_partitions
):
    # The comments are synthetic test data.
    comments = [
        (name, "1", 20160801 + day, f"{name} hello")
        for name in ("goal", "soup")
        for day in range(5)
    ]
    comments_df = literal_table(
        spark,
        comments,
        "activity_id string, channel_id string, date int, barrage string",
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "topics")
    try:
        assert topics.comment_topics(comments_df, topics=2).count() == 4
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup("topics")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    n_tasks = sum(
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    )
    assert 0 < n_tasks < 10 * many_partitions
