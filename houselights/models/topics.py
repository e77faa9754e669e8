"""Topic modelling of viewer comments with latent Dirichlet allocation (LDA).

A single comment is too short to estimate a topic mixture, so comments are grouped into one document per channel and
day. The vocabulary is kept as a DataFrame. Each term maps to a slot (feature index) in a vector of bounded size, and
shares it with rarer terms when there are more terms than slots. Comments are deduplicated within a document and terms
within a comment, so that repeated spam does not form topics.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from houselights.models.lda import fit_topics, infer_topic_shares
from houselights.operators.planning import broadcast_if_bounded
from houselights.operators.ranking import add_global_row_number, top_n_per_key
from houselights.scratch import materialize
from houselights.session import cached
from houselights.sources.literals import literal_table

TOPIC_SCHEMA = "activity_id string, topic int, weight double, top_terms string"
CHANNEL_KEYS = ["activity_id", "channel_id"]
DOCUMENT_KEYS = [*CHANNEL_KEYS, "date"]

# Chinese has no spaces, so it is tokenized into overlapping character bigrams. Other text yields words and emoji.
TERM_PATTERN = r"(?=(\p{IsHan}{2}|[\p{L}\p{N}&&\P{IsHan}]+|\p{So}))(?:\p{IsHan}|\1)"

# A term is topical if two of its occurrences share a channel at least this many times as often as expected by chance.
MIN_CLUSTERING = 1.5

# Weight of a non-topical term, relative to a topical one.
BACKGROUND_WEIGHT = 0.01

# With random initialization, two subjects often collapse into one topic while another topic stays empty. To avoid
# this, fit this many extra topics and merge the most similar ones afterwards.
EXTRA_TOPICS = 12


def extract_terms(text: str | Column) -> Column:
    """Tokenize text into an ordered array of lowercase terms."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 1)


def term_counts(comments: DataFrame) -> DataFrame:
    """Return the ``count`` of distinct comments containing each ``term``, per document."""
    texts = comments.select(*DOCUMENT_KEYS, "barrage").distinct()
    terms = texts.select(
        *DOCUMENT_KEYS,
        F.explode(F.array_distinct(extract_terms("barrage"))).alias("term"),
    )
    return terms.groupBy(*DOCUMENT_KEYS, "term").count()


def build_vocabulary(counts: DataFrame) -> DataFrame:
    """Return each ``term`` with its frequency (``uses``) and whether it is ``topical`` (concentrated in some channels).

    This replaces a stop word list: greetings and catchphrases are spread evenly across channels and would make the
    topics less distinct. Channels are weighted by the square root of their term count, so that a channel with most
    of the comments does not dominate the baseline.
    """
    channels = materialize(
        counts.groupBy(CHANNEL_KEYS).agg(F.sqrt(F.sum("count")).alias("weight"))
    )
    n = F.col("n")
    weight = F.col("weight")
    total_weight = channels.agg(F.sum("weight")).scalar()
    same_channel_pairs = F.sum(n * (n - 1) / weight**3)
    all_pairs = F.sum(n / weight) ** 2 - F.sum(n / weight**2)
    return (
        counts.groupBy(*CHANNEL_KEYS, "term")
        .agg(F.sum("count").cast("double").alias("n"))
        .join(channels, CHANNEL_KEYS)
        .groupBy("term")
        .agg(
            F.sum(n).alias("uses"),
            F.try_divide(same_channel_pairs, all_pairs).alias("together"),
        )
        .select(
            "term",
            "uses",
            (F.zeroifnull("together") * total_weight >= MIN_CLUSTERING).alias(
                "topical"
            ),
        )
    )


def _vectorize_documents(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Build a sparse vector per document: indices (``slots``), weighted counts (``uses``) and their sum (``length``)."""
    slot_counts = (
        counts.join(vocab, "term")
        .groupBy(*DOCUMENT_KEYS, "slot")
        .agg(F.expr("sum(count * weight) AS uses"))
    )
    entries = F.sort_array(F.collect_list(F.struct("slot", "uses")))
    return slot_counts.groupBy(DOCUMENT_KEYS).agg(
        entries["slot"].alias("slots"),
        entries["uses"].alias("uses"),
        F.sum("uses").alias("length"),
    )


def _merge_topics(
    slot_weights: np.ndarray, num_topics: int
) -> tuple[np.ndarray, list[int]]:
    """Greedily merge the pair of topics with the smallest log-likelihood loss until at most ``num_topics`` remain.

    Returns the merged weights and the new id of each original topic.
    """

    @cache
    def log_likelihood(group: tuple[int, ...]) -> float:
        weights = slot_weights[:, group].sum(axis=1)
        return weights @ np.log(weights / weights.sum())

    def merge_loss(pair: tuple[tuple[int, ...], ...]) -> float:
        return (
            log_likelihood(pair[0])
            + log_likelihood(pair[1])
            - log_likelihood(pair[0] + pair[1])
        )

    groups = [(topic,) for topic in range(slot_weights.shape[1])]
    while len(groups) > num_topics:
        left, right = min(combinations(groups, 2), key=merge_loss)
        groups = [group for group in groups if group not in (left, right)] + [
            left + right
        ]
    merged_ids = {
        topic: merged_id for merged_id, group in enumerate(groups) for topic in group
    }
    merged_weights = np.column_stack(
        [slot_weights[:, group].sum(axis=1) for group in groups]
    )
    return merged_weights, [merged_ids[topic] for topic in sorted(merged_ids)]


def _describe_topics(
    slot_weights: np.ndarray, vocab: DataFrame, num_terms: int
) -> DataFrame:
    """Return each ``topic`` with its ``top_terms``, which are frequent in that topic and rarer in the others.

    Terms that share a slot split its score in proportion to their weighted frequency.
    """
    topic_shares = slot_weights.sum(axis=0) / slot_weights.sum()
    slot_probs = slot_weights / slot_weights.sum(axis=0)
    relevance = slot_probs * np.log(slot_probs / (slot_probs @ topic_shares)[:, None])
    scores = vocab.sparkSession.createDataFrame(
        pa.table({"slot": np.arange(len(relevance)), "scores": list(relevance)})
    )
    term_share = F.expr("uses * weight") / F.sum(F.expr("uses * weight")).over(
        Window.partitionBy("slot")
    )
    scored = vocab.withColumn("part", term_share).join(
        broadcast_if_bounded(scores, len(relevance)), "slot"
    )
    by_topic = scored.selectExpr("term", "part", "posexplode(scores) AS (topic, score)")
    top_terms = top_n_per_key(
        by_topic, ["topic"], [F.expr("score * part").desc(), "term"], num_terms, "place"
    )
    ranked_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    return top_terms.groupBy("topic").agg(
        F.array_join(ranked_terms, " ").alias("top_terms")
    )


def comment_topics(
    comments: DataFrame, topics: int = 12, max_slots: int = 1 << 15, top_terms: int = 8
) -> DataFrame:
    """Return one row per activity and topic, with the topic's ``weight`` in that activity and its ``top_terms``.

    Weights sum to 1 per activity. An unused topic has a weight near 0 in every activity.
    """
    counts = materialize(term_counts(comments), "term-counts")
    if counts.isEmpty():
        return literal_table(comments.sparkSession, [], TOPIC_SCHEMA)
    weight = F.when(F.col("topical"), 1.0).otherwise(BACKGROUND_WEIGHT)
    ranked = add_global_row_number(
        build_vocabulary(counts).withColumn("weight", weight),
        [F.desc("topical"), F.desc("uses"), "term"],
        "rank",
    )
    vocab = materialize(
        ranked.withColumn("slot", ((F.col("rank") - 1) % max_slots).cast("int")),
        "vocabulary",
    )
    with cached(_vectorize_documents(counts, vocab)) as documents:
        model = fit_topics(
            documents, min(max_slots, vocab.count()), topics + EXTRA_TOPICS, passes=15
        )
        slot_weights, merged_ids = _merge_topics(model.slot_weights, topics)
        topic_mixture = F.inline(F.arrays_zip(F.lit(merged_ids), "shares")).alias(
            "topic", "share"
        )
        shares = infer_topic_shares(documents, model).select(
            "activity_id", "length", topic_mixture
        )
        totals = materialize(
            shares.groupBy("activity_id", "topic").agg(
                F.expr("sum(share * length) AS uses")
            )
        )
    descriptions = broadcast_if_bounded(
        _describe_topics(slot_weights, vocab, top_terms), topics
    )
    share = F.col("uses") / F.sum("uses").over(Window.partitionBy("activity_id"))
    return totals.join(descriptions, "topic").select(
        "activity_id", "topic", share.alias("weight"), "top_terms"
    )
