"""Tests that source mixing meets each target exactly, does not repeat data prematurely, and is deterministic."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from houselights.llm.mixing import BlockMixer, permute, assign_cyclic_weights
from tests.llm import corpora
from tests.llm.corpora import documents, sort_rows

SCHEMA = "doc_id long, text string, source string"


def make_numbered_text(doc_id, n_words):
    return " ".join(f"{doc_id}:{position}" for position in range(n_words))


@pytest.fixture(scope="module")
def rows():
    """Generate sources of 300, 1,000, 8,000 and 700 words, which get weights 5, 2, 1 and 5 in code point order."""
    rng, records = random.Random(0), []
    for source, remaining_words in (("Z", 300), ("a", 1000), ("é", 8000), (None, 700)):
        while remaining_words:
            n_words = min(remaining_words, rng.randint(0, 90))
            records.append(
                (len(records), make_numbered_text(len(records), n_words), source)
            )
            remaining_words -= n_words
    return records


@pytest.fixture(scope="module")
def mixture(spark, rows):
    docs = documents(spark, rows, SCHEMA)
    return BlockMixer(block_words=32, shard_blocks=40).mix(
        docs, assign_cyclic_weights(docs, (5, 2, 1))
    )


def test_targets_are_capped_at_three_epochs_and_met_exactly(mixture, rows):
    usage = mixture.usage()
    totals = usage.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    # Sources "Z" and null hit their caps first. Two thirds of the remaining 7,000 words would exceed the cap for "a".
    assert sort_rows(totals.collect()) == [
        ("Z", 300, 900, 900),
        ("a", 1000, 3000, 3000),
        ("é", 8000, 4000, 4000),
        (None, 700, 2100, 2100),
    ]
    assert usage.count() == len(rows)
    assert usage.filter("taken > 3 * size OR (source = 'é' AND taken > size)").isEmpty()


def test_slots_are_contiguous_and_shards_interleave_sources(mixture):
    slots = defaultdict(list)
    shards = defaultdict(Counter)
    for piece in mixture.pieces.orderBy("offset").collect():
        assert piece.offset == sum(slots[piece.slot])
        slots[piece.slot].append(piece.n_words)
        shards[piece.shard][piece.source] += piece.offset == 0
    assert sorted(slots) == list(range(len(slots)))
    assert sum(sum(lengths) != 32 for lengths in slots.values()) == 9
    full_shards = [counts for counts in shards.values() if counts.total() == 40]
    assert len(full_shards) == len(slots) // 40 and all(
        6 < counts["é"] < 26 for counts in full_shards
    )
    assert len({counts["é"] for counts in full_shards}) > 1


def test_mixed_document_words_match_pieces(mixture):
    pieces = mixture.pieces.collect()
    expected = Counter(
        f"{p.doc_id}:{p.first_word + offset}"
        for p in pieces
        for offset in range(p.n_words)
    )
    assert (
        Counter(
            word for row in mixture.documents().collect() for word in row.text.split()
        )
        == expected
    )


def test_output_depends_on_seed_but_not_partitioning(
    spark, large_table_plans, mixture, rows
):
    docs = documents(spark, rows[::-1], SCHEMA).repartition(7)
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    rerun, reseeded = (
        BlockMixer(block_words=32, shard_blocks=40, seed=seed).mix(docs, weights)
        for seed in (0, 1)
    )
    assert (
        sort_rows(rerun.pieces.collect())
        == sort_rows(mixture.pieces.collect())
        != sort_rows(reseeded.pieces.collect())
    )


def test_handles_edge_case_rows_clashing_columns_and_unweighted_sources(spark):
    rows = [
        (doc_id, text, "odd") for doc_id, text in corpora.make_edge_case_documents()
    ] + [(1, "a b", "unweighted"), (2, None, "")]
    docs = corpora.with_clashing_columns(documents(spark, rows, SCHEMA))
    weights = documents(
        spark,
        [("odd", 1.0), ("", 9.0), ("absent", 9.0), ("unweighted", None)],
        "source string, weight double",
    )
    mixture = BlockMixer(share=5, max_epochs=2).mix(docs, weights)
    assert sort_rows(
        mixture.usage().select("doc_id", "size", "taken").collect()
    ) == sort_rows(
        (
            doc_id,
            len(corpora.words(text)),
            2 * len(corpora.words(text)) * (source == "odd"),
        )
        for doc_id, text, source in rows
    )
    mixed_df = mixture.documents()
    assert mixed_df.dtypes == docs.dtypes
    sampled_rows = [row for row in rows[:-2] if corpora.words(row[1])]
    assert sort_rows(
        mixed_df.select("doc_id", "text", "source").collect()
    ) == sort_rows(2 * sampled_rows)


@pytest.mark.parametrize("few", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_text(spark, few):
    docs = documents(spark, few, SCHEMA)
    mixture = BlockMixer().mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    assert sort_rows(mixture.usage().collect()) == [(1, 0, 0, 0.0, 0, None)] * len(few)
    assert mixture.documents().isEmpty()


def test_permute_is_bijective_for_each_size(spark):
    positions_df = spark.range(1, 130).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS place"
    )
    permuted_df = positions_df.withColumn(
        "image", permute(F.col("place"), F.col("size"), F.lit(7))
    )
    assert sort_rows(permuted_df.select("size", "image").collect()) == sort_rows(
        positions_df.collect()
    )
    assert permuted_df.filter("image = place").count() < 2 * 129
