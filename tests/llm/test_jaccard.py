"""Tests that the Jaccard join finds exactly the same similar pairs as an all-pairs comparison."""

import random
import re

import numpy as np
import pytest

from houselights.llm import arrays, signature_trees
from houselights.llm.jaccard import JaccardJoin
from tests.llm import corpora
from tests.llm.corpora import documents, sort_rows, generate_prose


def make_shingles(text, width):
    words = corpora.words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def assert_matches_all_pairs(spark, rows, join):
    rows = sort_rows(rows)
    sets = [make_shingles(text, join.shingle_words) for _, text in rows]
    degrees, labels = corpora.brute_force_components(
        len(rows),
        lambda a, b: sets[a]
        and 100 * len(sets[a] & sets[b]) >= join.percent * len(sets[a] | sets[b]),
    )
    expected = [
        (rows[n][0], len(sets[n]), rows[labels[n]][0], degrees[n], labels[n] == n)
        for n in range(len(rows))
    ]
    assert any(degrees)
    assert sort_rows(join.components(documents(spark, rows)).collect()) == sort_rows(
        expected
    )


def test_edge_case_documents(spark):
    assert_matches_all_pairs(
        spark, corpora.make_edge_case_documents(), JaccardJoin(shard_bytes=50_000)
    )


def test_skewed_duplicates_and_multi_block_family(spark, large_table_plans):
    assert_matches_all_pairs(
        spark,
        corpora.make_skewed_documents(420),
        JaccardJoin(block_shingles=8192, shard_bytes=40_000),
    )


@pytest.mark.parametrize(("width", "percent"), [(1, 70), (2, 34)])
def test_small_vocabulary_with_only_frequent_shingles(spark, width, percent):
    rng = random.Random(percent)
    rows = [
        (n, " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(0, 14))))
        for n in range(250)
    ]
    assert_matches_all_pairs(
        spark, rows, JaccardJoin(width, percent, block_shingles=4096, shard_bytes=1000)
    )


def test_set_replication_is_bounded_with_boilerplate_paragraphs(spark, monkeypatch):
    rng = random.Random(0)
    boilerplate = [generate_prose(seed, 50) for seed in range(60)]
    texts = [" ".join(rng.sample(boilerplate, 6)) for _ in range(600)]
    texts += [corpora.apply_random_edits(text, 1, 2) for text in texts[:30]] + [
        " ".join(boilerplate),
        *boilerplate,
    ]
    block_pairs = JaccardJoin._block_pairs
    payload_bytes = []

    def spy_block_pairs(*args):
        pairs = block_pairs(*args)
        payload_bytes.extend(
            pairs.selectExpr(
                "sum(length(sets.tokens) + zeroifnull(length(other_sets.tokens)))"
            ).first()
        )
        return pairs

    monkeypatch.setattr(JaccardJoin, "_block_pairs", spy_block_pairs)
    assert_matches_all_pairs(spark, list(enumerate(texts)), JaccardJoin())
    assert payload_bytes[0] < 8 * sum(map(len, texts))


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    def make_text(n_shingles):
        return " ".join(f"w{i}" for i in range(n_shingles + 4))

    # Similarities of 80/100 and 64/80 meet the threshold; 64/100 and 51/64 do not.
    rows = [
        (4, make_text(100)),
        (3, make_text(80)),
        (2, make_text(64)),
        (1, make_text(51)),
    ]
    assert sort_rows(JaccardJoin().components(documents(spark, rows)).collect()) == [
        (1, 51, 1, 0, True),
        (2, 64, 2, 1, True),
        (3, 80, 2, 2, False),
        (4, 100, 2, 1, False),
    ]


def test_deduplicate_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_prose(1, 200)
    rows = [
        (2, text),
        (2, text),
        (3, corpora.apply_random_edits(text, 1, 1)),
        (4, generate_prose(2, 50)),
        (5, None),
        (None, ""),
    ]
    docs = corpora.with_clashing_columns(documents(spark, rows))
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sort_rows(deduplicated.select("doc_id", "text", "kept").collect()) == [
        (*rows[n], "extra") for n in (0, 3, 4, 5)
    ]


def test_empty_corpus(spark):
    components = JaccardJoin().components(documents(spark, []))
    assert (components.columns, components.count()) == (
        ["doc_id", "n_shingles", "component_id", "n_links", "kept"],
        0,
    )


def test_traversal_prunes_most_pairs_above_leaf_level(monkeypatch):
    # 32 disjoint clusters of 8 identical sets each.
    sizes = np.full(256, 20)
    tokens = (
        (np.arange(256)[:, None] // 8 * 20 + np.arange(20)).ravel().astype(np.uint64)
    )
    block = signature_trees.SetBlock(sizes, tokens, arrays.owners(sizes))
    pair_counts = []
    may_link = signature_trees._may_link
    monkeypatch.setattr(
        signature_trees,
        "_may_link",
        lambda *args: pair_counts.append(len(args[2])) or may_link(*args),
    )
    left, right = signature_trees.find_similar_pairs(block, block, 80)
    assert len(left) == 32 * 28 and (left // 8 == right // 8).all()
    assert sum(pair_counts) < 256 * 255 / 2 / 20


def test_finds_similar_pairs_when_root_bitmaps_are_saturated(spark):
    text = generate_prose(1, 20_000)
    rows = [
        (1, text),
        (2, corpora.apply_random_edits(text, 1, 300)),
        (3, corpora.apply_random_edits(text, 2, 600)),
    ]
    assert_matches_all_pairs(spark, rows, JaccardJoin(block_shingles=1024))
