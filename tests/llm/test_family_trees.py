"""Tests that the Jaccard join's tree levels above the blocks prune early without missing candidate block pairs."""

from itertools import combinations

from houselights.llm.jaccard import JaccardJoin, _build_parent_level
from houselights.llm.signature_trees import ROOT_BITS
from houselights.scratch import ScratchWorkspace
from tests.llm.corpora import documents, sort_rows

SCHEMA = "family long, block long, root struct<bitmap: array<long>, lost: long, smallest: long, largest: long>"


def root(topic, size):
    """Build the root signature of a block whose sets have the same size and draw from a topic's 128 shingles."""
    return (
        [-1 if word // 2 == topic else 0 for word in range(ROOT_BITS // 64)],
        0,
        size,
        size,
    )


def test_traversal_finds_exactly_the_block_pairs_with_same_topic_and_similar_size(
    spark,
):
    families = {
        1: [(block % 3, 20 + block // 2) for block in range(150)],
        2: [(0, 50), (0, 60)],
        3: [(0, 50)],
    }
    roots = [
        (family, n, root(*block))
        for family, blocks in families.items()
        for n, block in enumerate(blocks)
    ]
    expected = [
        (family, j, i)
        for family, blocks in families.items()
        for i, j in combinations(range(len(blocks)), 2)
        if blocks[i][0] == blocks[j][0] and 100 * blocks[i][1] >= 80 * blocks[j][1]
    ]
    with ScratchWorkspace(spark, "test") as workspace:
        actual = (
            JaccardJoin()
            ._close_blocks(documents(spark, roots, SCHEMA), workspace)
            .collect()
        )
    assert sort_rows(actual) == sorted(expected)


def test_subtree_pairs_with_different_topics_are_pruned_above_block_level(spark):
    roots = documents(
        spark, [(1, block, root(block // 8, 50)) for block in range(64)], SCHEMA
    )
    top_level_pairs = documents(
        spark, [(1, 0, 0)], "family long, block long, other_block long"
    )
    assert sort_rows(
        JaccardJoin()
        ._close_children(top_level_pairs, _build_parent_level(roots))
        .collect()
    ) == [(1, n, n) for n in range(8)]
