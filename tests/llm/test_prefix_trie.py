"""Tests that compare the prefix trie with an in-memory reference implementation. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from houselights.llm.prefix_trie import TrieBuilder
from tests.llm.corpora import documents, sort_rows, with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def group_ordered_turns(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    return {
        conv_id: turns
        for conv_id, turns in conversations.items()
        if conv_id is not None
    }


def brute_force_trie_nodes(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = defaultdict(int)
    n_leaves = defaultdict(int)
    saved_tokens = defaultdict(int)
    nodes = []
    for prefix, ids in sorted(ids_by_prefix.items(), key=lambda item: -len(item[0])):
        n_leaves[prefix] = n_leaves[prefix] or 1
        saved_tokens[prefix] += (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
        end_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        metrics = (
            len(ids),
            n_children[prefix],
            n_leaves[prefix],
            saved_tokens[prefix],
            hashlib.sha256(end_ids.encode()).hexdigest(),
        )
        nodes.append(
            (
                ids[0],
                len(prefix),
                ids_by_prefix[prefix[:-1]][0] if prefix else None,
                *metrics,
            )
        )
        if prefix:
            n_children[prefix[:-1]] += 1
            n_leaves[prefix[:-1]] += n_leaves[prefix]
            saved_tokens[prefix[:-1]] += saved_tokens[prefix]
    return sort_rows(nodes)


def collect_trie_nodes(trie):
    nodes = trie.nodes.join(trie.end_digests(), "node", "left").drop("node", "tokens")
    return sort_rows(nodes.fillna(hashlib.sha256().hexdigest()).collect())


@pytest.mark.parametrize(
    "builder", [TrieBuilder(), TrieBuilder(segment_turns=3, chunk_ids=7)]
)
def test_handles_duplicate_branching_and_long_conversations(
    spark, large_table_plans, builder
):
    rng = random.Random(0)
    phrases = ["hi", "héllo 🙂", "", "tell me more"]
    conversations = {
        n: rng.choices(phrases, k=rng.randint(1, 8)) if n % 3 else phrases
        for n in range(-40, 200)
    }
    conversations[500] = phrases * 100
    conversations[501] = [
        *conversations[500][:250],
        "something else",
        *conversations[500][251:],
    ]
    rows = [
        (n, 10 * turn, "ab"[turn % 2], text)
        for n, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    trie = builder.build(documents(spark, rows, SCHEMA))
    assert collect_trie_nodes(trie) == brute_force_trie_nodes(group_ordered_turns(rows))
    chunks = [ids for (ids,) in trie.ends.select("conv_ids").collect()]
    assert (
        sorted(n for ids in chunks for n in ids) == sorted(conversations)
        and max(map(len, chunks)) < 2 * builder.chunk_ids
    )


def test_handles_nulls_ties_duplicates_long_texts_and_clashing_columns(spark):
    long_text = "x" * 300_000
    rows = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (2, -5, "", ""),
        (2, 1, "user", "a"),
        (2, 2, "user", "a"),
        (2, 3, "user", "b"),
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
        (5, 0, "user", long_text + "1"),
        (6, 0, "user", long_text + "2"),
        (7, 0, "user", long_text + "2"),
        (2**63 - 1, 0, "a", "bc"),
        (-(2**63), 0, "a", "bc"),
        (None, 0, "user", "a"),
    ]
    turns = with_clashing_columns(documents(spark, rows, SCHEMA)).selectExpr(
        "*", "0 AS depth", "0 AS tokens"
    )
    trie = TrieBuilder().build(
        turns, listed=documents(spark, [(1,), (9,), (9,), (None,)], "conv_id int")
    )
    assert collect_trie_nodes(trie) == brute_force_trie_nodes(
        {**group_ordered_turns(rows), 9: []}
    )


def test_computes_node_metrics_with_words_as_tokens(spark):
    conversations = {
        1: ["be brief", "a b c"],
        2: ["be brief", "a b c", "d"],
        3: ["be brief", "e"],
    }
    rows = [
        (n, turn, "user", text)
        for n, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    trie = TrieBuilder().build(
        documents(spark, rows, SCHEMA), tokens=F.size(F.split("text", " "))
    )
    assert sort_rows(trie.nodes.drop("node").collect()) == [
        (1, 0, None, 3, 1, 2, 7, 0),
        (1, 1, 1, 3, 2, 2, 7, 2),
        (1, 2, 1, 2, 1, 1, 3, 3),
        (2, 3, 1, 1, 0, 1, 0, 1),
        (3, 2, 1, 1, 0, 1, 0, 1),
    ]


def test_drops_conversations_that_are_duplicates_or_prefixes_of_others(spark):
    rng = random.Random(1)
    rows = [
        (n, turn, None, rng.choice(["a", "a", None]))
        for n in range(80)
        for turn in range(rng.randint(1, 4))
    ]
    rows += [(None, 0, "user", "a"), rows[0]]
    turns = documents(spark, rows, SCHEMA).selectExpr("1 AS n_children", "*")
    trie = TrieBuilder(chunk_ids=7).build(
        turns, listed=documents(spark, [(99,)], "conv_id long")
    )
    conversations = {**group_ordered_turns(rows), 99: []}
    expected = []
    for n, messages in sorted(conversations.items()):
        duplicate_ids = [
            other_id
            for other_id in conversations
            if conversations[other_id] == messages
        ]
        n_longer = sum(
            other[: len(messages)] == messages for other in conversations.values()
        ) - len(duplicate_ids)
        expected.append(
            (
                n,
                len(messages),
                len(duplicate_ids),
                n_longer,
                not n_longer and n == min(duplicate_ids),
            )
        )
    assert sort_rows(trie.conversations().collect()) == expected
    retained_ids = {row[0] for row in expected if row[-1]}
    assert Counter(map(tuple, trie.leaf_turns(turns).collect())) == Counter(
        (1, *row) for row in rows if row[0] in retained_ids
    )


def test_empty_input_produces_empty_trie(spark):
    trie = TrieBuilder().build(documents(spark, [], SCHEMA))
    assert (
        collect_trie_nodes(trie) == []
        and trie.ends.isEmpty()
        and trie.conversations().isEmpty()
    )
