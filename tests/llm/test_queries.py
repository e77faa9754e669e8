"""Tests that compare the predefined corpus queries with SQL or Python reference implementations on sample tables."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate, cycle

import duckdb
import numpy as np
import pytest

from houselights.llm import queries
from houselights.sql_specs import get_spec_sql
from tests.llm import corpora
from tests.llm.corpora import sort_rows


@pytest.fixture(scope="module")
def sample(sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "pages", "embeddings"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="module")
def texts(sample):
    return dict(
        sample.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    )


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_documents, queries.repeated_words, queries.url_verdicts],
)
def test_query_matches_sql_spec(spark, sample_dir, sample, query):
    actual = query(spark, sample_dir)
    expected = sample.sql(get_spec_sql(query.__name__))
    assert actual.columns == expected.columns
    assert sort_rows(actual.collect()) == sort_rows(expected.fetchall())


def test_repeated_bytes(spark, sample_dir, texts):
    contents = [text.encode() for text in texts.values()]
    expected = []
    for doc_id, content, removed in zip(
        texts, contents, corpora.find_repeated_positions(contents, 100)
    ):
        retained_bytes = bytes(
            byte for position, byte in enumerate(content) if position not in removed
        )
        n_spans = sum(position - 1 not in removed for position in removed)
        expected.append(
            (
                doc_id,
                len(content),
                len(removed),
                n_spans,
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert sort_rows(queries.repeated_bytes(spark, sample_dir).collect()) == expected


def test_stored_token_ids(spark, sample_dir, texts):
    encoded = [
        corpora.encode_token_ids("word_bpe_49k.json", text, 2)
        for text in texts.values()
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = list(zip(texts, offsets, map(len, encoded), map(checksum, encoded)))
    assert sort_rows(queries.stored_token_ids(spark, sample_dir).collect()) == expected


def test_document_quality(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        words, lines = corpora.words(text), [
            line for line in text.split("\n") if corpora.words(line)
        ]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        n_repeated = len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(5)
            }
        )
        counts = (
            len(words),
            sum(map(len, words)),
            sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)),
        )
        expected.append(
            (
                doc_id,
                *counts,
                n_repeated,
                len(words) < 10 or 5 * n_repeated > len(words),
            )
        )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert (
        sort_rows(
            queries.document_quality(spark, sample_dir).select(*columns).collect()
        )
        == expected
    )


def test_near_duplicate_embeddings(spark, sample_dir, sample):
    ids, vectors = zip(
        *sample.sql(
            "SELECT vec_id, embedding FROM embeddings ORDER BY vec_id"
        ).fetchall()
    )
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_links, component_ids = corpora.brute_force_components(
        len(ids), lambda a, b: normalized[a] @ normalized[b] >= 0.95
    )
    expected = [
        (ids[n], n_links[n], ids[component_ids[n]], component_ids[n] == n)
        for n in range(len(ids))
    ]
    assert (
        sort_rows(queries.near_duplicate_embeddings(spark, sample_dir).collect())
        == expected
    )


def compute_expected_targets(sizes):
    weights, capped = dict(zip(sorted(sizes), cycle((5, 2, 1)))), {}
    while True:
        rate = (sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in sizes if name not in capped
        )
        targets = {name: rate * weight for name, weight in weights.items()} | capped
        if not (
            newly_capped := {
                name: 3 * sizes[name]
                for name in sizes
                if targets[name] > 3 * sizes[name]
            }
        ):
            return targets
        capped |= newly_capped


def test_source_mix(spark, sample_dir, sample, texts):
    usage = queries.source_mix(spark, sample_dir).collect()
    sampled_words = Counter()
    assert {row.doc_id: row.size for row in usage} == {
        n: len(corpora.words(text)) for n, text in texts.items()
    }
    for row in usage:
        sampled_words[row.source, row.target] += row.taken
        assert row.taken <= 3 * row.size
    assert all(
        abs(n_words - target) <= 0.5 for (_, target), n_words in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row.size for row in usage)
    )
    sizes = Counter()
    for source, text in sample.sql("SELECT source, text FROM documents").fetchall():
        sizes[source] += len(corpora.words(text))
    assert dict(sampled_words.keys()) == pytest.approx(compute_expected_targets(sizes))


def test_packed_pieces(spark, sample_dir, texts):
    encoded = {
        doc_id: corpora.encode_token_ids("byte_bpe_50k.json", text, 1)
        for doc_id, text in texts.items()
    }
    packed_tokens, lengths = Counter(), Counter()
    for piece in sorted(queries.packed_pieces(spark, sample_dir).collect()):
        assert (piece.start, piece.doc_tokens) == (
            packed_tokens[piece.doc_id],
            len(encoded[piece.doc_id]),
        )
        assert piece.ids_crc32 == checksum(
            encoded[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_tokens[piece.doc_id] += piece.length
        lengths[piece.sequence_id] += piece.length
    assert packed_tokens == {doc_id: len(ids) for doc_id, ids in encoded.items()}
    assert (
        sum(2048 - length for length in lengths.values() if length.bit_count() > 1)
        < 0.02 * lengths.total()
    )
