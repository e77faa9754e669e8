"""Tests that byte- and word-level deduplication exactly match a brute-force reference that tracks every window."""

import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from houselights.llm import sorted_runs
from houselights.llm.substring_dedup import SubstringDedup
from houselights.llm.suffix_dedup import SuffixArrayDedup
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_prose,
    find_repeated_positions,
)
from tests.support import measure_shuffle_sizes


def positions_to_spans(positions):
    runs = [
        [position for _, position in run]
        for _, run in groupby(enumerate(sorted(positions)), lambda p: p[1] - p[0])
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def check_bytes(spark, rows, dedup):
    rows, expected = sort_rows(rows), []
    texts = [(text or "").encode() for _, text in rows]
    for (doc_id, text), data, removed in zip(
        rows, texts, find_repeated_positions(texts, dedup.window_bytes)
    ):
        retained_bytes = bytes(
            byte for position, byte in enumerate(data) if position not in removed
        )
        cleaned_text = bytes(
            0xFF if position in removed else byte for position, byte in enumerate(data)
        ).decode(errors="ignore")
        expected.append(
            (
                doc_id,
                text and cleaned_text,
                retained_bytes,
                len(data),
                positions_to_spans(removed),
            )
        )
    assert sort_rows(dedup.clean(documents(spark, rows)).collect()) == sort_rows(
        expected
    )


def check_words(spark, rows, dedup):
    rows, expected = sort_rows(rows), []
    texts = [tuple(corpora.words(text)) for _, text in rows]
    for (doc_id, text), words, removed in zip(
        rows, texts, find_repeated_positions(texts, dedup.window_words)
    ):
        cleaned_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        expected.append(
            (
                doc_id,
                text and cleaned_text,
                len(words),
                len(removed),
                positions_to_spans(removed),
            )
        )
    assert sort_rows(dedup.clean(documents(spark, rows)).collect()) == sort_rows(
        expected
    )


PARAMETRIZE_DEDUP_KINDS = pytest.mark.parametrize(
    ("check", "kind"), [(check_bytes, SuffixArrayDedup), (check_words, SubstringDedup)]
)


@PARAMETRIZE_DEDUP_KINDS
@pytest.mark.parametrize("shard_bytes", [20_000, 1 << 22])
def test_handles_edge_case_rows(spark, check, kind, shard_bytes):
    check(spark, corpora.make_edge_case_documents(), kind(shard_bytes=shard_bytes))


@PARAMETRIZE_DEDUP_KINDS
def test_handles_heavily_duplicated_documents_and_passages(spark, check, kind):
    check(spark, corpora.make_skewed_documents(600), kind(shard_bytes=15_000))


@PARAMETRIZE_DEDUP_KINDS
@pytest.mark.parametrize(
    ("window", "minimiser", "shard_bytes"),
    [(14, 3, 600), (16, 9, 9000), (11, 11, 3000), (1, 1, 9000)],
)
def test_removes_repeated_windows_from_random_small_alphabet_text(
    spark, check, kind, window, minimiser, shard_bytes
):
    rng = random.Random(window)
    separator = " " if kind is SubstringDedup else ""
    rows = [
        (n, separator.join(rng.choices("ab", k=rng.randint(0, 150))))
        for n in range(120)
    ]
    check(spark, rows, kind(window, minimiser, shard_bytes))


@PARAMETRIZE_DEDUP_KINDS
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_missing_text(spark, check, kind, rows):
    check(spark, rows, kind())


def test_match_requires_full_window_within_one_document(spark):
    text = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=300))
    rows = [
        (1, text),
        (2, f"<{text[:99]}>"),
        (3, f"<{text[100:200]}>"),
        (4, text[200:250]),
        (5, text[250:]),
    ]
    cleaned_df = SuffixArrayDedup().clean(documents(spark, rows))
    assert sort_rows(cleaned_df.select("doc_id", "text").collect()) == [
        *rows[:2],
        (3, "<>"),
        *rows[3:],
    ]


@pytest.mark.parametrize("dedup", [SuffixArrayDedup(), SubstringDedup()])
def test_preserves_extra_columns_and_overwrites_clashing_output_columns(spark, dedup):
    docs = corpora.with_clashing_columns(
        documents(spark, [(1, generate_prose(1, 50)), (2, generate_prose(1, 50))])
    )
    cleaned_df = dedup.clean(docs)
    assert cleaned_df.columns[: len(docs.columns)] == docs.columns
    actual = cleaned_df.selectExpr(
        "doc_id", "text = ''", "size(spans)", "shard", "rest", "`odd.name`[1]"
    ).collect()
    assert sort_rows(actual) == [
        (1, False, 0, "extra", "extra", 2),
        (2, True, 1, "extra", "extra", 2),
    ]


@pytest.mark.parametrize("kind", [SuffixArrayDedup, SubstringDedup])
def test_shuffles_text_once_and_avoids_partition_skew(spark, large_table_plans, kind):
    docs = documents(spark, corpora.make_skewed_documents(3000))
    shuffle_sizes = [
        sizes
        for sizes in measure_shuffle_sizes(kind(shard_bytes=30_000).clean(docs))
        if len(sizes) == 8
    ]
    assert (
        sum(
            sum(stage) > 0.9 * max(map(sum, shuffle_sizes))
            for stage in set(map(tuple, shuffle_sizes))
        )
        == 1
    )
    assert all(max(stage) < 0.3 * sum(stage) for stage in shuffle_sizes)


def to_byte_matrix(strings):
    return np.array(
        [list(string.ljust(9, b"\0")) for string in strings], np.uint8
    ).reshape(-1, 9)


def common_prefix_lengths(strings):
    return [len(commonprefix(pair)) for pair in zip([b"", *strings], strings)]


@settings(deadline=None, database=None, max_examples=60)
@given(st.integers(0, 400), st.integers(0, 30), st.randoms(use_true_random=True))
def test_merging_front_coded_runs_returns_sorted_order_and_lcp_array(
    n_runs, max_run_length, rng
):
    runs = [
        sorted(
            bytes(rng.choices(b"ab", k=rng.randint(0, 8)))
            for _ in range(rng.randint(0, max_run_length))
        )
        for _ in range(n_runs)
    ]
    strings = [string for run in runs for string in run]
    lcp = np.array(
        [length for run in runs for length in common_prefix_lengths(run)], np.int64
    )
    lengths = np.array([len(string) for string in strings], np.int64)
    suffix_bytes = sorted_runs.front_encode(to_byte_matrix(strings), lcp, lengths)
    assert len(suffix_bytes) == lengths.sum() - lcp.sum()

    decoded = sorted_runs.front_decode(suffix_bytes, lcp, lengths, 9)
    order, merged_lcp = sorted_runs.merge_runs(
        decoded, lcp, np.array([len(run) for run in runs], np.int64)
    )
    assert order.tolist() == sorted(range(len(strings)), key=strings.__getitem__)
    assert merged_lcp.tolist() == common_prefix_lengths(sorted(strings))
