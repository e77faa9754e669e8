"""Token ids match the reference tokenizer and round-trip through Huffman coding, token files and packing."""

import heapq
import json
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from houselights.llm import tokenizing
from houselights.llm.huffman import CanonicalCode, limited_code_lengths
from houselights.llm.packing import TieredPacker
from houselights.llm.tier_packing import pack_documents
from houselights.llm.token_files import TokenFile, TokenWriter, read_token_files
from tests.llm import corpora
from tests.llm.corpora import documents, sort_rows, generate_prose, encode_token_ids

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'sStTaé1Σİ×\u00a0\u0085\u2003\u3000\u0301\u200b\x00\x1f東🙂",
    "  ",
    "'ll",
    "<|endoftext|>",
]
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("file", [WORD_BPE, BYTE_BPE])
def test_cached_segment_encoding_matches_tokenizer(file, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 5000)
    encoder = tokenizing.BatchEncoder(corpora.tokenizer(file).to_str())
    assert encoder._can_cut

    @settings(HYPOTHESIS_SETTINGS, max_examples=400)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        )
    )
    def assert_matches_tokenizer(texts):
        assert encode_texts(encoder, texts) == [
            encode_token_ids(file, text, 7) for text in texts
        ]

    assert_matches_tokenizer()
    boundary_texts = [
        f"a{char}. {char},{char} \n{char}\n" for char in map(chr, range(0x2100))
    ]
    assert encode_texts(encoder, boundary_texts) == [
        encode_token_ids(file, text, 7) for text in boundary_texts
    ]


def test_encodes_whole_texts_when_tokenizer_does_not_support_splitting():
    config = json.loads(corpora.tokenizer(BYTE_BPE).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = tokenizing.BatchEncoder(json.dumps(config))
    assert encode_texts(encoder, ["One, two.", None]) == [
        encode_token_ids(BYTE_BPE, " One, two.", 7),
        [7],
    ]


def test_matches_added_token_across_split_boundary():
    tokenizer = Tokenizer.from_str(corpora.tokenizer(BYTE_BPE).to_str())
    tokenizer.add_tokens(["Node.js", "New York"])
    text = "Use Node.js in New York now"
    assert encode_texts(tokenizing.BatchEncoder(tokenizer.to_str()), [text]) == [
        [*tokenizer.encode(text).ids, 7]
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 200), min_size=2, max_size=6), st.integers(3, 4))
def test_limited_code_lengths_are_optimal(counts, max_bits):
    prefix_codes = (
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in candidate) <= 1
    )
    lengths = limited_code_lengths(np.array(counts), max_bits)
    assert np.dot(counts, lengths) == min(
        np.dot(counts, candidate) for candidate in prefix_codes
    )
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1


def test_high_length_limit_matches_huffman_cost_and_infeasible_limit_raises():
    counts = np.random.default_rng(0).zipf(1.5, 300) % 5000 + 1
    heap, huffman_cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        huffman_cost += merged
    assert (
        counts @ limited_code_lengths(counts, 24)
        == huffman_cost
        < counts @ limited_code_lengths(counts, 9)
    )
    with pytest.raises(ValueError):
        limited_code_lengths(counts, 8)


def test_canonical_code_encodes_known_example():
    # Symbols 0 to 4 have the codes 10, 0, 110, none (unused) and 111.
    payload, checkpoints = CanonicalCode(np.array([2, 1, 3, 0, 3], np.uint8)).encode(
        np.array([0, 1, 2, 4, 1]), 2
    )
    assert (payload, checkpoints.tolist()) == (
        bytes([0b10011011, 0b10000000]),
        [0, 3, 9],
    )


@HYPOTHESIS_SETTINGS
@given(
    st.integers(1, 70_000),
    st.integers(1, 3000),
    st.integers(12, 24),
    st.integers(1, 600),
)
def test_blocks_decode_independently(n_ids, vocab_size, max_bits, block_size):
    ids = np.random.default_rng(n_ids).zipf(1.3, n_ids) % vocab_size
    code = CanonicalCode(limited_code_lengths(np.bincount(ids) ** 2, max_bits))
    payload, checkpoints = code.encode(ids, block_size)
    assert np.array_equal(
        code.decode(payload, checkpoints[::-1], block_size)[::-1].ravel()[:n_ids], ids
    )


@pytest.mark.parametrize(
    "rows",
    [
        corpora.make_edge_case_documents() + corpora.make_skewed_documents(600)[:590],
        [(1, None)],
        [],
    ],
    ids=len,
)
def test_token_files_round_trip_documents_in_order(spark, tmp_path, rows):
    output_dir = str(tmp_path / "token ids")
    docs_df = corpora.with_clashing_columns(documents(spark, rows))
    TokenWriter(
        WORD_BPE, 2, max_code_bits=12, block_ids=64, file_text_bytes=20_000
    ).write(docs_df, output_dir)
    expected, start = [], 0
    for doc_id, text in sort_rows(rows):
        ids = encode_token_ids(WORD_BPE, text, 2)
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert read_token_files(spark, output_dir).orderBy("start").collect() == expected


def test_token_file_is_compact_seekable_and_validated(spark, tmp_path):
    text = generate_prose(1, 200_000)
    writer = TokenWriter(WORD_BPE, 2)
    writer.write(documents(spark, [(1, text)]), str(tmp_path))
    (content,) = map(Path.read_bytes, tmp_path.glob("*.bin"))
    ids = encode_token_ids(WORD_BPE, text, 2)
    assert len(content) < 1.2 * len(ids)
    assert (
        TokenFile.from_bytes(content).ids(70_001, 71_500).tolist() == ids[70_001:71_500]
    )
    with pytest.raises(ValueError, match="damaged"):
        TokenFile.from_bytes(content[:-9] + content[-8:])
    with pytest.raises(FileExistsError):
        writer.write(documents(spark, []), str(tmp_path))


def test_packing_matches_known_layout():
    # Length 19 is split into 16 and 3. The space after the 11 is filled by the 4, then by the first token of the 6, as nothing else fits.
    windows = pack_documents([19, 11, 4, 2, 6, 2], tiers=(4, 8, 16))
    assert [(window.tier, window.pieces) for window in windows] == [
        (16, [(16, 0, 0)]),
        (16, [(11, 1, 0), (4, 2, 0), (1, 4, 0)]),
        (8, [(5, 4, 1), (3, 0, 16)]),
        (4, [(2, 5, 0), (2, 3, 0)]),
    ]


@settings(HYPOTHESIS_SETTINGS, max_examples=300)
@given(
    st.lists(st.integers(1, 150), min_size=1),
    st.sets(st.sampled_from([4, 8, 16, 64]), min_size=1),
)
def test_packing_places_each_token_once_and_pads_only_last_window(lengths, tiers):
    windows = pack_documents(lengths, list(tiers))
    packed_positions = [
        (piece.document, piece.start + n)
        for window in windows
        for piece in window.pieces
        for n in range(piece.length)
    ]
    assert sorted(packed_positions) == [
        (doc_index, n)
        for doc_index, length in enumerate(lengths)
        for n in range(length)
    ]
    padding = [
        window.tier - sum(piece.length for piece in window.pieces) for window in windows
    ]
    assert not any(padding[:-1]) and padding[-1] >= 0


def test_min_piece_length_limits_fragmentation_with_little_padding():
    lengths = (
        np.random.default_rng(0)
        .lognormal(6, 0.7, 3000)
        .clip(40, 2000)
        .astype(int)
        .tolist()
    )
    windows = pack_documents(lengths, (256, 512, 1024, 2048), least=16)
    pieces = [piece for window in windows for piece in window.pieces]
    assert (
        sum(piece.length for piece in pieces)
        == sum(lengths)
        > 0.995 * sum(window.tier for window in windows)
    )
    # The last window of a tier has no alternative pieces to fill it with, so one document may get an extra split.
    *other_counts, max_count = sorted(
        Counter(piece.document for piece in pieces).values()
    )
    assert max(other_counts) <= 3 and max_count <= 4
    assert sum(piece.length < 16 for piece in pieces) < 0.02 * len(pieces)
    assert all(
        window.gap < (16 if window.tier == 2048 else 1) for window in windows[:-1]
    )


def test_duplicates_share_a_step_only_by_chance_and_tiers_are_interleaved(spark):
    rows = [
        (n, generate_prose(n, 3 + n * n % 400 // (1 + n % 4))) for n in range(900)
    ] * 2
    packer = TieredPacker(
        BYTE_BPE, 1, tiers=(128, 256, 512), step_tokens=2048, ranks=2, pool_sequences=4
    )
    first_pieces = (
        packer.pack(documents(spark, rows)).index().where("start = 0").toPandas()
    )
    assert (
        first_pieces.duplicated(["doc_id", "sequence_id"]).sum() < 10
        and first_pieces.duplicated(["doc_id", "step"]).sum() < 45
    )
    expected_collisions = (1 / first_pieces.groupby("tier").step.transform("nunique"))[
        first_pieces.duplicated(["doc_id", "tier"])
    ].sum()
    assert first_pieces.duplicated(["doc_id", "step"]).sum() < 2 * expected_collisions
    tiers = first_pieces.sort_values("step").tier
    assert (tiers.diff() > 0).sum() > 3 < (tiers.diff() < 0).sum()


@pytest.fixture(scope="module")
def packed(spark):
    rows = corpora.make_edge_case_documents() + [
        (100 + n, generate_prose(n, 3 + n * n % 700)) for n in range(500)
    ]
    packer = TieredPacker(BYTE_BPE, 1, step_tokens=16_384, ranks=2, shard_bytes=500_000)
    return rows, packer.pack(corpora.with_clashing_columns(documents(spark, rows)))


def test_packed_sequences_reassemble_into_original_documents(packed):
    rows, packing = packed
    pieces_by_doc = defaultdict(dict)
    checksums = []
    padding = []
    for sequence in packing.sequences.collect():
        ids, offset = np.frombuffer(sequence.ids, "<u4"), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            pieces_by_doc[piece.doc_id, piece["copy"], piece.doc_tokens][
                piece.start
            ] = ids[piece.offset : offset]
            checksums.append(
                (
                    sequence.sequence_id,
                    piece.offset,
                    zlib.crc32(ids[piece.offset : offset]),
                )
            )
        assert offset == len(ids) <= sequence.tier
        padding.append(sequence.tier - offset)
    actual = [
        (
            doc_id,
            n,
            np.concatenate(
                [ids_by_start[start] for start in sorted(ids_by_start)]
            ).tolist(),
        )
        for (doc_id, _, n), ids_by_start in pieces_by_doc.items()
    ]
    expected = [
        (doc_id, len(ids), ids)
        for doc_id, text in rows
        for ids in [encode_token_ids(BYTE_BPE, text, 1)]
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert np.count_nonzero(padding) <= 8
    assert sort_rows(
        packing.index().select("sequence_id", "offset", "ids_crc32").collect()
    ) == sorted(checksums)


def test_each_step_has_one_tier_and_balanced_ranks(packed):
    scheduled_df = packed[1].sequences.join(packed[1].steps, "sequence_id")
    rank_loads_df = scheduled_df.groupBy("step", "tier", "rank").agg(
        F.sum("tier").alias("room"), F.sum("attention_cost").alias("cost")
    )
    steps = rank_loads_df.groupBy("step", "tier").agg(
        F.sum("room").alias("room"),
        F.max("cost").alias("most"),
        F.avg("cost").alias("mean"),
    )
    steps = steps.collect()
    assert sorted(step.step for step in steps) == list(range(len(steps)))
    full_steps = [step for step in steps if step.room == 16_384]
    assert len(steps) - len(full_steps) <= len({step.tier for step in steps}) > 1
    assert sum(step.most for step in full_steps) < 1.02 * sum(
        step.mean for step in full_steps
    )


def test_packing_handles_empty_input(spark):
    assert TieredPacker(BYTE_BPE, 1).pack(documents(spark, [])).index().count() == 0
