"""Batch tokenization that produces the same ids as the ``tokenizers`` library at a fraction of the cost.

Common pre-tokenizers never merge across word boundaries, so texts are split into pieces at those boundaries. Each
distinct piece is encoded once and cached, and a text's ids are the concatenated ids of its pieces. Other tokenizers
fall back to encoding whole texts.
"""

from __future__ import annotations

import json
import os
from functools import cache, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from houselights.llm import arrays
from houselights.llm.batches import ArrowColumn, pack, to_values_and_offsets
from houselights.shipping import ship_package

MAX_REMEMBERED_BYTES = 24 << 20
_TEXT_BYTES_PER_BATCH = 1 << 17

# Tokenizer components known to process the two sides of a split point independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_PRE_TOKENIZERS = [
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
]


def broadcast_tokenizer(spark: SparkSession, file: str) -> Broadcast:
    """Broadcast a tokenizer file's JSON definition. Relative paths are resolved against ``$TOKENIZER_DIR``."""
    ship_package(spark)
    definition = Path(os.environ.get("TOKENIZER_DIR", ""), file).read_text(
        encoding="utf-8"
    )
    return spark.sparkContext.broadcast(definition)


@cache
def _build_ending_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables, indexed by a piece's last two bytes.

    They flag whether the piece is known to end in a letter, and in any visible character.
    """
    is_letter, is_visible = np.zeros((2, 256, 256), bool)
    for character in map(chr, range(0x21, 0x800)):
        ending = (slice(None), *character.encode())[-2:]
        is_letter[ending], is_visible[ending] = (
            character.lower().isalpha(),
            character.isprintable(),
        )
    return is_letter.ravel(), is_visible.ravel()


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split the texts into pieces.

    Splits fall at text boundaries, before a space or newline that follows a visible character, and before a period or
    comma that follows a letter.
    """
    is_space = (data == 0x20) | (data == 0x0A)
    candidates = (
        np.flatnonzero((is_space | (data == ord(".")) | (data == ord(",")))[2:]) + 2
    )
    ending = data[candidates - 2].astype(np.uint16) << 8 | data[candidates - 1]
    is_letter, is_visible = _build_ending_tables()
    is_split = np.zeros(len(data) + 1, bool)
    is_split[candidates] = is_letter[ending] | is_visible[ending] & is_space[candidates]
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _steps(component: dict | None) -> list[dict]:
    """Flatten a normalizer or pre-tokenizer into its steps, dropping ``trim_offsets``, which only affects offsets."""
    if component and component["type"] == "Sequence":
        return [
            step
            for child in component.get("normalizers")
            or component.get("pretokenizers", [])
            for step in _steps(child)
        ]
    return (
        [{name: value for name, value in component.items() if name != "trim_offsets"}]
        if component
        else []
    )


def _is_split_safe(definition: dict) -> bool:
    """Return whether all tokenizer components are known to be unaffected by :func:`_find_split_offsets` splits."""
    return (
        all(token["special"] for token in definition.get("added_tokens", []))
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in _steps(definition.get("normalizer"))
        )
        and _steps(definition.get("pre_tokenizer")) in _WORDWISE_PRE_TOKENIZERS
        and not definition["model"].get("dropout")
    )


class BatchEncoder:
    """Encodes batches of texts without adding special tokens.

    Special-token strings in the input are treated as plain text, which prevents special-token injection.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        self._can_cut = _is_split_safe(json.loads(definition))

    def encode(self, texts: ArrowColumn, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Each text ends in ``end_id``; nulls count as empty."""
        data, text_offsets = to_values_and_offsets(texts)
        if self._can_cut:
            ids, offsets = self._encode_in_pieces(data, text_offsets)
        else:
            ids, offsets = self._encode_whole(pack(data, text_offsets, pa.string()))
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        self._pieces, self._ids, self._offsets = (
            [],
            np.zeros(0, np.uint32),
            np.zeros(1, np.int64),
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, np.uint32)], []
        for batch_slice in arrays.slice_by_weight(
            np.diff(to_values_and_offsets(texts)[1]) + 8, _TEXT_BYTES_PER_BATCH
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths.extend(map(len, id_lists))
        return np.concatenate(ids), arrays.lengths_to_offsets(
            np.array(lengths, np.int64)
        )

    def _remember(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any that are missing."""
        if sum(pieces.nbytes for pieces in self._pieces) > MAX_REMEMBERED_BYTES:
            self._forget()
        positions = (
            pc.index_in(pa.chunked_array(self._pieces, pa.string()), distinct_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(positions) + np.arange(len(misses))
        pieces = distinct_pieces.take(misses)
        ids, offsets = self._encode_whole(pieces)
        self._pieces, self._ids, self._offsets = (
            [*self._pieces, pieces],
            np.concatenate([self._ids, ids]),
            np.concatenate([self._offsets, len(self._ids) + offsets[1:]]),
        )
        return cache_indices

    def _encode_in_pieces(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        split_offsets = _find_split_offsets(data, text_offsets)
        pieces = pack(data, split_offsets, pa.string()).dictionary_encode()
        cache_indices = self._remember(pieces.dictionary)
        dictionary_indices = pieces.indices.to_numpy()
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[dictionary_indices]
        ids = self._ids[arrays.expand_ranges(starts[dictionary_indices], lengths)]
        return (
            ids,
            arrays.lengths_to_offsets(lengths)[
                np.searchsorted(split_offsets, text_offsets)
            ],
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> BatchEncoder:
    """Return this worker's encoder, whose piece cache is reused across tasks."""
    # Each task runs on one core, so the library's thread pool only adds overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BatchEncoder(definition)
