"""Deduplicate repeated word sequences using super-k-mer partitioning.

Identical windows have identical minimisers. Consecutive windows that share a minimiser are therefore packed into one
string and shuffled to that minimiser's bucket, where sorting makes duplicates adjacent. Hashes are used only for
partitioning; windows are compared on their actual words.

Three optimisations reduce shuffle size and skew. Super-k-mers whose minimiser occurs only once in the corpus are not
shuffled. Each shard deduplicates its super-k-mers before the shuffle. The windows of a hot minimiser, which would
overload its bucket, are partitioned individually by their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from houselights.llm import arrays, shards
from houselights.llm.batches import BatchFunction, rebatch_by_bytes
from houselights.llm.shards import Shards
from houselights.llm.texts import WindowRuns, Words, group_windows_by_minimiser

_EXCHANGE_SCHEMA = (
    "bucket long, id_order long, address long, packed string, n_windows long"
)
_DEDUP_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"
# A minimiser is a hot key if its count exceeds the mean shard size in bytes divided by this value.
_HOT_KEY_BYTES = 256
_WORDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every word covered by a window of ``window_words`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Windows may overlap but never cross
    document boundaries. Duplicates are detected in the original input, not in the text remaining after removal.
    """

    window_words: int = 20
    minimiser_words: int = 7
    shard_bytes: int = shards.SHARD_BYTES

    def __post_init__(self) -> None:
        if not 0 < self.minimiser_words <= self.window_words:
            raise ValueError(
                "a minimiser must have between one word and a whole window"
            )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Return every document with ``text`` replaced by its retained words, joined by single spaces.

        Adds ``n_words``, ``n_removed`` and the removed ``spans`` as half-open ranges of word indices. Null texts stay
        null, and no words are removed from texts shorter than a window. Among duplicate rows, only one keeps its
        windows. Rows with the same id are ordered by text, and null ids sort last. Each text is processed whole by a
        single task and is limited to 2 GB.
        """
        sharded = Shards.of(docs, self.shard_bytes)
        counts = sharded.count_keys(
            lambda shard: self._super_kmers(Words.of(shard["text"]))[0].key
        )
        map_shard = partial(
            self._send, sharded.count, sharded.mean_bytes / _HOT_KEY_BYTES
        )
        super_kmers = sharded.map_with(counts, map_shard, _EXCHANGE_SCHEMA)
        spans = sharded.grouped(super_kmers, "bucket").applyInArrow(
            self._bucket_sorter(), shards.SPAN_SCHEMA
        )
        return shards.restore_columns(
            sharded.map_with(
                spans, _remove_spans, sharded.schema_with_rest(_DEDUP_SCHEMA)
            ),
            docs,
        )

    def _super_kmers(self, words: Words) -> tuple[WindowRuns, np.ndarray]:
        hashes = words.hashes()
        return (
            group_windows_by_minimiser(
                hashes, words.bounds, self.window_words, self.minimiser_words
            ),
            hashes,
        )

    def _pack_distinct(
        self, words: Words, runs: WindowRuns
    ) -> Iterator[tuple[WindowRuns, pa.Array, WindowRuns]]:
        """Deduplicate runs per bounded batch, yielding first occurrences, their packed strings and the duplicates."""
        sizes = runs.n_windows + self.window_words - 1
        for part in arrays.slice_by_weight(sizes, _WORDS_PER_BATCH):
            batch = runs.take(part)
            packed = words.joined(
                arrays.expand_ranges(batch.first, sizes[part]),
                arrays.lengths_to_offsets(sizes[part]),
            )
            is_first = np.zeros(len(packed), bool)
            is_first[
                np.unique(
                    packed.dictionary_encode().indices.to_numpy(), return_index=True
                )[1]
            ] = True
            yield batch.take(is_first), packed.filter(is_first), batch.take(~is_first)

    def _send(
        self, n_buckets: int, hot_threshold: float, shard: pa.Table, counts: pa.Table
    ) -> pa.Table:
        """Build shuffle rows for super-k-mers that may contain duplicates. ``packed`` is null for known duplicates."""
        words = Words.of(shard["text"])
        runs, hashes = self._super_kmers(words)
        frequency = shards.lookup_key_counts(runs.key, counts)
        is_hot = frequency > max(hot_threshold, 1)
        hot_starts = arrays.expand_ranges(runs.first[is_hot], runs.n_windows[is_hot])
        window_keys = arrays.window_hashes(hashes, self.window_words)[hot_starts]

        def build_rows(batch: WindowRuns, packed: pa.Array) -> pa.Table:
            columns = {
                "bucket": (batch.key % n_buckets).astype(np.int64),
                "id_order": shard["id_order"].take(
                    np.searchsorted(words.bounds, batch.first, "right") - 1
                ),
                "address": shards.shard_base_address(shard) + batch.first,
                "packed": packed,
                "n_windows": batch.n_windows,
            }
            return pa.table(columns)

        tables = []
        is_duplicate = np.zeros(len(words), bool)
        for group in (
            runs.take((frequency > 1) & ~is_hot),
            WindowRuns(hot_starts, np.ones_like(hot_starts), hot_starts, window_keys),
        ):
            for distinct_runs, packed, duplicate_runs in self._pack_distinct(
                words, group
            ):
                tables.append(build_rows(distinct_runs, packed))
                is_duplicate[
                    arrays.expand_ranges(duplicate_runs.first, duplicate_runs.n_windows)
                ] = True
        starts, ends = arrays.mask_to_spans(is_duplicate, words.bounds)
        known_duplicates = WindowRuns(
            starts,
            ends - starts,
            starts,
            np.full(len(starts), shard["shard"][0].as_py()),
        )
        return pa.concat_tables(
            [*tables, build_rows(known_duplicates, pa.nulls(len(starts), pa.string()))]
        )

    def _repeated_windows(self, super_kmers: pa.Table) -> np.ndarray:
        """Return a mask of the windows that duplicate an earlier one. ``super_kmers`` must be in corpus order."""
        words = pc.split_pattern(super_kmers["packed"].combine_chunks(), " ")
        word_ids = np.append(
            words.flatten().dictionary_encode().indices,
            np.zeros(self.window_words, np.int32),
        )
        starts = arrays.expand_ranges(
            words.offsets.to_numpy()[:-1], super_kmers["n_windows"].to_numpy()
        )
        windows = arrays.rows_as_byte_strings(
            sliding_window_view(word_ids, self.window_words)[starts]
        )
        order = np.argsort(windows, kind="stable")
        is_duplicate = np.ones(len(windows), bool)
        is_duplicate[order[arrays.run_offsets(windows[order])[:-1]]] = False
        return is_duplicate

    def _bucket_sorter(self) -> BatchFunction:
        def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Process a bucket in chunks, carrying over only super-k-mers that contain a window's first occurrence."""
            carryover = []
            for chunk in rebatch_by_bytes(batches, "packed", self.shard_bytes):
                known_duplicates = chunk.filter(chunk["packed"].is_null())
                candidates = pa.concat_tables([*carryover, chunk.drop_null()])
                candidates = candidates.sort_by(
                    [("id_order", "ascending"), ("address", "ascending")]
                )
                is_duplicate = self._repeated_windows(candidates)
                starts = np.concatenate(
                    [
                        _window_addresses(candidates)[is_duplicate],
                        _window_addresses(known_duplicates),
                    ]
                )
                yield shards.build_span_rows(starts, starts + self.window_words)
                carryover = [
                    candidates.take(
                        np.unique(
                            arrays.owners(candidates["n_windows"].to_numpy())[
                                ~is_duplicate
                            ]
                        )
                    )
                ]

        return find_spans


def _window_addresses(super_kmers: pa.Table) -> np.ndarray:
    return arrays.expand_ranges(
        super_kmers["address"].to_numpy(), super_kmers["n_windows"].to_numpy()
    )


def _remove_spans(shard: pa.Table, spans: pa.Table) -> pa.Table:
    words = Words.of(shard["text"])
    is_removed = shards.spans_to_mask(spans, len(words))
    retained_indices = np.flatnonzero(~is_removed)
    offsets = np.searchsorted(retained_indices, words.bounds)
    return pa.table(
        {
            "text": shards.preserve_null_texts(
                shard, words.joined(retained_indices, offsets)
            ),
            "n_words": np.diff(words.bounds),
            "n_removed": np.diff(words.bounds) - np.diff(offsets),
            "spans": shards.spans_by_document(is_removed, words.bounds),
            "rest": shard["rest"],
        }
    )
