"""Deduplicate repeated byte strings using a suffix array built by a distributed, LCP-aware merge sort.

Each shard sorts its suffixes and range-partitions them into runs at splitters sampled from the whole corpus. The runs
are front-coded and shuffled. Loser trees then merge the runs of each range into that range of the suffix array and its
longest common prefix (LCP) array. Duplicates are identified from the LCP array and shuffled back to their shards.

Sorting one suffix per byte would shuffle about a hundred times the corpus size. The suffix array is sparse instead,
and the result is still exact:

- Only the suffix at each window's minimiser is sorted, along with the few bytes that precede it. Identical windows
  have their minimisers at the same offset.
- Suffixes whose leading bytes occur only once in the corpus are skipped, as in the duplicate detection of Bingmann,
  Sanders and Schimek, "Communication-Efficient String Sorting". So are suffixes that only duplicate text within their
  own shard.
- For a hot minimiser, which would overload its range, every window gets its own suffix, and these suffixes are
  hash-partitioned across the ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.llm import arrays, shards
from houselights.llm.batches import (
    BatchFunction,
    pack,
    rebatch_by_bytes,
    to_values_and_offsets,
)
from houselights.llm.shards import Shards
from houselights.llm.suffixes import (
    RUN_COLUMNS,
    SortedSuffixes,
    shift_bytes_for_padding,
)
from houselights.llm.texts import WindowRuns, group_windows_by_minimiser

# These limits cap the broadcast splitters at 16 MB. Beyond that, the ranges grow in size rather than in number.
MAX_RANGES = 1 << 20
SPLITTER_BYTES = 16

_EXCHANGE_SCHEMA = f"range long, {RUN_COLUMNS}, {shards.SPAN_SCHEMA}"
_DEDUP_SCHEMA = "text string, kept_bytes binary, n_bytes long, spans array<struct<start: long, end: long>>"
_OVERSAMPLING = 32
# A minimiser is a hot key if its count exceeds the mean shard size in bytes divided by this value.
_HOT_KEY_BYTES = 128
_SUFFIXES_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class SuffixArrayDedup:
    """Removes every byte covered by a window of ``window_bytes`` UTF-8 bytes that also starts earlier in the corpus.

    Windows may overlap but never cross document boundaries. Duplicates are detected in the original input, not in the
    text remaining after removal.
    """

    window_bytes: int = 100
    minimiser_bytes: int = 32
    shard_bytes: int = shards.SHARD_BYTES

    def __post_init__(self) -> None:
        if not 0 < self.minimiser_bytes <= self.window_bytes < 2**15:
            raise ValueError(
                "a minimiser must have between one byte and a whole window, and a window less than 32 KB"
            )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Return every document with its ``text`` deduplicated, adding ``kept_bytes``, ``n_bytes`` and ``spans``.

        ``spans`` holds the maximal removed runs as half-open byte ranges, and ``kept_bytes`` holds exactly the bytes
        outside them. ``text`` also drops characters split by a span boundary, so it remains valid UTF-8. Null texts
        stay null, and texts shorter than a window are unchanged. Among duplicate rows, only one keeps its windows. Rows
        with the same id are ordered by text, and null ids sort last. Each text is processed whole by a single task and
        is limited to 2 GB.
        """
        sharded = Shards.of(docs, self.shard_bytes)
        counts = sharded.count_keys(lambda shard: self._window_runs(shard).key)
        sort = partial(
            self._sort_shard,
            self._splitters(sharded),
            sharded.count,
            sharded.mean_bytes / _HOT_KEY_BYTES,
        )
        runs = sharded.map_with(counts, sort, _EXCHANGE_SCHEMA)
        spans = sharded.grouped(runs, "range").applyInArrow(
            self._range_merger(), shards.SPAN_SCHEMA
        )
        return shards.restore_columns(
            sharded.map_with(
                spans, _remove_spans, sharded.schema_with_rest(_DEDUP_SCHEMA)
            ),
            docs,
        )

    def _window_runs(self, shard: pa.Table) -> WindowRuns:
        return group_windows_by_minimiser(
            *to_values_and_offsets(shard["text"]),
            self.window_bytes,
            self.minimiser_bytes,
        )

    def _splitters(self, sharded: Shards) -> Broadcast:
        """Broadcast sorted splitters that partition the suffixes into about one range per shard.

        A splitter never separates suffixes that share a minimiser.
        """
        width = min(SPLITTER_BYTES, self.minimiser_bytes)
        n_ranges = min(sharded.count, MAX_RANGES)
        stride = max(
            1, sharded.count * sharded.mean_bytes // (n_ranges * _OVERSAMPLING)
        )
        last_start = F.octet_length("text") - width + 1
        first_start = (
            F.pmod(F.xxhash64("id_order", "shard", last_start), F.lit(stride)) + 1
        )
        starts = F.explode(
            F.sequence(first_start, last_start.cast("long"), F.lit(stride).cast("long"))
        ).alias("start")
        positions_df = sharded.rows.filter(first_start <= last_start).select(
            "text", starts
        )
        sample_df = positions_df.select(
            F.substring(
                F.col("text").cast("binary"), F.col("start").cast("int"), width
            ).alias("key")
        )
        ranked_df = (
            sample_df.distinct()
            .orderBy("key")
            .withColumn("place", F.monotonically_increasing_id())
        )
        selected = (
            ranked_df.filter(F.col("place") % _OVERSAMPLING == _OVERSAMPLING // 2)
            .limit(MAX_RANGES)
            .toArrow()
        )
        splitters = np.sort(
            arrays.rows_as_byte_strings(
                shift_bytes_for_padding(
                    to_values_and_offsets(selected["key"])[0]
                ).reshape(-1, width)
            )
        )
        return sharded.rows.sparkSession.sparkContext.broadcast(splitters)

    def _sort_shard(
        self,
        splitters: Broadcast,
        n_ranges: int,
        hot_threshold: float,
        shard: pa.Table,
        counts: pa.Table,
    ):
        """Return the shard's front-coded runs, plus span rows for the duplicates found within the shard."""
        (data, bounds), runs = to_values_and_offsets(shard["text"]), self._window_runs(
            shard
        )
        frequency = shards.lookup_key_counts(runs.key, counts)
        is_hot = frequency > max(hot_threshold, 1)

        def iter_batches() -> Iterator[tuple[WindowRuns, bool]]:
            regular_runs = runs.take((frequency > 1) & ~is_hot)
            hot_runs = runs.take(is_hot)
            for offset in range(0, len(regular_runs.key) + 1, _SUFFIXES_PER_BATCH):
                yield regular_runs.take(
                    slice(offset, offset + _SUFFIXES_PER_BATCH)
                ), False
            for part in arrays.slice_by_weight(hot_runs.n_windows, _SUFFIXES_PER_BATCH):
                starts = arrays.expand_ranges(
                    hot_runs.first[part], hot_runs.n_windows[part]
                )
                yield WindowRuns(starts, np.ones_like(starts), starts, starts), True

        tables = []
        for batch, partition_by_hash in iter_batches():
            doc_sort_keys = shard["id_order"].to_numpy()[
                np.searchsorted(bounds, batch.anchor, "right") - 1
            ]
            origins = np.column_stack(
                [doc_sort_keys, shards.shard_base_address(shard) + batch.anchor]
            )
            starts, ends, suffixes = SortedSuffixes.sort(
                data, batch, origins, self.window_bytes
            ).settle()
            if partition_by_hash:
                range_ids = (arrays.row_hashes(suffixes.ahead) % n_ranges).astype(
                    np.int64
                )
                suffixes = suffixes.take(np.argsort(range_ids, kind="stable"))
                range_ids = np.sort(range_ids)
            else:
                keys = arrays.rows_as_byte_strings(
                    suffixes.ahead[:, : splitters.value.itemsize]
                )
                range_ids = np.searchsorted(splitters.value, keys)
            offsets = arrays.run_offsets(range_ids)
            duplicate_spans = pa.table(shards.build_span_rows(starts, ends))
            tables.append(
                suffixes.encode(offsets).add_column(
                    0, "range", pa.array(range_ids[offsets[:-1]])
                )
            )
            tables.append(
                duplicate_spans.append_column("range", duplicate_spans["shard"])
            )
        return pa.concat_tables(tables, promote_options="default")

    def _range_merger(self) -> BatchFunction:
        def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Process a range in chunks, carrying over only suffixes that contain a window's first occurrence."""
            carryover = []
            for chunk in rebatch_by_bytes(batches, "tails", 2 * self.shard_bytes):
                yield from chunk.select(
                    ["shard", "starts", "ends"]
                ).drop_null().to_batches()
                runs = pa.concat_tables([chunk, *carryover], promote_options="default")
                starts, ends, suffixes = SortedSuffixes.merge(
                    runs, self.window_bytes
                ).settle()
                yield shards.build_span_rows(starts, ends)
                carryover = [suffixes.encode(np.array([0, len(suffixes.shared)]))]

        return find_spans


def _drop_masked_bytes(
    data: np.ndarray, bounds: np.ndarray, mask: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    starts, ends = arrays.mask_to_spans(mask, bounds)
    return pack(
        data[~mask],
        bounds
        - arrays.lengths_to_offsets(ends - starts)[np.searchsorted(starts, bounds)],
        data_type,
    )


def _remove_spans(shard: pa.Table, spans: pa.Table) -> pa.Table:
    data, bounds = to_values_and_offsets(shard["text"])
    is_removed = shards.spans_to_mask(spans, len(data))
    starts, ends = arrays.mask_to_spans(is_removed, bounds)
    is_continuation_byte = np.append(data >> 6 == 0b10, False)
    for _ in range(3):
        starts = starts - is_continuation_byte[starts]
        ends = ends + is_continuation_byte[ends]
    text = _drop_masked_bytes(
        data, bounds, arrays.coverage_mask(starts, ends, len(data)), pa.string()
    )
    return pa.table(
        {
            "text": shards.preserve_null_texts(shard, text),
            "kept_bytes": _drop_masked_bytes(data, bounds, is_removed, pa.binary()),
            "n_bytes": np.diff(bounds),
            "spans": shards.spans_by_document(is_removed, bounds),
            "rest": shard["rest"],
        }
    )
