"""Partition documents into shards of a few megabytes, and count keys across all shards.

Documents are hash-partitioned by id, and the rows of a shard are always sorted the same way. Every pass over a shard,
including a retry after executor loss, therefore sees the same bytes at the same positions. Passes within one query
reuse the same shuffle files, so the text is shuffled only once.

Ids may be null or duplicated in any number of rows. Rows of skewed ids that would overflow a shard are sorted in corpus
order and split into dedicated shards, so that among equal ids a smaller address still means an earlier document.

A document is never split. Its task needs about 30 times its size in memory, and a shard's text must stay under 2 GB.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from houselights.llm import arrays, frames
from houselights.llm.batches import pack, to_values_and_offsets
from houselights.operators.planning import broadcast_if_bounded
from houselights.scratch import ScratchWorkspace, materialize
from houselights.shipping import ship_package

SHARD_BYTES = 4 << 20
SHARDS_PER_TASK = 16
SPAN_SCHEMA = "shard long, starts binary, ends binary"
POSITION_BITS = 32
_POSITION_MASK = (1 << POSITION_BITS) - 1
# Counts are shuffled on a log scale, rounded up, with as many levels per doubling as one or two bytes allow.
_LEVELS_PER_DOUBLING = {np.uint8: 4, np.uint16: 1024}
# Per-row overhead added to the text size, so that empty documents also count towards the size of a shard.
_ROW_BYTES = 32


def _quantize_counts(counts: np.ndarray, kind: type = np.uint8) -> np.ndarray:
    return np.ceil(_LEVELS_PER_DOUBLING[kind] * np.log2(counts)).astype(kind)


def _dequantize_counts(levels: np.ndarray) -> np.ndarray:
    return np.exp2(
        np.arange(256**levels.itemsize) / _LEVELS_PER_DOUBLING[levels.dtype.type]
    )[levels]


def shard_base_address(shard: pa.Table) -> int:
    """Return the shard's first address. An address packs a shard id and a row, word or byte offset in that shard."""
    return shard["shard"][0].as_py() << POSITION_BITS


def address_positions(addresses: np.ndarray) -> np.ndarray:
    return addresses & _POSITION_MASK


def build_span_rows(starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """Merge address spans and pack them into one row per shard."""
    starts, ends = arrays.merge_spans(starts, ends)
    offsets = arrays.run_offsets(starts >> POSITION_BITS)
    shard_ids = pa.array(starts[offsets[:-1]] >> POSITION_BITS)
    return pa.record_batch(
        {
            "shard": shard_ids,
            "starts": pack(starts, offsets),
            "ends": pack(ends, offsets),
        }
    )


def spans_to_mask(spans: pa.Table, size: int) -> np.ndarray:
    """Return a mask of the positions in a shard that are covered by its rows from :func:`build_span_rows`."""
    starts, ends = (
        address_positions(to_values_and_offsets(spans[name], np.int64)[0])
        for name in ("starts", "ends")
    )
    return arrays.coverage_mask(starts, ends, size)


def spans_by_document(mask: np.ndarray, doc_offsets: np.ndarray) -> pa.Array:
    """Return each document's maximal runs of set positions in ``mask``, as document-relative ``start`` and ``end``."""
    starts, ends = arrays.mask_to_spans(mask, doc_offsets)
    offsets = np.searchsorted(starts, doc_offsets)
    doc_starts = np.repeat(doc_offsets[:-1], np.diff(offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(offsets, spans)


def preserve_null_texts(shard: pa.Table, texts: pa.Array) -> pa.ChunkedArray:
    """Return ``texts`` with a null wherever the shard's original text is null."""
    return pc.if_else(shard["text"].is_null(), None, texts)


def lookup_key_counts(
    keys: np.ndarray, counts: pa.Table, kind: type = np.uint8
) -> np.ndarray:
    """Look up the corpus-wide count of each of a shard's keys in that shard's rows from :meth:`Shards.count_keys`."""
    levels, _ = to_values_and_offsets(counts.sort_by("bucket")["levels"], kind)
    return _dequantize_counts(levels)[np.unique(keys, return_inverse=True)[1]]


def _sum_bucket_counts(partial_counts: pa.Table, kind: type) -> pa.Table:
    (keys, offsets), (levels, _) = to_values_and_offsets(
        partial_counts["keys"], np.uint32
    ), to_values_and_offsets(partial_counts["levels"])
    _, key_idx = np.unique(keys, return_inverse=True)
    totals = _quantize_counts(np.bincount(key_idx, _dequantize_counts(levels)), kind)
    return partial_counts.select(["shard", "bucket"]).append_column(
        "levels", pack(totals[key_idx], offsets)
    )


def _per_shard(
    function: Callable[..., pa.Table], schema: str | StructType
) -> Callable[..., pa.Table]:
    """Wrap a function to sort its input shard in corpus order and cast its result to the schema's exact Arrow types."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    sort_keys = [(name, "ascending") for name in ("id_order", "text", "tie_break")]
    return (
        lambda shard, *args: function(shard.sort_by(sort_keys), *args)
        .select(arrow_schema.names)
        .cast(arrow_schema)
    )


def _weight() -> Column:
    return F.zeroifnull(F.octet_length("text")).cast("long") + _ROW_BYTES


def _assign_shards(rows: DataFrame, first_shard: int, shard_bytes: int) -> DataFrame:
    """Assign rows to consecutive shards in corpus order. Even exact duplicate rows can be split across shards."""
    with ScratchWorkspace(rows.sparkSession, "crowded-ids") as workspace:
        numbered = workspace.store(
            rows.withColumns({"line": F.lit(0), "row": F.monotonically_increasing_id()})
        )
        sort_keys = ["id_order", "no_text", "text", "tie_break", "row"]
        with_offsets = frames.with_exclusive_prefix_sum(
            numbered.withColumn("no_text", F.isnull("text")),
            "before",
            _weight(),
            ["line"],
            sort_keys,
            workspace,
        )
        sharded = workspace.store(
            with_offsets.withColumn(
                "shard", F.expr(f"{first_shard} + before div {shard_bytes}")
            )
        )
        counts = sharded.groupBy("id_order", "shard").count()
        row_offsets = frames.with_exclusive_prefix_sum(
            counts, "earlier_rows", F.col("count"), ["id_order"], ["shard"], workspace
        )
        result = sharded.drop("earlier_rows").join(row_offsets, ["id_order", "shard"])
        return materialize(result.select(rows.columns), "crowded-ids")


@dataclass(frozen=True)
class Shards:
    """Sharded documents with ``shard``, ``doc_id``, the non-null sort key ``id_order``, ``text`` and ``rest``.

    ``rest`` is a struct of the other columns. ``earlier_rows`` counts the rows with the same id in earlier shards.
    The input is read more than once, so it must be deterministic, such as a materialized table.
    """

    rows: DataFrame
    count: int
    mean_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> Shards:
        ship_package(docs.sparkSession)
        id_stats = docs.groupBy(frames.doc_id_sort_key().alias("id_order")).agg(
            F.sum(F.octet_length("text")).alias("bytes"),
            (F.sum(_weight()) - F.max(_weight()) > shard_bytes).alias("crowded"),
        )
        total_bytes, skewed_bytes, n_skewed_ids = id_stats.selectExpr(
            "zeroifnull(sum(bytes))",
            "zeroifnull(sum(bytes) FILTER (WHERE crowded))",
            "count_if(crowded)",
        ).first()
        n_shards = frames.count_splits(docs, total_bytes - skewed_bytes, shard_bytes)
        rest = F.struct(*frames.columns_except(docs, "text"))
        rows = docs.select(
            F.pmod(F.xxhash64(frames.doc_id_sort_key()), F.lit(n_shards)).alias(
                "shard"
            ),
            F.col("doc_id").cast("long").alias("doc_id"),
            frames.doc_id_sort_key().alias("id_order"),
            frames.valid_utf8_text(),
            rest.alias("rest"),
            F.xxhash64(rest.cast("string")).alias("tie_break"),
            F.lit(0).cast("long").alias("earlier_rows"),
        )
        if n_skewed_ids:
            skewed_ids = broadcast_if_bounded(
                materialize(id_stats.where("crowded").select("id_order")), n_skewed_ids
            )
            resharded = _assign_shards(
                rows.join(skewed_ids, "id_order", "left_semi"), n_shards, shard_bytes
            )
            rows = rows.join(skewed_ids, "id_order", "left_anti").unionByName(resharded)
            n_shards = resharded.agg(F.max("shard")).first()[0] + 1
        return cls(rows, n_shards, total_bytes // n_shards)

    def grouped(self, rows: DataFrame, key: str) -> GroupedData:
        """Group by a key with about one value per shard, repartitioning if there are too few shuffle partitions."""
        n_partitions = -(-self.count // SHARDS_PER_TASK)
        if n_partitions > int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            rows = rows.repartition(n_partitions, key)
        return rows.groupBy(key)

    def schema_with_rest(self, columns: str) -> StructType:
        """Return the schema for the DDL string ``columns`` with the ``rest`` struct appended."""
        return StructType.fromDDL(columns).add(
            "rest", self.rows.schema["rest"].dataType
        )

    def map(
        self, function: Callable[[pa.Table], pa.Table], schema: str | StructType
    ) -> DataFrame:
        """Apply a function to each shard."""
        apply = _per_shard(function, schema)
        return self.grouped(self.rows, "shard").applyInArrow(
            lambda shard: apply(shard), schema
        )

    def map_with(
        self,
        other: DataFrame,
        function: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup with another DataFrame on ``shard`` and apply a function to each shard and its matching rows."""
        apply = _per_shard(function, schema)
        cogrouped = self.grouped(self.rows, "shard").cogroup(
            self.grouped(other, "shard")
        )
        return cogrouped.applyInArrow(lambda shard, rows: apply(shard, rows), schema)

    def count_keys(
        self, extract_keys: Callable[[pa.Table], np.ndarray], kind: type = np.uint8
    ) -> DataFrame:
        """Count 64-bit hashes across the corpus and return the totals for each shard's keys, quantized to ``kind``.

        Each shard pre-aggregates and emits each distinct key once, in five bytes, so a key in most documents causes no
        more skew than a key in one document per shard. A total of 1 guarantees that a key is unique. Other totals may
        be overestimates, as they are rounded up and about one key in 5,000 collides with another. All shards receive
        the same total for a given key.
        """
        n_buckets = self.count

        def count_shard_keys(shard: pa.Table) -> pa.Table:
            keys, counts = np.unique(extract_keys(shard), return_counts=True)
            bucket_ids = ((keys >> 32) * n_buckets >> 32).astype(np.int64)
            offsets = arrays.run_offsets(bucket_ids)
            return pa.table(
                {
                    "shard": pa.repeat(shard["shard"][0], len(offsets) - 1),
                    "bucket": bucket_ids[offsets[:-1]],
                    "keys": pack(keys.astype(np.uint32), offsets),
                    "levels": pack(_quantize_counts(counts), offsets),
                }
            )

        partial_counts = self.map(
            count_shard_keys, "shard long, bucket long, keys binary, levels binary"
        )
        totals_schema = "shard long, bucket long, levels binary"
        return self.grouped(partial_counts, "bucket").applyInArrow(
            lambda bucket: _sum_bucket_counts(bucket, kind), totals_schema
        )


def restore_columns(results: DataFrame, docs: DataFrame) -> DataFrame:
    """Flatten ``rest``, returning the document columns in their original order followed by the new columns."""
    result_cols = [name for name in results.columns if name != "rest"]
    doc_cols = [
        (
            F.col(name.lower())
            if name.lower() in result_cols
            else F.col("rest")[name].alias(name)
        )
        for name in docs.columns
    ]
    return results.select(
        *doc_cols,
        *(name for name in result_cols if name not in map(str.lower, docs.columns)),
    )
