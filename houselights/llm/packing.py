"""Hierarchical multi-length packing of training sequences at several context lengths, grouped into balanced steps.

Short documents do not need the longest context, and attention cost is quadratic in length. Documents are therefore
routed to tiers and packed tier by tier (see :mod:`tier_packing`). Each shard is a random sample of the corpus, so it is
tokenised and packed independently after a single shuffle of the texts. Steps are then balanced across the whole corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from houselights.llm import arrays, shards
from houselights.llm.batches import pack
from houselights.llm.frames import with_exclusive_prefix_sum
from houselights.llm.mixing import permute
from houselights.llm.shards import Shards
from houselights.llm.tier_packing import pack_documents
from houselights.llm.tokenizing import BatchEncoder, broadcast_tokenizer, encoder_for
from houselights.scratch import ScratchWorkspace, new_scratch_folder

_SEQUENCE_SCHEMA = """
    sequence_id long, tier long, attention_cost long, ids binary,
    pieces array<struct<doc_id: long, copy: long, start: long, length: long, doc_tokens: long, offset: long>>
"""
# Up to this many copies of a document are packed into separate sequences.
_LANES = 4


@dataclass(frozen=True)
class Packing:
    """Packed output, stored as two tables with ``sequence_id`` as the join key.

    ``sequences`` holds each sequence's ``tier``, its token ``ids`` as unpadded little-endian uint32, its ``pieces``,
    and its ``attention_cost`` (the sum of squared piece lengths). A piece is a span of ``length`` tokens beginning at
    ``start`` in a document of ``doc_tokens`` tokens, stored at ``offset`` in the sequence; ``copy`` indexes documents
    that share a ``doc_id``. ``steps`` holds each sequence's training ``step`` and data-parallel ``rank``.
    """

    sequences: DataFrame
    steps: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, output_dir: str) -> Packing:
        """Read the tables that :meth:`TieredPacker.pack` wrote to ``output_dir``."""
        schemas = {
            "sequences": _SEQUENCE_SCHEMA,
            "steps": "sequence_id long, step long, rank long",
        }
        return cls(
            *(
                spark.read.schema(schema).parquet(f"{output_dir}/{name}")
                for name, schema in schemas.items()
            )
        )

    def index(self) -> DataFrame:
        """Return one row per piece with its source span, the CRC-32 of its token ids, and its sequence, step and rank."""

        def with_checksum(piece: Column) -> Column:
            ids = F.substring(
                "ids",
                (4 * piece.offset + 1).cast("int"),
                (4 * piece.length).cast("int"),
            )
            return piece.withField("ids_crc32", F.crc32(ids))

        pieces = self.sequences.select(
            "sequence_id", "tier", F.inline(F.transform("pieces", with_checksum))
        )
        source_columns = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
        location_columns = ("sequence_id", "offset", "tier", "step", "rank")
        return pieces.join(self.steps, "sequence_id").select(
            *source_columns, *location_columns, "copy"
        )


@dataclass(frozen=True)
class TieredPacker:
    """Packs each text's token ids, followed by ``end_id``, into sequences with the context lengths in ``tiers``.

    Each step holds ``step_tokens`` tokens in sequences from a single tier. Sequences are sampled at random, sorted by
    attention cost and assigned to ``ranks`` ranks in snake order to avoid stragglers. Steps too small to balance this
    way are sliced from a cost-sorted pool of ``pool_sequences`` sequences. Each tier may have one partial step. In the
    longest tier, gaps of fewer than ``least_piece`` tokens are left for padding.
    """

    tokenizer_file: str
    end_id: int
    tiers: Sequence[int] = (256, 512, 1024, 2048)
    step_tokens: int = 1 << 17
    ranks: int = 8
    shard_bytes: int = shards.SHARD_BYTES
    least_piece: int = 1
    pool_sequences: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.tiers or any(
            tier < 1 or self.step_tokens % (tier * self.ranks) for tier in self.tiers
        ):
            raise ValueError(
                "a step must give every rank the same whole number of sequences of each tier"
            )

    def pack(self, docs: DataFrame, output_dir: str | None = None) -> Packing:
        """Pack ``docs`` and write ``sequences`` and ``steps`` to ``output_dir`` (a scratch directory by default).

        Each token appears in exactly one piece. A null or empty text yields only ``end_id``, and a long text spans as
        many sequences as needed. Duplicate rows are all packed, into separate sequences where possible, and a null
        ``doc_id`` is preserved.
        """
        spark = docs.sparkSession
        output_dir = output_dir or new_scratch_folder(docs.sparkSession, "packing")
        tokenizer = broadcast_tokenizer(spark, self.tokenizer_file)
        sharded = Shards.of(docs.select("doc_id", "text"), self.shard_bytes)
        packed = sharded.map(
            lambda shard: self._pack_shard(shard, encoder_for(tokenizer.value)),
            _SEQUENCE_SCHEMA,
        )
        packed.write.parquet(f"{output_dir}/sequences", compression="zstd")
        costs = (
            spark.read.schema(_SEQUENCE_SCHEMA)
            .parquet(f"{output_dir}/sequences")
            .drop("ids", "pieces")
        )
        with ScratchWorkspace(spark, "steps") as workspace:
            self._steps(costs, workspace).write.parquet(
                f"{output_dir}/steps", compression="zstd"
            )
        return Packing.read(spark, output_dir)

    def _pack_shard(self, shard: pa.Table, encoder: BatchEncoder) -> pa.Table:
        ids, doc_offsets = encoder.encode(shard["text"], self.end_id)
        id_runs = arrays.run_offsets(shard["id_order"].to_numpy())
        copy_index = (
            shard["earlier_rows"].to_numpy()
            + np.arange(len(shard))
            - np.repeat(id_runs[:-1], np.diff(id_runs))
        )
        windows = pack_documents(
            np.diff(doc_offsets).tolist(),
            self.tiers,
            self.least_piece,
            (copy_index % _LANES).tolist(),
        )
        lengths, doc_index, starts = np.array(
            [piece for window in windows for piece in window.pieces]
        ).T
        piece_offsets = arrays.lengths_to_offsets(
            np.array([len(window.pieces) for window in windows])
        )
        token_offsets = arrays.lengths_to_offsets(lengths)
        pieces = {
            "doc_id": shard["doc_id"].combine_chunks().take(doc_index),
            "copy": copy_index[doc_index],
            "start": starts,
            "length": lengths,
            "doc_tokens": np.diff(doc_offsets)[doc_index],
            "offset": token_offsets[:-1]
            - np.repeat(token_offsets[piece_offsets[:-1]], np.diff(piece_offsets)),
        }
        return pa.table(
            {
                "sequence_id": shards.shard_base_address(shard)
                + np.arange(len(windows)),
                "tier": [window.tier for window in windows],
                "attention_cost": np.add.reduceat(lengths**2, piece_offsets[:-1]),
                "ids": pack(
                    ids[
                        arrays.expand_ranges(doc_offsets[doc_index] + starts, lengths)
                    ].astype("<u4"),
                    token_offsets[piece_offsets],
                ),
                "pieces": pa.ListArray.from_arrays(
                    piece_offsets, pa.record_batch(pieces).to_struct_array()
                ),
            }
        )

    def _steps(self, costs: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
        """Randomly group each tier into pools, split each pool into steps by cost, and permute the step order."""
        first_step, n_steps = F.lit(0), 0
        for tier, n_sequences in sorted(costs.groupBy("tier").count().collect()):
            first_step = F.when(F.col("tier") == tier, n_steps).otherwise(first_step)
            n_steps += -(-n_sequences * tier // self.step_tokens)
        hashed = costs.withColumn("lot", F.xxhash64(F.lit(self.seed), "sequence_id"))
        shuffled = with_exclusive_prefix_sum(
            hashed, "before", F.col("tier"), ["tier"], ["lot", "sequence_id"], workspace
        )
        steps_per_pool = f"ceil({self.pool_sequences} * tier / {self.step_tokens})"
        pooled = shuffled.withColumn(
            "pool", F.expr(f"before div ({steps_per_pool} * {self.step_tokens})")
        )
        position = (
            F.row_number().over(
                Window.partitionBy("tier", "pool").orderBy("attention_cost", "lot")
            )
            - 1
        )
        step = first_step + F.expr(
            f"pool * {steps_per_pool} + place * tier div {self.step_tokens}"
        )
        step = permute(step, F.lit(max(1, n_steps)), F.lit(self.seed))
        snake_index = F.col("place") % (2 * self.ranks)
        rank = F.least(snake_index, 2 * self.ranks - 1 - snake_index).cast("long")
        return pooled.withColumn("place", position).select(
            "sequence_id", step.alias("step"), rank.alias("rank")
        )
