"""Block-level mixing of sources to target weights, using only built-in Spark functions. Sizes are measured in words.

1. Concatenate each source's documents and split them into fixed-length blocks.
2. Create one output slot per block to be sampled, grouped into fixed-size shards. Each slot samples a source, which
   gives every shard multinomial source counts. Sampling is without replacement from the per-source quotas, so the
   multinomial is conditioned on the totals and no source misses its target through sampling noise.
3. Assign a source's n-th slot the block at index n of a pseudorandom permutation of that source's blocks. Each epoch
   uses a different permutation, and no block is repeated until all have been sampled.
4. Join slots to blocks by index.

Only ids and counts are shuffled until the texts are requested. All randomness is hash-based, so runs are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.functions.binding import with_value
from houselights.llm.frames import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    doc_id_sort_key,
    with_exclusive_prefix_sum,
    split_words,
)
from houselights.scratch import ScratchWorkspace, materialize

_SHUFFLE_ROUNDS = 48
# Each quota is a range of sample indices (``ticket``). Bins of this size turn the range join into an equi-join.
_CELL_SIZE = 256


def _source_sort_key() -> Column:
    """Return a non-null key that sorts sources by code point, with nulls last."""
    return F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("~")
    ).alias("key")


def _row_key() -> Column:
    """Return a sortable key that distinguishes different rows even when they share a ``doc_id``."""
    return F.struct(
        doc_id_sort_key().alias("id"),
        F.xxhash64(F.struct("*").cast("string")).alias("digest"),
    ).alias("identity")


def permute(index: Column, size: Column, seed: Column) -> Column:
    """Map an index through a pseudorandom permutation of ``0 .. size - 1`` without a lookup table.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway, which is a bijection for any size.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, round_number), size) - position, size)
        return F.when(
            F.xxhash64(seed, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    with ScratchWorkspace(docs.sparkSession, "weights") as workspace:
        sources = docs.select("source", _source_sort_key()).distinct()
        ranked = with_exclusive_prefix_sum(
            sources, "rank", F.lit(1), [], ["key"], workspace
        )
        weight = F.get(
            F.lit([float(weight) for weight in pattern]),
            (F.col("rank") % len(pattern)).cast("int"),
        )
        return materialize(ranked.select("source", weight.alias("weight")), "weights")


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture. Sorting ``pieces`` by ``slot``, then ``offset`` within the block, gives the training order.

    A piece is a span of ``n_words`` words of a document, starting at ``first_word``. It also records its output
    ``shard`` and its ``epoch`` (the pass over its source).
    """

    docs: DataFrame
    placed: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per document."""
        sampled_counts = self.pieces.groupBy("key", "start", "size").agg(
            F.sum("n_words").alias("taken")
        )
        joined = self.placed.join(self.targets, "key").join(
            sampled_counts, ["key", "start", "size"], "left"
        )
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the sampled documents with their original columns, one row for each epoch they appear in.

        A partially sampled document contains only the sampled words, each with its trailing whitespace.
        """
        spans = self.pieces.groupBy("identity", "start", "size", "epoch").agg(
            F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
                "parts"
            ),
            F.sum("n_words").alias("taken"),
        )
        keyed_docs = self.docs.select(
            _row_key(), F.struct("*").alias("doc")
        ).repartition("identity")

        def slice_words(words: Column) -> Column:
            return F.flatten(
                F.transform(
                    "parts",
                    lambda span: F.slice(words, span.first_word + 1, span.n_words),
                )
            )

        sliced = with_value(
            F.regexp_extract_all(
                "doc.text", F.lit(f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*"), 0
            ),
            slice_words,
        )
        text = F.when(F.col("taken") == F.col("size"), F.col("doc.text")).otherwise(
            F.array_join(sliced, "")
        )
        sampled = keyed_docs.dropDuplicates(["identity"]).join(spans, "identity")
        return sampled.select(F.col("doc").withField("text", text).alias("doc")).select(
            F.inline(F.array("doc"))
        )


@dataclass(frozen=True)
class BlockMixer:
    """Samples ``share`` times the total word count, allocated across sources by weight.

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed to the others by weight.
    Each source contributes exactly its target, rounded to the nearest word.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def mix(self, docs: DataFrame, weights: DataFrame) -> Mixture:
        """Sample a mixture from ``docs``, given a table with the ``weight`` of each ``source``.

        A null source is treated as a regular source. Sources without a positive weight and null or empty texts
        contribute nothing. Multiple weights for a source are summed, and duplicate rows are counted separately. A long
        text can span multiple blocks, but its words must fit in the memory of a single task.
        """
        with ScratchWorkspace(docs.sparkSession, "mixing") as workspace:
            size = F.size(split_words("text")).cast("long").alias("size")
            doc_sizes = workspace.store(
                docs.select("doc_id", "source", _source_sort_key(), _row_key(), size)
            )
            doc_offsets = materialize(
                with_exclusive_prefix_sum(
                    doc_sizes, "start", F.col("size"), ["key"], ["identity"], workspace
                ),
                "mix",
            )
            weights = (
                weights.filter("weight > 0")
                .groupBy(_source_sort_key())
                .agg(F.sum("weight").alias("weight"))
            )
            sources = (
                doc_sizes.groupBy("key")
                .agg(F.sum("size").alias("source_size"))
                .join(weights, "key", "left")
            )
            targets = materialize(self._targets(workspace.store(sources)), "mix")
            draws = workspace.store(
                self._draws(self._slots(targets, workspace), workspace)
            )
            return Mixture(
                docs,
                doc_offsets,
                targets,
                materialize(self._pieces(doc_offsets, draws), "mix"),
            )

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Compute targets by water-filling: raise the words per unit weight until uncapped sources cover the rest."""
        cap = F.col("source_size") * float(self.max_epochs)
        weight = F.zeroifnull("weight").cast("double")
        rate = 0.0
        while True:
            is_capped = cap <= rate * weight
            remaining = self.share * F.sum("source_size") - F.zeroifnull(
                F.sum(F.when(is_capped, cap))
            )
            next_rate = sources.agg(
                F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
            ).first()[0]
            if next_rate is None or next_rate <= rate:
                return sources.select(
                    "key", "source_size", F.least(cap, rate * weight).alias("target")
                )
            rate = next_rate

    def _slots(self, targets: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
        """Return each output ``slot`` with its sampled source and that source's target word count (``wanted``)."""
        quotas = targets.withColumn("wanted", F.round("target").cast("long")).filter(
            "wanted > 0"
        )
        # Each epoch can end with a partial block, so round the block count up per epoch.
        full_epoch_blocks = (
            f"(wanted div source_size) * ({self._blocks_for('source_size')})"
        )
        quotas = quotas.withColumn(
            "quota",
            F.expr(f"{full_epoch_blocks} + {self._blocks_for('wanted % source_size')}"),
        )
        ranges = workspace.store(
            with_exclusive_prefix_sum(
                quotas, "first", F.col("quota"), [], ["key"], workspace
            )
        )
        n_slots = ranges.agg(F.sum("quota")).first()[0] or 0
        bins = ranges.withColumn(
            "cell",
            F.expr(
                f"explode(sequence(first div {_CELL_SIZE}, (first + quota - 1) div {_CELL_SIZE}))"
            ),
        )
        sample_index = permute(F.col("id"), F.lit(max(1, n_slots)), F.lit(self.seed))
        slots = workspace.store(
            ranges.sparkSession.range(n_slots).select(
                F.col("id").alias("slot"), sample_index.alias("ticket")
            )
        )
        joined = slots.withColumn("cell", F.expr(f"ticket div {_CELL_SIZE}")).join(
            bins, "cell"
        )
        return joined.filter("ticket >= first AND ticket < first + quota").select(
            "slot", "key", "source_size", "wanted"
        )

    def _blocks_for(self, words_expr: str) -> str:
        return f"({words_expr} + {self.block_words - 1}) div {self.block_words}"

    def _draws(self, slots: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
        """Return each slot's sampled ``block`` and the remaining word budget of its source (``room``)."""
        shard = F.expr(f"slot div {self.shard_blocks} AS shard")
        sorted_slots = F.sort_array(F.collect_list("slot")).alias("slots")
        grouped = slots.groupBy(shard, "key", "source_size", "wanted").agg(sorted_slots)
        with_offsets = with_exclusive_prefix_sum(
            grouped, "before", F.size("slots"), ["key"], ["shard"], workspace
        )
        # These few rows each explode into many. Repartition, or Spark would coalesce them into too few partitions.
        n_partitions = int(slots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        with_offsets = with_offsets.repartition(n_partitions, "shard", "key")
        draws = with_offsets.selectExpr(
            "*",
            "posexplode(slots) AS (turn, slot)",
            f"{self._blocks_for('source_size')} AS n",
        )
        draws = draws.selectExpr(
            "*", "(before + turn) div n AS epoch", "(before + turn) % n AS place"
        )
        position = F.col("place")
        n_full_blocks = F.expr(f"source_size div {self.block_words}")
        permuted = permute(
            position, n_full_blocks, F.xxhash64(F.lit(self.seed), "key", "epoch")
        )
        block = F.when(position < n_full_blocks, permuted).otherwise(position)
        remaining = (
            F.col("wanted")
            - F.col("epoch") * F.col("source_size")
            - position * self.block_words
        )
        return draws.select(
            "shard",
            "slot",
            "key",
            "epoch",
            block.alias("block"),
            remaining.alias("room"),
        )

    def _pieces(self, doc_offsets: DataFrame, draws: DataFrame) -> DataFrame:
        blocks_expr = f"explode(sequence(start div {self.block_words}, (start + size - 1) div {self.block_words}))"
        sampled = (
            doc_offsets.filter("size > 0")
            .withColumn("block", F.expr(blocks_expr))
            .join(draws, ["key", "block"])
        )
        doc_start = F.col("start")
        block_start = F.col("block") * self.block_words
        start = F.greatest(doc_start, block_start)
        end = F.least(
            doc_start + F.col("size"),
            block_start + F.least("room", F.lit(self.block_words)),
        )
        span_columns = {
            "offset": start - block_start,
            "first_word": start - doc_start,
            "n_words": end - start,
        }
        pieces = sampled.withColumns(
            {name: value.cast("int") for name, value in span_columns.items()}
        )
        return pieces.filter("n_words > 0").drop("room")
