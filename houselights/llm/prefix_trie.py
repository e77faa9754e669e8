"""Build a prefix trie over conversations to find shared prefixes and the tokens saved by computing each only once.

Identical conversations are first deduplicated into one *sequence*, with a weight and a list of the conversations that
end there. Only the sequences are expanded into prefixes, and the weighted prefixes are aggregated into nodes. The
leaves are the sequences that remain after an anti-join with all proper prefixes.

A prefix is identified by a 128-bit key: the XOR of its turns' SHA-256 digests, each hashed with its depth. Keys can
therefore be combined from partial aggregates. No task needs a whole conversation, duplicate group or set of children,
the number of shuffles does not depend on the depth, and text is shuffled only to break ties between turn numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from houselights.llm.frames import with_exclusive_prefix_sum
from houselights.operators.sets import union_by_name
from houselights.scratch import ScratchWorkspace, materialize_concurrently
from houselights.shipping import ship_package

_KEY_FIELDS = ("high", "low")
_SEGMENT_KEYS = ["conv_id", "segment"]


class PrefixTrie(NamedTuple):
    """Two materialized tables that share the join key ``node``.

    ``nodes`` has one row per distinct prefix of turns. A node's members are the conversations with that prefix.

    - ``conv_id`` and ``depth``: the smallest member id and the number of turns, which identify the node's last turn;
    - ``parent_conv_id``: the ``conv_id`` of the parent node, null for the root at depth 0;
    - ``n_convs``, ``n_children`` and ``n_leaves``: the number of members, children and leaves in its subtree, which
      includes the node itself;
    - ``saved_tokens``: over its subtree, the sum of each node's ``n_convs - 1`` times the ``tokens`` of its last turn.

    ``ends`` holds the ``conv_ids`` that end at each node, split into sorted arrays that are ordered by ``chunk``.
    """

    nodes: DataFrame
    ends: DataFrame

    def conversations(self) -> DataFrame:
        """Return each ``conv_id`` with ``n_turns``, ``n_copies`` (including itself) and ``n_longer`` (its extensions).

        ``kept`` flags the conversation with the smallest id at each leaf. Together these cover every turn in the trie,
        and all others are duplicates or prefixes of them. Large duplicate groups are exploded one chunk at a time.
        """
        copy_counts = self.ends.groupBy("node").agg(
            F.sum(F.size("conv_ids")).alias("n_copies")
        )
        sequences = self.nodes.join(copy_counts, "node").withColumnRenamed(
            "conv_id", "first_id"
        )
        chunks = self.ends.join(sequences, "node").repartition("node", "chunk")
        return chunks.withColumn("conv_id", F.explode("conv_ids")).selectExpr(
            "conv_id",
            "depth AS n_turns",
            "n_copies",
            "n_convs - n_copies AS n_longer",
            "n_children = 0 AND conv_id = first_id AS kept",
        )

    def leaf_turns(self, turns: DataFrame) -> DataFrame:
        """Filter ``turns`` to the ``kept`` :meth:`conversations`, preserving all columns. Null ids are dropped."""
        leaf_ids = self.nodes.filter("n_children = 0").select("conv_id")
        return turns.join(
            leaf_ids, turns["conv_id"] == leaf_ids["conv_id"], "left_semi"
        )

    def end_digests(self) -> DataFrame:
        """Return ``ends_sha256`` per terminal ``node``: the digest of the ids ending there, sorted and comma-separated.

        SHA-256 cannot be combined from partial aggregates, so each node's chunks are streamed through the hash in order
        without being retained.
        """
        ship_package(self.ends.sparkSession)
        joined_ids = (
            F.array_join(F.col("conv_ids").cast("array<string>"), ",")
            .cast("binary")
            .alias("ids")
        )
        chunks = self.ends.select("node.*", "chunk", joined_ids)
        sorted_chunks = (
            chunks.repartition(*_KEY_FIELDS)
            .sortWithinPartitions(*_KEY_FIELDS, "chunk")
            .drop("chunk")
        )
        digests = sorted_chunks.mapInArrow(
            _hash_end_lists, "high long, low long, ends_sha256 string"
        )
        return digests.select(F.struct(*_KEY_FIELDS).alias("node"), "ends_sha256")


def _hash_end_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(chunks)[2])
        for chunk in chunks:
            hasher.update(b"," + chunk[2])
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    digests = (
        (*node, hash_chunks(chunks))
        for node, chunks in groupby(rows, key=lambda row: row[:2])
    )
    while output_rows := list(islice(digests, 10_000)):
        yield pa.record_batch(
            [list(column) for column in zip(*output_rows)],
            [*_KEY_FIELDS, "ends_sha256"],
        )


def _node_key(key_parts: Iterator[Column]) -> Column:
    return F.struct(*(part.alias(name) for part, name in zip(key_parts, _KEY_FIELDS)))


@dataclass(frozen=True)
class TrieBuilder:
    """Builds a :class:`PrefixTrie`, processing turns in segments of ``segment_turns``, ids in chunks of ``chunk_ids``."""

    segment_turns: int = 1024
    chunk_ids: int = 4096

    def build(
        self,
        turns: DataFrame,
        listed: DataFrame | None = None,
        tokens: Column | None = None,
    ) -> PrefixTrie:
        """Build the trie from rows with an integer ``conv_id``, a ``turn`` of any sortable type, ``role`` and ``text``.

        ``listed`` optionally supplies additional ``conv_id`` values. Those with no turns end at the root. ``tokens`` is
        an expression over role and text for the size of a turn, and defaults to the text length in code points.

        A null role or text is treated as empty, and text is compared in full regardless of length. Null turns sort
        first, and ties on ``turn`` are broken by role and text. A duplicate row counts as an additional turn. Rows with
        a null ``conv_id`` and any other columns are ignored. With no conversations there are no nodes, not even a root.
        """
        with ScratchWorkspace(turns.sparkSession, "prefix-trie") as workspace:
            steps = self._steps(
                turns, listed, F.length("text") if tokens is None else tokens, workspace
            )
            segments = workspace.store(self._segments(steps))
            conversations = segments.filter("segment = 0").select(
                "conv_id", F.col("whole").alias("node"), "n_segments"
            )
            sequences = workspace.store(
                conversations.groupBy("node", "n_segments").agg(
                    F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")
                )
            )
            chunks = conversations.groupBy(
                "node", F.expr(f"conv_id div {self.chunk_ids}").alias("chunk")
            )
            ends = chunks.agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
            prefixes = workspace.store(
                self._prefixes(
                    steps,
                    segments.join(
                        _explode_by_segment(sequences, "weight"), _SEGMENT_KEYS
                    ),
                )
            )
            return PrefixTrie(
                *materialize_concurrently(
                    self._nodes(prefixes, sequences, workspace), ends
                )
            )

    def _steps(
        self,
        turns: DataFrame,
        listed: DataFrame | None,
        tokens: Column,
        workspace: ScratchWorkspace,
    ) -> DataFrame:
        """Return each turn's ``depth``, ``tokens`` and key hashes, plus an empty depth-0 row per conversation."""
        conv_id = F.col("conv_id").cast("long").alias("conv_id")
        content_cols = (
            F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
        )
        turns = turns.select(
            conv_id, F.struct("turn").alias("turn"), *content_cols
        ).dropna(subset="conv_id")
        encoded_turn = F.concat(
            F.octet_length("role").cast("string"), F.lit(":"), "role", "text"
        )
        digest = F.substring(F.unhex(F.sha2(encoded_turn, 256)), 1, 16).alias("digest")
        digests = workspace.store(
            turns.select(
                "conv_id",
                "turn",
                digest,
                F.zeroifnull(tokens.cast("long")).alias("tokens"),
            )
        )

        order_cols = ["turn"]
        turn_keys = ["conv_id", "turn"]
        tied_keys = workspace.store(
            digests.groupBy(turn_keys).count().filter("count > 1")
        )
        if not tied_keys.isEmpty():
            tiebreakers = (
                turns.join(tied_keys, turn_keys, "left_semi")
                .select(*turn_keys, digest, "role", "text")
                .distinct()
            )
            digests, order_cols = workspace.store(
                digests.join(tiebreakers, [*turn_keys, "digest"], "left")
            ), ["turn", "role", "text"]
        numbered = with_exclusive_prefix_sum(
            digests, "earlier", F.lit(1), ["conv_id"], order_cols, workspace
        )

        depth = (F.col("earlier") + 1).alias("depth")
        zero = F.lit(0).cast("long")
        key_hashes = (
            F.xxhash64(depth, F.substring("digest", 1 + 8 * i, 8)).alias(name)
            for i, name in enumerate(_KEY_FIELDS)
        )
        conv_ids = (
            union_by_name(
                *(df.select(conv_id) for df in (digests, listed) if df is not None)
            )
            .dropna()
            .distinct()
        )
        root_steps = conv_ids.withColumns(
            dict.fromkeys(("depth", "tokens", *_KEY_FIELDS), zero)
        )
        steps = union_by_name(
            numbered.select("conv_id", depth, "tokens", *key_hashes), root_steps
        )
        return workspace.store(
            steps.withColumn("segment", F.expr(f"depth div {self.segment_turns}"))
        )

    def _segments(self, steps: DataFrame) -> DataFrame:
        """Return the prefix key ``before`` each segment, the ``whole`` conversation's key and the tokens ``onward``."""
        conv_window = Window.partitionBy("conv_id")
        running_window = conv_window.orderBy("segment")
        totals = steps.groupBy(_SEGMENT_KEYS).agg(
            *(F.bit_xor(field).alias(field) for field in _KEY_FIELDS),
            F.sum("tokens").alias("tokens"),
        )
        return totals.select(
            *_SEGMENT_KEYS,
            _node_key(
                F.bit_xor(field).over(running_window).bitwiseXOR(F.col(field))
                for field in _KEY_FIELDS
            ).alias("before"),
            _node_key(
                F.bit_xor(field).over(conv_window) for field in _KEY_FIELDS
            ).alias("whole"),
            (
                F.sum("tokens").over(conv_window)
                - F.sum("tokens").over(running_window)
                + F.col("tokens")
            ).alias("onward"),
            F.count("*").over(conv_window).alias("n_segments"),
        )

    def _prefixes(self, steps: DataFrame, segments: DataFrame) -> DataFrame:
        """Return every prefix of each sequence, with its ``weight`` and the tokens from the prefix's last turn on."""
        running_window = Window.partitionBy(_SEGMENT_KEYS).orderBy("depth")
        node = _node_key(
            F.col("before")[field].bitwiseXOR(F.bit_xor(field).over(running_window))
            for field in _KEY_FIELDS
        )
        remaining_tokens = (
            F.col("onward") - F.sum("tokens").over(running_window) + F.col("tokens")
        )
        prefixes = steps.join(segments, _SEGMENT_KEYS).withColumns(
            {"node": node, "onward": remaining_tokens}
        )
        parent = F.when(
            F.col("depth") > 0,
            _node_key(
                F.col("node")[field].bitwiseXOR(F.col(field)) for field in _KEY_FIELDS
            ),
        )
        return prefixes.select(
            *_SEGMENT_KEYS,
            "depth",
            "node",
            parent.alias("parent"),
            "tokens",
            "onward",
            "weight",
        )

    def _nodes(
        self, prefixes: DataFrame, sequences: DataFrame, workspace: ScratchWorkspace
    ) -> DataFrame:
        member_aggs = F.min("conv_id").alias("conv_id"), F.sum("weight").alias(
            "n_convs"
        )
        # Salt the parent join key (column ``brood``) to avoid skew, since most nodes may be children of the root.
        n_salts = int(prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salt = F.pmod(F.xxhash64("conv_id"), F.lit(n_salts))
        nodes = prefixes.groupBy("node", "parent", "depth", "tokens").agg(*member_aggs)
        nodes = workspace.store(nodes).withColumn("brood", salt)
        salted_parents = (
            nodes.dropna(subset="parent").groupBy("parent", "brood").count()
        )
        salted_parents = workspace.store(
            salted_parents.join(
                nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id"),
                "parent",
            )
        )
        proper_prefixes = salted_parents.groupBy(F.col("parent").alias("node")).agg(
            F.sum("count").alias("n_children")
        )
        leaves = sequences.join(proper_prefixes, "node", "left_anti")

        # A node's tokens are charged once, to its smallest member, and count as saved for all others. The nodes charged
        # to a sequence form a suffix of it, so its cost from any depth on is the lesser of their total tokens
        # (``paid``) and its remaining tokens (``onward``).
        contributions = union_by_name(
            sequences.select("conv_id", "n_segments"),
            leaves.selectExpr("conv_id", "1 AS is_leaf"),
            nodes.selectExpr("conv_id", "tokens AS paid"),
        )
        sequence_stats = contributions.groupBy("conv_id").agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in contributions.columns[1:]
            )
        )
        saved_tokens = F.col("weight") * F.col("onward") - F.least("onward", "paid")
        subtree_stats = (
            prefixes.join(
                _explode_by_segment(sequence_stats, "is_leaf", "paid"), _SEGMENT_KEYS
            )
            .groupBy("node")
            .agg(
                F.sum("is_leaf").alias("n_leaves"),
                F.sum(saved_tokens).alias("saved_tokens"),
            )
        )
        with_stats = (
            nodes.join(subtree_stats, "node")
            .join(proper_prefixes, "node", "left")
            .fillna(0, "n_children")
        )
        metric_cols = ("n_convs", "n_children", "n_leaves", "saved_tokens", "tokens")
        with_parents = with_stats.join(salted_parents, ["parent", "brood"], "left")
        return with_parents.select(
            "conv_id", "depth", "parent_conv_id", *metric_cols, "node"
        )


def _explode_by_segment(sequences: DataFrame, *columns: str) -> DataFrame:
    """Replicate the given columns of each sequence once per segment, so that joining to its turns has no hot key."""
    return sequences.selectExpr(
        "conv_id", "explode(sequence(0L, n_segments - 1)) AS segment", *columns
    )
