"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

With a single tree over the whole corpus, the bitmaps would saturate a few levels above the leaves. Shingle sets are
therefore first partitioned into candidate groups (``family``). Each family gets its own tree, whose lower levels are
stored in blocks:

1. Count shingles across the corpus. Documents with too many unique shingles cannot match and are filtered out, and
   documents with identical sets are deduplicated into one node.
2. Apply prefix filtering: two similar sets must share a shingle in their prefixes (their rarest shingles). Each prefix
   shingle maps to one family and a set is assigned to all the families of its prefix, so no match is missed.
   Co-occurring shingles map to the same family to limit replication. A pair that shares several families is counted
   only in the first.
3. Traverse the levels above the blocks in Spark, from each family's root, pruning pairs by bitmap and size range.
4. Traverse each remaining block pair down to individual sets within a task. Large families are distributed across
   many tasks, and each task returns one row per set rather than per pair.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from houselights.functions.binding import with_value
from houselights.llm import arrays, groups, shards
from houselights.llm.batches import pack, to_values_and_offsets
from houselights.llm.frames import with_exclusive_prefix_sum
from houselights.llm.shards import Shards
from houselights.llm.signature_trees import ROOT_BITS, SetBlock, find_similar_pairs
from houselights.llm.texts import Words
from houselights.scratch import ScratchWorkspace, materialize

_SET_SCHEMA = "node long, doc_id long, id_order long, n_shingles long, fingerprint binary, shared binary, prefix array<long>"
_BLOCK_SCHEMA = """
    family long, block long,
    root struct<bitmap: array<long>, lost: long, smallest: long, largest: long>,
    sets struct<members: binary, tokens: binary, earlier_families: array<array<long>>>
"""
# Minimum block capacity, in shingles, allocated to each set. This bounds the number of sets per block.
_MIN_CAPACITY = 512
# Each level above the blocks costs a Spark job, so these levels use a higher fan-out than those within a task.
_UPPER_FAN_OUT = 8
# Lower-precision counts would tie across passages, so a prefix would draw from each instead of only the rarest.
_COUNT_DTYPE = np.uint16


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Words are compared after ASCII lowercasing. A text with fewer than ``shingle_words`` words is treated as a single
    shingle. Null texts and texts without words have no shingles and never match, even each other. Duplicate rows
    match each other. Each text is shingled in a single task, at eight bytes per word, and its shingles must total
    less than 2 GB.
    """

    shingle_words: int = 5
    percent: int = 80
    block_shingles: int = 1 << 18
    shard_bytes: int = shards.SHARD_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and the threshold must lie between 1 and 100 percent"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``kept`` for each document.

        ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
        ``kept`` is true for exactly one row per component, the earliest.
        """
        return self._components(
            Shards.of(docs.select("doc_id", "text"), self.shard_bytes)
        ).drop("node")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the earliest document in each connected component, preserving all columns."""
        sharded = Shards.of(docs, self.shard_bytes)
        duplicates = self._components(sharded).filter("NOT kept")
        duplicates = duplicates.select(
            F.shiftright("node", shards.POSITION_BITS).alias("shard"), "node"
        )

        def drop_duplicates(shard: pa.Table, to_drop: pa.Table) -> pa.Table:
            keep_indices = np.delete(
                np.arange(len(shard)),
                shards.address_positions(to_drop["node"].to_numpy()),
            )
            return shard.select(["text", "rest"]).take(keep_indices)

        deduplicated = sharded.map_with(
            duplicates, drop_duplicates, sharded.schema_with_rest("text string")
        )
        return shards.restore_columns(deduplicated, docs)

    def _components(self, sharded: Shards) -> DataFrame:
        with ScratchWorkspace(sharded.rows.sparkSession, "jaccard") as workspace:
            counts = sharded.count_keys(
                lambda shard: self._shingles(shard)[0], _COUNT_DTYPE
            )
            sets = workspace.store(
                sharded.map_with(counts, self._describe_sets, _SET_SCHEMA)
            )
            row_key = F.struct("id_order", "node", "doc_id")
            nodes = workspace.store(
                sets.filter("fingerprint IS NOT NULL")
                .groupBy("fingerprint", "n_shingles")
                .agg(F.min(row_key).alias("first"), F.count("*").alias("copies"))
                .withColumn("node", F.col("first.node"))
            )
            prefixes = sets.select("node", "n_shingles", "prefix").join(
                nodes.select("node"), "node"
            )
            members = self._families(workspace.store(prefixes), workspace)
            blocks = self._blocks(
                workspace.store(
                    members.join(nodes, "node").drop("fingerprint", "first")
                ),
                sets,
                workspace,
            )
            summaries = self._block_pairs(blocks, workspace).mapInArrow(
                self._traverse, groups.SUMMARY_SCHEMA
            )
            resolved = groups.resolve_groups(nodes, summaries, workspace).select(
                "fingerprint", "n_links", "leader"
            )
            candidates = sets.join(resolved, "fingerprint")
            singletons = sets.filter("fingerprint IS NULL").withColumns(
                {"n_links": F.lit(0).cast("long"), "leader": row_key}
            )
            columns = (
                "leader.doc_id AS component_id",
                "n_links",
                "leader.node = node AS kept",
                "node",
            )
            return materialize(
                candidates.unionByName(singletons).selectExpr(
                    "doc_id", "n_shingles", *columns
                ),
                "components",
            )

    def _shingles(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's sorted, distinct shingle hashes as a flat array with offsets."""
        words = Words.of(pc.ascii_lower(shard["text"]))
        hashes = words.hashes()
        windows = arrays.window_hashes(hashes, self.shingle_words)
        sets = []
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - start >= self.shingle_words:
                shingles = np.sort(windows[start : end - self.shingle_words + 1])
                sets.append(shingles[arrays.run_offsets(shingles)[:-1]])
            else:
                sets.append(arrays.window_hashes(hashes[start:end], end - start))
        return np.concatenate(sets), arrays.lengths_to_offsets(
            np.array([len(shingles) for shingles in sets])
        )

    def _describe_sets(self, shard: pa.Table, counts: pa.Table) -> pa.Table:
        """Compute each document's set size and, if it can match, its fingerprint, non-unique shingles and prefix."""
        shingles, offsets = self._shingles(shard)
        frequency = shards.lookup_key_counts(shingles, counts, _COUNT_DTYPE)
        sizes = np.diff(offsets)
        doc_index = arrays.owners(sizes)
        n_shared = np.bincount(doc_index[frequency > 1], minlength=len(sizes))
        min_overlap = np.maximum(1, -(-self.percent * sizes // 100))
        can_match = n_shared >= min_overlap
        mask = (frequency > 1) & can_match[doc_index]
        shared = shingles[mask]
        starts = arrays.lengths_to_offsets(n_shared * can_match)
        # Unique shingles are the rarest, so they already count towards the prefix length.
        prefix_sizes = (n_shared - min_overlap + 1) * can_match
        prefixes = shared[np.lexsort((frequency[mask], doc_index[mask]))][
            arrays.expand_ranges(starts[:-1], prefix_sizes)
        ]
        fingerprints = [
            (
                hashlib.blake2b(shingles[start:end], digest_size=16).digest()
                if is_candidate
                else None
            )
            for start, end, is_candidate in zip(offsets[:-1], offsets[1:], can_match)
        ]
        return pa.table(
            {
                "node": shards.shard_base_address(shard) + np.arange(len(shard)),
                "doc_id": shard["doc_id"],
                "id_order": shard["id_order"],
                "n_shingles": sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "shared": pack(shared, starts),
                "prefix": pa.ListArray.from_arrays(
                    arrays.lengths_to_offsets(prefix_sizes), prefixes.view(np.int64)
                ),
            }
        )

    def _meetings(self, prefixes: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
        """Return one row per ``node`` and candidate bucket (``meeting``), with the bucket's node ``count``.

        A bucket holds the sets that share a prefix shingle and fall in a run of consecutive size classes. Sets two
        classes apart cannot be similar, so buckets are split at empty classes. This avoids pairing a long text with
        all the short texts it contains.
        """
        size_class = F.floor(F.log(100.5 / self.percent, F.col("n_shingles"))).alias(
            "class"
        )
        entries = prefixes.select(
            "node", size_class, F.explode("prefix").alias("shingle")
        )
        class_window = Window.partitionBy("shingle").orderBy("class")
        is_adjacent = (F.col("class") - F.lag("class").over(class_window)).eqNullSafe(1)
        classes = (
            entries.groupBy("shingle", "class")
            .count()
            .withColumn("first", F.when(~is_adjacent, F.col("class")))
        )
        classes = classes.withColumn("first", F.max("first").over(class_window))
        bucket_sizes = classes.withColumn(
            "count", F.sum("count").over(Window.partitionBy("shingle", "first"))
        )
        bucketed = entries.join(
            workspace.store(bucket_sizes.filter("count > 1")), ["shingle", "class"]
        )
        return workspace.store(
            bucketed.select(
                "node", F.xxhash64("shingle", "first").alias("meeting"), "count"
            )
        )

    def _families(self, prefixes: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
        """Return one row per ``node`` and assigned ``family``, with the node's ``earlier_families``.

        Each set votes for its largest bucket as the family id, and each bucket is assigned to the family with a strict
        majority of its sets' votes. Near-duplicates therefore form one family, as do sets that share boilerplate. A
        bucket with no majority gets a new family, keyed by one of its sets, to avoid inflating the existing ones.
        """
        buckets = self._meetings(prefixes, workspace)
        node_votes = buckets.groupBy("node").agg(
            F.max(F.struct("count", "meeting"))["meeting"].alias("family")
        )
        grouped_votes = buckets.join(workspace.store(node_votes), "node").groupBy(
            "meeting", "count", "family"
        )
        vote_counts = grouped_votes.agg(
            F.count("*").alias("votes"), F.min(F.xxhash64("node")).alias("founder")
        )
        family_id = F.coalesce(
            F.max(F.when(2 * F.col("votes") > F.col("count"), F.col("family"))),
            F.min("founder"),
        )
        assignments = workspace.store(
            vote_counts.groupBy("meeting").agg(family_id.alias("family"))
        )
        node_families = (
            buckets.join(assignments, "meeting")
            .groupBy("node")
            .agg(F.sort_array(F.collect_set("family")).alias("all"))
        )
        members = node_families.select(
            "*", F.posexplode("all").alias("place", "family")
        )
        return members.select(
            "node",
            "family",
            F.slice("all", 1, F.col("place")).alias("earlier_families"),
        )

    def _blocks(
        self, members: DataFrame, sets: DataFrame, workspace: ScratchWorkspace
    ) -> DataFrame:
        """Split each family, ordered by set size, into blocks that fit in a task, and compute their root signatures."""
        capacity = F.least(
            F.greatest("n_shingles", F.lit(_MIN_CAPACITY)), F.lit(self.block_shingles)
        )
        assigned = with_exclusive_prefix_sum(
            members, "before", capacity, ["family"], ["n_shingles", "node"], workspace
        )
        assigned = assigned.withColumn(
            "block", F.expr(f"before div {self.block_shingles}")
        )
        with_shingles = assigned.join(
            sets.filter("fingerprint IS NOT NULL").select("node", "shared"), "node"
        )
        return workspace.store(
            with_shingles.groupBy("family", "block").applyInArrow(
                _pack_block, _BLOCK_SCHEMA
            )
        )

    def _roots_may_link(self, left: Column, right: Column) -> Column:
        common_bits = F.zip_with(
            left.bitmap, right.bitmap, lambda a, b: F.bit_count(a.bitwiseAND(b))
        )
        overlap = F.aggregate(
            common_bits, F.least(left.lost, right.lost), lambda acc, bits: acc + bits
        )

        def reaches_threshold(max_overlap: Column) -> Column:
            min_union = (
                F.greatest(left.smallest, max_overlap)
                + F.greatest(right.smallest, max_overlap)
                - max_overlap
            )
            return 100 * max_overlap >= self.percent * min_union

        return with_value(
            F.least(overlap, left.largest, right.largest), reaches_threshold
        )

    def _close_children(self, parent_pairs: DataFrame, level: DataFrame) -> DataFrame:
        """Expand parent pairs into their child pairs in ``level``, pruning those that cannot match."""
        n_partitions = int(level.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        first_child = F.col("other_parent") * _UPPER_FAN_OUT
        other_children = F.explode(
            F.sequence(
                first_child, F.least(first_child + _UPPER_FAN_OUT - 1, F.col("block"))
            )
        )
        return (
            level.withColumn("parent", F.expr(f"block div {_UPPER_FAN_OUT}"))
            .join(
                parent_pairs.toDF("family", "parent", "other_parent"),
                ["family", "parent"],
            )
            .repartition(n_partitions, "family", "block", "other_parent")
            .withColumn("other_block", other_children)
            .join(
                level.toDF("family", "other_block", "other_root"),
                ["family", "other_block"],
            )
            .filter(self._roots_may_link(F.col("root"), F.col("other_root")))
            .select("family", "block", "other_block")
        )

    def _close_blocks(self, roots: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
        """Traverse each ``family`` tree and return the candidate pairs of a ``block`` and an earlier ``other_block``."""
        pairs = roots.filter("block = 1").selectExpr(
            "family", "0L AS block", "0L AS other_block"
        )
        levels = [workspace.store(roots.join(pairs, "family", "left_semi"))]
        max_index = levels[0].agg(F.max("block")).first()[0] or 0
        while max_index := max_index // _UPPER_FAN_OUT:
            levels.append(workspace.store(_build_parent_level(levels[-1])))
        for level in reversed(levels):
            pairs = workspace.store(self._close_children(pairs, level))
        return pairs.filter("other_block < block")

    def _block_pairs(self, blocks: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
        """Return ``sets`` and ``other_sets`` per candidate block pair, plus a ``sets``-only row per block to self-join."""
        left_keys = ["family", "block"]
        right_keys = ["other_family", "other_block"]
        other_blocks = blocks.toDF(*(f"other_{name}" for name in blocks.columns))
        pairs = self._close_blocks(
            blocks.select(*left_keys, "root"), workspace
        ).withColumn("other_family", F.col("family"))
        joined = pairs.join(blocks.drop("root"), left_keys).join(
            other_blocks.drop("other_root"), right_keys
        )
        return joined.select("sets", "other_sets").unionByName(
            blocks.select("sets"), allowMissingColumns=True
        )

    def _traverse(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = []
            for sets, other_sets in zip(batch["sets"], batch["other_sets"]):
                members, block = _unpack_block(sets)
                if other_sets.is_valid:
                    other_members, other_block = _unpack_block(other_sets)
                    left, right = find_similar_pairs(block, other_block, self.percent)
                    members = np.hstack([members, other_members])
                    right = right + len(block.sizes)
                else:
                    left, right = find_similar_pairs(block, block, self.percent)
                sides = (side for side in (sets, other_sets) if side.is_valid)
                earlier_families = pa.concat_arrays(
                    [side["earlier_families"].values for side in sides]
                )
                if len(left) and len(earlier_families.values):
                    is_first_occurrence = ~groups.lists_overlap(
                        earlier_families, left, right
                    )
                    left = left[is_first_occurrence]
                    right = right[is_first_occurrence]
                summaries.append(groups.summarise_edges(*members, left, right))
            yield pa.concat_batches(summaries)


def _build_parent_level(level: DataFrame) -> DataFrame:
    """Build the next level of each family's tree by ORing the child bitmaps and merging their size ranges."""
    empty_bitmap = F.array_repeat(F.lit(0).cast("long"), ROOT_BITS // 64)
    child_bitmaps = F.collect_list("root.bitmap")
    bitmap = F.aggregate(
        child_bitmaps,
        empty_bitmap,
        lambda acc, x: F.zip_with(acc, x, lambda a, b: a.bitwiseOR(b)),
    )
    size_range = F.min("root.smallest").alias("smallest"), F.max("root.largest").alias(
        "largest"
    )
    root = F.struct(
        bitmap.alias("bitmap"), F.max("root.lost").alias("lost"), *size_range
    ).alias("root")
    return level.groupBy(
        "family", F.expr(f"block div {_UPPER_FAN_OUT}").alias("block")
    ).agg(root)


def _pack_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
    (tokens, offsets), sizes = (
        to_values_and_offsets(rows["shared"], np.uint64),
        rows["n_shingles"].to_numpy(),
    )
    bitmap, collisions = SetBlock(
        sizes, tokens, arrays.owners(np.diff(offsets))
    ).root_signature()
    root = {
        "bitmap": [bitmap.view(np.int64)],
        "lost": [collisions],
        "smallest": sizes[:1],
        "largest": sizes[-1:],
    }
    members = np.stack(
        [rows["node"].to_numpy(), rows["copies"].to_numpy(), sizes, np.diff(offsets)]
    )
    earlier_families = pa.ListArray.from_arrays(
        [0, len(rows)], rows["earlier_families"].combine_chunks()
    )
    sets = {
        "members": [members.tobytes()],
        "tokens": [tokens.tobytes()],
        "earlier_families": earlier_families,
    }
    root, sets = (pa.record_batch(fields).to_struct_array() for fields in (root, sets))
    return pa.table(
        {
            "family": rows["family"][:1],
            "block": rows["block"][:1],
            "root": root,
            "sets": sets,
        }
    )


def _unpack_block(sets: pa.StructScalar) -> tuple[np.ndarray, SetBlock]:
    """Deserialise a block into a two-row array of node ids and copy counts, and its ``SetBlock``."""
    members = np.frombuffer(sets["members"].as_py(), np.int64).reshape(4, -1)
    return members[:2], SetBlock(
        members[2],
        np.frombuffer(sets["tokens"].as_py(), np.uint64),
        arrays.owners(members[3]),
    )
