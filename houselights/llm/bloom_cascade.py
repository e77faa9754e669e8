"""Bloom filter cascades, built and probed with native Spark expressions.

The first level contains the listed keys. The second contains the first level's false positives within a known universe,
the third contains the listed keys that are false positives of the second, and so on until none remain. A key in that
universe is listed if and only if it passes an odd number of consecutive levels. See Larisch et al., "CRLite".
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.scratch import ScratchWorkspace

_LATER_LEVEL_ERROR_RATE = 1 / 16


def _bit_index(key: Column, seed: int, probe: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), probe, key), F.lit(64 * n_words))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit ``words``, with ``probes`` hash functions."""

    seed: int
    probes: int
    words: tuple[int, ...]

    @classmethod
    def build(
        cls, keys: DataFrame, n_keys: int, error_rate: float, seed: int
    ) -> BloomFilter:
        """Build a filter from the ``key`` column. Executors aggregate the bits; only the final words are collected."""
        n_probes = math.ceil(-math.log2(error_rate))
        n_words = math.ceil(n_keys * n_probes / math.log(2) / 64)
        key_probes = keys.select(
            "key", F.explode(F.sequence(F.lit(1), F.lit(n_probes))).alias("probe")
        )
        bits = key_probes.select(
            _bit_index(F.col("key"), seed, F.col("probe"), n_words).alias("bit")
        )
        words_by_index = dict(
            bits.groupBy(F.expr("bit div 64"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
            .collect()
        )
        return cls(
            seed,
            n_probes,
            tuple(words_by_index.get(index, 0) for index in range(n_words)),
        )

    def may_contain(self, key: Column) -> Column:
        # Spark constant-folds this into one array literal. A list of literals would add a plan node per word.
        words = F.from_json(F.lit(json.dumps(self.words)), "array<long>")

        def is_set(probe: Column) -> Column:
            bit = _bit_index(key, self.seed, probe, len(self.words))
            return (
                F.getbit(
                    F.get(words, F.shiftright(bit, 6).cast("int")),
                    (bit % 64).cast("int"),
                )
                == 1
            )

        return F.forall(F.sequence(F.lit(1), F.lit(self.probes)), is_set)


@dataclass(frozen=True)
class BloomCascade:
    """An exact membership test for keys in a known universe. Keys outside it may be false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, listed: DataFrame, universe: DataFrame, universe_size: int
    ) -> BloomCascade:
        """Build a cascade from two DataFrames with a non-null ``key`` column. The universe may contain duplicates.

        The first level is sized to yield about as many false positives as there are listed keys, so only those keys are
        shuffled. The cascade uses about 1.44 log2(universe size / list size) + 7 bits per listed key.
        """
        with ScratchWorkspace(listed.sparkSession, "cascade") as workspace:
            members = workspace.store(listed.select("key").distinct())
            n_members = members.count()
            if not n_members:
                return cls(())
            error_rate = min(_LATER_LEVEL_ERROR_RATE, n_members / max(1, universe_size))
            levels = [BloomFilter.build(members, n_members, error_rate, seed=0)]
            candidates = universe.filter(levels[0].may_contain(F.col("key")))
            flagged = candidates.selectExpr("key", "false AS listed").union(
                members.selectExpr("key", "true")
            )
            false_positives = workspace.store(
                flagged.groupBy("key")
                .agg(F.max("listed").alias("listed"))
                .filter("NOT listed")
            )
            while n_false_positives := false_positives.count():
                levels.append(
                    BloomFilter.build(
                        false_positives,
                        n_false_positives,
                        _LATER_LEVEL_ERROR_RATE,
                        seed=len(levels),
                    )
                )
                members, false_positives = false_positives, workspace.store(
                    members.filter(levels[-1].may_contain(F.col("key")))
                )
            return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership. A key is a member of a level if it passes that filter and is not a member of the next."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = F.when(level.may_contain(key), ~is_member).otherwise(False)
        return is_member
