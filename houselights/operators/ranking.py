"""Top-N and ranking operators that avoid sorting a whole group in a single task.

Filtering on ``row_number`` lets Spark apply the per-group limit within each task before the shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from houselights.operators.planning import broadcast_if_bounded
from houselights.scratch import materialize
from houselights.sources.literals import literal_table


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def top_n_with_share(
    df: DataFrame, group_col: str, item_col: str, weight_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return each group's top ``n`` items by weight, ties broken by item, with their ``share`` of the group total."""
    totals = df.groupBy(group_col).agg(F.sum(weight_col).alias("_total"))
    top_df = top_n_per_key(df, [group_col], [F.desc(weight_col), item_col], n, rank_col)
    return (
        top_df.join(totals, group_col)
        .withColumn("share", F.col(weight_col) / F.col("_total"))
        .drop("_total")
    )


def rank_by_weight(
    df: DataFrame, keys: Sequence[str], weight_col: str, rank_col: str
) -> DataFrame:
    """Rank the rows of each group by descending weight, nulls last. Ties share a rank and leave gaps, as in ``RANK``.

    Only each group's distinct weights are sorted; their ranks are then joined back to the rows.
    """
    weight_counts = df.groupBy(*keys, F.struct(weight_col).alias("_weight")).agg(
        F.count("*").alias("_rows")
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(F.desc("_weight"))
    )
    ranks = weight_counts.select(
        *keys, "_weight", (running_count - F.col("_rows") + 1).alias(rank_col)
    )
    return (
        df.withColumn("_weight", F.struct(weight_col))
        .join(ranks, [*keys, "_weight"])
        .select(*df.columns, rank_col)
    )


def relabel_beyond_top_n(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    weight_col: str,
    n: int,
    other_label: str,
    max_groups: int | None = None,
) -> DataFrame:
    """Set ``label_col`` to ``other_label`` for rows outside the top ``n`` by descending weight. No rows are dropped.

    Ties share a rank and null weights rank last, so a row is in the top ``n`` exactly when its weight is at least
    the group's n-th largest, or the group has fewer than ``n`` non-null weights. Only that cutoff is computed
    per group.
    """
    weights = df.filter(F.isnotnull(weight_col)).select(
        *keys, F.col(weight_col).alias("_cutoff")
    )
    cutoffs = top_n_per_key(weights, keys, [F.desc("_cutoff")], n, "_position").filter(
        F.col("_position") == n
    )
    in_top_n = F.isnull("_cutoff") | (F.col(weight_col) >= F.col("_cutoff"))
    return (
        df.join(broadcast_if_bounded(cutoffs, max_groups), list(keys), "left")
        .withColumn(
            label_col, F.when(in_top_n, F.col(label_col)).otherwise(other_label)
        )
        .select(df.columns)
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number, starting at 1, in the given sort order.

    The rows are range-partitioned, sorted and materialized. Each partition is numbered independently, then offset by
    the row count of the preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_id")).collect()
    )
    starts = itertools.accumulate(
        (row_count for _, row_count, _ in partition_stats), initial=1
    )
    offsets = [
        (partition_id, start - first_id)
        for (partition_id, _, first_id), start in zip(partition_stats, starts)
    ]
    joined_df = sorted_df.join(
        literal_table(df.sparkSession, offsets, "_range int, _shift bigint"), "_range"
    )
    return joined_df.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
    )
