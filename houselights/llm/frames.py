"""DataFrame helpers shared by the corpus operators. None of them run Python on the executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from houselights.scratch import ScratchWorkspace

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
MAX_ID = 2**63 - 1
MIN_SPLIT_BYTES = 256 * 1024


def split_words(text: str) -> Column:
    """Split a text column on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns except ``excluded``, quoting their names to handle special characters."""
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def set_aside(df: DataFrame, *excluded: str) -> tuple[list[Column], list[Column]]:
    """Return projections that alias all columns except ``excluded`` to avoid name collisions, and restore the names."""
    original_names = [name for name in df.columns if name.lower() not in excluded]
    aliased_cols = [
        column.alias(f"_own_{index}")
        for index, column in enumerate(columns_except(df, *excluded))
    ]
    return aliased_cols, [
        F.col(f"_own_{index}").alias(name) for index, name in enumerate(original_names)
    ]


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null long sort key, with null ids last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))


def valid_utf8_text() -> Column:
    """Return ``text`` with invalid UTF-8 bytes replaced by U+FFFD, so that Python can decode it."""
    return F.make_valid_utf8("text").alias("text")


def total_bytes(df: DataFrame, column: str) -> int:
    """Return the total size of a string or binary column in bytes."""
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0


def count_splits(df: DataFrame, size_bytes: int, split_bytes: int) -> int:
    """Return the number of splits for ``size_bytes``: ``split_bytes`` each, or less to use all shuffle partitions."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        1,
        -(-size_bytes // split_bytes),
        min(n_partitions, size_bytes // MIN_SPLIT_BYTES),
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows of each group. Group keys must not be null.

    Rows are range-partitioned so that no task has to process a whole group. Each partition's running sum is offset by
    the totals of the preceding partitions.
    """
    partitioned = workspace.store(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = partitioned.groupBy(*keys, "_range").agg(F.sum(amount).alias("_total"))
    offset = F.sum("_total").over(preceding_rows.partitionBy(*keys).orderBy("_range"))
    local_sum = F.sum(amount).over(
        preceding_rows.partitionBy(*keys, "_range").orderBy(*order_by)
    )
    with_offsets = partitioned.join(
        totals.select(*keys, "_range", offset.alias("_base")), [*keys, "_range"]
    )
    return with_offsets.withColumn(
        output_col, F.zeroifnull("_base") + F.zeroifnull(local_sum)
    ).drop("_range", "_base")
