"""Query planner hints and optimizer workarounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20


def evaluate_once(rows: DataFrame, *columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Spark inlines a regular column's expression into every filter that references it, but not a generator's output.
    """
    return rows.select("*", F.inline(F.array(F.struct(*columns))))


def broadcast_if_bounded(rows: DataFrame, max_rows: int | None) -> DataFrame:
    """Add a broadcast hint if ``max_rows`` is known and within the limit. Otherwise, Spark decides based on size."""
    return (
        F.broadcast(rows)
        if max_rows is not None and max_rows <= MAX_BROADCAST_ROWS
        else rows
    )


def broadcast_if_few(rows: DataFrame) -> DataFrame:
    """Broadcast a lookup table if it is within the row and byte limits, so that joins avoid shuffling skewed keys.

    Row size is estimated as the byte length of the row cast to a string, plus eight bytes per column. At most
    ``MAX_BROADCAST_ROWS + 1`` rows are measured.
    """
    row_sizes = rows.select(
        (F.octet_length(F.struct("*").cast("string")) + 8 * len(rows.columns)).alias(
            "bytes"
        )
    )
    n_rows, n_bytes = (
        row_sizes.limit(MAX_BROADCAST_ROWS + 1)
        .agg(F.count("*"), F.zeroifnull(F.sum("bytes")))
        .first()
    )
    return (
        broadcast_if_bounded(rows, n_rows) if n_bytes <= MAX_BROADCAST_BYTES else rows
    )
