"""Time series operators: sessionization, sliding sums, next-point lookups and as-of joins.

A window over all of a key's events would put a hot key in a single task. To avoid this skew, these operators work on
events pre-aggregated to one row per time unit, so window partition size depends on the time range, not event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from houselights.functions.numbers import sum_or_zero
from houselights.operators.sets import union_by_name

SESSION_GAP_MINUTES = 30

# Number of time units per block when a key's window is partitioned by time.
BLOCK_SIZE = 1440


def event_spans(
    events: DataFrame, key: str, time_col: str, gap: int, measures: Sequence[str]
) -> DataFrame:
    """Aggregate events into one span with ``start`` and ``end`` per key and time slot.

    Events in the same slot are at most ``gap`` apart, so a span never crosses a session boundary.
    """
    slot = F.floor(F.col(time_col) / (gap + 1)).alias("_slot")
    totals = (sum_or_zero(name).alias(name) for name in measures)
    return (
        events.groupBy(key, slot)
        .agg(F.min(time_col).alias("start"), F.max(time_col).alias("end"), *totals)
        .drop("_slot")
    )


def merge_spans(
    spans: DataFrame, key: str, gap: int, measures: Sequence[str]
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart, summing their measures."""
    window = Window.partitionBy(key).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("_pause", F.col("start") - prev_max_end)
        .withColumn(
            "start",
            F.max(
                F.when(F.isnull("_pause") | (F.col("_pause") > gap), F.col("start"))
            ).over(window),
        )
        .groupBy(key, "start")
        .agg(F.max("end").alias("end"), *(F.sum(name).alias(name) for name in measures))
    )


def sessionize(
    events: DataFrame, key: str, time_col: str, gap: int, measures: Sequence[str]
) -> DataFrame:
    """Group each key's events into sessions, starting a new session after more than ``gap`` of inactivity."""
    return merge_spans(
        event_spans(events, key, time_col, gap, measures), key, gap, measures
    )


def _apply_window_in_blocks(
    points: DataFrame,
    time_col: str,
    frame: tuple[int, int],
    block_size: int,
    output_col: str,
    window_expr: Column,
) -> DataFrame:
    """Add ``output_col`` from ``window_expr``, which must partition by ``_block`` and read only rows within ``frame``.

    Time is split into blocks that are processed independently. Points near a block boundary are replicated to the
    adjacent block, and the copies are dropped once the window has been evaluated.
    """
    frame_start, frame_end = frame
    event_time = F.col(time_col)
    block_ids = F.sequence(
        F.floor((event_time - max(frame_end, 0)) / block_size),
        F.floor((event_time - min(frame_start, 0)) / block_size),
    )
    replicated_df = points.withColumn("_block", F.explode(block_ids))
    return (
        replicated_df.withColumn(output_col, window_expr)
        .filter(F.col("_block") == F.floor(event_time / block_size))
        .drop("_block")
    )


def sliding_sum(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    frame: tuple[int, int],
    output_col: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``output_col``, the per-key sum of ``value_col`` over the time range ``frame`` relative to each row.

    ``points`` must be unique by key and time.
    """
    window = Window.partitionBy(*keys, "_block").orderBy(time_col).rangeBetween(*frame)
    return _apply_window_in_blocks(
        points,
        time_col,
        frame,
        block_size,
        output_col,
        F.coalesce(F.sum(value_col).over(window), F.lit(0)),
    )


def with_next_point(
    points: DataFrame,
    key: str,
    time_col: str,
    tolerance: int,
    output_col: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``output_col``, a struct of the key's next point, or null if there is none within ``tolerance``.

    Each key must have only a few points with the same time. Ties are ordered by the remaining columns.
    """
    point = F.struct(*points.drop(key).columns)
    next_point = F.lead(point).over(
        Window.partitionBy(key, "_block").orderBy(time_col, point)
    )
    next_within_tolerance = F.when(
        next_point[time_col] - F.col(time_col) <= tolerance, next_point
    )
    return _apply_window_in_blocks(
        points, time_col, (0, tolerance), block_size, output_col, next_within_tolerance
    )


def asof_join(
    df: DataFrame,
    states: DataFrame,
    key: str,
    time_col: str,
    tolerance: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, a struct of the key's latest state at most ``tolerance`` before the row, or null if none.

    ``states`` must be unique by key and time. Time is split into blocks of length ``tolerance`` and each state is
    replicated to the next block, so every row can be matched within its own block without a range join.
    """
    event_time = F.col(time_col)
    block_id = F.floor(F.col(time_col) / tolerance)
    state_cols = [column for column in states.columns if column != key]
    block_ids = F.explode(F.array(block_id, block_id + 1)).alias("_block")
    replicated_states = states.select(
        key, time_col, F.struct(*state_cols).alias(output_col), block_ids
    )
    probes = df.select(key, time_col).distinct().withColumn("_block", block_id)
    # The default range frame includes rows with the same time, so a state at exactly the row's time matches.
    window = Window.partitionBy(key, "_block").orderBy(time_col)
    matches = (
        union_by_name(replicated_states, probes)
        .select(
            key,
            time_col,
            F.isnull(output_col).alias("_probe"),
            F.last(output_col, ignorenulls=True).over(window).alias("_latest"),
        )
        .filter(
            F.col("_probe") & (event_time - F.col("_latest")[time_col] <= tolerance)
        )
        .select(key, time_col, F.col("_latest").alias(output_col))
    )
    return df.join(matches, [key, time_col], "left")
