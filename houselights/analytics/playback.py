"""Playback quality metrics, computed from all player log events rather than only play starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import Days
from houselights.defaults import HISTORY
from houselights.functions import log_lines
from houselights.functions.text import null_to_empty
from houselights.operators.planning import evaluate_once
from houselights.operators.plays import parse_lines

# Maps each metric to the ``act`` value of the events it counts.
METRIC_ACTIONS = {"starts": log_lines.PLAY_START, "stalls": "buffer", "errors": "error"}
GROUP_KEYS = ("date", "source_id", "platform", "version")


def playback_quality(lines: DataFrame, days: Days = HISTORY) -> DataFrame:
    """Count starts, stalls and errors per day, channel and app version, with the share of devices that stall or fail.

    Resent log lines are deduplicated. Each line is reduced to its event counts and a hash before any shuffle.
    """
    events = F.col("events")
    header = F.get("events", 0)
    platform, version = log_lines.parse_app_version(header["aver"])
    parsed = evaluate_once(
        parse_lines(lines),
        log_lines.parse_timestamp_minute(F.col("stamp")).alias("stamp_minute"),
    )
    counts = {
        name: F.size(events) - F.size(F.array_remove(events["act"], action))
        for name, action in METRIC_ACTIONS.items()
    }
    line_metrics = parsed.withColumns(counts).select(
        log_lines.timestamp_parts(F.col("stamp_minute"))[0],
        log_lines.source_id(header).alias("source_id"),
        platform.alias("platform"),
        version.alias("version"),
        null_to_empty(header["did"]).alias("did"),
        F.unhex(F.sha2("line", 256)).alias("digest"),
        *METRIC_ACTIONS,
    )
    sums = [F.sum(name).alias(name) for name in METRIC_ACTIONS]
    has_device_id = F.col("did") != ""
    return (
        line_metrics.filter(days.covers("date") & F.isnotnull("version"))
        .distinct()
        .groupBy(*GROUP_KEYS, "did")
        .agg(*sums)
        .groupBy(*GROUP_KEYS)
        .agg(
            *sums,
            F.count_if(has_device_id).alias("devices"),
            F.count_if(has_device_id & F.expr("stalls + errors > 0")).alias(
                "troubled_devices"
            ),
        )
        .withColumn("troubled_share", F.try_divide("troubled_devices", "devices"))
    )
