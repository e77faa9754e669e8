"""Parse raw log lines into play-start events. Parsing is row-wise, so it supports streaming and needs no shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.functions import log_lines
from houselights.functions.json_objects import preserve_number_literals
from houselights.functions.platforms import PLAY_PLATFORMS, platform_code
from houselights.functions.text import null_to_empty
from houselights.operators.planning import evaluate_once
from houselights.operators.quality import TableRules

PLAY_RULES = TableRules(
    columns={
        "load_date": "int",
        "date": "int",
        "bid": "string",
        "hour": "int",
        "minute": "int",
        "activity_id": "string",
        "source_id": "string",
        "did": "string",
        "uuid": "string",
        "act": "string",
        "ip": "string",
        "aver": "string",
        "idx": "int",
    },
    widths={"source_id": 11, "did": 50, "uuid": 50, "ip": 30, "aver": 50},
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``stamp``, ``ip`` and ``events``, and flag it ``well_formed`` if it has eight fields."""
    timestamp, ip, payload = log_lines.extract_line_fields(F.col("fields"))
    fields_df = lines.withColumn("fields", F.split("line", "\t")).withColumns(
        {
            "stamp": timestamp,
            "ip": ip,
            "well_formed": payload.isNotNull(),
            "payload": preserve_number_literals(payload),
        }
    )
    wrapped_df = fields_df.withColumn(
        "wrapped", log_lines.wrap_payload(F.col("payload"))
    )
    return evaluate_once(
        wrapped_df, log_lines.parse_payload(F.col("wrapped")).alias("events")
    )


def _parse_and_validate_lines(
    lines: DataFrame, platforms: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse every line into a validated play row. ``dropped`` holds the drop reason, or null for a candidate."""
    events = F.col("events")
    header = F.col("header")
    play = F.col("play")
    parsed_df = evaluate_once(
        parse_lines(lines).withColumns(
            {"header": F.get(events, 0), "play": log_lines.first_play_start(events)}
        ),
        log_lines.parse_timestamp_minute(F.col("stamp")).alias("stamp_minute"),
        log_lines.parse_event_index(play["idx"]).alias("idx"),
    )
    platform, _ = log_lines.parse_app_version(header["aver"])
    plays_df = parsed_df.select(
        "load_date",
        *log_lines.timestamp_parts(F.col("stamp_minute")),
        platform_code(platform, platforms).alias("bid"),
        F.lit("").alias("activity_id"),
        log_lines.source_id(header).alias("source_id"),
        null_to_empty(header["did"]).alias("did"),
        null_to_empty(header["uuid"]).alias("uuid"),
        play["act"].alias("act"),
        "ip",
        header["aver"].alias("aver"),
        "idx",
        "stamp",
        null_to_empty(play["idx"]).alias("raw_idx"),
        F.when(~F.col("well_formed"), "field_count")
        .when(events.isNull(), "bad_payload")
        .when(play.isNull(), "no_play")
        .when(~log_lines.has_version(null_to_empty(header["aver"])), "bad_version")
        .alias("dropped"),
        *keep,
    )
    return PLAY_RULES.check(
        plays_df,
        bad_value=F.isnull("date") | (F.isnull("idx") & (F.col("raw_idx") != "")),
    )


def play_candidates(
    lines: DataFrame,
    platforms: Mapping[str, str] = PLAY_PLATFORMS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row, with its validation result, for each line that has a play-start event and an app version.

    ``act`` and ``idx`` come from the payload's first play event; the other fields come from its first object.
    The raw timestamp and index are retained for the quarantine table, as are the input columns listed in ``keep``.
    """
    prefiltered_df = lines.filter(log_lines.may_contain_play_start(F.col("line")))
    return (
        _parse_and_validate_lines(prefiltered_df, platforms, keep)
        .filter(F.isnull("dropped"))
        .drop("dropped")
    )


def play_events(
    lines: DataFrame, platforms: Mapping[str, str] = PLAY_PLATFORMS
) -> DataFrame:
    """Return the valid play events from a DataFrame with ``load_date`` and ``line`` columns."""
    return PLAY_RULES.accepted(play_candidates(lines, platforms))


def line_outcomes(lines: DataFrame) -> DataFrame:
    """Count lines by load date and outcome (loaded, rejected or the drop reason). Every line is counted once."""
    outcome = F.coalesce(
        "dropped", F.when(F.isnull("reason"), "loaded").otherwise("rejected")
    )
    validated_df = _parse_and_validate_lines(lines, PLAY_PLATFORMS)
    return validated_df.groupBy("load_date", outcome.alias("outcome")).agg(
        F.count("*").alias("line_count")
    )
