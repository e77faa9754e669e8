"""Parse player log lines, which have eight tab-separated fields ending with a JSON payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from houselights.functions.binding import with_value
from houselights.functions.json_objects import END_SENTINEL
from houselights.functions.numbers import div

FIELD_COUNT = 8
PLAY_START = "aplay"
EVENT_SCHEMA = "struct<act:string, idx:string, aver:string, did:string, uuid:string, lid:string, sourceid:string>"


def extract_line_fields(fields: Column) -> tuple[Column, Column, Column]:
    """Return a split line's timestamp, IP address and payload. The payload is null unless there are eight fields."""
    return (
        F.get(fields, 0),
        F.get(fields, 1),
        F.when(F.size(fields) == FIELD_COUNT, fields[FIELD_COUNT - 1]),
    )


def may_contain_play_start(line: Column) -> Column:
    """Return a cheap prefilter that matches every play-start event, including those written with JSON escapes."""
    return line.contains(PLAY_START) | line.contains("\\u")


def wrap_payload(payload: Column) -> Column:
    """Wrap a payload as the JSON string ``[events, [sentinel]]``.

    The sentinel event's ``act`` is used to detect trailing content. Its ``idx`` is set for single-object payloads.
    """
    wrapped_object = F.concat(
        F.lit("[["), payload, F.lit(f'],[{{"act":"{END_SENTINEL}","idx":""}}]]')
    )
    wrapped_array = F.concat(
        F.lit("["), payload, F.lit(f',[{{"act":"{END_SENTINEL}"}}]]')
    )
    return F.when(F.ltrim(payload).startswith("{"), wrapped_object).otherwise(
        wrapped_array
    )


def parse_payload(wrapped: Column) -> Column:
    """Parse :func:`wrap_payload` output into events; null unless the payload is one object or one array of objects."""

    def extract_events(pair: Column) -> Column:
        events = F.get(pair, 0)
        sentinel = F.get(F.get(pair, 1), 0)
        is_single_value = (sentinel["act"] == END_SENTINEL) & (
            sentinel["idx"].isNull() | (F.size(events) == 1)
        )
        return F.when(is_single_value & F.forall(events, F.isnotnull), events)

    options = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}
    return with_value(
        F.from_json(wrapped, f"array<array<{EVENT_SCHEMA}>>", options), extract_events
    )


def first_play_start(events: Column) -> Column:
    """Return the first play-start event, or null if there is none."""
    return F.get(events, (F.array_position(events["act"], PLAY_START) - 1).cast("int"))


def source_id(header: Column) -> Column:
    """Return a play's channel ID: ``lid`` if present (even if empty), otherwise ``sourceid``, otherwise ``''``."""
    return F.coalesce(header["lid"], header["sourceid"], F.lit(""))


def parse_app_version(aver: str | Column) -> tuple[Column, Column]:
    """Extract the platform and version from ``app-PLATFORM-VERSION``. Missing parts are null."""
    parts = F.split(aver, "-")
    return F.get(parts, 1), F.get(parts, 2)


def has_version(aver: Column) -> Column:
    """Check whether ``aver`` has a third (version) part, without splitting the string."""
    return F.substring_index(aver, "-", 2) != aver


def parse_timestamp_minute(timestamp: Column) -> Column:
    """Parse a timestamp's ``yyyyMMddHHmm`` prefix as an integer, or return null if the date or time is invalid."""
    has_valid_time = timestamp.rlike(
        r"\A(?!0000)[0-9]{8}(?:[01][0-9]|2[0-3])[0-5][0-9]"
    )
    day = F.concat_ws(
        "-",
        F.substring(timestamp, 1, 4),
        F.substring(timestamp, 5, 2),
        F.substring(timestamp, 7, 2),
    )
    return F.when(
        has_valid_time & day.try_cast("date").isNotNull(),
        F.substring(timestamp, 1, 12).try_cast("bigint"),
    )


def timestamp_parts(minute: Column) -> list[Column]:
    """Split a :func:`parse_timestamp_minute` value into ``date``, ``hour`` and ``minute`` columns."""
    return [
        div(minute, 10000).cast("int").alias("date"),
        (div(minute, 100) % 100).cast("int").alias("hour"),
        (minute % 100).cast("int").alias("minute"),
    ]


def parse_event_index(idx: Column) -> Column:
    """Parse an event's ``idx``, or return null if it is missing, empty or not a 32-bit integer."""
    return F.when(idx.rlike(r"\A[+-]?[0-9]+\z"), idx.try_cast("int"))
