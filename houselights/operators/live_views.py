"""Build the live-view table from the live app's hourly view records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import Days
from houselights.defaults import LIVE_HISTORY
from houselights.functions.platforms import LIVE_APP_PLATFORM
from houselights.functions.text import null_to_empty
from houselights.operators.filters import filter_view_days
from houselights.operators.quality import TableRules

# The stream type determines which kind of entity a view's ``vid`` refers to.
HOST, HOST_SESSION, ROOM = STREAM_TYPES = (1, 2, 3)

LIVE_VIEW_RULES = TableRules(
    columns={
        "date": "int",
        "hour": "int",
        "bid": "int",
        "uuid": "string",
        "vid": "string",
        "liveid": "string",
        "did": "string",
        "type": "int",
    },
    widths={"uuid": 50, "vid": 11, "liveid": 50, "did": 50},
)


def live_view_candidates(records: DataFrame, days: Days = LIVE_HISTORY) -> DataFrame:
    """Return the views for the given days with their validation results.

    All views are attributed to the live app, regardless of the platform in the source.
    """
    views = filter_view_days(records, days).select(
        F.col("date").alias("load_date"),
        "date",
        F.col("view_hour").alias("hour"),
        F.lit(LIVE_APP_PLATFORM).alias("bid"),
        null_to_empty("uid").alias("uuid"),
        *(null_to_empty(name).alias(name) for name in ("vid", "liveid", "did")),
        F.col("stream_type").alias("type"),
    )
    return LIVE_VIEW_RULES.check(views)


def live_view_events(records: DataFrame, days: Days = LIVE_HISTORY) -> DataFrame:
    """Return the valid rows for the live-view table."""
    return LIVE_VIEW_RULES.accepted(live_view_candidates(records, days))


def stream_views(live_views: DataFrame) -> DataFrame:
    """Return ``date``, ``uuid`` and ``stream`` (formatted as ``type:vid``) for each view by an identified user."""
    identified = live_views.filter(
        F.col("type").isin(*STREAM_TYPES) & (F.col("uuid") != "") & (F.col("vid") != "")
    )
    return identified.select(
        "date",
        "uuid",
        F.concat_ws(":", F.col("type").cast("string"), "vid").alias("stream"),
    )
