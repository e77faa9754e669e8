"""Name lookups for the hosts, host sessions and rooms watched in the live app.

Views are aggregated per stream before the directory join to avoid skew: even the most-watched host is one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import ALL_DAYS, Days
from houselights.functions.text import parse_numeric_id
from houselights.operators.filters import filter_view_days
from houselights.operators.live_views import HOST, HOST_SESSION, ROOM, STREAM_TYPES
from houselights.operators.sets import union_with_label

NAME_STATE_SCHEMA = "id bigint, name string, ambiguous boolean"


def _directory_entries(directory: DataFrame, kind: str) -> DataFrame:
    return directory.filter(F.col("kind") == kind).select(
        "id", "uid", F.col("display_name").alias("name")
    )


def host_accounts(directory: DataFrame) -> DataFrame:
    """Return ``id`` and ``uid`` for the directory users whose id maps to exactly one account."""
    users = _directory_entries(directory, "user").filter(F.col("uid") != "")
    accounts = users.groupBy("id").agg(
        F.min("uid").alias("uid"), F.max("uid").alias("last_uid")
    )
    return accounts.filter("uid = last_uid").drop("last_uid")


def watched_streams(
    records: DataFrame,
    stream_types: Sequence[int] = STREAM_TYPES,
    days: Days = ALL_DAYS,
) -> DataFrame:
    """Return the ``view_count`` per ``date``, ``type`` and ``vid``. Host sessions are also grouped by ``liveid``."""
    views = filter_view_days(
        records.filter(F.col("stream_type").isin(*stream_types)), days
    )
    liveid = F.when(F.col("stream_type") == HOST_SESSION, F.col("liveid")).alias(
        "liveid"
    )
    streams = views.groupBy("date", F.col("stream_type").alias("type"), "vid", liveid)
    return streams.agg(F.count("*").alias("view_count"))


def watched_ids(streams: DataFrame) -> DataFrame:
    """Return the distinct ``date``, ``id`` and ``uid`` of the :func:`watched_streams` with a numeric ``vid``."""
    ids = streams.select(
        "date", parse_numeric_id(F.col("vid")).alias("id"), F.col("liveid").alias("uid")
    )
    return ids.filter(F.isnotnull("id")).distinct()


def lookup_names(ids: DataFrame, directory: DataFrame, kind: str) -> DataFrame:
    """Return ``date`` and ``id`` with each distinct directory ``name`` for that id. Unmatched ids are dropped."""
    return ids.join(
        _directory_entries(directory, kind).select("id", "name").distinct(), "id"
    ).select("date", "id", "name")


def lookup_names_by_pair(ids: DataFrame, directory: DataFrame) -> DataFrame:
    """Return ``date``, ``id`` and ``uid`` with the minimum ``name`` among users matching on both id and uid."""
    names = (
        _directory_entries(directory, "user")
        .groupBy("id", "uid")
        .agg(F.min("name").alias("name"))
    )
    return ids.join(names, ["id", "uid"]).select("date", "id", "uid", "name")


def _ids_with_one_row(names: DataFrame) -> DataFrame:
    per_id = names.groupBy("id").agg(
        F.count("*").alias("rows"), F.min("name").alias("name")
    )
    return per_id.filter("rows = 1").select("id", "name")


def drop_ambiguous_ids(names: DataFrame) -> DataFrame:
    """Return one row for each id that has exactly one distinct name. Null counts as a name."""
    return _ids_with_one_row(names.select("id", "name").distinct())


def aggregate_names(names: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``name``, or flag it as ``ambiguous`` if it has several. Null counts as a name.

    The input may include rows from an earlier result. The aggregation is commutative, associative and idempotent.
    """
    min_name = F.min(F.struct("name"))
    max_name = F.max(F.struct("name"))
    was_ambiguous = (
        F.count_if("ambiguous") > 0 if "ambiguous" in names.columns else F.lit(False)
    )
    ambiguous = was_ambiguous | (min_name != max_name)
    return names.groupBy("id").agg(
        F.when(~ambiguous, min_name["name"]).alias("name"), ambiguous.alias("ambiguous")
    )


def host_names(
    records: DataFrame, directory: DataFrame, days: Days = ALL_DAYS
) -> DataFrame:
    """Return ``id`` and ``name`` for the watched hosts that have exactly one name."""
    hosts = watched_ids(watched_streams(records, [HOST], days)).select("id").distinct()
    return drop_ambiguous_ids(_directory_entries(directory, "user")).join(hosts, "id")


def host_session_names(
    records: DataFrame, directory: DataFrame, days: Days = ALL_DAYS
) -> DataFrame:
    """Return ``date``, ``id``, ``uid`` and ``name`` for the host sessions watched each day."""
    return lookup_names_by_pair(
        watched_ids(watched_streams(records, [HOST_SESSION], days)), directory
    )


def room_names(
    records: DataFrame, directory: DataFrame, days: Days = ALL_DAYS
) -> DataFrame:
    """Return ``date``, ``id`` and ``name`` for the rooms watched each day, with one row per distinct name."""
    return lookup_names(
        watched_ids(watched_streams(records, [ROOM], days)), directory, "room"
    )


def host_names_after_row_purge(
    records: DataFrame, directory: DataFrame, days: Days = ALL_DAYS
) -> DataFrame:
    """Compute the result of a daily load that appends directory rows and then deletes every duplicated id.

    The loads are not replayed. An id with several directory rows is always deleted. An id with one row is alternately
    inserted and deleted on each day it is watched, so it remains after an odd number of days, with the latest date.
    """
    ids = watched_ids(watched_streams(records, [HOST], days))
    counts = ids.groupBy("id").agg(
        F.count("*").alias("days"), F.max("date").alias("date")
    )
    return (
        _ids_with_one_row(_directory_entries(directory, "user"))
        .join(counts.filter("days % 2 = 1"), "id")
        .drop("days")
    )


def find_unmatched_streams(streams: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the :func:`watched_streams` that have no match in the directory."""
    users = _directory_entries(directory, "user")
    directory_keys = union_with_label(
        "known_type",
        {
            HOST: users.select("id"),
            HOST_SESSION: users.filter(F.isnotnull("uid")).select("id", "uid"),
            ROOM: _directory_entries(directory, "room").select("id"),
        },
    ).distinct()
    join_conditions = [
        F.col("type") == F.col("known_type"),
        parse_numeric_id(F.col("vid")) == F.col("id"),
        F.col("liveid").eqNullSafe(F.col("uid")),
    ]
    return streams.join(directory_keys, join_conditions, "left_anti")
