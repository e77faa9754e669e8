"""Fetch profiles from the profile service or its archive, and maintain the latest profile for each user."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import Days
from houselights.operators.new_users import first_seen
from houselights.operators.profile_requests import sign_requests
from houselights.operators.profiles import (
    PROFILE_ATTRIBUTES,
    current_profiles,
    latest_profiles,
    parse_profiles,
)
from houselights.operators.sets import union_by_name
from houselights.plans.warehouse import Warehouse
from houselights.scratch import ScratchWorkspace, materialize
from houselights.session import repartition_small_scan
from houselights.sources.keyed_tables import KeyedTable
from houselights.sources.profile_service import NOT_SENT_ERROR, ProfileService
from houselights.sources.raw import Sources
from houselights.sources.tables import DayTable


class FailedRequestsError(RuntimeError):
    """Some requests exhausted their retries. Other responses are stored, so the next run retries only the failures."""


class ServiceUnavailableError(FailedRequestsError):
    """Too many consecutive requests failed, so the remaining requests were not sent."""


def _get_requested_users(requests: DataFrame) -> DataFrame:
    return requests.select(F.explode("uuids").alias("uuid"), "date")


def _get_completed_users(responses: DataFrame) -> DataFrame:
    return _get_requested_users(responses.filter(F.isnull("error")))


def _responses_to_replies(responses: DataFrame) -> DataFrame:
    return responses.selectExpr("batch_id AS response_id", "fetched_at", "body")


def _iter_request_waves(
    requests: DataFrame, responses: DataFrame, wave_size: int, scratch: ScratchWorkspace
) -> Iterator[DataFrame]:
    """Yield requests in waves of about ``wave_size``, starting with those whose users have the fewest past failures.

    Requests that the service always rejects are sent last, so they cannot trip the circuit breaker for the others.
    """
    request_keys = ["date", "batch_id"]
    user_failures = (
        _get_requested_users(responses.filter(F.isnotnull("error")))
        .groupBy("uuid")
        .count()
    )
    requested_users = requests.select(*request_keys, F.explode("uuids").alias("uuid"))
    max_failures = (
        requested_users.join(user_failures, "uuid")
        .groupBy(request_keys)
        .agg(F.max("count").alias("failures"))
    )
    ranked_df = scratch.store(
        requests.join(max_failures, request_keys, "left").fillna(0, "failures")
    )
    for n_failures, n_requests in sorted(
        ranked_df.groupBy("failures").count().collect()
    ):
        n_waves = math.ceil(n_requests / wave_size)
        wave_id = F.pmod(F.xxhash64(*request_keys), F.lit(n_waves))
        yield from (
            ranked_df.filter((F.col("failures") == n_failures) & (wave_id == i))
            for i in range(n_waves)
        )


def fetch_profiles(
    users: DataFrame, responses: DayTable, service: ProfileService
) -> None:
    """Fetch profiles for ``date`` and ``uuid`` rows with no stored successful response, and store the raw responses.

    Stops sending waves once a circuit breaker gives up, or consecutive failures across waves reach the same threshold.
    """
    policy = service.policy
    consecutive_failures = 0
    is_down = False
    is_unsent = F.col("error").eqNullSafe(NOT_SENT_ERROR)
    with ScratchWorkspace(users.sparkSession, "profile-fetch") as scratch:
        pending_users = users.join(
            _get_completed_users(responses.read()), "uuid", "left_anti"
        )
        requests = scratch.store(sign_requests(pending_users, service.caller))
        for wave in _iter_request_waves(
            requests, responses.read(), policy.requests_per_wave, scratch
        ):
            replies = scratch.store(service.call(wave))
            responses.append(replies.filter(~is_unsent))
            n_succeeded, n_failed, n_unsent = replies.agg(
                F.count("body"), F.count("error"), F.count_if(is_unsent)
            ).first()
            consecutive_failures = 0 if n_succeeded else consecutive_failures + n_failed
            if (
                is_down := n_unsent > 0
                or consecutive_failures >= policy.failures_to_give_up
            ):
                break
        n_missing = (
            _get_requested_users(requests)
            .join(_get_completed_users(responses.read()), "uuid", "left_anti")
            .count()
        )
    if n_missing:
        error_class = ServiceUnavailableError if is_down else FailedRequestsError
        raise error_class(
            f"no reply for {n_missing} users; the errors are stored in {responses.path}"
        )


def parse_fetched_profiles(responses: DataFrame) -> DataFrame:
    """Return the users from successful requests, with ``status`` "found" and their profile, or ``status`` "unknown"."""
    profiles = current_profiles(parse_profiles(_responses_to_replies(responses)))
    status = F.when(F.isnull("entry_key"), "unknown").otherwise("found").alias("status")
    return (
        _get_completed_users(responses)
        .join(profiles, "uuid", "left")
        .select("uuid", "date", status, *PROFILE_ATTRIBUTES)
    )


def merge_profiles(replies: DataFrame, table: KeyedTable) -> None:
    """Merge a delivery of replies into the table of current profiles. An older reply never wins.

    Only the buckets of the delivery's users are read, and only those in which a profile changes are rewritten.
    """
    with ScratchWorkspace(table.spark, "profile-delivery") as scratch:
        updates_df = scratch.store(
            current_profiles(parse_profiles(repartition_small_scan(replies)))
        )
        table.merge(
            updates_df.select("uuid"),
            lambda existing_df: latest_profiles(union_by_name(existing_df, updates_df)),
        )


def refresh_profiles(sources: Sources, warehouse: Warehouse, days: Days) -> None:
    """Refresh the warehouse's profiles for users who were active on the given days.

    If a profile service is configured, it is queried for users with no successful response yet. Otherwise, all unmerged
    replies are read from the archive, regardless of arrival order, and marked as merged only after the merge succeeds.
    """
    if sources.profile_service:
        responses = warehouse.profile_responses
        fetch_profiles(
            first_seen(warehouse.user_summary.read(days)),
            responses,
            sources.profile_service,
        )
        merge_profiles(_responses_to_replies(responses.read(days)), warehouse.profiles)
        return
    archive = sources.table("profile_response")
    merged_ids = warehouse.merged_replies.read()
    new_ids = materialize(
        archive.select("response_id").join(merged_ids, "response_id", "left_anti"),
        "new-replies",
    )
    if not new_ids.isEmpty():
        merge_profiles(
            archive.join(new_ids, "response_id", "left_semi"), warehouse.profiles
        )
        warehouse.merged_replies.append(new_ids.withColumn("date", F.lit(days.last)))
