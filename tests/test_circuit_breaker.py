"""Tests for the profile service circuit breaker. The secret and services are test fakes."""

import json
from urllib.parse import parse_qsl

import pytest

from houselights.plans.profiles import (
    ServiceUnavailableError,
    FailedRequestsError,
    fetch_profiles,
    parse_fetched_profiles,
)
from houselights.sources.profile_service import (
    NOT_SENT_ERROR,
    ClientCredentials,
    RequestPolicy,
    CircuitBreaker,
    ProfileService,
)
from tests.support import rows

FAST_POLICY_OPTIONS = {
    "max_attempts": 2,
    "first_retry_seconds": 0,
    "failures_to_open": 2,
    "probes": 1,
}


def test_breaker_closes_on_successful_probe_and_stays_open_when_probes_are_exhausted(
    monkeypatch,
):
    delays = []
    monkeypatch.setattr("houselights.sources.profile_service.time.sleep", delays.append)
    policy = RequestPolicy(
        max_attempts=2, first_retry_seconds=1, failures_to_open=2, probes=2
    )
    breaker = CircuitBreaker(
        lambda query: '{"msg": {}}' if query == "+" else '{"msg": "busy"}', policy
    )
    errors = [breaker.ask(query).get("error") for query in "-+---+----++"]
    assert (
        "".join({None: "+", NOT_SENT_ERROR: "."}.get(error, "-") for error in errors)
        == "-+---+----.."
    )
    assert delays == [0, 1, 0, 0, 1, 0, 1, 4, 8, 0, 1, 0, 1, 4, 8]


@pytest.fixture
def fetch(spark, warehouse, tmp_path):
    """Provide a function that fetches 20 users, one per request, and returns the error type and requested user IDs."""
    users_df = spark.range(20).selectExpr(
        "int(20160801 + id) AS date", "string(id) AS uuid"
    )

    def run(name, should_fail, **policy_options):
        call_log, n_calls = tmp_path / name, 0

        def transport(query):
            nonlocal n_calls
            user = json.loads(dict(parse_qsl(query))["data"])["uuid"]
            with call_log.open("a") as log:
                log.write(user + "\n")
            if should_fail(user, n_calls := n_calls + 1):
                raise ConnectionError("down")
            return json.dumps({"msg": {user: {"uuid": user}}})

        service = ProfileService(
            ClientCredentials("made-up", "192.0.2.1"),
            transport,
            RequestPolicy(1, **FAST_POLICY_OPTIONS, **policy_options),
        )
        try:
            fetch_profiles(users_df, warehouse.profile_responses, service)
        except FailedRequestsError as error:
            return type(error), call_log.read_text().split()
        return None, call_log.read_text().split()

    return run


def test_outage_aborts_batch_and_next_run_fetches_only_remaining_users(
    fetch, warehouse
):
    error_type, calls = fetch("first", lambda user, call_number: call_number > 4)
    assert error_type is ServiceUnavailableError and len(calls) == 4 + 2 * 2 + 1
    error_type, rerun_calls = fetch("second", lambda user, call_number: False)
    assert error_type is None and sorted(calls[:4] + rerun_calls, key=int) == [
        str(n) for n in range(20)
    ]
    assert (
        rows(parse_fetched_profiles(warehouse.profile_responses.read()), "status")
        == [("found",)] * 20
    )


def test_failures_accumulate_across_batches_and_failed_requests_are_retried_last(
    fetch, warehouse
):
    error_type, calls = fetch(
        "first", lambda user, call_number: True, requests_per_wave=2
    )
    failed_users = set(calls)
    assert error_type is ServiceUnavailableError and 3 <= len(failed_users) <= 5
    fetch("second", lambda user, call_number: user in failed_users)
    fetched_users = {
        user
        for (user,) in rows(
            parse_fetched_profiles(warehouse.profile_responses.read()), "uuid"
        )
    }
    assert fetched_users == {str(n) for n in range(20)} - failed_users
