"""Client for calling the profile service from the executors."""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from houselights.shipping import ship_package

# Sends a query string to the service and returns the response body, or raises on failure.
Transport = Callable[[str], str]

RESPONSE_SCHEMA = "date int, batch_id bigint, uuids array<string>, fetched_at timestamp_ntz, body string, error string"
NOT_SENT_ERROR = "not sent: the service seems to be down"
_REPLY_TYPES = {
    "fetched_at": pa.timestamp("us"),
    "body": pa.string(),
    "error": pa.string(),
}


@dataclass(frozen=True)
class ClientCredentials:
    """Credentials for the profile service: the shared secret, client address and client identifiers."""

    secret: str = field(repr=False)
    address: str
    invoker: str = "pc"
    origin: str = "123"


@dataclass(frozen=True)
class RequestPolicy:
    """Rate limit and retry settings for the service. Retries use exponential backoff.

    Responses are checkpointed after each wave of ``requests_per_wave`` requests, so an interrupted run loses at most
    one wave. ``failures_to_open`` and ``probes`` configure the :class:`CircuitBreaker`.
    """

    max_concurrent_calls: int = 4
    max_attempts: int = 3
    first_retry_seconds: float = 0.5
    pause_seconds: float = 0.0
    requests_per_wave: int = 20_000
    failures_to_open: int = 5
    probes: int = 3

    @property
    def failures_to_give_up(self) -> int:
        return self.failures_to_open + self.probes

    def waits(self, consecutive_failures: int) -> list[float]:
        """Return the delay in seconds before each attempt, given the number of consecutive failed requests."""
        if consecutive_failures < self.failures_to_open:
            return [
                self.pause_seconds,
                *(
                    self.first_retry_seconds * 2**n
                    for n in range(self.max_attempts - 1)
                ),
            ]
        if consecutive_failures < self.failures_to_give_up:
            return [
                self.first_retry_seconds
                * 2
                ** (self.max_attempts + consecutive_failures - self.failures_to_open)
            ]
        return []


@dataclass
class CircuitBreaker:
    """A per-task circuit breaker for calls to the service.

    It opens after consecutive requests exhaust their retries. Each later request is then a probe, sent once after a
    longer backoff. A successful response closes the circuit. If all probes fail too, no further requests are sent.
    """

    transport: Transport
    policy: RequestPolicy
    failed_in_a_row: int = 0

    def ask(self, query: str) -> dict:
        """Send a query and return the response ``body`` and ``fetched_at`` timestamp, or an ``error``."""
        error = NOT_SENT_ERROR
        for delay in self.policy.waits(self.failed_in_a_row):
            time.sleep(delay)
            try:
                body = self.transport(query)
                if not isinstance(json.loads(body)["msg"], (dict, list)):
                    raise ValueError(
                        "the service answered with a message instead of profiles"
                    )
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
            else:
                self.failed_in_a_row = 0
                return {"fetched_at": dt.datetime.now(dt.UTC), "body": body}
        self.failed_in_a_row += 1
        return {"error": error}


def _send_request_batches(
    transport: Transport, policy: RequestPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    breaker = CircuitBreaker(transport, policy)
    for batch in batches:
        responses = [breaker.ask(query) for query in batch["query"].to_pylist()]
        result = batch.drop_columns("query")
        for name, data_type in _REPLY_TYPES.items():
            result = result.append_column(
                name,
                pa.array([response.get(name) for response in responses], data_type),
            )
        yield result


@dataclass(frozen=True)
class ProfileService:
    """A profile service client, configured with credentials, a transport and a request policy."""

    caller: ClientCredentials
    transport: Transport
    policy: RequestPolicy = RequestPolicy()

    def call(self, requests_df: DataFrame) -> DataFrame:
        """Return each request with its response ``body`` or an ``error`` (the last failure or :data:`NOT_SENT_ERROR`).

        Runs ``max_concurrent_calls`` tasks, each sending its requests sequentially. Failures are returned as rows
        rather than raised, so that a task does not lose the responses it has already received.
        """
        ship_package(requests_df.sparkSession)
        queries_df = requests_df.select(
            "date", "batch_id", "uuids", "query"
        ).repartition(self.policy.max_concurrent_calls)
        # Keep ``self`` out of the task closure because it holds the secret.
        return queries_df.mapInArrow(
            partial(_send_request_batches, self.transport, self.policy), RESPONSE_SCHEMA
        )


def make_http_transport(url: str, timeout_seconds: float = 10.0) -> Transport:
    """Create a transport that sends each query to ``url`` as an HTTP GET request."""

    def send_request(query: str) -> str:
        with urllib.request.urlopen(
            f"{url}?{query}", timeout=timeout_seconds
        ) as response:
            return response.read().decode("utf-8")

    return send_request
