"""Send each event to an external scorer and keep the raw response."""

from __future__ import annotations

import hashlib
import logging
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, when
from pyspark.sql.types import StringType

_log = logging.getLogger(__name__)

# Maps a request body to a response body. May raise.
Scorer = Callable[[str], str]

DIGEST_BODY_LIMIT = 1024


@dataclass(frozen=True)
class Endpoint:
    """Configuration for a scorer whose connection cannot be serialised to executors.

    Attributes:
        connect: Scorer factory, called on first use in a task and again after a `ConnectionError`
            or a request that exhausts its attempts. If it raises, the attempt counts as failed.
        concurrency: Maximum concurrent requests per task. Above 1 the scorer must be thread-safe.
        attempts: Maximum attempts per request. The response is null if all of them fail.
        pause_seconds: Backoff before the first retry. It doubles with each subsequent retry.
    """

    connect: Callable[[], Scorer]
    concurrency: int = 1
    attempts: int = 1
    pause_seconds: float = 0.1


def score_with_endpoint(
    events: DataFrame,
    endpoint: Endpoint | Scorer,
    input_column: str = "payload_json",
    output_column: str = "prediction_raw",
) -> DataFrame:
    """Add the scorer's response to each row, or null if the input is null or the request failed.

    Only the input column is sent to Python, and identical inputs within an Arrow batch share one
    request. A retried Spark task resends its requests. Scorer errors never fail the job; each
    affected task logs one warning with its failure count.
    """
    config = endpoint if isinstance(endpoint, Endpoint) else Endpoint(lambda: endpoint)

    @arrow_udf(StringType())
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _EndpointClient(config) as client, ThreadPoolExecutor(
            config.concurrency
        ) as pool:
            map_fn = pool.map if config.concurrency > 1 else map
            for batch in batches:
                bodies = batch.cast(pa.large_binary()).dictionary_encode()
                responses = list(map_fn(client.ask, bodies.dictionary.to_pylist()))
                yield pa.array(responses, pa.string()).take(bodies.indices)

    # Mark the UDF as nondeterministic so the optimizer never evaluates it twice for one row.
    return events.withColumn(
        output_column, score_batches.asNondeterministic()(input_column)
    )


def retry_failed(
    scored: DataFrame,
    endpoint: Endpoint | Scorer,
    input_column: str = "payload_json",
    output_column: str = "prediction_raw",
) -> DataFrame:
    """Rescore rows that have an input but no response, and flag them as `retried`.

    A stream writes each event whether or not its request succeeded, so a scorer outage leaves
    null responses. Existing responses are preserved and trigger no new request.
    """
    has_failed = col(output_column).isNull() & col(input_column).isNotNull()
    flagged = scored.withColumns(
        {"retried": has_failed, "_body": when(has_failed, col(input_column))}
    )
    rescored = score_with_endpoint(flagged, endpoint, "_body", "_reply")
    response = coalesce(output_column, "_reply")
    return rescored.withColumn(output_column, response).drop("_body", "_reply")


def digest_scorer(body: str) -> str:
    """Return the body's SHA-256 digest as a dry-run score, rejecting oversized bodies."""
    encoded = body.encode()
    if len(encoded) > DIGEST_BODY_LIMIT:
        raise ValueError(f"a body of {len(encoded)} bytes exceeds {DIGEST_BODY_LIMIT}")
    return hashlib.sha256(encoded).hexdigest()


class _EndpointClient:
    """Per-task client that shares one connection across threads and logs failures on exit."""

    def __init__(self, endpoint: Endpoint) -> None:
        self._service = endpoint
        self._lock = threading.Lock()
        self._scorer: Scorer | None = None
        self._failures = 0
        self._last_error: Exception | None = None

    def __enter__(self) -> _EndpointClient:
        return self

    def __exit__(self, *_: object) -> None:
        if self._failures:
            _log.warning(
                "%d scoring requests failed: %r", self._failures, self._last_error
            )

    def ask(self, body: bytes) -> bytes | None:
        """Send a request with retries and return the response, or None if every attempt fails."""
        for attempt in range(self._service.attempts):
            if attempt:
                time.sleep(self._service.pause_seconds * 2 ** (attempt - 1))
            try:
                return self._connected()(body.decode()).encode()
            except Exception as error:
                self._last_error = error
                if isinstance(error, ConnectionError):
                    self._disconnect()
        self._disconnect(failures=1)
        return None

    def _connected(self) -> Scorer:
        with self._lock:
            if self._scorer is None:
                self._scorer = self._service.connect()
            return self._scorer

    def _disconnect(self, failures: int = 0) -> None:
        with self._lock:
            self._scorer = None
            self._failures += failures
