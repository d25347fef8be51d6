"""Query the live registry from parallel tasks, with rate limiting and retries."""

import sys
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadworthy.settings import get_setting
from roadworthy.sources.tables import SCHEMAS

# Maps the registry's form fields to the SQL expressions that populate them. Type 1 means an identity number.
REQUEST_FIELDS = {
    "dateOfBirth": "birth",
    "identificationNumber": "nric",
    "identificationType": "1",
}

# Sends one request form and returns the HTTP status and body. Raises OSError if there is no response.
Transport = Callable[[Mapping[str, object]], tuple[int, str]]

# A response ID is its arrival time in microseconds, multiplied by MAX_WORKERS, plus the worker ID.
MAX_WORKERS = 1000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class HttpTransport:
    """Posts request forms to the registry's JSON service."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict)
    timeout_seconds: float = 60

    def __call__(self, form: Mapping[str, object]) -> tuple[int, str]:
        request = Request(self.url, urlencode(form).encode(), dict(self.headers))
        try:
            response = urlopen(request, timeout=self.timeout_seconds)
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode("utf-8", "replace")


@dataclass(frozen=True)
class RateLimitConfig:
    """Concurrency, rate limit and retry settings. The request rate is the total across all workers."""

    workers: int = 8
    requests_per_second: float = 50
    attempts: int = 3
    backoff_seconds: float = 1

    def __post_init__(self) -> None:
        if not 1 <= self.workers <= MAX_WORKERS:
            raise ValueError(f"There must be 1 to {MAX_WORKERS} workers")
        if self.attempts < 1 or self.requests_per_second <= 0:
            raise ValueError("Attempts and requests per second must be positive")


def create_transport(spark: SparkSession) -> HttpTransport:
    """Create a transport for the ``registry.url`` setting, with any configured headers."""
    header_settings = {
        "Origin": "registry.origin",
        "Referer": "registry.referer",
        "User-Agent": "registry.agent",
    }
    headers = {
        header: value
        for header, name in header_settings.items()
        if (value := get_setting(spark, name, ""))
    }
    return HttpTransport(get_setting(spark, "registry.url"), headers)


def build_request_forms(rows: DataFrame, *kept: str) -> DataFrame:
    """Map each row's identity columns to the registry's form fields, passing through the ``kept`` columns."""
    return rows.selectExpr(
        *kept, *(f"{expr} AS {name}" for name, expr in REQUEST_FIELDS.items())
    )


def look_up(
    identities: DataFrame, transport: Transport, pace: RateLimitConfig
) -> DataFrame:
    """Return one response log row per request, including failures. Every evaluation resends the requests."""
    schema = StructType.fromDDL(SCHEMAS["registry_responses"])

    def send_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_id = TaskContext.get().partitionId()
        arrival_micros = 0
        for batch in batches:
            responses = []
            for form in batch.to_pylist():
                for response in _attempts(form, transport, pace):
                    arrival_micros = max(arrival_micros + 1, time.time_ns() // 1000)
                    responses.append(
                        {
                            "response_id": arrival_micros * MAX_WORKERS + worker_id,
                            **response,
                        }
                    )
            yield pa.RecordBatch.from_pylist(responses, to_arrow_schema(schema))

    return (
        build_request_forms(identities)
        .repartition(pace.workers, *REQUEST_FIELDS)
        .mapInArrow(send_requests, schema)
    )


def _attempts(
    form: Mapping[str, object], transport: Transport, pace: RateLimitConfig
) -> Iterator[dict[str, object]]:
    """Send a form, retrying transient failures with exponential backoff, and yield one record per attempt."""
    for attempt in range(pace.attempts):
        if attempt:
            time.sleep(pace.backoff_seconds * 2 ** (attempt - 1))
        fetched_at = datetime.now(UTC)
        start_time = time.monotonic()
        try:
            status, body = transport(form)
        except (OSError, HTTPException):
            status, body = None, None
        elapsed = time.monotonic() - start_time
        yield {
            "nric": form["identificationNumber"],
            "birth": form["dateOfBirth"],
            "fetched_at": fetched_at,
            "stored_at": datetime.now(UTC),
            "http_status": status,
            "latency_ms": round(elapsed * 1000),
            "body": body,
        }
        time.sleep(max(0.0, pace.workers / pace.requests_per_second - elapsed))
        if status is not None and status != 429 and status < 500:
            return
