"""HTTP client that calls REST endpoints from the executors, with retries."""

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.operators.frames import local_frame, parse_schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ATTEMPT_SCHEMA = """fetch_id bigint, endpoint string, attempt int, fetched_at timestamp_ntz,
    http_status int, body string"""
_READ_CHUNK_BYTES = 1 << 16
_REQUESTS_PER_BATCH = 64


@dataclass(frozen=True)
class RetryPolicy:
    """Retry any non-200 result with linear backoff: `delay_seconds` times the attempts so far."""

    max_attempts: int = 3
    delay_seconds: float = 2
    timeout_seconds: float = 30

    def __post_init__(self) -> None:
        if self.max_attempts < 1 or self.delay_seconds < 0 or self.timeout_seconds <= 0:
            raise ValueError(f"impossible retry policy: {self}")


# Takes the URL, attempt number and timeout; returns the HTTP status and response body.
Transport = Callable[[str, int, float], tuple[int, str | None]]


def http_get(url: str, attempt: int, timeout: float) -> tuple[int, str | None]:
    """GET `url` and return the status and body. The timeout also covers slowly streamed bodies."""
    deadline = time.monotonic() + timeout
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        body = bytearray()
        while chunk := response.read1(_READ_CHUNK_BYTES):
            if time.monotonic() > deadline:
                raise TimeoutError(f"attempt {attempt} took more than {timeout} s")
            body += chunk
        charset = response.headers.get_content_charset() or "utf-8"
        return response.status or HTTPStatus.OK, body.decode(charset, errors="replace")


def build_endpoint_requests(
    spark: SparkSession, base_url: str, endpoints: Sequence[str]
) -> DataFrame:
    """Build a DataFrame with one request per endpoint."""
    rows = [
        (i, path, base_url.rstrip("/") + path)
        for i, path in enumerate(endpoints, start=1)
    ]
    return local_frame(spark, rows, "fetch_id bigint, endpoint string, url string")


def fetch(
    requests_df: DataFrame,
    policy: RetryPolicy = RetryPolicy(),
    transport: Transport = http_get,
    connections_per_task: int = 4,
) -> DataFrame:
    """Call each request's `url` and return one row per attempt with its raw response.

    Every action on the result calls the service again, so write it to a table first.
    """
    schema = parse_schema(_ATTEMPT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(connections_per_task) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _REQUESTS_PER_BATCH):
                    chunk = batch.slice(start, _REQUESTS_PER_BATCH).to_pylist()
                    results = pool.map(
                        lambda request: call(request, policy, transport), chunk
                    )
                    rows = [attempt for attempts in results for attempt in attempts]
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Requests are small but slow, so the partition count must not be derived from data size.
    num_partitions = requests_df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = requests_df.repartition(num_partitions, "fetch_id", "endpoint")
    attempts_df = partitioned_df.select("fetch_id", "endpoint", "url").mapInArrow(
        fetch_partition, schema
    )
    return attempts_df.select(F.monotonically_increasing_id().alias("response_id"), "*")


def call(request: dict, policy: RetryPolicy, transport: Transport) -> list[dict]:
    """Send one request with retries and return every attempt, stopping at the first HTTP 200.

    The status is null for attempts that got no response.
    """
    attempts = []
    for attempt in range(1, policy.max_attempts + 1):
        time.sleep(policy.delay_seconds * (attempt - 1))
        try:
            status, body = transport(request["url"], attempt, policy.timeout_seconds)
        except (OSError, HTTPException, ValueError, LookupError):
            status, body = None, None
        attempts.append(
            {
                "fetch_id": request["fetch_id"],
                "endpoint": request["endpoint"],
                "attempt": attempt,
                "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                "http_status": status,
                "body": body,
            }
        )
        if status == HTTPStatus.OK:
            break
    return attempts
