"""Parallel reads of the paginated API from executors, with retries."""

from __future__ import annotations

import itertools
import json
import logging
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date
from http.client import HTTPException
from typing import NamedTuple
from urllib import request
from urllib.error import HTTPError
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civiclake.functions.days import ONE_DAY, DaySet
from civiclake.sources.paging import Paging

log = logging.getLogger(__name__)

# HTTP status codes that indicate a transient failure.
RETRY_STATUSES = (429, 500, 502, 503, 504)

ATTEMPT_COLUMNS = (
    "date_reference DATE, page_offset BIGINT, attempt INT, status STRING, wait_seconds DOUBLE, record_count BIGINT, "
    "outcome STRING"
)

# A transport takes a day, a limit and an offset, and returns the response body for that page.
Transport = Callable[[date, int, int], str]


class PageFetchError(RuntimeError):
    """Raised when a page cannot be fetched. This fails the job and is never treated as the end of the data."""


@dataclass(frozen=True)
class HttpTransport:
    """HTTP transport for an open-data endpoint that supports `$where`, `$order`, `$limit` and `$offset`."""

    url: str
    token: str | None = field(default=None, repr=False)
    timeout_seconds: float = 30

    def __call__(self, day: date, limit: int, offset: int) -> str:
        params = {
            "$where": f"created_date > '{day}T00:00:00.000' AND created_date <= '{day}T23:59:59.999'",
            # Without a total order the API may duplicate or skip records across pages.
            "$order": "created_date, :id",
            "$limit": limit,
            "$offset": offset,
        }
        http_request = request.Request(f"{self.url}?{urlencode(params)}")
        if self.token:
            http_request.add_unredirected_header("X-App-Token", self.token)
        with request.urlopen(http_request, timeout=self.timeout_seconds) as response:
            return response.read().decode()


class Attempt(NamedTuple):
    """The result of a single page request, made after a backoff of `wait_seconds`.

    `status` is the HTTP status code, 'timeout', 'network_error' or 'bad_answer'. `outcome` is 'page', 'end' for
    the empty page that ends a day, 'retry', or 'failed' if the error is not retryable or retries are exhausted.
    """

    date_reference: date
    page_offset: int
    attempt: int
    status: str
    wait_seconds: float
    record_count: int | None
    outcome: str
    body: str | None = None


@dataclass(frozen=True)
class PageClient:
    """Fetches single pages, trying each up to `attempts` times with exponential backoff.

    With `skip_waits`, backoff delays are recorded without sleeping, which suits transports with no rate limit.
    """

    transport: Transport
    attempts: int = 3
    first_wait_seconds: float = 1
    skip_waits: bool = False

    def fetch(self, day: date, limit: int, offset: int) -> str | None:
        """Return the page body, or None for the empty page that ends a day."""
        *_, last_attempt = self.try_page(day, limit, offset)
        return _raise_if_failed(last_attempt).body

    def try_page(self, day: date, limit: int, offset: int) -> Iterator[Attempt]:
        """Request a page until it succeeds or fails permanently, yielding each attempt."""
        for attempt_number in itertools.count(1):
            backoff = (
                self.first_wait_seconds * 2 ** (attempt_number - 2)
                if attempt_number > 1
                else 0
            )
            if backoff and not self.skip_waits:
                time.sleep(backoff)
            try:
                body = self.transport(day, limit, offset)
                count = _count_records(body)
            except (OSError, HTTPException, ValueError) as error:
                outcome = (
                    "retry"
                    if attempt_number < self.attempts and _is_transient(error)
                    else "failed"
                )
                log.warning(
                    "page %d of %s, attempt %d: %r; %s",
                    offset,
                    day,
                    attempt_number,
                    error,
                    outcome,
                )
                yield Attempt(
                    day,
                    offset,
                    attempt_number,
                    _get_error_status(error),
                    backoff,
                    None,
                    outcome,
                )
            else:
                outcome = "page" if count else "end"
                yield Attempt(
                    day,
                    offset,
                    attempt_number,
                    "200",
                    backoff,
                    count,
                    outcome,
                    body if count else None,
                )
            if outcome != "retry":
                return


class ServiceSource:
    """A `PagedSource` backed by the API, limited to `connections` concurrent requests.

    A day's pages are assigned round-robin to `connections_per_day` connections (all by default), and each
    fetches its offsets until it gets an empty page. This reads a high-volume day in parallel without knowing
    its size in advance, at the cost of one empty page per connection.
    """

    def __init__(
        self,
        spark: SparkSession,
        client: PageClient,
        connections: int = 8,
        connections_per_day: int | None = None,
    ):
        self.spark = spark
        self.client = client
        self.connections = connections
        self.connections_per_day = min(connections_per_day or connections, connections)

    def days(self, requested_days: DaySet) -> list[date]:
        """Return the requested days that are before today."""
        past_days = requested_days - DaySet.between(first=date.today())
        return [
            first + ONE_DAY * n
            for first, last in past_days.spans
            for n in range((last - first).days + 1)
        ]

    def pages(self, days: Sequence[date], paging: Paging) -> DataFrame:
        """Fetch the pages for `days`. A page that fails permanently fails the job."""
        pages_df = self.attempts(days, paging, strict=True).where("outcome = 'page'")
        return pages_df.select("date_reference", "page_offset", "body")

    def attempts(
        self, days: Sequence[date], paging: Paging, strict: bool = False
    ) -> DataFrame:
        """Return every `Attempt`, using one task per connection. Unless `strict`, a failed page only ends its day."""
        client = self.client
        connections = self.connections
        per_day = self.connections_per_day
        schema = StructType.fromDDL(f"{ATTEMPT_COLUMNS}, body STRING")

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            arrow_schema = to_arrow_schema(schema)
            for conn_id, day in itertools.product(
                [i for batch in batches for i in batch["id"].to_pylist()], days
            ):
                # Rotate which connection gets a day's first page, so low-volume days are also load-balanced.
                if (slot := (conn_id + day.toordinal()) % connections) < per_day:
                    for attempt in _fetch_until_end(
                        client, day, paging.limit, paging.offsets()[slot::per_day]
                    ):
                        row = _raise_if_failed(attempt) if strict else attempt
                        yield pa.RecordBatch.from_pylist([row._asdict()], arrow_schema)

        return self.spark.range(connections, numPartitions=connections).mapInArrow(
            fetch_partition, schema
        )


def _fetch_until_end(
    client: PageClient, day: date, limit: int, offsets: range
) -> Iterator[Attempt]:
    for offset in offsets:
        for attempt in client.try_page(day, limit, offset):
            yield attempt
            if attempt.outcome in ("end", "failed"):
                return


def _raise_if_failed(attempt: Attempt) -> Attempt:
    if attempt.outcome == "failed":
        day, offset, attempt_number, status, *_ = attempt
        raise PageFetchError(
            f"page {offset} of {day} failed on attempt {attempt_number} with status {status}"
        )
    return attempt


def _count_records(body: str) -> int:
    records = json.loads(body)
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        raise ValueError("the answer is no JSON array of records")
    return len(records)


def _get_error_status(error: Exception) -> str:
    if isinstance(error, HTTPError):
        return str(error.code)
    if isinstance(getattr(error, "reason", error), TimeoutError):
        return "timeout"
    return "network_error" if _is_transient(error) else "bad_answer"


def _is_transient(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return error.code in RETRY_STATUSES
    return isinstance(error, (OSError, HTTPException))
