"""HTTP requests sent from the executors."""

import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# This module runs on the executors. Pickle it by value so the library need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESPONSE_FIELDS = "http_status INT, elapsed_ms INT, body STRING"
# Response bodies can be large, so a task buffers at most this many before yielding a batch.
_MAX_BUFFERED_BODIES = 8


class Response(NamedTuple):
    status: int | None
    body: str | None


NO_RESPONSE = Response(None, None)

# Fetches a URL, given the URL and the 1-based attempt number. Runs on the executors.
Transport = Callable[[str, int], Response]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry limit and capped exponential backoff for failed requests."""

    retries: int = 5
    first_delay: timedelta = timedelta(minutes=5)
    max_delay: timedelta = timedelta(minutes=155)

    @property
    def max_tries(self) -> int:
        return self.retries + 1

    def delay_after(self, try_no: int) -> timedelta:
        return min(self.first_delay * 2 ** (try_no - 1), self.max_delay)


@dataclass(frozen=True)
class HttpGet:
    """Transport for real endpoints that sends a single GET request with a socket timeout."""

    timeout: timedelta = timedelta(seconds=60)

    def __call__(self, url: str, try_no: int) -> Response:
        request = Request(url, headers={"Accept": "application/json"})
        try:
            response = urlopen(request, timeout=self.timeout.total_seconds())
        except HTTPError as error:
            response = error
        with response:
            content = response.read()
            charset = response.headers.get_content_charset("utf-8-sig")
        try:
            body = content.decode(charset, errors="replace")
        except LookupError:
            body = content.decode("utf-8-sig", errors="replace")
        # A ``file:`` URL, such as that of an exported feed, has no status code.
        return Response(response.status or 200, body)


def send(
    requests: DataFrame, transport: Transport, try_no: int, max_parallel: int
) -> DataFrame:
    """Request each row's ``url``, ``max_parallel`` at a time, and add ``http_status``, ``elapsed_ms`` and ``body``.

    A request that gets no response produces nulls instead of failing its task. Every action on the result
    resends the requests, so materialize it before use.
    """

    def fetch_url(url: str) -> tuple[int | None, int | None, str | None]:
        start_time = time.monotonic()
        try:
            status, body = transport(url, try_no)
        except (OSError, HTTPException):
            status, body = NO_RESPONSE
        return (
            status,
            None if status is None else int((time.monotonic() - start_time) * 1000),
            body,
        )

    def fetch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        statuses, latencies_ms, bodies = zip(
            *map(fetch_url, batch["url"].to_pylist()), strict=True
        )
        batch = batch.append_column("http_status", pa.array(statuses, pa.int32()))
        batch = batch.append_column("elapsed_ms", pa.array(latencies_ms, pa.int32()))
        return batch.append_column("body", pa.array(bodies, pa.string()))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _MAX_BUFFERED_BODIES):
                yield fetch_batch(batch.slice(offset, _MAX_BUFFERED_BODIES))

    schema = StructType(
        requests.schema.fields + StructType.fromDDL(_RESPONSE_FIELDS).fields
    )
    return requests.repartition(max_parallel).mapInArrow(fetch_partition, schema)
