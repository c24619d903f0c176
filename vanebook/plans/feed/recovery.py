"""Requests with retries, either sent to the live endpoints or replayed from a response log."""

import time
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, unix_date, when

from vanebook.functions.text import fill_template
from vanebook.operators.joins import prefilter_by_keys
from vanebook.operators.latest import latest_per_key
from vanebook.operators.merge import union_by_name
from vanebook.operators.ordered import with_running_values, running_sum
from vanebook.plans.feed.responses import (
    RECORD_FIELDS,
    STATION,
    Endpoint,
    is_valid,
    validate,
)
from vanebook.sources.files import materialize
from vanebook.sources.http import HttpGet, RetryPolicy, Transport, send
from vanebook.sources.store import Warehouse, partition_by_day, partition_by_value
from vanebook.sources.tables import get_column_names

REQUEST_KEY = ["run_date", "requested_id"]

# Live response IDs are ordered by run date, then request position, then attempt number.
_IDS_PER_DAY, _IDS_PER_REQUEST = 10**14, 100


class ResponseProvider(Protocol):
    """Interface for resolving requests to responses."""

    def __call__(
        self,
        requests_df: DataFrame,
        endpoint: Endpoint,
        retry_policy: RetryPolicy,
        max_parallel: int,
    ) -> DataFrame:
        """Return the validated attempts per request (``run_date``, ``requested_id``, ``url``), up to the first valid one.

        ``try_no`` is the attempt number, and ``is_last`` is true for exactly one attempt per request.
        """


@dataclass(frozen=True)
class LoggedResponseProvider:
    """Replays single-station responses from that endpoint's log, in logged order.

    There is no live endpoint to overload, so no retry delays or concurrency limits apply.
    """

    log: DataFrame

    def __call__(
        self,
        requests_df: DataFrame,
        endpoint: Endpoint,
        retry_policy: RetryPolicy,
        max_parallel: int,
    ) -> DataFrame:
        request_window = Window.partitionBy(*REQUEST_KEY)
        # Spark also applies this limit before the shuffle, so a heavily retried station cannot overload one task.
        limited_log_df = (
            prefilter_by_keys(
                self.log.withColumnRenamed("station_id", "requested_id"),
                requests_df,
                REQUEST_KEY,
            )
            .withColumn(
                "try_no", row_number().over(request_window.orderBy("response_id"))
            )
            .where(col("try_no") <= retry_policy.max_tries)
        )
        attempts_df = validate(
            requests_df.join(limited_log_df, REQUEST_KEY, "left").fillna({"try_no": 1}),
            endpoint,
        )
        first_valid_try = F.min(when(is_valid(), col("try_no"))).over(request_window)
        attempts_df = attempts_df.withColumn(
            "last_try", coalesce(first_valid_try, F.max("try_no").over(request_window))
        )
        replayed_df = attempts_df.where(col("try_no") <= col("last_try"))
        return replayed_df.withColumn("is_last", col("try_no") == col("last_try")).drop(
            "last_try"
        )


@dataclass(frozen=True)
class LiveResponseProvider:
    """Sends all requests in one batch, then after each delay retries those that still have no valid response.

    Each batch is materialized before use, so losing an executor resends at most its own requests, and no executor is
    held during a delay. If ``log`` is set, each batch is appended to the run's response log, and a rerun
    sends only the requests that have no valid logged response.
    """

    transport: Transport = field(default_factory=HttpGet)
    log: Warehouse | None = None
    sleep: Callable[[float], None] = time.sleep

    def __call__(
        self,
        requests_df: DataFrame,
        endpoint: Endpoint,
        retry_policy: RetryPolicy,
        max_parallel: int,
    ) -> DataFrame:
        log_table = self.log and self.log.table(
            endpoint.table, partition_by_day("run_date")
        )
        pending_df = requests_df
        batches = []
        id_offset = 0
        if log_table and log_table.exists():
            log_df = log_table.read(log_table.partitions_of(requests_df))
            batches.append(
                materialize(_get_previous_responses(requests_df, log_df, endpoint))
            )
            pending_df = requests_df.join(batches[0], REQUEST_KEY, "left_anti")
            id_offset = (
                log_df.agg(F.max(col("response_id") % _IDS_PER_DAY)).first()[0] or 0
            )

        pending_df = _with_response_ids(pending_df, endpoint, id_offset)
        is_not_found = is_page_not_found() if endpoint.answers_array else lit(False)
        for try_no in range(1, retry_policy.max_tries + 1):
            responses_df = validate(
                self.send(pending_df, endpoint, try_no, max_parallel), endpoint
            )
            is_last = is_valid() | is_not_found | lit(try_no == retry_policy.max_tries)
            batches.append(
                materialize(
                    responses_df.withColumns(
                        {"try_no": lit(try_no), "is_last": is_last}
                    )
                )
            )
            if log_table:
                attempts_df = (
                    batches[-1]
                    .where(~is_not_found)
                    .withColumnRenamed("requested_id", "station_id")
                )
                log_table.append(
                    attempts_df.select(*get_column_names(endpoint.table), "url")
                )
            failed_df = batches[-1].where(~col("is_last"))
            if failed_df.isEmpty():
                break
            pending_df = failed_df.select(
                *requests_df.columns, (col("response_id") + 1).alias("response_id")
            )
            self.sleep(retry_policy.delay_after(try_no).total_seconds())
        return union_by_name(batches)

    def send(
        self, requests_df: DataFrame, endpoint: Endpoint, try_no: int, max_parallel: int
    ) -> DataFrame:
        """Send each request once and return it with its ``http_status``, ``elapsed_ms`` and ``body``."""
        return send(requests_df, self.transport, try_no, max_parallel)


def is_page_not_found() -> Column:
    """Check whether a page after the first returned 404 or 410, which is not retryable."""
    return (col("requested_id") > 1) & col("http_status").isin(404, 410).eqNullSafe(
        True
    )


def _with_response_ids(
    requests_df: DataFrame, endpoint: Endpoint, id_offset: int
) -> DataFrame:
    if endpoint.answers_array:
        numbered_df = requests_df.withColumn("place", col("requested_id"))
    else:
        numbered_df = with_running_values(
            requests_df, ["run_date"], ["requested_id"], place=running_sum(lit(1))
        )
    first_id = (
        unix_date("run_date").cast("bigint") * _IDS_PER_DAY
        + id_offset
        + col("place") * _IDS_PER_REQUEST
    )
    return numbered_df.withColumn("response_id", first_id).drop("place")


def _get_previous_responses(
    requests_df: DataFrame, log_df: DataFrame, endpoint: Endpoint
) -> DataFrame:
    valid_df = validate(
        requests_df.join(log_df.drop("station_id"), ["run_date", "url"]), endpoint
    ).where(is_valid())
    return latest_per_key(valid_df, REQUEST_KEY, ["response_id"]).selectExpr(
        "*", "1 AS try_no", "true AS is_last"
    )


@dataclass(frozen=True)
class Requester:
    """How a run asks for single stations. ``station_url`` holds ``{station_id}`` where the id belongs."""

    station_url: str
    answers: ResponseProvider
    retry: RetryPolicy = field(default_factory=RetryPolicy)
    max_parallel: int = 16

    def ask(self, requests_df: DataFrame, endpoint: Endpoint) -> DataFrame:
        return self.answers(requests_df, endpoint, self.retry, self.max_parallel)

    def ask_for(self, stations_df: DataFrame) -> DataFrame:
        """Request each (``run_date``, ``station_id``) pair and return all attempts."""
        return self.ask(build_station_requests(stations_df, self.station_url), STATION)

    def outcomes(self, attempts_df: DataFrame) -> DataFrame:
        """Return one row per request with its attempt count, a ``recovered`` flag and the recovered record.

        The record is taken from the response as is, even if its station ID differs from the requested one.
        """
        return attempts_df.where("is_last").select(
            *REQUEST_KEY,
            "url",
            when(is_valid(), col("try_no"))
            .otherwise(self.retry.max_tries)
            .alias("n_tries"),
            is_valid().alias("recovered"),
            *(col("items")[0][name].alias(name) for name in RECORD_FIELDS),
        )

    def fetch(self, stations_df: DataFrame) -> DataFrame:
        return self.outcomes(self.ask_for(stations_df))


def build_station_requests(stations_df: DataFrame, station_url: str) -> DataFrame:
    url = fill_template(station_url, station_id=col("station_id"))
    return stations_df.select(
        "run_date", col("station_id").alias("requested_id"), url.alias("url")
    )


def store_fetches(outcomes_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Save the outcomes as ``station_fetches``, partitioned into recovered records and failed requests."""
    return warehouse.save(
        "station_fetches",
        outcomes_df,
        partition_by_value("IF(recovered, 'recovered', 'failed')"),
    )
