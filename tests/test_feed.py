"""Tests for station sync from response logs and live endpoints. All responses, including corrupt ones, are synthetic."""

import io
import json
import time
import uuid
from collections import Counter
from datetime import date, timedelta
from email.message import Message
from unittest.mock import patch
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext
from tests.support import at, create_df, collect_sorted_rows, table, write_tables
from vanebook.plans.feed import queries
from vanebook.plans.feed.ingest import ingest
from vanebook.plans.feed.pages import FeedUnavailable, Pagination, download
from vanebook.plans.feed.recovery import LiveResponseProvider, Requester
from vanebook.plans.feed.responses import BULK, explode_items, get_invalid_responses
from vanebook.sources import http
from vanebook.sources.http import Response, HttpGet, RetryPolicy

RUN = date(2024, 1, 16)
NEXT_RUN = date(2024, 1, 17)


def timestamp_at_hour(hour: int):
    return at(f"2024-01-15T{hour:02d}:00:00")


def make_station_record(
    station_id: int, data: str | None, updated_hour: int = 10
) -> dict:
    return {
        "station_id": station_id,
        "data": data,
        "last_updated": timestamp_at_hour(updated_hour).isoformat(),
    }


ROSTER_BODY = json.dumps([{"station_id": station_id} for station_id in (1, 2, 3, 3, 6)])
BULK_BODY = json.dumps(
    [
        make_station_record(1, "a", 11),
        make_station_record(1, "b", 9),
        make_station_record(2, None),
        make_station_record(4, "unlisted") | {"extra": 1},
    ]
)
STATE_BEFORE = [
    (1, "old", timestamp_at_hour(12)),
    (2, "old", timestamp_at_hour(8)),
    (3, "old", timestamp_at_hour(8)),
    (5, "old", timestamp_at_hour(8)),
]
STATE_AFTER = [
    (
        1,
        "b",
        timestamp_at_hour(9),
    ),  # The last record in the response is kept despite its older timestamp
    (2, None, timestamp_at_hour(10)),
    (3, "c", timestamp_at_hour(10)),  # Recovered by a per-station request
    (4, "unlisted", timestamp_at_hour(10)),
    (5, "old", timestamp_at_hour(8)),
]


@pytest.fixture
def folder(tmp_path):
    invalid_body = json.dumps(
        [make_station_record(6, "lost with its response"), {"station_id": 7}]
    )
    exhausted_retry_responses = [
        (
            n,
            RUN,
            6,
            503 if n < 16 else 200,
            1,
            json.dumps(make_station_record(6, "seventh try")),
        )
        for n in range(10, 17)
    ]
    return write_tables(
        tmp_path,
        station_state=STATE_BEFORE,
        roster_responses=[(1, RUN, 200, 1, ROSTER_BODY)],
        bulk_responses=[
            (1, RUN, 200, 1, BULK_BODY),
            (2, RUN, 200, 1, invalid_body),
            (3, NEXT_RUN, 200, 1, json.dumps([make_station_record(5, "next")])),
        ],
        station_responses=[
            (1, RUN, 3, 200, 1, "<html>"),
            (2, RUN, 3, 200, 1, json.dumps(make_station_record(3, "c"))),
            *exhausted_retry_responses,
        ],
    )


def test_reingesting_a_run_overwrites_only_that_run(spark, folder, warehouse):
    queries.bulk_source(spark, folder, warehouse.root)
    quarantine = warehouse.table("quarantined_bulk_responses")
    assert collect_sorted_rows(quarantine.read().select("response_id", "reason")) == [
        (2, "missing_key")
    ]
    items_df = ingest(
        table(spark, BULK.table, [(4, RUN, 200, 1, "[]")]), BULK, warehouse
    )
    assert collect_sorted_rows(items_df) == [
        (3, 0, NEXT_RUN, 5, "next", timestamp_at_hour(10))
    ]
    assert quarantine.read().isEmpty()


def test_recovered_records_and_failed_requests_are_stored_in_separate_partitions(
    spark, folder, warehouse
):
    queries.keyed_fetch(spark, folder, warehouse.root)
    fetches = warehouse.table("station_fetches")
    assert collect_sorted_rows(
        fetches.read(["recovered"]).select("requested_id", "n_tries", "data")
    ) == [(3, 2, "c")]
    assert collect_sorted_rows(
        fetches.read(["failed"]).select("requested_id", "n_tries", "data")
    ) == [(6, 6, None)]


def test_retry_delay_uses_capped_exponential_backoff():
    delays = [
        RetryPolicy().delay_after(attempt) / timedelta(minutes=1)
        for attempt in range(1, 8)
    ]
    assert delays == [5, 10, 20, 40, 80, 155, 155]


def test_live_fetch_sends_one_request_per_attempt_within_concurrency_limit(
    spark, tmp_path
):
    def transport(url: str, attempt: int) -> Response:
        station_id = int(url.rpartition("/")[2])
        start_time = time.monotonic()
        time.sleep(0.02)
        (tmp_path / uuid.uuid4().hex).write_text(
            json.dumps([station_id, start_time, time.monotonic()])
        )
        if station_id == 0:
            raise TimeoutError
        body = json.dumps({"station_id": station_id, "data": "ž", "last_updated": None})
        return Response(200, body[:-1] if station_id == 1 and attempt < 3 else body)

    delays = []
    requester = Requester(
        "stub:/{station_id}",
        LiveResponseProvider(transport, sleep=delays.append),
        max_parallel=2,
    )
    missing_df = create_df(
        spark,
        "run_date DATE, station_id BIGINT",
        [(RUN, station_id) for station_id in range(20)],
    )
    fetched_df = requester.fetch(missing_df)

    expected = [
        (0, 6, None),
        (1, 3, "ž"),
        *((station_id, 1, "ž") for station_id in range(2, 20)),
    ]
    assert (
        collect_sorted_rows(fetched_df.select("requested_id", "n_tries", "data"))
        == expected
    )
    assert delays == [300, 600, 1_200, 2_400, 4_800]
    calls = [json.loads(file.read_text()) for file in tmp_path.iterdir()]
    assert Counter(station_id for station_id, _, _ in calls) == {
        station_id: n_tries for station_id, n_tries, _ in expected
    }
    assert (
        max(
            sum(start <= call_start < end for _, start, end in calls)
            for _, call_start, _ in calls
        )
        <= 2
    )


def test_fetch_recovers_from_task_failure(spark):
    def transport(url: str, attempt: int) -> Response:
        if url == "3" and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return Response(
            200,
            json.dumps({"station_id": int(url), "data": None, "last_updated": None}),
        )

    missing_df = create_df(
        spark,
        "run_date DATE, station_id BIGINT",
        [(RUN, station_id) for station_id in range(20)],
    )
    fetched_df = Requester(
        "{station_id}", LiveResponseProvider(transport), max_parallel=2
    ).fetch(missing_df)
    assert collect_sorted_rows(fetched_df.select("station_id", "n_tries")) == [
        (station_id, 1) for station_id in range(20)
    ]


def test_http_error_is_returned_as_response_decoded_with_declared_charset():
    headers = Message()
    headers["Content-Type"] = "text/plain; charset=iso-8859-13"
    error = HTTPError(
        "https://feed.example",
        503,
        "busy",
        headers,
        io.BytesIO("vėliau".encode("iso-8859-13")),
    )
    with patch.object(http, "urlopen", side_effect=error) as mock_urlopen:
        assert HttpGet(timedelta(seconds=3))("https://feed.example", 1) == (
            503,
            "vėliau",
        )
    assert mock_urlopen.call_args.kwargs["timeout"] == 3


def test_validates_bodies_exceeding_spark_json_parser_limits(spark, tmp_path):
    def make_body(data: str = "x", extra: str = '"extra":1') -> str:
        return f"[{json.dumps(make_station_record(1, data))[:-1]},{extra}}}]"

    long_number_field = '"extra":' + "9" * 1_001
    nested_fields = ['"extra":' + "[" * depth + "]" * depth for depth in (998, 100_000)]
    valid_bodies = [
        make_body("ž" * 9 + "a" * 21_000_000),
        *(make_body(extra=extra) for extra in (long_number_field, *nested_fields)),
    ]
    valid_bodies.append(make_body(extra=f'"{"n" * 50_001}":1'))
    invalid_bodies = {
        make_body(extra=long_number_field) + "x": "not_json",
        make_body(extra=nested_fields[1].replace("[]", "[,]")): "not_json",
        "[" * 100_000: "not_json",
        make_body(extra=long_number_field)[1:-1]: "wrong_shape",
        f"[{{{long_number_field}}}]": "missing_key",
        make_body(extra='"station_id":' + "9" * 1_001): "bad_type",
    }
    folder = write_tables(
        tmp_path,
        bulk_responses=[
            (n, RUN, 200, 1, text)
            for n, text in enumerate([*valid_bodies, *invalid_bodies])
        ],
    )
    validation_results = [
        row[2]
        for row in collect_sorted_rows(queries.response_validation(spark, folder))
    ]
    assert validation_results == ["sound"] * len(valid_bodies) + list(
        invalid_bodies.values()
    )
    items_df = queries.bulk_source(spark, folder).selectExpr(
        "station_id", "length(data)", "last_updated"
    )
    assert collect_sorted_rows(items_df) == [(1, 1, timestamp_at_hour(10))] * 4 + [
        (1, 21_000_009, timestamp_at_hour(10))
    ]


@pytest.mark.parametrize(
    "beyond",
    [
        Response(404, ""),
        Response(200, "[]"),
        Response(200, json.dumps([make_station_record(3, "")])),
    ],
)
def test_pagination_stops_after_last_page(spark, beyond):
    responses_by_url = {
        str(page): Response(200, json.dumps([make_station_record(page, "")]))
        for page in (1, 2, 3)
    }
    requester = Requester(
        "",
        LiveResponseProvider(lambda url, _: responses_by_url.get(url, beyond)),
        RetryPolicy(0),
        max_parallel=1,
    )
    pages_df = download(spark, requester, Pagination("{page}"), BULK, RUN)
    assert {row.station_id for row in explode_items(pages_df).collect()} == {
        1,
        2,
        3,
    } and get_invalid_responses(pages_df).isEmpty()


def test_pagination_raises_when_last_page_cannot_be_determined(spark):
    responses_by_url = {
        str(page): Response(200, json.dumps([make_station_record(page, "")]))
        for page in (1, 2)
    }
    requester = Requester(
        "",
        LiveResponseProvider(
            lambda url, _: responses_by_url.get(url, Response(503, ""))
        ),
        RetryPolicy(0),
        max_parallel=1,
    )
    with pytest.raises(FeedUnavailable, match="pages 3 to 4"):
        download(spark, requester, Pagination("{page}"), BULK, RUN)


def test_keyed_fetch_accepts_custom_transport_and_concurrency_limit(spark, folder):
    def transport(url: str, attempt: int) -> Response:
        partition_id = str(TaskContext.get().partitionId())
        return Response(
            200,
            json.dumps(
                {"station_id": int(url), "data": partition_id, "last_updated": None}
            ),
        )

    fetched_df = queries.keyed_fetch(
        spark,
        folder,
        None,
        "{station_id}",
        LiveResponseProvider(transport),
        max_parallel=1,
    )
    assert collect_sorted_rows(fetched_df.select("station_id", "n_tries", "data")) == [
        (3, 1, "0"),
        (6, 1, "0"),
    ]
