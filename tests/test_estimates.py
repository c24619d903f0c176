"""Tests that approximate aggregations stay within their documented error bounds."""

import bisect
from datetime import date, timedelta

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import connect_duckdb, write_tables
from vanebook.catalog import QUERIES
from vanebook.plans.readings.summaries import (
    STATION_SKETCHES,
    estimate_stations_between,
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return write_tables(
        tmp_path_factory.mktemp("tables"), **generate_edge_case_tables(6)
    )


def test_approx_distinct_stations_by_day_week_and_date_range(spark, folder, warehouse):
    exact = (
        connect_duckdb(folder)
        .execute(
            "SELECT observed_at::DATE, count(*), list(DISTINCT station_id) FROM station_readings "
            "WHERE station_id IS NOT NULL AND observed_at IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )

    def expected_station_count(start_date: date, end_date: date):
        return pytest.approx(
            len(
                {
                    s
                    for day, _, stations in exact
                    if start_date <= day <= end_date
                    for s in stations
                }
            ),
            0.05,
            2,
        )

    estimates = QUERIES["approx_reporting_stations"](
        spark, folder, warehouse.root
    ).collect()
    assert {row[0]: row[1:] for row in estimates} == {
        day: (
            n_rows,
            expected_station_count(day, day),
            expected_station_count(day - timedelta(days=6), day),
        )
        for day, n_rows, _ in exact
    }
    start_date = date(2024, 1, 9)
    end_date = date(2024, 1, 20)
    assert estimate_stations_between(
        warehouse.table(STATION_SKETCHES).read(), start_date, end_date
    ) == expected_station_count(start_date, end_date)


def test_busy_station_estimates_are_within_error_bounds(spark, folder):
    rows = (
        connect_duckdb(folder)
        .execute(
            "SELECT received_at::DATE AS day, station_id, count(*), sum(count(*)) OVER (PARTITION BY day) "
            "FROM station_readings WHERE station_id IS NOT NULL GROUP BY 1, 2"
        )
        .fetchall()
    )
    exact = {
        (day, station): (n_rows, day_rows) for day, station, n_rows, day_rows in rows
    }
    estimates = {
        row[:2]: row for row in QUERIES["approx_busy_stations"](spark, folder).collect()
    }

    assert {
        key for key, (n_rows, day_rows) in exact.items() if n_rows >= 0.01 * day_rows
    } <= set(estimates)
    for key, row in estimates.items():
        n_rows, day_rows = exact[key]
        assert row.day_rows == day_rows
        assert n_rows >= 0.005 * day_rows >= abs(row.estimated_rows - n_rows)


def test_status_duration_quantiles_are_within_rank_error(spark, folder):
    rows = (
        connect_duckdb(folder)
        .execute(
            "SELECT status_code, list_sort(list((epoch_us(valid_to) - epoch_us(valid_from)) // 1000000)) "
            "FROM object_statuses WHERE valid_to >= valid_from AND valid_to < '2024-06-15' GROUP BY 1"
        )
        .fetchall()
    )
    estimates = {
        row.status_code: row
        for row in QUERIES["approx_status_durations"](spark, folder).collect()
    }

    assert set(estimates) == {code for code, _ in rows}
    for code, durations in rows:
        _, n_periods, max_duration, *quantiles = estimates[code]
        assert (n_periods, max_duration) == (len(durations), durations[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                bisect.bisect_left(durations, estimate) / n_periods
                <= probability + 0.005
            )
            assert (
                bisect.bisect_right(durations, estimate) / n_periods
                >= probability - 0.005
            )
