"""Tests for what the history load jobs write and how they recover from failures."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    at,
    append_input_file,
    collect_sorted_rows,
    write_tables,
)
from vanebook.plans.readings import jobs, queries

TABLES = generate_edge_case_tables(4)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), **TABLES)


def test_reversed_date_range_is_rejected_before_any_write(spark, folder, warehouse):
    with pytest.raises(ValueError, match="before it starts"):
        jobs.range_reload(
            spark, folder, warehouse.root, date(2024, 1, 17), date(2024, 1, 13)
        )
    assert not Path(warehouse.root).exists()


def test_daily_load_initializes_history_in_source_folder(spark, tmp_path):
    reading = (1, at("2024-01-15T10:00"), 1.0, 1, 1.0, 1.0, None)
    append_input_file(
        tmp_path,
        "station_readings",
        [(1, *reading[:2], at("2024-01-16"), *reading[2:])],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            queries.daily_load(spark, str(tmp_path), str(tmp_path))
        ) == [reading]


@pytest.fixture
def two_answered_days(tmp_path):
    """Write inputs for one loaded day and one new day where requests for stations 1 and 2 both return station 2's record."""
    # The responses are synthetic.
    response_log = [
        (
            day * 10 + requested_id,
            date(2024, 1, day + 1),
            requested_id,
            200,
            1,
            json.dumps(record),
        )
        for day in (15, 16)
        for record in [
            {
                "station_id": 2,
                "data": '{"temperature":9}',
                "last_updated": f"2024-01-{day}T12:00:00",
            }
        ]
        for requested_id in (1, 2)
    ]
    return write_tables(
        tmp_path,
        station_responses=response_log,
        station_state=[(station_id, None, None) for station_id in (None, 1, 1, 2, 2)],
        reading_history=[
            (station_id, at("2024-01-15T12:00"), 1.0, None, None, None, "fog")
            for station_id in (None, 2, 2)
        ],
    )
