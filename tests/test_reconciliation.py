"""Tests for the counts and shuffle volume when reconciling history against delivered readings."""

from datetime import date

import pytest

from tests.support import at, collect_sorted_rows, get_shuffle_stats, table
from vanebook.plans.readings.reconciliation import reconcile_history

STORED_ONLY, SHARED, DELIVERED_ONLY = (at(f"2024-01-0{day}T12:00") for day in (1, 2, 3))
NAN = float("nan")


def run_reconciliation(spark, delivered, stored):
    """Reconcile (station, time, temperature) rows. Delivered rows also have a leading delivery ID."""
    null_columns = [None] * 4
    readings = [
        (delivery_id, station, time, SHARED, value, *null_columns)
        for delivery_id, station, time, value in delivered
    ]
    history = [(*row, *null_columns) for row in stored]
    return reconcile_history(
        table(spark, "station_readings", readings),
        table(spark, "reading_history", history),
    )


def test_joins_only_days_present_on_both_sides(spark):
    delivered = [
        (0, 1, SHARED, 1.0),
        *((station, station, DELIVERED_ONLY, 1.0) for station in range(1, 51)),
    ]
    stored = [(1, SHARED, 1.0), *((station, STORED_ONLY, 1.0) for station in range(50))]
    shuffle_stats = get_shuffle_stats(run_reconciliation(spark, delivered, stored))
    assert [n_rows for columns, n_rows in shuffle_stats if "station_id" in columns] == [
        1,
        1,
    ]


def test_counts_null_and_duplicate_keys_consistently_on_shared_and_one_sided_days(
    spark,
):
    versions = [
        (1, 1, 5.0),
        (2, 1, NAN),
        (2, 1, NAN),
        (3, None, 1.0),
        (None, 2, None),
        (4, 3, 1.0),
    ]
    delivered = [
        (n, station, time, value)
        for time in (SHARED, DELIVERED_ONLY, None)
        for n, station, value in versions
    ]
    delivered += [(5, None, STORED_ONLY, 1.0), (6, None, at("2024-01-09"), 1.0)]
    rows = [(1, NAN), (1, NAN), (None, 1.0), (2, 1.0)]
    stored = [
        (station, time, value)
        for time in (STORED_ONLY, SHARED, None)
        for station, value in rows
    ]
    assert collect_sorted_rows(run_reconciliation(spark, delivered, stored)) == [
        (None, 0, 0, 0, 4, False),
        (date(2024, 1, 1), 0, 0, 0, 4, False),
        (date(2024, 1, 2), 2, 1, 1, 1, True),
        (date(2024, 1, 3), 0, 0, 3, 0, True),
    ]


@pytest.mark.parametrize(("n_delivered", "n_stored"), [(0, 1), (1, 0)])
def test_handles_empty_input_on_either_side(spark, n_delivered, n_stored):
    result = run_reconciliation(
        spark, [(1, 1, SHARED, 1.0)] * n_delivered, [(1, SHARED, 1.0)] * n_stored
    )
    assert collect_sorted_rows(result) == [
        (SHARED.date(), 0, 0, n_delivered, n_stored, n_delivered > 0)
    ]
