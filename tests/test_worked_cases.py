"""Edge cases with hand-computed expected results, independent of the queries' SQL. All test data is synthetic."""

import json
from datetime import date

from tests.support import at, collect_sorted_rows, write_tables
from tests.test_imports import make_import_record
from vanebook.catalog import QUERIES

day = date.fromisoformat


def result(spark, folder, query_name: str, **tables) -> list[tuple]:
    return collect_sorted_rows(
        QUERIES[query_name](spark, write_tables(folder, **tables))
    )


def january_date(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def plans(*periods: tuple) -> list[tuple]:
    return [
        (key, object_id, at(start), end and at(end))
        for key, (object_id, start, end) in enumerate(periods)
    ]


def make_daily_responses(*runs: tuple) -> list[tuple]:
    """Build one response row per (day, station IDs) pair. Passing None for the IDs produces an HTTP 500 response."""

    def build_body(station_ids: list[int]) -> str:
        return json.dumps(
            [
                {"station_id": station_id, "data": None, "last_updated": None}
                for station_id in station_ids
            ]
        )

    return [
        (
            key,
            january_date(run_day),
            500 if ids is None else 200,
            1,
            build_body(ids or []),
        )
        for key, (run_day, ids) in enumerate(runs)
    ]


def test_audit_flags_each_issue_type_and_allows_adjacent_periods(spark, tmp_path):
    periods = [
        (1, 1, 1, "2024-01-01", "2024-02-01"),
        (2, 1, 1, "2024-02-01", "2024-06-01"),  # starts exactly when period 1 ends
        (3, 1, 9, "2024-03-01", "2024-03-01"),  # zero-length, but not reversed
        (
            4,
            1,
            1,
            "2024-04-01",
            "2024-03-15",
        ),  # overlaps period 2, but not the preceding row
        (5, 1, 1, "2024-06-01T00:00:00.000001", None),
        (
            6,
            1,
            1,
            "2024-06-01T00:00:00.000001",
            None,
        ),  # the last period may be open-ended
        (7, 2, 1, "2024-05-01", None),
    ]
    statuses = [(*ids, at(start), end and at(end)) for *ids, start, end in periods]
    actual = result(
        spark,
        tmp_path,
        "status_history_audit",
        object_statuses=statuses,
        status_codes=[(1, "active")],
    )
    expected_issues = {
        3: "overlap unknown_code",
        4: "overlap reversed",
        5: "gap left_open",
        6: "overlap tied_start",
    }
    assert actual == [
        (status_id, issue, 1)
        for status_id, names in expected_issues.items()
        for issue in names.split()
    ]


def test_coverage_gaps_count_whole_days_through_report_date(spark, tmp_path):
    periods = plans(
        (1, "2024-01-01", "2024-01-31T08:00"),
        (
            1,
            "2024-02-01T20:00",
            "2024-02-28",
        ),  # starts the next day, so there is no gap
        (1, "2024-03-01", "2024-06-14T23:59"),
        (1, "2024-07-01", None),  # a future plan does not end the gap
        (
            2,
            "2024-05-01T10:00",
            "2024-05-01T09:00",
        ),  # reversed times within a day still cover that day
        (2, "2024-06-10", "2024-06-01"),  # reversed dates provide no coverage
        (3, "2024-01-01", "2024-06-15"),
        (4, "2024-06-16", None),
        (9, "2024-01-01", "2024-01-02"),  # not in the registry
    )
    objects = [(key, 100 + key) for key in (1, 2, 3, 4)]
    assert result(
        spark,
        tmp_path,
        "plan_coverage_gaps",
        object_plans=periods,
        registry_objects=objects,
    ) == [
        (101, day("2024-02-29"), day("2024-02-29"), 1, False),
        (101, day("2024-06-15"), day("2024-06-15"), 1, True),
        (102, day("2024-05-02"), day("2024-06-15"), 45, True),
    ]


def test_retention_counts_returning_objects_once_and_ignores_future_dates(
    spark, tmp_path
):
    periods = plans(
        (1, "2024-03-31", "2024-04-01"),
        (1, "2024-04-10", "2024-04-30"),
        (1, "2024-06-16", None),  # after the report date
        (2, "2024-02-10", "2024-02-01"),  # reversed, so ignored for cohort assignment
        (2, "2024-03-01", "2024-03-02"),
        (2, "2024-06-15", None),
        (3, "2024-06-16", None),
    )
    objects = [(key, 100 + key) for key in (1, 2, 3)]
    assert result(
        spark,
        tmp_path,
        "plan_cohort_retention",
        object_plans=periods,
        registry_objects=objects,
    ) == [
        (day("2024-03-01"), month, 2, retained, retained / 2)
        for month, retained in enumerate([2, 1, 0, 1])
    ]


def test_outage_spans_missing_runs_and_ends_when_station_reports_or_leaves_roster(
    spark, tmp_path
):
    roster = make_daily_responses(
        (16, [1, 2, 2, 3]), (17, [1, 2, 3]), (19, [1, 3]), (20, [1, 2, 3]), (21, None)
    )
    bulk = make_daily_responses(
        (16, [3]), (17, None), (19, []), (20, [3, 3]), (21, [1])
    )
    assert result(
        spark, tmp_path, "station_outages", roster_responses=roster, bulk_responses=bulk
    ) == [
        (1, january_date(16), january_date(20), 3, True),
        (2, january_date(16), january_date(16), 1, False),
        (2, january_date(20), january_date(20), 1, True),
        (3, january_date(19), january_date(19), 1, False),
    ]


def test_roster_changes_skip_failed_runs_but_not_empty_rosters(spark, tmp_path):
    roster = make_daily_responses(
        (16, [1]), (16, [1, 2]), (17, None), (19, [2, 3]), (20, []), (25, [1])
    )
    assert result(spark, tmp_path, "roster_changes", roster_responses=roster) == [
        (january_date(19), 1, january_date(16), "removed"),
        (january_date(19), 3, january_date(16), "added"),
        (january_date(20), 2, january_date(19), "removed"),
        (january_date(20), 3, january_date(19), "removed"),
        (january_date(25), 1, january_date(20), "returned"),
    ]


def test_primary_keys_are_compared_numerically_per_model(spark, tmp_path):
    keys = [
        ("object", " 007 "),
        ("object", "8"),
        ("plan", "7"),
        ("plan", "+5"),
        ("plan", "5"),
        ("Plan", "7"),
    ]
    keys += [("code", " "), ("code", "1.0"), ("code", str(2**63)), ("status", None)]
    imports = [
        make_import_record(index, model, record_id=key)
        for index, (model, key) in enumerate(keys)
    ]
    assert result(
        spark,
        tmp_path,
        "primary_key_check",
        registry_imports=imports,
        registry_objects=[(7, 107)],
    ) == [
        ("code", None, 0, 3),
        ("object", 7, 1, 1),
        ("plan", 5, 0, 2),
        ("status", None, 0, 1),
    ]
