"""Tests for the registry reports against hand-computed expected results."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_same_rows, at, collect_sorted_rows, table
from vanebook.plans.registry import current, relations, renewals, timeline

AS_OF = date(2024, 6, 15)


def make_period(start: str, end: str | None = None) -> tuple:
    return at(start), end and at(end)


@pytest.fixture(scope="module")
def objects(spark):
    return table(spark, "registry_objects", [(key, 100 + key) for key in range(1, 9)])


@pytest.fixture(scope="module")
def codes(spark):
    return table(
        spark, "status_codes", [(1, "active"), (2, "inactive"), (3, "suspended")]
    )


@pytest.fixture(scope="module")
def statuses(spark):
    rows = [
        (1, 1, 1, *make_period("2024-01-01", "2024-03-01")),
        (2, 1, 2, *make_period("2024-03-01")),
        (3, 2, 2, *make_period("2024-01-01", "2024-06-15")),  # ends exactly on AS_OF
        (4, 3, 2, *make_period("2024-01-01", "2024-06-14T23:59:59.999999")),
        (
            5,
            4,
            1,
            *make_period("2024-01-01", "2024-09-01"),
        ),  # valid on AS_OF, but has an end date
        (6, 4, 2, *make_period("2024-09-01")),  # starts after AS_OF
        (7, 5, 1, *make_period("2024-02-01")),
        (8, 5, 3, *make_period("2024-02-01")),  # tied start date
        (9, 6, 1, *make_period("2024-01-01")),
        (10, 6, 9, *make_period("2024-04-01")),  # unknown code
        (11, 8, 2, *make_period("2024-01-01")),
        (12, 8, 2, *make_period("2024-02-01", "2024-12-31")),
        (13, 99, 2, *make_period("2024-01-01")),  # unregistered object
    ]
    return table(spark, "object_statuses", rows)


@pytest.fixture(scope="module")
def plans(spark):
    rows = [
        (1, 1, *make_period("2024-01-01")),
        (2, 2, *make_period("2024-01-01", "2024-06-15")),
        (3, 3, *make_period("2024-01-01", "2024-06-14")),
        (4, 4, *make_period("2025-01-01")),
        (5, 5, *make_period("2023-01-01", "2023-12-31")),
        (6, 5, *make_period("2024-01-01", "2024-12-31")),
    ]
    return table(spark, "object_plans", rows)


def test_inactive_objects_include_future_periods_and_periods_ending_on_as_of_date(
    statuses, objects
):
    inactive = current.inactive_objects(statuses, objects, AS_OF)
    assert [row[0] for row in collect_sorted_rows(inactive)] == [
        101,
        102,
        104,
        108,
        108,
    ]


def test_as_of_date_defaults_to_today(statuses, objects, plans):
    assert [
        row[0]
        for row in collect_sorted_rows(current.inactive_objects(statuses, objects))
    ] == [101, 104, 108]
    assert [
        row[0]
        for row in collect_sorted_rows(current.objects_without_plan(objects, plans))
    ] == [102, 103, 105, 106, 107, 108]


def test_latest_status_keeps_ties_and_does_not_fall_back_on_unknown_code(
    statuses, objects, codes
):
    latest = current.get_latest_status(statuses, objects, codes).drop("status_from")
    inactive = [(number, "inactive") for number in (101, 102, 103, 104, 108)]
    assert_same_rows(latest, [*inactive, (105, "active"), (105, "suspended")])


def test_current_and_previous_status_skip_unknown_codes_and_cover_every_object(
    statuses, objects, codes
):
    assert collect_sorted_rows(
        current.get_current_previous_status(statuses, objects, codes)
    ) == [
        (101, "inactive", "active"),
        (102, None, "inactive"),
        (103, None, "inactive"),
        (104, "inactive", "active"),
        (105, "suspended", None),
        (106, "active", None),
        (107, None, None),
        (108, "inactive", "inactive"),
    ]


def test_objects_without_plan_excludes_future_plans_and_includes_no_plan_history(
    objects, plans
):
    assert collect_sorted_rows(current.objects_without_plan(objects, plans, AS_OF)) == [
        (103,),
        (106,),
        (107,),
        (108,),
    ]


def test_nested_arrays_are_complete_paginated_and_non_null(
    objects, statuses, plans, warehouse
):
    stored = warehouse.save(
        "nested", relations.nest_children(objects, statuses, plans, page_size=1)
    )
    pages = {(page.object_id, page.page_no): page for page in stored.collect()}
    assert_same_rows(
        [record for page in pages.values() for record in page.statuses],
        statuses.where("object_id < 99"),
    )
    assert_same_rows(
        [record for page in pages.values() for record in page.plans], plans
    )
    assert (pages[1, 2].statuses[0].status_id, pages[1, 2].plans) == (2, [])
    assert (pages[7, 1].statuses, pages[7, 1].plans) == ([], [])


def test_timeline_repair_is_idempotent(spark):
    raw_statuses = table(
        spark, "object_statuses", generate_edge_case_tables(2)["object_statuses"]
    )
    repaired_once = timeline.repair_timeline(raw_statuses).drop("n_rows")
    repaired_twice = timeline.repair_timeline(
        repaired_once.withColumn("status_id", xxhash64("valid_from"))
    )
    assert_same_rows(repaired_twice, repaired_once.withColumn("n_rows", lit(1)))


def test_long_renewal_chain_resolves_to_root(spark):
    start = at("1980-01-01")
    daily_plans = [
        (n, 1, start + timedelta(days=n), start + timedelta(days=n))
        for n in range(20_000)
    ]
    chains = renewals.build_renewal_chains(table(spark, "object_plans", daily_plans))
    assert collect_sorted_rows(chains) == [
        (n, n - 1 if n else None, 0, start.date(), n) for n in range(20_000)
    ]
