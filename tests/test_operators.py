"""Tests for the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests.support import assert_same_rows, at, create_df, collect_sorted_rows, settings
from vanebook.operators import intervals, ordered
from vanebook.operators.components import connected_components
from vanebook.operators.display import format_dates, format_for_display
from vanebook.operators.joins import as_of_join, prefilter_by_keys
from vanebook.operators.latest import latest_per_key, latest_with_ties
from vanebook.operators.merge import merge, upsert
from vanebook.operators.quantiles import exact_percentiles

KEYS = [None, None, 1, 1, 1, 2, 3]


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_way(request, spark):
    with settings(
        spark,
        {ordered.SLICE_ROWS_CONF_KEY: "5"} if request.param == "sliced keys" else {},
    ):
        yield


def test_running_values(spark, either_way):
    rng = random.Random(1)
    # The long run of nulls produces slices that contain only null values.
    values = [
        None if 100 < n < 250 else rng.choice([None, rng.randrange(-50, 50)])
        for n in range(400)
    ]
    rows = [(rng.choice(KEYS), n, value) for n, value in enumerate(values)]
    function_names = [
        "previous",
        "following",
        "max_before",
        "min_before",
        "running_sum",
        "total",
    ]
    running = {name: getattr(ordered, name)(col("value")) for name in function_names}
    result = ordered.with_running_values(
        create_df(spark, "key INT, n INT, value INT", rows), ["key"], ["n"], **running
    )

    def compute_expected_row(key, n, value):
        before = [v for k, m, v in rows if k == key and m < n and v is not None]
        after = [v for k, m, v in rows if k == key and m > n and v is not None]
        nearest = (before[-1] if before else None, after[0] if after else None)
        running_sum = sum(before) + (value or 0)
        extremes = max(before, default=None), min(before, default=None)
        return key, n, value, *nearest, *extremes, running_sum, running_sum + sum(after)

    assert_same_rows(result, [compute_expected_row(*row) for row in rows])


def test_skewed_key_is_split_across_tasks_despite_tied_timestamps(spark):
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 > 0, -1, id) AS key", "0 AS time", "id"
    )
    small_task_conf = {
        ordered.SLICE_ROWS_CONF_KEY: "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_task_conf):
        ranked = ordered.with_running_values(
            df, ["key"], ["time", "id"], place=ordered.running_sum(lit(1))
        )
        by_partition = ranked.groupBy(spark_partition_id())
        partition_stats = by_partition.agg(
            count("*").alias("n"), F.max("place").alias("top")
        ).collect()
    assert max(stats.top for stats in partition_stats) == 60_000
    assert max(stats.n for stats in partition_stats) < 90_000 / 4


def test_running_sum_is_correct_with_thousands_of_slices(spark, monkeypatch):
    monkeypatch.setattr(ordered, "_SLICES_PER_TASK", ordered.MAX_SLICES)
    df = spark.range(400_000).selectExpr("sign(id) AS key", "id")
    with settings(spark, {ordered.SLICE_ROWS_CONF_KEY: "20"}):
        ranked = ordered.with_running_values(
            df, ["key"], ["id"], place=ordered.running_sum(lit(1))
        )
        assert collect_sorted_rows(ranked.where("place <> id")) == [(0, 0, 1)]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, either_way, forward):
    rng = random.Random(2)
    rows, events = (
        [(rng.choice(KEYS[2:]), rng.randrange(40), n) for n in range(size)]
        for size in (150, 60)
    )
    joined = as_of_join(
        create_df(spark, "key INT, time INT, row_id INT", rows),
        create_df(spark, "key INT, time INT, event_id INT", events),
        *(["key"], "time", ["row_id"], "event_id", "event", forward),
    )

    def find_nearest_event(key, time):
        candidates = sorted(
            (t, n) for k, t, n in events if k == key and (t > time) == forward
        )
        return candidates[0 if forward else -1][1] if candidates else None

    assert_same_rows(
        joined.select("row_id", "event.event_id"),
        [(n, find_nearest_event(key, time)) for key, time, n in rows],
    )


@pytest.mark.parametrize(("limit", "kept"), [(2, [1]), (1, [0, 1, 2])])
def test_prefilter_applies_only_within_broadcast_limit(spark, monkeypatch, limit, kept):
    monkeypatch.setattr("vanebook.operators.joins.MAX_BROADCAST_KEYS", limit)
    filtered = prefilter_by_keys(
        spark.range(3), create_df(spark, "id BIGINT", [(1,), (1,)]), ["id"]
    )
    assert collect_sorted_rows(filtered) == [(key,) for key in kept]


def test_interval_operators(spark, either_way):
    rng = random.Random(3)

    def to_date(offset: int) -> date:
        return date(2020, 1, 1) + timedelta(days=offset)

    def expand_days(rows) -> Counter:
        return Counter(
            (row[0], row[1] + timedelta(days=n))
            for row in rows
            for n in range((row[2] - row[1]).days)
        )

    starts = [rng.randrange(400) for _ in range(150)]
    spans = [
        (to_date(start), to_date(start + rng.choice([1, 1, 3, 20]))) for start in starts
    ]
    rows = [(rng.choice(KEYS[2:]), *span, n) for n, span in enumerate(spans)]
    periods = create_df(spark, "key INT, start DATE, end DATE, period_id INT", rows)
    covered = set(expand_days(rows))

    assert expand_days(intervals.trim_overlaps(periods, ["key"]).collect()) == Counter(
        covered
    )

    merged = intervals.merge_intervals(periods, ["key"]).collect()
    assert expand_days(merged) == Counter(covered)
    assert sum(interval.n_periods for interval in merged) == len(rows)
    assert not any((interval.key, interval.end) in covered for interval in merged)

    all_days = expand_days(
        (key, min(d for k, d in covered if k == key), to_date(500))
        for key in {row[0] for row in rows}
    )
    assert expand_days(
        intervals.find_gaps(periods, ["key"], lit(to_date(500))).collect()
    ) == all_days - Counter(covered)

    subset_days = set(expand_days(rows[:60]))
    coverage = intervals.count_covered_days(
        periods, periods.where("period_id < 60"), ["key"]
    )
    period_days = {(row[0], row[3]): set(expand_days([row])) for row in rows}
    assert_same_rows(
        coverage,
        [
            (*period, len(days), len(days & subset_days))
            for period, days in period_days.items()
        ],
    )


def test_exact_percentiles(spark, either_way):
    rng = random.Random(4)
    values = [
        (rng.choice(KEYS), rng.choice([None, rng.randrange(200)])) for _ in range(500)
    ] + [(9, None)]
    histogram = create_df(
        spark,
        "key INT, value INT, n INT",
        [(*pair, n) for pair, n in Counter(values).items()],
    )

    def percentile(key, percent):
        ranked = sorted(value for k, value in values if k == key and value is not None)
        return ranked[-(-len(ranked) * percent // 100) - 1] if ranked else None

    expected = [(key, percentile(key, 50), percentile(key, 95)) for key in {*KEYS, 9}]
    assert_same_rows(
        exact_percentiles(histogram, ["key"], "value", "n", {"p50": 50, "p95": 95}),
        expected,
    )


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(5).sample(range(100, 400), 300)
    edges = [
        *pairwise(chain),
        *((999, n) for n in range(500, 600)),
        (1, 1),
        (2, 3),
        (3, 2),
        (4, None),
    ]
    expected = [
        *((n, 100) for n in chain),
        *((n, 500) for n in [*range(500, 600), 999]),
        (2, 2),
        (3, 2),
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a BIGINT, b BIGINT", edges), "a", "b"),
        expected,
    )


def test_latest_rows_preserve_nulls_and_ties(spark):
    df = create_df(
        spark,
        "key INT, time INT, n INT, value STRING",
        [(1, 1, 1, "a"), (1, 2, 2, "b"), (1, 2, 3, None)],
    )
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["time", "n"])) == [
        (1, 2, 3, None)
    ]
    assert collect_sorted_rows(latest_with_ties(df, ["key"], "time")) == [
        (1, 2, 2, "b"),
        (1, 2, 3, None),
    ]


small_keys = st.integers(0, 5)
small_values = st.none() | st.integers(0, 3)


@given(
    st.dictionaries(small_keys, small_values),
    st.lists(st.tuples(small_keys, small_values)),
)
def test_upsert_matches_sequential_writes_and_is_idempotent(spark, stored, writes):
    batch = create_df(
        spark,
        "key INT, value INT, seq INT",
        [(*write, seq) for seq, write in enumerate(writes)],
    )
    upserted = upsert(
        create_df(spark, "key INT, value INT", stored.items()), batch, ["key"], ["seq"]
    )
    assert_same_rows(upserted, (stored | dict(writes)).items())
    assert_same_rows(upsert(upserted, batch, ["key"], ["seq"]), upserted)


def test_merge_matches_on_full_key_and_updates_only_listed_columns(spark):
    schema = "a INT, b INT, x STRING, y STRING"
    target = create_df(
        spark,
        schema,
        [(1, 1, "old", "old"), (1, 2, "old", "old"), (1, None, "old", "old")],
    )
    source = create_df(
        spark,
        schema,
        [(1, 1, None, "new"), (2, 1, "new", "new"), (1, None, "new", "new")],
    )
    assert collect_sorted_rows(
        merge(target, source, ["a", "b"], ["x"], action="action")
    ) == [
        (1, None, "new", "new", "inserted"),
        (1, None, "old", "old", "kept"),
        (1, 1, None, "old", "updated"),
        (1, 2, "old", "old", "kept"),
        (2, 1, "new", "new", "inserted"),
    ]


@pytest.mark.parametrize(
    ("keys", "update"), [([], None), (["a"], ["a"]), (["a"], ["absent"])]
)
def test_merge_rejects_invalid_columns(spark, keys, update):
    df = create_df(spark, "a INT, x INT", [])
    with pytest.raises(ValueError):
        merge(df, df, keys, update)


def test_format_dates_skips_column_with_invalid_date_in_last_row(spark):
    rows = [(" 2024-01-02 03:04:05", " 2024-01-02 03:04:05")] * 5_000 + [
        ("  ", "2024-02-30")
    ]
    result = format_dates(create_df(spark, "clean STRING, spoiled STRING", rows))
    assert collect_sorted_rows(result.distinct()) == [
        (None, "2024-02-30"),
        ("2024-01-02", " 2024-01-02 03:04:05"),
    ]


def test_display_formats_by_type_regardless_of_column_name(spark):
    values = (
        2**63 - 1,
        Decimal("2.50"),
        Decimal("-0.40"),
        3.5,
        date(2024, 1, 2),
        at("2024-01-02T23:59"),
        True,
        "1001",
    )
    schema = "a BIGINT, b DECIMAL(5,2), c DECIMAL(5,2), d FLOAT, e DATE, f TIMESTAMP_NTZ, g BOOLEAN, h STRING"
    names = ["x", "x", "a.b", "`", "count(1)", "_0", "g", "valid_from"]
    result = format_for_display(spark.createDataFrame([values], schema).toDF(*names))
    assert result.columns == names
    assert collect_sorted_rows(result) == [
        (str(2**63 - 1), "2", "-0", "4", "2024-01-02", "2024-01-02", True, "1001")
    ]
