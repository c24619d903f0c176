"""Tests that models score the expected examples, beat baselines on held-out data, and avoid data leakage."""

from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
    table,
    write_tables,
)
from vanebook.plain_sql import load_plain_sql
from vanebook.plans import examples
from vanebook.plans.models import next_status, plan_lapse, queries, stations
from vanebook.plans.models.regression import (
    fit_linear_regression,
    fit_logistic_regression,
)
from vanebook.sources.tables import Tables

OUTCOMES, STEPS, EXPECTED, PAIRS = (
    f"({load_plain_sql(name)})"
    for name in (
        "plan_outcomes",
        "status_steps",
        "expected_stations",
        "daily_mean_pairs",
    )
)

# Expected output of each model, excluding the prediction in its last column.
EXAMPLE_QUERIES = {
    "plan_lapse_model": f"SELECT plan_id, lapsed FROM {OUTCOMES} WHERE last_day >= '2023-07-01'",
    "next_status_model": (
        f"SELECT status_id, object_id, status_code, next_code FROM {STEPS} WHERE next_from >= '2023-07-01'"
    ),
    "station_dropout_model": f"SELECT * FROM {EXPECTED} WHERE run_date >= '2024-01-26'",
    "temperature_forecast": f"SELECT * FROM {PAIRS} WHERE obs_day >= '2024-01-12'",
    "station_climate_clusters": load_plain_sql("station_climates"),
}


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


def value(folder: str, sql: str):
    return connect_duckdb(folder).execute(sql).fetchall()[0][0]


def squared_error_ratio(rows, base_rate: float) -> float:
    return fmean((row[-1] - row[-2]) ** 2 for row in rows) / fmean(
        (base_rate - row[-2]) ** 2 for row in rows
    )


@pytest.mark.parametrize("name", EXAMPLE_QUERIES)
def test_models_score_every_edge_case_example(spark, tmp_path, name):
    folder = write_tables(tmp_path, **generate_edge_case_tables(7))
    result = getattr(queries, name)(spark, folder)
    assert_matches_sql(result.drop(result.columns[-1]), EXAMPLE_QUERIES[name], folder)
    assert np.isfinite([row[-1] for row in result.collect()]).all()


def test_lapse_model_beats_training_base_rate(spark, sample):
    base_rate = value(
        sample, f"SELECT avg(lapsed::INT) FROM {OUTCOMES} WHERE last_day < '2023-06-01'"
    )
    assert (
        squared_error_ratio(
            queries.plan_lapse_model(spark, sample).collect(), base_rate
        )
        <= 0.95
    )


def test_dropout_model_beats_training_base_rate(spark, sample):
    base_rate = value(
        sample,
        f"SELECT avg(was_missing::INT) FROM {EXPECTED} WHERE run_date < '2024-01-26'",
    )
    assert (
        squared_error_ratio(
            queries.station_dropout_model(spark, sample).collect(), base_rate
        )
        <= 0.85
    )


def test_next_status_model_beats_majority_class_baseline(spark, sample):
    mode_code = value(
        sample, f"SELECT mode(next_code) FROM {STEPS} WHERE next_from < '2023-07-01'"
    )
    rows = queries.next_status_model(spark, sample).collect()
    assert (
        fmean(
            (row.predicted_code == row.next_code) - (mode_code == row.next_code)
            for row in rows
        )
        >= 0.10
    )


def test_temperature_forecast_beats_persistence_baseline(spark, sample):
    actual, previous, predicted = np.array(
        [row[2:] for row in queries.temperature_forecast(spark, sample).collect()]
    ).T
    assert np.abs(predicted - actual).mean() <= 0.97 * np.abs(previous - actual).mean()


def test_climate_clusters_are_compact_and_converged(spark, sample):
    rows = np.array(
        [row[1:] for row in queries.station_climate_clusters(spark, sample).collect()]
    )
    points = (rows[:, :3] - rows[:, :3].mean(0)) / rows[:, :3].std(0)
    cluster_ids, labels = np.unique(rows[:, 3], return_inverse=True)
    distances = np.array(
        [
            ((points - points[labels == n].mean(0)) ** 2).sum(1)
            for n in range(len(cluster_ids))
        ]
    )
    assert set(cluster_ids) <= set(range(5))
    assert (distances.argmin(0) == labels).mean() >= 0.98
    assert distances[labels, range(len(points))].sum() <= 0.2 * (points**2).sum()


def test_lapse_probability_ignores_plans_starting_same_day_or_later(spark, sample):
    start, end = at("2023-09-01"), at("2023-09-30")
    lapsed = (1, -1, start, end)
    renewed = (2, -2, start, end)
    renewal = (3, -2, start, None)
    plans = Tables(spark, sample)["object_plans"].union(
        table(spark, "object_plans", [lapsed, renewed, renewal])
    )
    first, second = collect_sorted_rows(
        plan_lapse.score_plans(plans, examples.REGISTRY_SCORED_FROM, examples.AS_OF)
    )[:2]
    assert (first[1], second[1]) == (True, False)
    assert first[2] == second[2]


def test_status_prediction_ignores_end_times_and_later_rows(spark, sample):
    start = at("2023-09-01")
    initial = [(1, -1, 1, start, None), (2, -2, 1, start, start)]
    successors = [
        (3, -1, 2, start + timedelta(days=1), None),
        (4, -2, 8, start + timedelta(days=99), None),
    ]
    statuses = Tables(spark, sample)["object_statuses"].union(
        table(spark, "object_statuses", initial + successors)
    )
    first, second = collect_sorted_rows(
        next_status.predict_next_status(statuses, examples.REGISTRY_SCORED_FROM)
    )[:2]
    assert first[-1] == second[-1]


def test_status_forecast_includes_exit_only_and_newly_entered_codes(spark):
    rows = [
        (1, 1, 1, at("2020-01-01"), None),
        (2, 1, 2, at("2023-06-02"), None),
        (3, 2, 3, at("2024-06-01"), None),
    ]
    forecast = next_status.forecast_status_mix(
        table(spark, "object_statuses", rows), examples.AS_OF
    )
    assert collect_sorted_rows(forecast) == [
        (month, *mix) for month in range(13) for mix in [(1, 0.0), (2, 1.0), (3, 1.0)]
    ]


def test_temperature_forecast_ignores_same_day_and_later_readings(spark, sample):
    history = Tables(spark, sample)["reading_history"]
    day = examples.DAYS_SCORED_FROM
    offset = when(col("observed_at").cast("date") >= day, 1).otherwise(0)
    perturbed = history.withColumn("temperature", col("temperature") + offset)
    forecasts = [
        stations.forecast_temperature(df, day).where(col("obs_day") == day)
        for df in (history, perturbed)
    ]
    assert_same_rows(*(forecast.drop("actual_mean") for forecast in forecasts))


def test_dropout_probability_ignores_outcome_of_scored_run(spark):
    runs = [date(2024, 1, day) for day in range(20, 27)]
    rows = [
        (run, station, run.day % (2 + station // 2) == 0)
        for run in runs[:-1]
        for station in range(6)
    ]
    rows += [(runs[-1], station, station % 2 == 0) for station in range(6)]
    schema = "run_date DATE, station_id BIGINT, was_missing BOOLEAN"
    probabilities = [
        row[-1]
        for row in collect_sorted_rows(
            stations.score_dropouts(spark.createDataFrame(rows, schema), runs[-1])
        )
    ]
    assert probabilities[0::2] == probabilities[1::2]


@pytest.mark.parametrize(
    "rows", [[], [(1, 1)], [(1, 0), (2, 0)], [(1, 0), (1, 1)], [(1, 0), (2, 1)]]
)
def test_regressions_handle_minimal_training_data(spark, rows):
    train_df = create_df(spark, "x INT, y INT", rows)
    x = col("x")
    predictions = [
        fit_logistic_regression(train_df, [x, x * 2], "y"),
        fit_linear_regression(train_df, [x, x * 2], col("y")),
    ]
    probability, estimate = (
        create_df(spark, "x INT", [(3,)]).select(predictions).first()
    )
    assert 0 <= probability <= 1 and np.isfinite(estimate)
