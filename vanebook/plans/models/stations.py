"""Station models: feed dropout prediction, day-ahead temperature forecasting and climate clustering."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    struct,
    unix_date,
)

from vanebook.functions.logic import all_of
from vanebook.functions.times import truncate_to_day
from vanebook.functions.weather import is_plausible
from vanebook.plans.models.regression import (
    fit_linear_regression,
    fit_logistic_regression,
)
from vanebook.session import run_concurrently
from vanebook.sources.files import materialize

_CLIMATE_MEANS = {
    "mean_temperature": "temperature",
    "mean_humidity": "humidity",
    "mean_wind": "wind_speed",
}
# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_CLUSTERING_STARTS = 3


def score_dropouts(expected_stations: DataFrame, score_from: date) -> DataFrame:
    """Predict each expected station's probability of being missing from bulk feed runs on or after ``score_from``.

    ``expected_stations`` has one row per run and station with ``was_missing``. Features use only a station's prior runs.
    """
    run_window = Window.partitionBy("station_id").orderBy("run_date")
    prior_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    examples = materialize(
        expected_stations.withColumns(
            {
                "missed_last": F.lag("was_missing", 1, False).over(run_window),
                "missed_second_last": F.lag("was_missing", 2, False).over(run_window),
                "n_runs": count("*").over(prior_window),
                "n_missed": count_if("was_missing").over(prior_window),
            }
        )
    )
    missed_lag1 = col("missed_last")
    missed_lag2 = col("missed_second_last")
    miss_rate = F.round(col("n_missed") / (col("n_runs") + 2), 2)
    features = [
        missed_lag1,
        missed_lag2,
        missed_lag1 & missed_lag2,
        miss_rate,
        F.round(1 / (col("n_runs") + 1), 2),
    ]
    probability = fit_logistic_regression(
        examples.where(col("run_date") < score_from), features, "was_missing"
    )
    holdout = examples.where(col("run_date") >= score_from)
    return holdout.select(
        "run_date",
        "station_id",
        "was_missing",
        probability.alias("missing_probability"),
    )


def forecast_temperature(history: DataFrame, score_from: date) -> DataFrame:
    """Return each station's actual and predicted daily mean temperature on or after ``score_from``.

    The model predicts the day-over-day change. Its features compare the previous day's mean with each of the
    three days before it and with the station's running mean.
    """
    daily_means = (
        history.where(is_plausible("temperature"))
        .groupBy("station_id", truncate_to_day("observed_at").alias("obs_day"))
        .agg(F.round(avg("temperature"), 6).alias("actual_mean"))
        .withColumn("day_no", unix_date("obs_day"))
    )
    day_window = Window.partitionBy("station_id").orderBy("day_no")
    frames = {"previous_mean": (-1, -1), "level": (Window.unboundedPreceding, -1)}
    frames |= {f"mean_{lag}_days_ago": (-lag, -lag) for lag in (2, 3, 4)}
    lagged_means = {
        name: avg("actual_mean").over(day_window.rangeBetween(*frame))
        for name, frame in frames.items()
    }
    examples = materialize(
        daily_means.withColumns(lagged_means).dropna(subset="previous_mean")
    )

    previous_mean = col("previous_mean")
    features = [
        coalesce(name, "level") - previous_mean
        for name in frames
        if name != "previous_mean"
    ]
    change = fit_linear_regression(
        examples.where(col("obs_day") < score_from),
        features,
        col("actual_mean") - previous_mean,
    )
    holdout = examples.where(col("obs_day") >= score_from)
    predicted = (previous_mean + change).alias("predicted_mean")
    return holdout.select(
        "station_id", "obs_day", "actual_mean", previous_mean, predicted
    )


def cluster_climates(history: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Return each station's mean temperature, humidity and wind, and its k-means cluster on the standardized means."""
    means = materialize(
        history.where(all_of(map(is_plausible, _CLIMATE_MEANS.values())))
        .groupBy("station_id")
        .agg(
            *(
                F.round(avg(measure), 6).alias(name)
                for name, measure in _CLIMATE_MEANS.items()
            )
        )
    )
    stats = means.agg(
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in _CLIMATE_MEANS)
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in stats.asDict().items()
        if stddev
    ]
    if not scaled_features:
        return means.withColumn("cluster_id", lit(0))

    features_df = means.withColumn("features", array_to_vector(array(*scaled_features)))
    k_means = partial(KMeans, k=n_clusters, maxIter=100, predictionCol="cluster_id")
    estimators = [k_means(seed=seed) for seed in range(_CLUSTERING_STARTS)]
    models = run_concurrently(
        means.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
