"""Entry points that train and score each model on a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vanebook.plans import examples
from vanebook.plans.feed.attendance import StationPresence
from vanebook.plans.feed.responses import BULK, ROSTER, validate_lists
from vanebook.plans.models import next_status, plan_lapse, stations
from vanebook.sources.tables import Tables


def plan_lapse_model(
    spark: SparkSession,
    folder: str,
    score_from: date = examples.REGISTRY_SCORED_FROM,
    as_of: date = examples.AS_OF,
) -> DataFrame:
    """Return the lapse probability and actual outcome for each recently ended plan."""
    return plan_lapse.score_plans(
        Tables(spark, folder)["object_plans"], score_from, as_of
    )


def next_status_model(
    spark: SparkSession, folder: str, score_from: date = examples.REGISTRY_SCORED_FROM
) -> DataFrame:
    """Return the predicted and actual next status for each recent status change."""
    return next_status.predict_next_status(
        Tables(spark, folder)["object_statuses"], score_from
    )


def status_mix_forecast(
    spark: SparkSession, folder: str, as_of: date = examples.AS_OF
) -> DataFrame:
    """Forecast the number of objects in each status over the next twelve months."""
    return next_status.forecast_status_mix(
        Tables(spark, folder)["object_statuses"], as_of
    )


def station_dropout_model(
    spark: SparkSession, folder: str, score_from: date = examples.RUNS_SCORED_FROM
) -> DataFrame:
    """Return each station's probability of being missing from recent bulk feed runs, with the actual outcome."""
    tables = Tables(spark, folder)
    presence = StationPresence(
        validate_lists(tables.spread(ROSTER.table), tables.spread(BULK.table))
    )
    return stations.score_dropouts(presence.expected(), score_from)


def temperature_forecast(
    spark: SparkSession, folder: str, score_from: date = examples.DAYS_SCORED_FROM
) -> DataFrame:
    """Return each station's day-ahead mean temperature forecast and the observed mean."""
    return stations.forecast_temperature(
        Tables(spark, folder)["reading_history"], score_from
    )


def station_climate_clusters(
    spark: SparkSession, folder: str, n_clusters: int = 5
) -> DataFrame:
    """Cluster stations by their average weather readings."""
    return stations.cluster_climates(
        Tables(spark, folder)["reading_history"], n_clusters
    )
