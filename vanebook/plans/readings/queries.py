"""Entry points that run reading history loads and reports on a folder of input tables.

The first load into a warehouse seeds its history from the folder's ``reading_history`` table, if present.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from vanebook.plans import examples
from vanebook.plans.feed.recovery import LoggedResponseProvider, Requester
from vanebook.plans.readings import extract, jobs, quality, reconciliation, summaries
from vanebook.plans.readings.deliveries import (
    READING_KEY,
    READINGS_TABLE,
    observed_between,
)
from vanebook.sources.store import Warehouse
from vanebook.sources.tables import Tables


def readings_of_days(
    spark: SparkSession,
    folder: str,
    first_day: date = examples.RELOAD_FIRST_DAY,
    last_day: date = examples.RELOAD_LAST_DAY,
) -> DataFrame:
    """Return the deliveries observed in a date range, which are the input to a reload of that range."""
    return observed_between(
        Tables(spark, folder).for_days(READINGS_TABLE, first_day, last_day),
        first_day,
        last_day,
    )


def daily_load(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Run the daily load for the example date and return the history. See :func:`jobs.daily_load` for other dates."""
    return jobs.daily_load(spark, folder, warehouse, examples.RUN_DATE)


def range_reload(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Reload the example date range and return the history. See :func:`jobs.range_reload` for other dates."""
    return jobs.range_reload(
        spark, folder, warehouse, examples.RELOAD_FIRST_DAY, examples.RELOAD_LAST_DAY
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative completeness of each day's readings by arrival lag in days."""
    return reconciliation.profile_late_arrivals(Tables(spark, folder)[READINGS_TABLE])


def approx_reporting_stations(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Update the stored daily sketches and estimate distinct reporting stations per day and trailing week."""
    sketches = summaries.update_station_sketches(
        Tables(spark, folder)[READINGS_TABLE], Warehouse(spark, warehouse)
    )
    return summaries.estimate_reporting_stations(sketches)


def approx_busy_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the high-volume stations for each arrival date, with estimated row counts."""
    return summaries.find_busy_stations(Tables(spark, folder)[READINGS_TABLE])
