"""Scheduled jobs that load readings into the history for the given dates.

The first load into a warehouse seeds the history from the folder's ``reading_history`` table, if it exists.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vanebook.plans.readings import history
from vanebook.plans.readings.deliveries import READINGS_TABLE, validate_date_range
from vanebook.plans.readings.history import HISTORY, history_table
from vanebook.sources.store import Warehouse
from vanebook.sources.tables import Tables


def daily_load(
    spark: SparkSession,
    folder: str,
    warehouse: str | None,
    run_date: date | None = None,
) -> DataFrame:
    """Merge readings from the day before ``run_date`` (default: today) into the stored history and return it."""
    return range_reload(spark, folder, warehouse, history.day_to_load(run_date))


def range_reload(
    spark: SparkSession,
    folder: str,
    warehouse: str | None,
    first_day: date,
    last_day: date | None = None,
) -> DataFrame:
    """Reload a single day or a date range into the stored history and return the history."""
    last_day = last_day or first_day
    validate_date_range(first_day, last_day)
    tables = Tables(spark, folder)
    target = Warehouse(spark, warehouse)
    readings = tables.for_days(READINGS_TABLE, first_day, last_day)
    history.load_days(
        readings, target, first_day, last_day, initial=tables.initial(HISTORY)
    )
    return history_table(target).read()
