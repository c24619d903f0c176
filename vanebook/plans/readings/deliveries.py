"""Filter and deduplicate raw readings, which may include duplicates, late arrivals, corrections and null keys."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vanebook.functions.logic import has_non_null_keys
from vanebook.functions.times import is_in_date_range
from vanebook.operators.latest import latest_per_key

READINGS_TABLE = "station_readings"
READING_KEY = ["station_id", "observed_at"]
VALUE_COLUMNS = ["temperature", "humidity", "wind_speed", "precipitation", "remark"]


def filter_complete_keys(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null ``station_id`` and ``observed_at``."""
    return readings.where(has_non_null_keys(READING_KEY))


def filter_incomplete_keys(readings: DataFrame) -> DataFrame:
    return readings.where(~has_non_null_keys(READING_KEY))


def get_latest_deliveries(readings: DataFrame) -> DataFrame:
    """Return the latest delivery per station and observation time, so corrections replace earlier values."""
    return latest_per_key(filter_complete_keys(readings), READING_KEY, ["delivery_id"])


def validate_date_range(first_day: date, last_day: date) -> None:
    if last_day < first_day:
        raise ValueError(
            f"the range ends on {last_day}, before it starts on {first_day}"
        )


def observed_between(readings: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return readings observed within the inclusive date range, regardless of arrival time."""
    validate_date_range(first_day, last_day)
    return readings.where(is_in_date_range(col("observed_at"), first_day, last_day))
