"""Range checks for weather measurements. Faulty sensors report values such as -999.9 or NaN."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Inclusive bounds in degrees Celsius, % and m/s, respectively.
PLAUSIBLE_RANGES = {
    "temperature": (-90, 60),
    "humidity": (0, 100),
    "wind_speed": (0, 120),
}


def is_plausible(measure: str) -> Column:
    return col(measure).between(*PLAUSIBLE_RANGES[measure])


def valid_temperature_or_null() -> Column:
    """Return the temperature, or null if it is outside the plausible range."""
    return when(is_plausible("temperature"), col("temperature"))


def valid_amount_or_null(measure: str) -> Column:
    """Return the measurement if it is finite and non-negative, otherwise null."""
    return when((col(measure) >= 0) & (col(measure) < float("inf")), col(measure))
