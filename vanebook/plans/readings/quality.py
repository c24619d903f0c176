"""Data quality checks on stored readings: sensor failures, outliers, and days duplicated across stations."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from vanebook.functions.times import truncate_to_day, interval_literal, seconds_between
from vanebook.functions.weather import is_plausible, valid_temperature_or_null
from vanebook.operators.components import connected_components
from vanebook.operators.joins import join_aggregate
from vanebook.operators.ordered import with_running_values, following, previous, total
from vanebook.operators.quantiles import exact_percentiles
from vanebook.sources.files import materialize

STATION_KEY = ["station_id"]

# Outlier threshold in median absolute deviations (MADs). The MAD is floored at MIN_MAD degrees Celsius.
OUTLIER_MADS, MIN_MAD = 6, 0.5
MIN_READINGS_FOR_OUTLIERS = 10
# Prevents floating-point error from flagging a reading that is exactly on the threshold.
_ROUNDING_TOLERANCE = 1e-6

MIN_MIRRORED_READINGS = 3


def fill_temperature_gaps(
    history: DataFrame, max_distance: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Linearly interpolate missing or invalid temperatures between valid readings within ``max_distance``.

    ``fill_kind`` labels each row as ``measured``, ``interpolated`` or ``unfilled``.
    """
    observed_at = col("observed_at")
    measured = col("measured")
    readings = history.select(
        "station_id", observed_at, valid_temperature_or_null().alias("measured")
    )
    point = when(
        measured.isNotNull(), struct(observed_at.alias("time"), measured.alias("value"))
    )
    with_neighbors = with_running_values(
        readings,
        STATION_KEY,
        ["observed_at"],
        before=previous(point),
        after=following(point),
    )

    before, after = col("before"), col("after")
    can_interpolate = (
        observed_at - before["time"] <= interval_literal(max_distance)
    ) & (after["time"] - observed_at <= interval_literal(max_distance))
    elapsed, span = (
        seconds_between(before["time"], end).cast("double")
        for end in (observed_at, after["time"])
    )
    interpolated = F.round(
        before["value"] + (after["value"] - before["value"]) * elapsed / span, 6
    )
    return with_neighbors.select(
        "station_id",
        observed_at,
        coalesce(measured, when(can_interpolate, interpolated)).alias("temperature"),
        when(measured.isNotNull(), "measured")
        .when(can_interpolate, "interpolated")
        .otherwise("unfilled")
        .alias("fill_kind"),
    )


def find_temperature_outliers(history: DataFrame) -> DataFrame:
    """Find outliers among valid temperatures using each station's median and median absolute deviation.

    Both medians are exact and are computed from a histogram rather than from individual readings.
    """
    valid_readings = history.where(is_plausible("temperature")).select(
        "station_id", "observed_at", "temperature"
    )
    histogram = materialize(
        valid_readings.groupBy("station_id", "temperature").agg(count("*").alias("n"))
    )
    n_readings = F.sum("n").alias("n_readings")
    medians = exact_percentiles(
        histogram, STATION_KEY, "temperature", "n", {"station_median": 50}, n_readings
    )
    medians = medians.where(col("n_readings") >= MIN_READINGS_FOR_OUTLIERS).drop(
        "n_readings"
    )

    abs_deviation = F.abs(col("temperature") - col("station_median"))
    group_cols = ["station_id", "station_median"]
    deviations = materialize(
        join_aggregate(histogram, medians, STATION_KEY).withColumn(
            "distance", abs_deviation
        )
    )
    station_stats = exact_percentiles(
        deviations,
        group_cols,
        "distance",
        "n",
        {"station_mad": 50},
        tiebreak=["temperature"],
    )

    threshold = OUTLIER_MADS * greatest("station_mad", lit(MIN_MAD))
    return join_aggregate(valid_readings, station_stats, STATION_KEY).where(
        abs_deviation - threshold > _ROUNDING_TOLERANCE
    )


def find_mirrored_station_groups(history: DataFrame) -> DataFrame:
    """Group stations that are linked, directly or transitively, by identical readings for an entire day.

    Days are compared by an order-independent 192-bit fingerprint, so their readings are never collected.
    Stations that share a fingerprint are linked to the smallest station ID among them rather than pairwise.
    """
    # Adding zero normalizes -0.0 to 0.0 so that equal values have the same hash.
    hash_cols = [
        "observed_at",
        col("temperature") + 0.0,
        "humidity",
        col("wind_speed") + 0.0,
    ]
    fingerprint = {
        f"hash_{salt}": bit_xor(xxhash64(lit(salt), *hash_cols)) for salt in range(3)
    }
    daily_fingerprints = materialize(
        history.where(
            is_plausible("temperature")
            & col("humidity").isNotNull()
            & col("wind_speed").isNotNull()
        )
        .groupBy("station_id", truncate_to_day("observed_at"))
        .agg(
            count("*").alias("n"),
            *(hash_expr.alias(name) for name, hash_expr in fingerprint.items()),
        )
        .where(col("n") >= MIN_MIRRORED_READINGS)
        .select("station_id", *fingerprint)
    )
    fingerprint_groups = daily_fingerprints.groupBy(*fingerprint).agg(
        F.min("station_id").alias("least"), count("*").alias("n_stations")
    )
    edges = join_aggregate(
        daily_fingerprints,
        fingerprint_groups.where(col("n_stations") > 1),
        list(fingerprint),
    )

    components = connected_components(edges, "station_id", "least").toDF(
        "station_id", "group_id"
    )
    return with_running_values(
        components, ["group_id"], STATION_KEY, group_size=total(lit(1))
    )
