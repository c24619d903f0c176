"""Daily reading aggregates: exact per-station metrics and approximate cross-station metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    when,
)

from vanebook.functions.times import truncate_to_day
from vanebook.functions.weather import valid_amount_or_null, valid_temperature_or_null
from vanebook.plans.readings.deliveries import filter_complete_keys
from vanebook.plans.readings.history import history_table
from vanebook.sources.files import materialize
from vanebook.sources.store import Warehouse, partition_by_day

DAILY_SUMMARY = "station_daily_summary"
STATION_SKETCHES = "daily_station_sketches"

# 2**14 registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14
# Tracking this many stations keeps each count's error within 0.1% of the day's rows.
_TRACKED_STATIONS = 3_000
# Midpoint between the share that must be reported (1%) and the share that must not be (0.5%).
_BUSY_SHARE_THRESHOLD = 0.0075


def refresh_daily_summary(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the daily station summary from the warehouse's history and return the table.

    The table records the last history version it processed. Only days written by any load since that version
    are recomputed, so the refresh does not depend on the retention period of the deliveries.
    """
    history = history_table(warehouse)
    summary = warehouse.table(DAILY_SUMMARY, partition_by_day("obs_day"))
    version, changed_days = history.changes_since(summary.last_batch())
    summary.replace_partitions(
        summarise_days(history.read(changed_days)), changed_days, batch=version
    )
    return summary.read()


def summarise_days(history: DataFrame) -> DataFrame:
    """Aggregate weather metrics per station and day, ignoring invalid values."""
    temperature = valid_temperature_or_null()
    return history.groupBy(
        "station_id", truncate_to_day("observed_at").alias("obs_day")
    ).agg(
        count("*").alias("n_readings"),
        F.min(temperature).alias("min_temperature"),
        F.max(temperature).alias("max_temperature"),
        F.round(avg(temperature), 6).alias("mean_temperature"),
        F.max(valid_amount_or_null("wind_speed")).alias("max_wind"),
        F.sum(valid_amount_or_null("precipitation")).alias("total_precipitation"),
    )


def update_station_sketches(readings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge new deliveries into each day's stored row count and HyperLogLog station ``sketch``, and return the table.

    Delivery IDs increase in arrival order, so only IDs above a day's high-water mark are counted.
    Days without new deliveries are unchanged.
    """
    table = warehouse.table(STATION_SKETCHES, partition_by_day("obs_day"))
    table.declare("obs_day DATE, n_rows BIGINT, last_delivery BIGINT, sketch BINARY")
    # The table has one row per day, so it is small enough to broadcast.
    high_water_marks = broadcast(table.read().select("obs_day", "last_delivery"))
    joined = (
        filter_complete_keys(readings)
        .withColumn("obs_day", truncate_to_day("observed_at"))
        .join(high_water_marks, "obs_day", "left")
    )
    new_by_day = joined.where(
        "last_delivery IS NULL OR delivery_id > last_delivery"
    ).groupBy("obs_day")
    new_sketches = materialize(
        new_by_day.agg(
            count("*"),
            F.max("delivery_id"),
            hll_sketch_agg("station_id", _SKETCH_PRECISION),
        )
    )
    if changed_days := table.partitions_of(new_sketches):
        agg_funcs = {"n_rows": F.sum, "last_delivery": F.max, "sketch": hll_union_agg}
        combined_by_day = (
            table.read(changed_days).union(new_sketches).groupBy("obs_day")
        )
        table.replace_partitions(
            combined_by_day.agg(
                *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
            ),
            changed_days,
        )
    return table.read()


def estimate_reporting_stations(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct stations for each day and for the seven days ending on that day."""
    is_same_day = col("days_later") == 0
    return (
        sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("obs_day", "days_later").alias("obs_day"))
        .agg(
            F.max(when(is_same_day, col("n_rows"))).alias("n_rows"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "stations_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("stations_week"),
        )
        .dropna(subset="n_rows")
    )


def estimate_stations_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> int:
    """Estimate the number of distinct stations in a date range without rescanning the readings."""
    sketches_in_range = sketches.where(col("obs_day").between(first_day, last_day))
    return sketches_in_range.agg(hll_sketch_estimate(hll_union_agg("sketch"))).first()[
        0
    ]


def find_busy_stations(readings: DataFrame) -> DataFrame:
    """Find stations with about 1% or more of a day's arrivals. Only fixed-size frequency sketches are shuffled."""
    top_k = int(1 / _BUSY_SHARE_THRESHOLD) + 1
    daily_top_k = (
        readings.where(col("station_id").isNotNull())
        .groupBy(truncate_to_day("received_at").alias("received_day"))
        .agg(
            count("*").alias("day_rows"),
            expr(f"approx_top_k(station_id, {top_k}, {_TRACKED_STATIONS})").alias(
                "busiest"
            ),
        )
    )
    candidates = daily_top_k.select("received_day", "day_rows", inline("busiest"))
    return candidates.where(
        col("count") >= col("day_rows") * _BUSY_SHARE_THRESHOLD
    ).select(
        "received_day",
        col("item").alias("station_id"),
        "day_rows",
        col("count").alias("estimated_rows"),
    )
