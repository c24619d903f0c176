"""Streaming jobs for weather reading deliveries."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    inline,
    lead,
    lit,
    sort_array,
    struct,
    transform,
)

from vanebook.functions.times import truncate_to_day, interval_literal, truncate_to_hour
from vanebook.functions.weather import valid_temperature_or_null
from vanebook.operators.joins import prefilter_by_keys
from vanebook.operators.latest import latest_per_key
from vanebook.operators.merge import union_by_name
from vanebook.plans.readings.deliveries import (
    READING_KEY,
    filter_complete_keys,
    filter_incomplete_keys,
)
from vanebook.session import cached
from vanebook.sources.layers import LayeredTable
from vanebook.sources.store import Warehouse, partition_by_day, partition_by_value
from vanebook.streaming.runner import run_stream

LIVE_HISTORY = "live_reading_history"
QUARANTINE = "live_quarantined_readings"
HOURLY_FIGURES = "live_hourly_readings"
COUNTED_DELIVERIES = "live_counted_deliveries"
GAPS_TABLE = "live_station_silences"

LATE_THRESHOLD = timedelta(hours=1)
GAP_THRESHOLD = timedelta(hours=24)


def get_live_history_table(warehouse: Warehouse) -> LayeredTable:
    table = warehouse.table(LIVE_HISTORY, partition_by_day("observed_at"))
    return LayeredTable(
        table, READING_KEY, partial(latest_per_key, order=["delivery_id"])
    )


def merge_history(
    readings_df: DataFrame,
    initial_history_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Merge a stream of deliveries into the day-partitioned history table and return that table.

    Each row stores the ``delivery_id`` that wrote it, so a delivery processed out of order cannot overwrite a
    correction. Deliveries without a station ID or an observation time are quarantined.
    """
    seed_df = initial_history_df.withColumn("delivery_id", lit(None).cast("bigint"))
    history_table = get_live_history_table(warehouse)
    history_table.stored.create_if_absent(seed_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.table(QUARANTINE, partition_by_value("year(received_at)")).append(
            filter_incomplete_keys(batch_df), batch_id
        )
        history_table.add(filter_complete_keys(batch_df), batch_id)

    run_stream(readings_df, warehouse, LIVE_HISTORY, process_batch, trigger_interval)
    return history_table.read()


def count_hourly(
    readings_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> DataFrame:
    """Maintain and return running metrics per observation hour, deduplicating by ``delivery_id``.

    Processed IDs are partitioned by observation day. A duplicate is an exact copy with the same
    day, so it is detected by reading only that partition, however late it arrives.
    """
    metrics_table = warehouse.table(HOURLY_FIGURES).declare(
        "hour_start TIMESTAMP_NTZ, n_deliveries BIGINT, n_late BIGINT, min_temperature DOUBLE, max_temperature DOUBLE"
    )
    processed_table = warehouse.table(
        COUNTED_DELIVERIES, partition_by_day("obs_day")
    ).declare("delivery_id BIGINT, obs_day DATE")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        processed_df = prefilter_by_keys(
            processed_table.read(processed_table.partitions_of(batch_df)),
            batch_df,
            ["delivery_id"],
        )
        with cached(
            batch_df.dropDuplicates(["delivery_id"]).join(
                processed_df, "delivery_id", "left_anti"
            )
        ) as new_df:
            # Commit the metrics before the IDs, so a retried batch does not drop uncounted deliveries as duplicates.
            metrics_table.replace(
                _merge_hourly_metrics(metrics_table.read(), new_df), batch_id
            )
            processed_table.append(new_df.select("delivery_id", "obs_day"), batch_id)

    columns = [
        "delivery_id",
        "observed_at",
        "received_at",
        "temperature",
        truncate_to_day("observed_at").alias("obs_day"),
    ]
    run_stream(
        filter_complete_keys(readings_df).select(columns),
        warehouse,
        HOURLY_FIGURES,
        process_batch,
        trigger_interval,
    )
    return metrics_table.read()


def track_gaps(
    readings_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> DataFrame:
    """Track and return gaps of more than 24 hours in each station's readings.

    A station's state is its first observation time and its gaps, the last of which is open-ended. No other state is
    needed, since a late reading can only split or close a gap. Each batch writes rows only for its own stations.
    """
    gaps_table = _get_gaps_table(warehouse)
    gaps_table.stored.declare(
        "station_id BIGINT, batch BIGINT, first_at TIMESTAMP_NTZ, "
        "silences ARRAY<STRUCT<silent_from: TIMESTAMP_NTZ, silent_to: TIMESTAMP_NTZ>>"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A gap cannot fit within one day, so only each station's first and last reading per day are needed.
        by_day = batch_df.groupBy(
            "station_id", truncate_to_day("observed_at").alias("day")
        )
        periods_df = by_day.agg(
            F.min("observed_at").alias("first_at"),
            F.max("observed_at").alias("last_at"),
        ).drop("day")
        with cached(periods_df):
            merged_df = _merge_active_periods(
                union_by_name(
                    [
                        _gaps_to_active_periods(gaps_table.read_keys(periods_df)),
                        periods_df,
                    ]
                )
            )
            gaps_table.add(
                _active_periods_to_gaps(merged_df).withColumn(
                    "batch", lit(batch_id).cast("bigint")
                ),
                batch_id,
            )

    run_stream(
        filter_complete_keys(readings_df).select(READING_KEY),
        warehouse,
        GAPS_TABLE,
        process_batch,
        trigger_interval,
    )
    return read_live_gaps(warehouse)


def read_live_gaps(warehouse: Warehouse) -> DataFrame:
    """Read the stored gaps. A null ``silent_to`` marks a gap still open as of the latest reading from any station."""
    gaps_df = _get_gaps_table(warehouse).read().select("station_id", inline("silences"))
    max_observed_at = gaps_df.agg(F.max("silent_from")).scalar()
    return gaps_df.where(
        coalesce("silent_to", max_observed_at) - col("silent_from")
        > interval_literal(GAP_THRESHOLD)
    )


def _get_gaps_table(warehouse: Warehouse) -> LayeredTable:
    return LayeredTable(
        warehouse.table(GAPS_TABLE),
        ["station_id"],
        partial(latest_per_key, order=["batch"]),
    )


def _merge_hourly_metrics(metrics_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    delivery_metrics_df = deliveries_df.select(
        truncate_to_hour("observed_at").alias("hour_start"),
        lit(1).alias("n_deliveries"),
        (col("received_at") - col("observed_at") > interval_literal(LATE_THRESHOLD))
        .cast("int")
        .alias("n_late"),
        valid_temperature_or_null().alias("min_temperature"),
        valid_temperature_or_null().alias("max_temperature"),
    )
    by_hour = union_by_name([metrics_df, delivery_metrics_df]).groupBy("hour_start")
    return by_hour.agg(
        F.sum("n_deliveries").alias("n_deliveries"),
        F.sum("n_late").alias("n_late"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
    )


def _gaps_to_active_periods(state_df: DataFrame) -> DataFrame:
    def get_preceding_period(gap: Column, index: Column) -> Column:
        period_start = coalesce(get("silences", index - 1)["silent_to"], "first_at")
        return struct(
            period_start.alias("first_at"), gap["silent_from"].alias("last_at")
        )

    return state_df.select(
        "station_id", inline(transform("silences", get_preceding_period))
    )


def _merge_active_periods(periods_df: DataFrame) -> DataFrame:
    """Merge each station's active periods that overlap or are at most ``GAP_THRESHOLD`` apart.

    A station has at most two periods per calendar day, one stored and one new, which bounds the window size.
    """
    window = Window.partitionBy("station_id").orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_period = coalesce(
        col("first_at") - previous_end > interval_literal(GAP_THRESHOLD), lit(True)
    )
    numbered_df = periods_df.withColumn("opens", is_new_period).withColumn(
        "spell_no", count_if("opens").over(window)
    )
    by_period = numbered_df.groupBy("station_id", "spell_no")
    return by_period.agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    ).drop("spell_no")


def _active_periods_to_gaps(periods_df: DataFrame) -> DataFrame:
    next_start = lead("first_at").over(
        Window.partitionBy("station_id").orderBy("first_at")
    )
    gaps_df = periods_df.withColumn(
        "silence",
        struct(col("last_at").alias("silent_from"), next_start.alias("silent_to")),
    )
    sorted_gaps = sort_array(collect_list("silence")).alias("silences")
    return gaps_df.groupBy("station_id").agg(
        F.min("first_at").alias("first_at"), sorted_gaps
    )
