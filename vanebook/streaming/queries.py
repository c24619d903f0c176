"""Entry points that run each streaming job over a folder of input tables.

A run processes the files not yet checkpointed in the warehouse, ``files_per_batch`` at a time, and returns the
stored table. Set ``every`` to a trigger interval, such as ``"5 minutes"``, to keep polling for new files instead.
"""

from pyspark.sql import DataFrame, SparkSession

from vanebook.sources.store import Warehouse
from vanebook.sources.tables import Tables
from vanebook.streaming import feed, readings, registry


def incremental_upsert(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert bulk responses into the current-state table as they arrive."""
    tables = Tables(spark, folder)
    bulk_df = tables.stream("bulk_responses", files_per_batch)
    return feed.upsert_states(
        bulk_df, tables.initial("station_state"), Warehouse(spark, warehouse), every
    )


def stream_roster_reconciliation(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Reconcile the roster stream with the bulk stream, tracking each run's missing and unlisted stations."""
    tables = Tables(spark, folder)
    roster_df, bulk_df = (
        tables.stream(name, files_per_batch)
        for name in ("roster_responses", "bulk_responses")
    )
    return feed.reconcile_rosters(
        roster_df, bulk_df, Warehouse(spark, warehouse), every
    )


def stream_current_previous_status(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each object's current and previous status as status rows arrive."""
    tables = Tables(spark, folder)
    statuses_df = tables.stream("object_statuses", files_per_batch)
    objects_df, codes_df = tables.read("registry_objects", "status_codes")
    return registry.track_statuses(
        statuses_df, objects_df, codes_df, Warehouse(spark, warehouse), every
    )


def stream_history_merge(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge deliveries into the reading history as they arrive, including late data and corrections."""
    tables = Tables(spark, folder)
    deliveries_df = tables.stream("station_readings", files_per_batch)
    return readings.merge_history(
        deliveries_df,
        tables.initial("reading_history"),
        Warehouse(spark, warehouse),
        every,
    )


def stream_hourly_readings(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain running metrics per observation hour, counting each delivery once."""
    deliveries_df = Tables(spark, folder).stream("station_readings", files_per_batch)
    return readings.count_hourly(deliveries_df, Warehouse(spark, warehouse), every)


def stream_station_silences(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track gaps of more than a day in each station's readings, retracting gaps that late data fills."""
    deliveries_df = Tables(spark, folder).stream("station_readings", files_per_batch)
    return readings.track_gaps(deliveries_df, Warehouse(spark, warehouse), every)
