"""Streaming job for new rows in the registry's status history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vanebook.operators.joins import prefilter_by_keys
from vanebook.plans.registry.current import aggregate_current_and_previous
from vanebook.sources.layers import LayeredTable
from vanebook.sources.store import Warehouse
from vanebook.streaming.runner import run_stream

LIVE_STATUSES_TABLE = "live_object_statuses"
_SCHEMA = """
    object_number BIGINT,
    current STRUCT<valid_from: TIMESTAMP_NTZ, status_id: BIGINT, status_text: STRING>,
    previous STRUCT<valid_to: TIMESTAMP_NTZ, status_id: BIGINT, status_text: STRING>
"""


def get_live_statuses_table(warehouse: Warehouse) -> LayeredTable:
    return LayeredTable(
        warehouse.table(LIVE_STATUSES_TABLE), ["object_number"], _merge_status_versions
    )


def track_statuses(
    statuses_df: DataFrame,
    objects_df: DataFrame,
    codes_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain and return the current and previous status of each registered object.

    Each batch's latest open and latest closed row per object are compared with the stored ones by timestamp and ID,
    so backdated rows need no special handling.
    """
    table = get_live_statuses_table(warehouse)
    table.stored.declare(_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = aggregate_current_and_previous(
            batch_df.join(codes_df, "status_code")
        )
        table.add(
            latest_df.join(
                prefilter_by_keys(objects_df, batch_df, ["object_id"]), "object_id"
            ),
            batch_id,
        )

    run_stream(
        statuses_df, warehouse, LIVE_STATUSES_TABLE, process_batch, trigger_interval
    )
    return table.read().select(
        "object_number",
        col("current.status_text").alias("current_status"),
        col("current.valid_from").alias("current_from"),
        col("previous.status_text").alias("previous_status"),
        col("previous.valid_to").alias("previous_to"),
    )


def _merge_status_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return versions.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in ("current", "previous"))
    )
