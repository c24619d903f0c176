"""Streaming jobs for station feed responses."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from vanebook.operators.latest import latest_per_key
from vanebook.operators.merge import union_by_name
from vanebook.plans.feed.attendance import RUN_AND_STATION, count_station_occurrences
from vanebook.plans.feed.responses import (
    ARRIVAL_ORDER,
    BULK,
    RECORD_FIELDS,
    explode_items,
    validate,
    validate_lists,
    get_invalid_responses,
    clear_valid_bodies,
)
from vanebook.session import cached
from vanebook.sources.layers import LayeredTable
from vanebook.sources.store import Warehouse, partition_by_day
from vanebook.streaming.runner import run_stream

LIVE_STATE = "live_station_state"
QUARANTINE = "live_quarantined_responses"
MENTIONS = "live_station_mentions"
MISMATCHES = "live_roster_mismatches"

_ARRIVAL_COLUMN_TYPES = {
    "run_date": "date",
    "response_id": "bigint",
    "item_index": "int",
}


def get_live_state_table(warehouse: Warehouse) -> LayeredTable:
    return LayeredTable(
        warehouse.table(LIVE_STATE),
        ["station_id"],
        partial(latest_per_key, order=ARRIVAL_ORDER),
    )


def upsert_states(
    bulk_df: DataFrame,
    initial_state_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Upsert a stream of bulk responses into the current-state table and return that table.

    Each row stores its arrival order in the feed, so a response processed out of order cannot
    overwrite a newer one. Invalid responses are quarantined.
    """
    seed_df = initial_state_df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in _ARRIVAL_COLUMN_TYPES.items()}
    )
    state_table = get_live_state_table(warehouse)
    state_table.stored.create_if_absent(seed_df)

    def process_batch(validated_df: DataFrame, batch_id: int) -> None:
        with cached(validated_df):
            warehouse.table(QUARANTINE, partition_by_day("run_date")).append(
                get_invalid_responses(validated_df), batch_id
            )
            state_table.add(explode_items(validated_df), batch_id)

    run_stream(
        clear_valid_bodies(validate(bulk_df, BULK)),
        warehouse,
        LIVE_STATE,
        process_batch,
        trigger_interval,
    )
    return state_table.read().select(RECORD_FIELDS)


def reconcile_rosters(
    roster_df: DataFrame,
    bulk_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Track stations that appear only in a run's roster (``missing``) or only in its records (``unlisted``).

    Occurrences in both streams are counted per run, so a mismatch is cleared whenever the matching row arrives.
    """
    key_schema = "run_date DATE, station_id BIGINT"
    layout = partition_by_day("run_date")
    counts_table = warehouse.table(MENTIONS, layout).declare(
        f"{key_schema}, n_listed BIGINT, n_delivered BIGINT"
    )
    mismatches_table = warehouse.table(MISMATCHES, layout).declare(
        f"{key_schema}, mismatch STRING, n_mentions BIGINT"
    )
    n_listed = col("n_listed")
    n_delivered = col("n_delivered")

    def merge_counts(
        target_df: DataFrame, counts_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        grouped = union_by_name([target_df, counts_df]).groupBy(*keys)
        return grouped.agg(
            F.sum(n_listed).alias("n_listed"), F.sum(n_delivered).alias("n_delivered")
        )

    def process_batch(validated_df: DataFrame, batch_id: int) -> None:
        with cached(
            count_station_occurrences(validated_df).dropna(subset="station_id")
        ) as counts_df:
            run_dates = counts_table.merge(
                counts_df, RUN_AND_STATION, merge_counts, batch_id
            )
        unmatched_df = counts_table.read(run_dates).where(
            (n_listed == 0) | (n_delivered == 0)
        )
        mismatch_type = (
            when(n_delivered == 0, "missing").otherwise("unlisted").alias("mismatch")
        )
        mismatches_df = unmatched_df.select(
            *RUN_AND_STATION,
            mismatch_type,
            (n_listed + n_delivered).alias("n_mentions"),
        )
        mismatches_table.replace_partitions(mismatches_df, run_dates, batch_id)

    run_stream(
        validate_lists(roster_df, bulk_df),
        warehouse,
        MISMATCHES,
        process_batch,
        trigger_interval,
    )
    return mismatches_table.read()
