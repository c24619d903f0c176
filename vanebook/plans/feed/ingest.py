"""Ingest raw responses into typed tables."""

from pyspark.sql import DataFrame

from vanebook.plans.feed.responses import (
    Endpoint,
    explode_items,
    get_invalid_responses,
    validate,
    clear_valid_bodies,
)
from vanebook.session import run_concurrently
from vanebook.sources.files import materialize
from vanebook.sources.store import Warehouse, partition_by_day


def ingest(
    responses_df: DataFrame, endpoint: Endpoint, warehouse: Warehouse
) -> DataFrame:
    """Write valid responses' items to ``<endpoint>_items``, quarantine invalid responses, and return the items table.

    Both tables are partitioned by run date. Only the partitions present in ``responses_df`` are overwritten.
    """
    items_table = warehouse.table(
        f"{endpoint.name}_items", partition_by_day("run_date")
    )
    quarantine_table = warehouse.table(
        f"quarantined_{endpoint.table}", partition_by_day("run_date")
    )
    partitions = items_table.partitions_of(responses_df)
    validated_df = materialize(clear_valid_bodies(validate(responses_df, endpoint)))
    run_concurrently(
        warehouse.spark,
        lambda: items_table.replace_partitions(explode_items(validated_df), partitions),
        lambda: quarantine_table.replace_partitions(
            get_invalid_responses(validated_df), partitions
        ),
    )
    return items_table.read()
