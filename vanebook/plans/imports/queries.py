"""Entry points that run the import checks and loads on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from vanebook.plans.imports import checks, status_changes
from vanebook.sources.store import Warehouse
from vanebook.sources.tables import Tables

IMPORTS_TABLE = "registry_imports"


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the primary keys that would be duplicated or null if the imports were loaded unchanged."""
    tables = Tables(spark, folder)
    return checks.primary_key_check(tables[IMPORTS_TABLE], tables.registry())


def unique_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate object numbers and reading keys."""
    return checks.check_unique(
        *Tables(spark, folder).read(
            "registry_objects", IMPORTS_TABLE, "station_readings"
        )
    )


def not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count the incoming records missing each required field."""
    return checks.check_not_null(
        *Tables(spark, folder).read(IMPORTS_TABLE, "station_readings")
    )


def status_change_merge(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Merge imported changes into the stored status history and return the result."""
    inputs = Tables(spark, folder).read(
        IMPORTS_TABLE, "object_statuses", "registry_objects"
    )
    return status_changes.merge_status_changes(*inputs, Warehouse(spark, warehouse))
