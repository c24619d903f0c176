"""Simple registry listings for drilling down into report metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, datediff, lit, when

from vanebook.functions.times import (
    truncate_to_day,
    is_active_on,
    date_or_today,
    is_unexpired,
)
from vanebook.operators.joins import anti_join
from vanebook.operators.latest import (
    joined_to_maximum,
    latest_per_key,
    latest_with_ties,
    max_per_key,
)
from vanebook.operators.ordered import with_running_values, running_sum, total
from vanebook.plans.examples import AS_OF
from vanebook.plans.registry.current import INACTIVE_CODE
from vanebook.plans.registry.queries import CODES, OBJECTS, PLANS, STATUSES
from vanebook.plans.registry.snapshots import registry_rows
from vanebook.sources.names import create_views
from vanebook.sources.tables import REGISTRY_KEYS, Tables

OBJECT = ["object_id"]

_INACTIVE_WITH_PLAN_SQL = """
WITH inactive AS (
    SELECT object_id, min(valid_from) AS inactive_from FROM {inactive} GROUP BY object_id
), planned AS (
    SELECT object_id, count(*) AS n_plans FROM {plans} GROUP BY object_id
)
SELECT object_number, inactive_from, n_plans
FROM {objects} JOIN inactive USING (object_id) JOIN planned USING (object_id)
"""


def registry_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Register the registry tables as SQL views and return all rows from those views."""
    create_views(Tables(spark, folder).registry())
    return registry_rows({name: spark.table(name) for name in REGISTRY_KEYS})


def status_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return all status periods with the column names used in reports."""
    return Tables(spark, folder)[STATUSES].select(
        "status_id",
        "object_id",
        col("valid_from").alias("status_from"),
        col("valid_to").alias("status_to"),
    )


def statuses_with_code(
    spark: SparkSession, folder: str, code: int = INACTIVE_CODE
) -> DataFrame:
    """Return the status periods with the given code."""
    return Tables(spark, folder)[STATUSES].where(col("status_code") == code)


def unexpired_plans(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return plans that are open-ended or end on or after ``as_of``."""
    return Tables(spark, folder)[PLANS].where(is_unexpired(as_of))


def plan_standing(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Classify each plan as expired, running or upcoming on ``as_of``, and compute the days until it ends."""
    as_of = date_or_today(as_of)
    return Tables(spark, folder)[PLANS].select(
        "plan_id",
        lit(as_of).alias("as_of"),
        when(is_active_on(as_of), "running")
        .when(is_unexpired(as_of), "upcoming")
        .otherwise("expired")
        .alias("standing"),
        datediff(truncate_to_day("valid_to"), lit(as_of)).alias("days_left"),
    )


def open_and_closed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count open and closed statuses per object. A clean history has at most one open status per object."""
    is_open = col("valid_to").isNull()
    by_object = Tables(spark, folder)[STATUSES].groupBy("object_id")
    return by_object.agg(
        count_if(is_open).alias("n_open"), count_if(~is_open).alias("n_closed")
    )


def registered_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the statuses of registered objects, with their public object numbers."""
    statuses, objects = Tables(spark, folder).read(STATUSES, OBJECTS)
    joined = statuses.join(objects, "object_id")
    return joined.select(
        "status_id", "object_number", "status_code", "valid_from", "valid_to"
    )


def decoded_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Return statuses that have a known code, with their status text."""
    statuses, codes = Tables(spark, folder).read(STATUSES, CODES)
    return statuses.join(codes, "status_code").select(
        "status_id", "object_id", "status_code", "status_text"
    )


def latest_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest status start time for each object."""
    latest = max_per_key(Tables(spark, folder)[STATUSES], OBJECT, "valid_from")
    return latest.withColumnRenamed("valid_from", "latest_from")


def latest_status_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status rows with each object's latest start time, regardless of status code."""
    return joined_to_maximum(Tables(spark, folder)[STATUSES], OBJECT, "valid_from")


def latest_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each object's most recently started plans, including ties."""
    return latest_with_ties(Tables(spark, folder)[PLANS], OBJECT, "valid_from")


def latest_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each object's most recently started plan, breaking ties by the highest ``plan_id``."""
    return latest_per_key(
        Tables(spark, folder)[PLANS], OBJECT, ["valid_from", "plan_id"]
    )


def objects_with_latest_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return every object with the IDs of its most recently started status and plan, if any."""
    objects, statuses = Tables(spark, folder).read(OBJECTS, STATUSES)
    latest_statuses = latest_per_key(
        statuses.drop("status_code", "valid_to"), OBJECT, ["valid_from", "status_id"]
    )
    joined = objects.join(latest_statuses, "object_id", "left").join(
        latest_plan(spark, folder), "object_id", "left"
    )
    return joined.select("object_number", "status_id", "plan_id")


def objects_without_open_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return objects that have only closed statuses or no statuses at all."""
    objects, statuses = Tables(spark, folder).read(OBJECTS, STATUSES)
    return anti_join(objects, statuses.where(col("valid_to").isNull()), OBJECT)


def inactive_with_plan(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return objects that are on the inactive list but have an unexpired plan."""
    objects, statuses, plans = Tables(spark, folder).read(OBJECTS, STATUSES, PLANS)
    inactive = statuses.where(
        (col("status_code") == INACTIVE_CODE) & is_unexpired(as_of)
    )
    return spark.sql(
        _INACTIVE_WITH_PLAN_SQL,
        objects=objects,
        inactive=inactive,
        plans=plans.where(is_unexpired(as_of)),
    )


def closed_statuses_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each object's closed statuses by end time, latest first, excluding unknown codes."""
    statuses, codes = Tables(spark, folder).read(STATUSES, CODES)
    return _rank_by_recency(
        statuses.where(col("valid_to").isNotNull()), codes, "valid_to"
    )


def open_statuses_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each object's open statuses by start time, latest first, excluding unknown codes."""
    statuses, codes = Tables(spark, folder).read(STATUSES, CODES)
    return _rank_by_recency(
        statuses.where(col("valid_to").isNull()), codes, "valid_from"
    )


def _rank_by_recency(statuses: DataFrame, codes: DataFrame, time: str) -> DataFrame:
    known_statuses = statuses.join(codes, "status_code", "left_semi")
    numbered = with_running_values(
        known_statuses,
        OBJECT,
        [time, "status_id"],
        place=running_sum(lit(1)),
        count=total(lit(1)),
    )
    rank = (col("count") - col("place") + 1).alias("rank_no")
    return numbered.join(codes, "status_code").select(
        "object_id", rank, "status_id", "status_text", time
    )
