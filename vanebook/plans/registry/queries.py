"""Entry points for the registry reports. Each reads its input tables from a folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vanebook.plans.examples import AS_OF, COMPARISON_DATE, QUARTER_ENDS
from vanebook.plans.registry import (
    coverage,
    current,
    durations,
    relations,
    renewals,
    timeline,
)
from vanebook.sources.store import Warehouse
from vanebook.sources.tables import Tables

OBJECTS = "registry_objects"
STATUSES = "object_statuses"
CODES = "status_codes"
PLANS = "object_plans"


def inactive_objects(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the inactive periods that have not ended, with their object numbers."""
    return current.inactive_objects(
        *Tables(spark, folder).read(STATUSES, OBJECTS), as_of
    )


def latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest status of each object by start time."""
    return current.get_latest_status(
        *Tables(spark, folder).read(STATUSES, OBJECTS, CODES)
    )


def current_previous_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return every object with its current and previous status."""
    return current.get_current_previous_status(
        *Tables(spark, folder).read(STATUSES, OBJECTS, CODES)
    )


def objects_without_plan(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the objects that have no unexpired plan."""
    return current.objects_without_plan(
        *Tables(spark, folder).read(OBJECTS, PLANS), as_of
    )


def object_overview(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Summarize statuses and plans in one row per object."""
    return current.build_object_overview(
        *Tables(spark, folder).read(OBJECTS, STATUSES, CODES, PLANS), as_of
    )


def status_snapshots(
    spark: SparkSession, folder: str, days: Sequence[date] = QUARTER_ENDS
) -> DataFrame:
    """Return each object's status as of each of the given dates."""
    return current.build_status_snapshots(
        *Tables(spark, folder).read(OBJECTS, STATUSES, CODES), days
    )


def report_changes(
    spark: SparkSession, folder: str, since: date = COMPARISON_DATE, as_of: date = AS_OF
) -> DataFrame:
    """Return the objects added to or removed from the inactive and no-plan reports between two dates."""
    return current.detect_report_changes(
        *Tables(spark, folder).read(OBJECTS, STATUSES, PLANS), since, as_of
    )


def plans_expiring_soon(
    spark: SparkSession, folder: str, as_of: date = AS_OF, horizon_days: int = 30
) -> DataFrame:
    """Return the objects whose last plan expires within ``horizon_days``."""
    return current.find_plans_expiring_soon(
        *Tables(spark, folder).read(PLANS, OBJECTS, STATUSES), as_of, horizon_days
    )


def status_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check the status history for unknown codes, reversed periods, tied starts, unclosed rows, overlaps and gaps."""
    return timeline.status_history_audit(*Tables(spark, folder).read(STATUSES, CODES))


def status_timeline_repair(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Remove overlaps from the status history and save it as the ``status_timeline`` table."""
    repaired = timeline.repair_timeline(Tables(spark, folder)[STATUSES])
    return Warehouse(spark, warehouse).save("status_timeline", repaired)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the transition frequency and mean time to transition for each pair of statuses."""
    return timeline.compute_status_transitions(Tables(spark, folder)[STATUSES])


def flapping_objects(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """Return the objects with the most status changes in any 30-day window."""
    return timeline.find_flapping_objects(
        *Tables(spark, folder).read(STATUSES, OBJECTS), top=top
    )


def status_at_plan_start(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plan with its object's status as of the plan start."""
    return timeline.get_status_at_plan_start(
        *Tables(spark, folder).read(PLANS, STATUSES, CODES)
    )


def inactive_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each object's inactive periods into continuous intervals."""
    return coverage.merge_inactive_periods(
        *Tables(spark, folder).read(STATUSES, OBJECTS)
    )


def monthly_object_downtime(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the downtime per object and month."""
    return coverage.compute_monthly_downtime(
        *Tables(spark, folder).read(STATUSES, OBJECTS), as_of
    )


def daily_status_census(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the objects in each status per day."""
    return coverage.count_daily_statuses(Tables(spark, folder)[STATUSES], as_of)


def plan_inactive_days(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the days of each plan on which its object was inactive."""
    return coverage.count_plan_inactive_days(
        *Tables(spark, folder).read(PLANS, STATUSES), as_of
    )


def plan_coverage_gaps(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the date ranges in which a previously covered object had no plan."""
    return coverage.plan_coverage_gaps(
        *Tables(spark, folder).read(PLANS, OBJECTS), as_of
    )


def plan_cohort_retention(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly plan retention, with objects grouped into cohorts by the month of their first plan."""
    return coverage.plan_cohort_retention(
        *Tables(spark, folder).read(PLANS, OBJECTS), as_of
    )


def plan_renewal_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace every plan back to the root of its renewal chain."""
    return renewals.build_renewal_chains(Tables(spark, folder)[PLANS])


def status_survival(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Estimate how long each status lasts, treating ongoing periods as right-censored."""
    return durations.estimate_status_survival(Tables(spark, folder)[STATUSES], as_of)


def approx_status_durations(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the typical and extreme durations of completed periods for each status."""
    return durations.approx_status_durations(Tables(spark, folder)[STATUSES], as_of)


def attach_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Join every status and plan to its parent object in one denormalized table."""
    return relations.attach_parent(
        *Tables(spark, folder).read(STATUSES, PLANS, OBJECTS)
    )


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the statuses and plans that reference a missing object."""
    return relations.check_foreign_keys(
        *Tables(spark, folder).read(STATUSES, PLANS, OBJECTS)
    )


def nest_children(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Save every object with its nested periods as the ``nested_objects`` table and return each page's child IDs."""
    nested = relations.nest_children(
        *Tables(spark, folder).read(OBJECTS, STATUSES, PLANS)
    )
    return relations.flatten_pages(
        Warehouse(spark, warehouse).save("nested_objects", nested)
    )
