"""Time coverage of status and plan periods, without double-counting overlaps."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    first,
    greatest,
    least,
    lit,
    month,
    nullif,
    sequence,
    unix_date,
    year,
)

from vanebook.functions.times import (
    SECONDS_PER_HOUR,
    truncate_to_day,
    max_timestamp,
    timestamp_ntz_literal,
    truncate_to_month,
    date_or_today,
    seconds_between,
)
from vanebook.operators.intervals import (
    count_concurrent_periods,
    count_covered_days,
    trim_overlaps,
    find_gaps,
    merge_intervals,
)
from vanebook.operators.ordered import min_before
from vanebook.plans.registry.current import INACTIVE_CODE

OBJECT_KEY = ["object_id"]
_NOT_EMPTY = "start < end"


def merge_inactive_periods(statuses: DataFrame, objects: DataFrame) -> DataFrame:
    """Merge each object's overlapping or adjacent inactive periods into continuous intervals."""
    return (
        merge_intervals(_get_inactive_periods(statuses).where(_NOT_EMPTY), OBJECT_KEY)
        .join(objects, "object_id")
        .select(
            "object_number",
            col("start").alias("spell_from"),
            nullif("end", max_timestamp()).alias("spell_to"),
            "n_periods",
        )
    )


def compute_monthly_downtime(
    statuses: DataFrame, objects: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute each object's inactive hours and inactive share per calendar month, before ``as_of``."""
    cutoff = timestamp_ntz_literal(date_or_today(as_of))
    intervals = trim_overlaps(
        _get_inactive_periods(statuses)
        .withColumn("end", least("end", cutoff))
        .where(_NOT_EMPTY),
        OBJECT_KEY,
    )
    month_offsets = sequence(lit(0), _month_number("end") - _month_number("start"))
    intervals = intervals.withColumn("month_no", explode(month_offsets))
    intervals = intervals.withColumn(
        "month_start", add_months(truncate_to_month("start"), "month_no")
    )

    month_from = col("month_start").cast("timestamp_ntz")
    month_to = least(add_months("month_start", 1).cast("timestamp_ntz"), cutoff)
    overlap_seconds = seconds_between(
        greatest("start", month_from), least("end", month_to)
    )
    totals = (
        intervals.where(col("end") > month_from)
        .groupBy("object_id", "month_start")
        .agg(F.sum(overlap_seconds).cast("double").alias("seconds"))
    )
    return totals.join(objects, "object_id").select(
        "object_number",
        "month_start",
        (col("seconds") / SECONDS_PER_HOUR).alias("inactive_hours"),
        (col("seconds") / seconds_between(month_from, month_to).cast("double")).alias(
            "inactive_share"
        ),
    )


def count_daily_statuses(statuses: DataFrame, as_of: date | None = None) -> DataFrame:
    """Count the objects in each status per day, up to ``as_of``."""
    intervals = trim_overlaps(
        _to_day_periods(statuses, "status_id", as_of).where(_NOT_EMPTY),
        ["object_id", "status_code"],
    )
    concurrent_counts = count_concurrent_periods(intervals, ["status_code"]).where(
        col("n_periods") > 0
    )
    epoch_days = sequence(unix_date("start"), unix_date("end") - 1)
    return concurrent_counts.withColumn("day_no", explode(epoch_days)).select(
        date_from_unix_date("day_no").alias("census_day"),
        "status_code",
        col("n_periods").alias("n_objects"),
    )


def count_plan_inactive_days(
    plans: DataFrame, statuses: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Count each plan's days up to ``as_of``, and how many of them overlap its object's inactive periods."""
    inactive_periods = _to_day_periods(
        statuses.where(col("status_code") == INACTIVE_CODE), "status_id", as_of
    ).where(_NOT_EMPTY)
    plan_periods = _to_day_periods(plans, "plan_id", as_of).withColumn(
        "end", greatest("start", "end")
    )
    return count_covered_days(plan_periods, inactive_periods, OBJECT_KEY).select(
        col("period_id").alias("plan_id"),
        "object_id",
        col("n_days").alias("plan_days"),
        col("n_covered").alias("inactive_days"),
    )


def plan_coverage_gaps(
    plans: DataFrame, objects: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Find the date ranges without plan coverage between each object's first plan and ``as_of``."""
    end_exclusive = lit(date_or_today(as_of) + timedelta(days=1))
    gaps = find_gaps(
        _to_day_periods(plans, "plan_id", as_of).where(_NOT_EMPTY),
        OBJECT_KEY,
        until=end_exclusive,
    )
    return gaps.join(objects, "object_id").select(
        "object_number",
        col("start").alias("gap_from"),
        date_sub("end", 1).alias("gap_to"),
        datediff("end", "start").alias("n_days"),
        (col("end") == end_exclusive).alias("ongoing"),
    )


def plan_cohort_retention(
    plans: DataFrame, objects: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute monthly plan retention, grouping objects into cohorts by the month of their first plan."""
    as_of = date_or_today(as_of)
    as_of_month = _month_number(lit(as_of))
    day_periods = _to_day_periods(plans, "plan_id", as_of).where(_NOT_EMPTY)
    month_periods = day_periods.withColumns(
        {"start": _month_number("start"), "end": _month_number(date_sub("end", 1)) + 1}
    )
    intervals = trim_overlaps(
        month_periods, OBJECT_KEY, cohort=min_before(col("start"))
    )
    intervals = intervals.withColumn("cohort", coalesce("cohort", "start")).join(
        objects, "object_id", "left_semi"
    )

    cohort_counts = count_concurrent_periods(intervals, ["cohort"]).where(
        col("start") <= as_of_month
    )
    cohort_counts = cohort_counts.withColumn(
        "cohort_size",
        first("n_periods").over(Window.partitionBy("cohort").orderBy("start")),
    )
    return cohort_counts.withColumn(
        "month", explode(sequence("start", coalesce(col("end") - 1, as_of_month)))
    ).select(
        add_months(lit(as_of.replace(day=1)), col("cohort") - as_of_month).alias(
            "cohort_month"
        ),
        (col("month") - col("cohort")).alias("months_since"),
        "cohort_size",
        col("n_periods").alias("n_covered"),
        (col("n_periods") / col("cohort_size")).alias("retention"),
    )


def _get_inactive_periods(statuses: DataFrame) -> DataFrame:
    """Return the inactive statuses as timestamp intervals."""
    return statuses.where(col("status_code") == INACTIVE_CODE).withColumns(
        {
            "period_id": col("status_id"),
            "start": col("valid_from"),
            "end": coalesce("valid_to", max_timestamp()),
        }
    )


def _to_day_periods(periods: DataFrame, id_col: str, as_of: date | None) -> DataFrame:
    """Convert periods to half-open date intervals covering their start through end dates, capped at ``as_of``."""
    last_day = least(truncate_to_day("valid_to"), lit(date_or_today(as_of)))
    return periods.withColumns(
        {
            "period_id": col(id_col),
            "start": truncate_to_day("valid_from"),
            "end": date_add(last_day, 1),
        }
    )


def _month_number(time_col: Column | str) -> Column:
    return year(truncate_to_day(time_col)) * 12 + month(truncate_to_day(time_col))
