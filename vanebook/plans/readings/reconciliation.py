"""Reconciliation of the reading history against deliveries, and late-arrival profiling."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    when,
)

from vanebook.functions.logic import any_of
from vanebook.functions.text import format_iso_date
from vanebook.functions.times import truncate_to_day, is_on_dates, is_in_date_range
from vanebook.operators.merge import join_target_and_source, union_by_name
from vanebook.plans.readings.deliveries import (
    READING_KEY,
    VALUE_COLUMNS,
    get_latest_deliveries,
    filter_complete_keys,
)
from vanebook.sources.files import materialize


def get_pending_changes(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Return the latest deliveries (``source``) that are missing from or differ from the history (``target``)."""
    joined = join_target_and_source(
        history,
        get_latest_deliveries(readings.drop("received_at")),
        READING_KEY,
        "right",
    )
    return joined.where(col("target").isNull() | any_of(map(_differs, VALUE_COLUMNS)))


def build_merge_change_log(readings: DataFrame, history: DataFrame) -> DataFrame:
    """List the inserts and updates a full reload would make, with the changed columns for each update."""
    in_target = col("target").isNotNull()
    changed_columns = concat_ws(
        ",", *(when(_differs(name), name) for name in VALUE_COLUMNS)
    )
    return get_pending_changes(readings, history).select(
        *READING_KEY,
        when(in_target, "update").otherwise("insert").alias("change_kind"),
        when(in_target, changed_columns).alias("changed_columns"),
        col("target.temperature").alias("old_temperature"),
        col("source.temperature").alias("new_temperature"),
        "source.delivery_id",
    )


def reconcile_history(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Count equal, different, source-only and history-only readings per day, and flag days that need a reload.

    Rows are joined only for days present on both sides. For all other days, counting keys is sufficient.
    """
    obs_day = truncate_to_day("observed_at").alias("obs_day")
    history_counts = materialize(
        history.groupBy(obs_day).agg(count("*").alias("n_history_only"))
    )
    history_days = _collect_days(history_counts)
    # Null out keys on days already in the history, so the same scan lists those days without shuffling their keys.
    masked_key = [
        when(~is_on_dates("observed_at", history_days), col(name))
        for name in READING_KEY
    ]
    source_counts = materialize(
        filter_complete_keys(readings)
        .groupBy(obs_day)
        .agg(count_distinct(*masked_key).alias("n_source_only"))
    )
    shared_days = history_days & _collect_days(source_counts)

    is_shared_day = is_on_dates("observed_at", shared_days)
    shared_day_counts = _compare_by_day(
        readings.where(is_shared_day), history.where(is_shared_day)
    )
    unmatched_day_counts = union_by_name([source_counts, history_counts]).where(
        col("obs_day").isNull() | ~is_on_dates("obs_day", shared_days)
    )
    counts = union_by_name([shared_day_counts, unmatched_day_counts]).fillna(0)
    return counts.withColumn(
        "needs_reload", col("n_different") + col("n_source_only") > 0
    )


def _collect_days(daily_counts: DataFrame) -> set[str]:
    """Collect the non-null days as ISO date strings. The input has one row per day, so the result is small."""
    return {
        day
        for (day,) in daily_counts.select(format_iso_date(col("obs_day"))).collect()
        if day
    }


def _compare_by_day(readings: DataFrame, history: DataFrame) -> DataFrame:
    in_target = col("target").isNotNull()
    in_source = col("source").isNotNull()
    differs = any_of(map(_differs, VALUE_COLUMNS))
    return (
        join_target_and_source(
            history, get_latest_deliveries(readings.drop("received_at")), READING_KEY
        )
        .groupBy(truncate_to_day("observed_at").alias("obs_day"))
        .agg(
            count_if(in_target & in_source & ~differs).alias("n_equal"),
            count_if(in_target & in_source & differs).alias("n_different"),
            count_if(~in_target).alias("n_source_only"),
            count_if(~in_source).alias("n_history_only"),
        )
    )


def profile_late_arrivals(readings: DataFrame) -> DataFrame:
    """Compute first-arrival counts and cumulative completeness by observation date and arrival lag in days."""
    first_arrivals = (
        filter_complete_keys(readings)
        .groupBy(*READING_KEY)
        .agg(
            F.min("received_at").alias("arrived_at"),
            (F.min("delivery_id") < F.max("delivery_id")).alias("resent"),
        )
    )
    obs_day = truncate_to_day("observed_at")
    by_day_and_lag = first_arrivals.groupBy(
        obs_day.alias("obs_day"),
        datediff(truncate_to_day("arrived_at"), obs_day).alias("lag_days"),
    )
    profile = by_day_and_lag.agg(
        count("*").alias("n_readings"), count_if("resent").alias("n_resent")
    )
    day_window = Window.partitionBy("obs_day")
    readings_sum = F.sum("n_readings")
    cumulative_share = readings_sum.over(
        day_window.orderBy("lag_days")
    ) / readings_sum.over(day_window)
    return profile.withColumn("complete_share", cumulative_share)


def find_missing_days(
    history: DataFrame, state: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Find runs of consecutive days without readings in the date range, for each station in either table."""
    # Give every station a sentinel row on the day before the range, so a leading gap needs no special handling.
    day_before_range = lit(first_day - timedelta(days=1))
    day_after_range = lit(last_day + timedelta(days=1))
    in_range = is_in_date_range(col("observed_at"), first_day, last_day)
    history_days = history.select(
        "station_id",
        explode(
            array(day_before_range, when(in_range, truncate_to_day("observed_at")))
        ).alias("day"),
    )
    station_days = (
        history_days.dropna()
        .union(state.select("station_id", day_before_range))
        .distinct()
    )

    next_day = coalesce(
        lead("day").over(Window.partitionBy("station_id").orderBy("day")),
        day_after_range,
    )
    gaps = station_days.withColumn("next_day", next_day).select(
        "station_id",
        date_add("day", 1).alias("first_day"),
        date_sub("next_day", 1).alias("last_day"),
        (datediff("next_day", "day") - 1).alias("n_days"),
    )
    return gaps.where(col("n_days") > 0)


def _differs(name: str) -> Column:
    return ~col("target")[name].eqNullSafe(col("source")[name])
