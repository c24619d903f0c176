"""Unions, gaps and counts of periods that may overlap.

A period is a half-open interval ``[start, end)``. The bounds must be non-null with ``end > start``, and
may be timestamps, dates or numbers. ``period_id`` is unique within a key. All operations use a sweep
line ordered by start, so periods are never compared pairwise or exploded into days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lead,
    lit,
    stack,
    unix_date,
    when,
)

from vanebook.operators.ordered import (
    OrderedRows,
    RunningAggregate,
    following,
    max_before,
    previous,
    running_sum,
)


def trim_overlaps(
    periods: DataFrame, keys: Sequence[str], **extra: RunningAggregate
) -> DataFrame:
    """Trim periods so that none overlap within a key, computing the ``extra`` aggregates in the same pass."""
    trimmed = (
        _with_running_max_end(periods, keys, **extra)
        .rows()
        .withColumn("start", greatest("start", "reach"))
    )
    return trimmed.where(col("start") < col("end")).drop("reach")


def merge_intervals(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent periods per key; ``n_periods`` counts the periods in each merged interval."""
    island_start = when(
        col("reach").isNull() | (col("start") > col("reach")), col("start")
    )
    with_islands = (
        _with_running_max_end(periods, keys).add(opened=previous(island_start)).rows()
    )
    return with_islands.groupBy(
        *keys, coalesce(island_start, "opened").alias("start")
    ).agg(F.max("end").alias("end"), count("*").alias("n_periods"))


def find_gaps(periods: DataFrame, keys: Sequence[str], until: Column) -> DataFrame:
    """Return the gaps between each key's first start and ``until``. No period may end after ``until``."""
    with_next = _with_running_max_end(
        periods, keys, next_start=following(col("start"))
    ).rows()
    gaps = with_next.select(
        *keys,
        greatest("reach", "end").alias("start"),
        coalesce("next_start", until).alias("end")
    )
    return gaps.where(col("start") < col("end"))


def count_covered_days(
    spans: DataFrame, coverage: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count each span's total days (``n_days``) and days within ``coverage`` (``n_covered``). Spans may be empty.

    Computes a running total of covered days in one sweep, then takes the difference between each span's boundaries.
    """
    boundaries = spans.select(
        *keys, "period_id", _explode_boundary_events().alias("day", "step")
    )
    starts = coverage.select(
        *keys, "period_id", col("start").alias("day"), lit(0).alias("step"), "end"
    )
    events = boundaries.unionByName(starts, allowMissingColumns=True)
    newly_covered = greatest(datediff("end", greatest("day", "reach")), lit(0))
    remaining_covered = greatest(datediff("reach", "day"), lit(0))
    running_totals = (
        OrderedRows.of(events, keys, ["day", "step", "period_id"])
        .add(reach=max_before(col("end")))
        .add(covered=running_sum(newly_covered))
        .rows()
    )
    sign = -col("step")
    return (
        running_totals.where(sign != 0)
        .groupBy(*keys, "period_id")
        .agg(
            F.sum(sign * unix_date("day")).alias("n_days"),
            F.sum(sign * (col("covered") - remaining_covered)).alias("n_covered"),
        )
    )


def count_concurrent_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each key's active periods between consecutive boundaries; the last interval has a null ``end``.

    Boundaries must have daily or coarser granularity, so that the number of dates bounds the window partition size.
    """
    boundaries = periods.select(
        *keys, _explode_boundary_events().alias("start", "step")
    )
    deltas = boundaries.groupBy(*keys, "start").agg(F.sum("step").alias("step"))
    window = Window.partitionBy(*keys).orderBy("start")
    return deltas.select(
        *keys,
        "start",
        lead("start").over(window).alias("end"),
        F.sum("step").over(window).alias("n_periods")
    )


def _with_running_max_end(
    periods: DataFrame, keys: Sequence[str], **extra: RunningAggregate
) -> OrderedRows:
    """Order each key's periods by start and add ``reach``, the maximum end of the preceding periods."""
    return OrderedRows.of(periods, keys, ["start", "period_id"]).add(
        reach=max_before(col("end")), **extra
    )


def _explode_boundary_events() -> Column:
    """Generate two rows per period: its start with a step of 1, and its end with a step of -1."""
    return stack(lit(2), col("start"), lit(1), col("end"), lit(-1))
