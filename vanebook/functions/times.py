"""Helpers for dates, timezone-naive timestamps and validity periods."""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour, lit, make_dt_interval, trunc

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def date_or_today(day: date | None) -> date:
    """Return ``day``, defaulting to today's date in UTC."""
    return day or datetime.now(UTC).date()


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def max_timestamp() -> Column:
    """Return a sentinel end timestamp for open-ended periods, later than any value in the tables."""
    return expr("TIMESTAMP_NTZ '+100000-01-01'")


def interval_literal(duration: timedelta) -> Column:
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def truncate_to_day(timestamp: Column | str) -> Column:
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(timestamp), "month")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return truncate_to_day(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed seconds as a decimal to avoid rounding errors and overflow in sums."""
    return (end - start).cast("decimal(20, 6)")


def is_in_date_range(timestamp: Column, first_day: date, last_day: date) -> Column:
    """Check whether the timestamp's date is between ``first_day`` and ``last_day``, inclusive."""
    return (timestamp >= timestamp_ntz_literal(first_day)) & (
        timestamp < timestamp_ntz_literal(last_day + timedelta(days=1))
    )


def is_on_dates(timestamp: Column | str, days: Collection[date | str]) -> Column:
    """Check whether the timestamp falls on one of the given dates."""
    return (
        truncate_to_day(timestamp).isin([expr(f"DATE '{day}'") for day in days])
        if days
        else lit(False)
    )


def is_unexpired(as_of: date | None, end_col: str = "valid_to") -> Column:
    """Check whether a period is open-ended or ends on or after ``as_of``, regardless of its start."""
    return col(end_col).isNull() | (
        col(end_col) >= timestamp_ntz_literal(date_or_today(as_of))
    )


def is_active_on(
    day: date, start_col: str = "valid_from", end_col: str = "valid_to"
) -> Column:
    """Check whether a period starts on or before ``day`` and does not end before it."""
    return (
        col(start_col) < timestamp_ntz_literal(day + timedelta(days=1))
    ) & is_unexpired(day, end_col)
