"""Strict parsing of integers and timestamps from strings. Invalid input returns null.

Spark's casts alone are too permissive: they accept ``2024`` as a date and ignore tabs around a number.
"""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def readable_integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer, ignoring surrounding spaces."""
    return _cast_if_matching(trim(text), r"[+-]?[0-9]+", "bigint")


def readable_time(text: Column) -> Column:
    """Trim spaces and parse a valid ``yyyy-MM-dd``, optionally followed by ``T`` or a space and ``HH:mm:ss``."""
    return _cast_if_matching(
        trim(text), rf"{_DATE_PATTERN}([T ]{_TIME_PATTERN})?", "timestamp_ntz"
    )


def iso_time(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-ddTHH:mm:ss``."""
    return _cast_if_matching(text, rf"{_DATE_PATTERN}T{_TIME_PATTERN}", "timestamp_ntz")


def _cast_if_matching(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
