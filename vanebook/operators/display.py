"""Formats DataFrames for display based on data types and values, never column names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, bround, col, concat, when
from pyspark.sql.types import (
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from vanebook.functions.parsing import is_blank, readable_time
from vanebook.functions.text import format_iso_date, whole_number_text

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def format_for_display(df: DataFrame) -> DataFrame:
    return format_numbers(format_dates(df))


def format_dates(df: DataFrame) -> DataFrame:
    """Format dates, timestamps and string columns containing only timestamps or blanks as ``yyyy-MM-dd``.

    A string column is left unchanged if any non-blank value fails to parse.
    """
    timestamp_string_columns = _find_timestamp_string_columns(
        _with_positional_names(df)
    )

    def format_column(column: Column, field: StructField) -> Column:
        if field.name in timestamp_string_columns:
            return format_iso_date(readable_time(column))
        return (
            format_iso_date(column)
            if isinstance(field.dataType, _TIME_TYPES)
            else column
        )

    return _map_columns(df, format_column)


def format_numbers(df: DataFrame) -> DataFrame:
    """Format numeric columns as integers without separators, rounding half to even."""

    def format_column(column: Column, field: StructField) -> Column:
        if isinstance(field.dataType, IntegralType):
            return column.cast("string")
        if isinstance(field.dataType, DecimalType):
            return concat(
                when(column < 0, "-").otherwise(""),
                F.abs(bround(column, 0)).cast("string"),
            )
        return (
            whole_number_text(column)
            if isinstance(field.dataType, FractionalType)
            else column
        )

    return _map_columns(df, format_column)


def _find_timestamp_string_columns(df: DataFrame) -> list[str]:
    """Find, in a single pass, the string columns whose non-blank values all parse as timestamps."""
    columns = {
        field.name: col(field.name)
        for field in df.schema
        if isinstance(field.dataType, StringType)
    }
    if not columns:
        return []
    invalid_flags = [
        bool_or(~is_blank(column) & readable_time(column).isNull())
        for column in columns.values()
    ]
    return [
        name
        for name, has_invalid in zip(
            columns, df.agg(*invalid_flags).first(), strict=True
        )
        if not has_invalid
    ]


def _with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns by position, since ad hoc SQL results may have duplicate or dotted column names."""
    return df.toDF(*(f"_{i}" for i in range(len(df.columns))))


def _map_columns(
    df: DataFrame, transform: Callable[[Column, StructField], Column]
) -> DataFrame:
    renamed = _with_positional_names(df)
    return renamed.select(
        [transform(col(field.name), field) for field in renamed.schema]
    ).toDF(*df.columns)
