"""Binary search over sorted array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    get,
    length,
    lit,
    sequence,
    size,
    when,
)


def count_at_most(
    sorted_array: Column,
    value: Column,
    key: Callable[[Column], Column] = lambda element: element,
) -> Column:
    """Count elements whose ``key`` is <= ``value`` using binary search. The array must be sorted ascending by ``key``."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(
            key(get(sorted_array, candidate - 1)) <= value, candidate
        ).otherwise(count)

    return aggregate(
        sequence(bit_length(size(sorted_array)) - 1, lit(0)), lit(0), advance
    )


def bit_length(value: Column) -> Column:
    """Return the number of binary digits in ``value``."""
    return length(F.bin(value))
