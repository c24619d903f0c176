"""Boolean predicates over any number of columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def has_non_null_keys(keys: Iterable[str]) -> Column:
    """Check whether all key columns are non-null."""
    return all_of(col(key).isNotNull() for key in keys)
