"""Exact quantiles per key, without collecting all of a key's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from vanebook.operators.ordered import with_running_values, running_sum, total


def exact_percentiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the histogram per key into one column for each of ``percentiles``, plus ``extra_aggs``.

    The histogram has one row per key, ``value_col`` and ``tiebreak``, with its frequency in ``weight_col``.
    Uses the nearest-rank method, without interpolation: percentile p of n non-null values has rank ceil(p * n / 100).
    """
    non_null_weight = when(col(value_col).isNotNull(), col(weight_col))
    ranked_df = with_running_values(
        histogram_df,
        keys,
        [value_col, *tiebreak],
        _place=running_sum(non_null_weight),
        _count=total(non_null_weight),
    )
    percentile_aggs = [
        F.min(
            when(col("_place") * 100 >= col("_count") * percentile, col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return ranked_df.groupBy(*keys).agg(*percentile_aggs, *extra_aggs)
