"""Window functions that stay parallel under key skew.

A window partitioned by key sends each key to one task. This module samples the data to find skewed
keys and range-partitions their rows into slices. The window runs per slice; per-slice aggregates are
then combined and broadcast back to account for rows in the other slices. Results are exact
regardless of the sample, and a table without skewed keys uses a regular window.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    get,
    greatest,
    inline,
    last,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from vanebook.session import cached
from vanebook.sources.files import create_scratch_folder

SLICE_ROWS_CONF_KEY = "spark.vanebook.minSliceRows"
DEFAULT_SLICE_ROWS = 20_000
# Caps the size of the sample, the slice boundaries and the broadcast aggregates, regardless of table size.
MAX_SLICES = 20_000
_MIN_SLICES = 4
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 20
_SLICE_COLUMN = "_slice"
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over a key's ordered rows, split into the steps needed to compute it per slice."""

    value: Column
    over_rows: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]
    over_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: Column) -> RunningAggregate:
    """Return the last non-null ``value`` in the preceding rows."""

    def last_non_null(name: str, window: WindowSpec) -> Column:
        return last(name, ignorenulls=True).over(_preceding_rows(window))

    return RunningAggregate(
        value,
        last_non_null,
        lambda name, place: max_by(name, _position_if_not_null(name, place)),
        last_non_null,
        coalesce,
    )


def following(value: Column) -> RunningAggregate:
    """Return the first non-null ``value`` in the following rows."""

    def next_non_null(name: str, window: WindowSpec) -> Column:
        # An unbounded following frame would be re-evaluated for every row.
        return expr(f"lead(`{name}`) IGNORE NULLS").over(window)

    return RunningAggregate(
        value,
        next_non_null,
        lambda name, place: min_by(name, _position_if_not_null(name, place)),
        next_non_null,
        coalesce,
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum ``value`` in the preceding rows."""
    return _running_extreme(value, F.max, greatest)


def min_before(value: Column) -> RunningAggregate:
    """Return the minimum ``value`` in the preceding rows."""
    return _running_extreme(value, F.min, least)


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum of ``value``, including the current row; nulls count as 0."""
    return RunningAggregate(
        coalesce(value, lit(0)),
        lambda name, window: F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        lambda name, place: F.sum(name),
        lambda name, window: F.sum(name).over(_preceding_rows(window)),
        lambda slice_sum, offset: slice_sum + coalesce(offset, lit(0)),
    )


def total(value: Column) -> RunningAggregate:
    """Return the sum of ``value`` over all rows of the key."""

    def partition_sum(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return RunningAggregate(
        value,
        partition_sum,
        lambda name, place: F.sum(name),
        partition_sum,
        lambda slice_sum, key_sum: coalesce(key_sum, slice_sum),
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key. Chained steps share one shuffle and one sort."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _is_sliced: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedRows":
        """Order ``rows`` ascending by ``order``, which must be unique within each key.

        The input is read twice, once for sampling, so materialize it first if it is expensive to compute.
        """
        boundaries = _sample_slice_boundaries(rows, keys, order)
        if not boundaries:
            return cls(rows, keys, order)
        is_skewed = xxhash64(*keys).isin(
            sorted({boundary.key_hash for boundary in boundaries})
        )
        sliced_df = _with_slice_id(
            rows,
            [*keys, *order],
            [boundary.place for boundary in boundaries],
            is_skewed,
        )
        return cls(_isolate_large_keys(sliced_df), keys, order, True)

    def add(self, **aggregates: RunningAggregate) -> "OrderedRows":
        input_df = self._rows.withColumns(
            {name: agg.value for name, agg in aggregates.items()}
        )
        window = Window.partitionBy(
            [*self._keys, _SLICE_COLUMN] if self._is_sliced else [*self._keys]
        ).orderBy(*self._order)
        windowed_df = input_df.withColumns(
            {name: agg.over_rows(name, window) for name, agg in aggregates.items()}
        )
        return replace(
            self,
            _rows=(
                self._carry_across_slices(input_df, windowed_df, aggregates)
                if self._is_sliced
                else windowed_df
            ),
        )

    def derive(self, **columns: Column) -> "OrderedRows":
        """Add non-window columns. The key and order columns must not be modified."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def where(self, condition: Column) -> "OrderedRows":
        return replace(self, _rows=self._rows.where(condition))

    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE_COLUMN)

    def _carry_across_slices(
        self,
        input_df: DataFrame,
        windowed_df: DataFrame,
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        join_key = struct(*self._keys, _SLICE_COLUMN)
        cross_slice_window = Window.partitionBy(*self._keys).orderBy(_SLICE_COLUMN)
        carryover_df = (
            input_df.where(col(_SLICE_COLUMN).isNotNull())
            .groupBy(_SLICE_COLUMN, *self._keys)
            .agg(
                *(
                    agg.summary(name, struct(*self._order)).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .withColumns(
                {
                    name: agg.over_slices(name, cross_slice_window)
                    for name, agg in aggregates.items()
                }
            )
            .select(join_key.alias("_group"), struct(*aggregates).alias("_carried"))
        )
        combined_columns = {
            name: agg.combine(col(name), col("_carried")[name])
            for name, agg in aggregates.items()
        }
        joined_df = windowed_df.join(
            broadcast(carryover_df), join_key == col("_group"), "left"
        )
        return joined_df.withColumns(combined_columns).drop("_group", "_carried")


def with_running_values(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to ``rows`` in one step; see :class:`OrderedRows`."""
    return OrderedRows.of(rows, keys, order).add(**aggregates).rows()


def _sample_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[Row]:
    """Return sorted, evenly spaced, JSON-encoded boundaries for the keys that span more than one slice."""
    conf = rows.sparkSession.conf
    slice_rows = int(conf.get(SLICE_ROWS_CONF_KEY, str(DEFAULT_SLICE_ROWS)))
    max_slices = min(
        _SLICES_PER_TASK * int(conf.get("spark.sql.shuffle.partitions")), MAX_SLICES
    )
    fraction = min(1.0, _SAMPLES_PER_SLICE / slice_rows)
    sort_key = struct(*keys, *order)
    # Scan once: the sample estimates the table size and is then downsampled accordingly to pick the boundaries.
    with cached(rows.select(*keys, *order).sample(fraction, seed=0)) as sample_df:
        n_sampled = sample_df.count()
        n_slices = min(int(n_sampled / fraction) // slice_rows, max_slices)
        if n_slices < _MIN_SLICES:
            return []
        subsample_df = sample_df.sample(
            min(1.0, n_slices * _SAMPLES_PER_SLICE / n_sampled), seed=1
        )
        boundary_array = F.filter(
            sort_array(collect_list(sort_key)),
            lambda _, i: (i + 1) % _SAMPLES_PER_SLICE == 0,
        )
        boundaries_df = subsample_df.agg(boundary_array.alias("places")).select(
            inline("places")
        )
        boundaries = (
            boundaries_df.select(
                xxhash64(*keys), to_json(sort_key, _JSON_TIMESTAMP_OPTIONS)
            )
            .toDF("key_hash", "place")
            .collect()
        )
    boundary_counts = Counter(boundary.key_hash for boundary in boundaries)
    return [
        boundary for boundary in boundaries if boundary_counts[boundary.key_hash] > 1
    ]


def _with_slice_id(
    rows: DataFrame,
    columns: Sequence[str],
    boundaries: Sequence[str],
    is_skewed: Column,
) -> DataFrame:
    """Add a slice ID: the number of boundaries at or before the row for skewed keys, and null otherwise.

    The binary search is unrolled into one projection per step so that Spark can use codegen; a loop in a
    higher-order function would be interpreted and cost more than the shuffle.
    """
    boundaries_schema = ArrayType(rows.select(*columns).schema)
    rows = rows.withColumns(
        {"_place": when(is_skewed, struct(*columns)), _SLICE_COLUMN: when(is_skewed, 0)}
    )
    for step in reversed([2**power for power in range(len(boundaries).bit_length())]):
        midpoints = from_json(
            lit(f"[{','.join(boundaries[step - 1 :: 2 * step])}]"),
            boundaries_schema,
            _JSON_TIMESTAMP_OPTIONS,
        )
        in_upper_half = get(midpoints, col(_SLICE_COLUMN)) <= col("_place")
        rows = rows.withColumn(
            _SLICE_COLUMN, col(_SLICE_COLUMN) * 2 + when(in_upper_half, 1).otherwise(0)
        )
    return rows.drop("_place")


def _isolate_large_keys(sliced_df: DataFrame) -> DataFrame:
    """Materialize the rows with skewed keys in separate files, so per-slice aggregates can skip the other files."""
    path = f"{create_scratch_folder(sliced_df.sparkSession, 'slices')}/rows"
    sliced_df.withColumn("_is_large", col(_SLICE_COLUMN).isNotNull()).write.partitionBy(
        "_is_large"
    ).parquet(path)
    return (
        sliced_df.sparkSession.read.schema(sliced_df.schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def _running_extreme(
    value: Column, agg_func: Callable, combine_func: Callable
) -> RunningAggregate:
    def aggregate_preceding(name: str, window: WindowSpec) -> Column:
        return agg_func(name).over(_preceding_rows(window))

    return RunningAggregate(
        value,
        aggregate_preceding,
        lambda name, place: agg_func(name),
        aggregate_preceding,
        combine_func,
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _position_if_not_null(name: str, place: Column) -> Column:
    return when(col(name).isNotNull(), place)
