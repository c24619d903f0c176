"""Global row numbers and cumulative sizes, computed without moving the data into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from vanebook.llm.frames import get_shuffle_partitions, staged


def prefix_sums(
    df: DataFrame, order_by: Sequence[Column], size: Column
) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``row`` (a struct), ``size``, ``rows_before`` and ``size_before``, plus the total size.

    Rows are range-partitioned by ``order_by``, nulls first. Only per-partition totals are gathered, and their running
    sum gives each partition's starting offset. Tied rows keep their input order and may span any number of partitions.
    """
    sort_keys = [
        key.alias(f"key_{i}")
        for i, key in enumerate([*order_by, monotonically_increasing_id()])
    ]
    sort_cols = [f"key_{i}" for i in range(len(sort_keys))]
    # Range partitioning rereads the input to sample its boundaries, so materialize input and output to keep both stable.
    keyed_df = staged(
        df.select(
            struct("*").alias("row"), size.cast("long").alias("size"), *sort_keys
        ),
        "sized",
    )
    n_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = staged(
        keyed_df.repartitionByRange(n_partitions, *sort_cols).withColumn(
            "part", spark_partition_id()
        ),
        "ranges",
    )

    # One row per partition, so the global window and the broadcast below are both bounded by the partition count.
    partition_totals = partitioned_df.groupBy("part").agg(
        count("*").alias("rows"), F.sum("size").alias("size")
    )
    global_window = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partition_offsets = partition_totals.select(
        "part",
        (F.sum("rows").over(global_window) - col("rows")).alias("first_row"),
        (F.sum("size").over(global_window) - col("size")).alias("first_size"),
    )
    partition_window = (
        Window.partitionBy("part")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Repartition by id to avoid skew: hashing would leave a third of the tasks idle and give others several ranges.
    joined_df = partitioned_df.join(
        broadcast(partition_offsets), "part"
    ).repartitionById(n_partitions, "part")
    cumulative_df = joined_df.select(
        "row",
        "size",
        (col("first_row") + row_number().over(partition_window) - 1).alias(
            "rows_before"
        ),
        (col("first_size") + F.sum("size").over(partition_window) - col("size")).alias(
            "size_before"
        ),
    )
    return cumulative_df, partitioned_df.agg(F.sum("size")).first()[0] or 0
