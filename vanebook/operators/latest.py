"""Selects the latest row per key. Rows are reduced map-side first, so no task receives all rows of a hot key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

# These settings choose between two equivalent query plans and do not affect the result.
_MASS_TIES = 50_000
_SAMPLED_SHARE = 0.001
_MAX_JOINED_KEYS = 1_000


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate to one row per key, keeping the greatest by the ``order`` columns. Nulls sort lowest."""
    # Spark also applies the row number filter before the shuffle, like a partial aggregate but faster.
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(desc, order))
    )
    return rows.withColumn("_place", row_number).where("_place = 1").drop("_place")


def max_per_key(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the maximum of ``column`` for each key, keeping the column name."""
    return rows.groupBy(*keys).agg(F.max(column).alias(column))


def joined_to_maximum(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return all rows with their key's maximum ``column`` value, using a semi join that Spark can split on skew.

    Rows with a null in any key column or in ``column`` are dropped.
    """
    return rows.join(
        max_per_key(rows, keys, column), [*keys, column], "left_semi"
    ).select(rows.columns)


def latest_with_ties(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the same rows as :func:`joined_to_maximum`, filtering map-side before a single shuffle.

    A rank window sends all of a key's ties to one task, so heavily tied keys fall back to the join.
    """

    def filter_top_rank(df: DataFrame) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc(column)))
        return (
            df.dropna(subset=[*keys, column])
            .withColumn("_place", rank)
            .where("_place = 1")
            .drop("_place")
        )

    if not (hot_key_hashes := _find_heavily_tied_keys(rows, keys, column)):
        return filter_top_rank(rows)
    is_hot_key = xxhash64(*keys).isin(hot_key_hashes)
    return filter_top_rank(rows.where(~is_hot_key)).union(
        joined_to_maximum(rows.where(is_hot_key), keys, column)
    )


def _find_heavily_tied_keys(
    rows: DataFrame, keys: Sequence[str], column: str
) -> list[int]:
    """Return the hashes of heavily tied keys in a sample. Inputs below the skewed partition threshold are skipped."""
    spark = rows.sparkSession
    skew_threshold = spark.conf.get(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    )
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if (
        estimated_bytes
        < spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            skew_threshold
        )
    ):
        return []
    ties = (
        rows.select(*keys, column)
        .sample(_SAMPLED_SHARE, seed=0)
        .groupBy(*keys, column)
        .count()
    )
    hot_keys = (
        ties.where(col("count") >= _MASS_TIES * _SAMPLED_SHARE)
        .orderBy(desc("count"))
        .limit(_MAX_JOINED_KEYS)
    )
    return [key_hash for (key_hash,) in hot_keys.select(xxhash64(*keys)).collect()]
