"""Splits an ordered corpus into contiguous shards of nearly equal size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length

from vanebook.llm.frames import null_to_empty, unpack_row
from vanebook.llm.prefix_sums import prefix_sums


def stored_size() -> Column:
    """Return the UTF-8 byte length of ``text`` plus one for a separator. Null text is treated as empty."""
    return octet_length(null_to_empty("text")).cast("long") + 1


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    order_by: Sequence[str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot`` (its position within the shard), both zero-based.

    Rows are sorted and their cumulative size is divided into equal ranges. Each row goes to the shard containing its
    midpoint, so a shard deviates from its target size by less than the largest row. With very few or very large rows,
    some shards stay empty. To build a manifest without shuffling text, pass only ids and a positive ``size``.

    Null keys sort first. Tied and duplicate rows each get a slot, in input order, and may land in different shards.
    Null and empty texts have size 1, and long texts are never split. Empty input gives empty output. Existing ``shard``
    and ``slot`` columns are overwritten; all others are preserved.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    cumulative_df, total_size = prefix_sums(
        documents,
        [col(key) for key in order_by],
        stored_size() if size is None else size,
    )
    shard = expr(
        f"CAST(CAST(2 * size_before + size AS DECIMAL(20)) * {n_shards} DIV {2 * max(total_size, 1)} AS INT)"
    )
    sharded_df = cumulative_df.withColumn("shard", shard)
    shard_offsets = sharded_df.groupBy("shard").agg(
        F.min("rows_before").alias("first_row")
    )
    sharded_df = sharded_df.join(broadcast(shard_offsets), "shard")
    return unpack_row(
        sharded_df, shard=col("shard"), slot=col("rows_before") - col("first_row")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet directory partitioned by ``shard``. A shard may span several files, each sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
