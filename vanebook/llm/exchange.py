"""Shuffle one small record per corpus word without the overhead of one Spark row per record.

Each task packs the records for a bucket into a single binary value, transposed into byte planes. The high-order bytes
of IDs and positions are nearly constant, so they compress well in Spark's shuffle.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from vanebook.llm.frames import prepare_python_tasks, get_shuffle_partitions
from vanebook.llm.words import mark_run_starts, iter_text_slices

# The bucket count scales with the input size, so each bucket holds about a million records.
TEXT_BYTES_PER_BUCKET = 6 << 20
# Above this bucket count, a text slice has too few records per bucket for packing to be worthwhile.
MAX_FAN_OUT = 16_384

_PACKED_SCHEMA = "bucket INT, planes BINARY"

EmitFunction = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def map_reduce(
    texts: DataFrame,
    text_bytes: int | None,
    record_dtype: np.dtype,
    emit_fn: EmitFunction,
    reduce_fn: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Map slices of ``texts`` to records and their hashes with ``emit_fn``, then run ``reduce_fn`` per hash bucket."""
    prepare_python_tasks(texts.sparkSession)
    num_buckets = (text_bytes or 0) // TEXT_BYTES_PER_BUCKET + 1
    packed_df = (
        _emit_to_buckets(texts, emit_fn, num_buckets)
        if num_buckets <= MAX_FAN_OUT
        else _emit_in_two_stages(texts, record_dtype, emit_fn, num_buckets)
    )

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        return reduce_fn(_unpack_records(bucket["planes"], record_dtype))

    # Each task gets only a few equally sized buckets, so round-robin assignment balances better than hash partitioning.
    partitioned_df = packed_df.repartitionById(
        min(num_buckets, get_shuffle_partitions(texts.sparkSession)), "bucket"
    )
    return partitioned_df.groupBy("bucket").applyInArrow(reduce_bucket, schema)


def _emit_to_buckets(
    texts: DataFrame, emit_fn: EmitFunction, num_buckets: int
) -> DataFrame:
    def emit_packed_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                records, hashes = emit_fn(batch[text_slice])
                yield _pack_records(records, hashes % num_buckets)

    return texts.mapInArrow(emit_packed_batches, _PACKED_SCHEMA)


def _emit_in_two_stages(
    texts: DataFrame, record_dtype: np.dtype, emit_fn: EmitFunction, num_buckets: int
) -> DataFrame:
    """Partition records by bucket group and then by bucket, limiting each stage's fan-out to about sqrt(num_buckets)."""
    spark = texts.sparkSession
    num_groups = math.isqrt(num_buckets)
    tagged_dtype = np.dtype([("record", record_dtype), ("bucket", "<u4")])

    def emit_tagged_records(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        records, hashes = emit_fn(batch)
        tagged_records = np.empty(len(records), tagged_dtype)
        tagged_records["record"], tagged_records["bucket"] = (
            records,
            hashes % num_buckets,
        )
        return tagged_records, tagged_records["bucket"]

    def repack_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tagged_records = _unpack_records(batch["planes"], tagged_dtype)
            yield _pack_records(
                np.ascontiguousarray(tagged_records["record"]), tagged_records["bucket"]
            )

    # Groups are streamed rather than aggregated, so each can be salted across any number of tasks.
    salt = spark_partition_id() % math.ceil(
        8 * get_shuffle_partitions(spark) / num_groups
    )
    grouped_df = (
        _emit_to_buckets(texts, emit_tagged_records, num_groups)
        .withColumn("share", salt)
        .repartition("bucket", "share")
    )
    return grouped_df.sortWithinPartitions("bucket").mapInArrow(
        repack_by_bucket, _PACKED_SCHEMA
    )


def _pack_records(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    record_bytes = (
        records.view(np.uint8)
        .reshape(len(records), records.itemsize)
        .take(order, axis=0)
    )
    bucket_ids = bucket_ids[order]
    starts = np.flatnonzero(mark_run_starts(bucket_ids))
    planes = [chunk.T.tobytes() for chunk in np.split(record_bytes, starts)[1:]]
    return pa.record_batch(
        {
            "bucket": bucket_ids[starts].astype(np.int32),
            "planes": pa.array(planes, pa.binary()),
        }
    )


def _unpack_records(
    packed_values: pa.Array | pa.ChunkedArray, record_dtype: np.dtype
) -> np.ndarray:
    planes = [
        np.frombuffer(value.as_buffer(), np.uint8).reshape(record_dtype.itemsize, -1)
        for value in packed_values
    ]
    return np.ascontiguousarray(np.hstack(planes).T).view(record_dtype).ravel()
