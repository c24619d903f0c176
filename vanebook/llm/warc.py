"""Writes web pages as WARC archives, and reads archives of any size in parallel byte ranges.

Tasks open the files through Arrow's file systems, so a folder may be on a shared disk, HDFS, S3 or GCS.
"""

import base64
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, sha1
from pyspark.sql.pandas.types import from_arrow_schema

from vanebook.llm.frames import (
    null_to_empty,
    prepare_python_tasks,
    get_shuffle_partitions,
    staged,
)
from vanebook.llm.warc_records import (
    CorruptArchiveError,
    WarcRecord,
    encode_record,
    read_records_in_range,
)
from vanebook.llm.words import SLICE_BYTES, iter_text_slices
from vanebook.sources.files import Folder

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER_BYTES = 1 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> int:
    """Write one record per page (``page_id``, ``url``, ``html``) to an empty folder and return the record count.

    Pages with identical html of at least ``min_revisit_bytes`` are deduplicated: the one with the largest id is a
    ``response`` and the others are ``revisit`` records that refer to it. Each task writes one temporary file and
    renames it on completion, so a retried task overwrites its own output. A ``_SUCCESS`` marker is written last.

    Null html becomes an empty payload and a null URL becomes ``about:blank``. Null ids sort lowest. Duplicate rows
    each get a record; rows that tie for the largest id are all responses. Other columns are ignored, and empty
    input produces no archives.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    prepare_python_tasks(pages.sparkSession)
    uri = target.address()
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            page
            for batch in batches
            for chunk in iter_text_slices(batch["payload"])
            for page in batch[chunk].to_pylist()
        )
        yield pa.record_batch(
            {
                "records": [
                    _write_file(
                        uri, (_encode_page_record(page, timestamp) for page in rows)
                    )
                ]
            }
        )

    partition_counts = _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
        write_partition, "records BIGINT"
    )
    record_count = partition_counts.agg(F.sum("records")).first()[0] or 0
    target.publish_text("_SUCCESS", "")
    return record_count


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = 8 << 20
) -> DataFrame:
    """Read all records from the folder's ``*.warc.gz`` files, which must contain one gzip member per record.

    Tasks scan each split of ``split_bytes`` for the first record boundary and read all records that start in the
    split, so no index is needed and the result is independent of split size. A corrupt file fails the job. ``fields``
    holds all header fields, keyed by lowercase name; revisit records have an empty ``payload``.
    """
    prepare_python_tasks(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
        .where("length > 0")
    )
    starts = sequence(
        lit(0).cast("long"), col("length") - 1, lit(split_bytes).cast("long")
    )
    splits = files.select("path", "length", explode(starts).alias("start"))
    splits = splits.withColumn("end", least(col("start") + split_bytes, "length"))
    splits = splits.repartition(get_shuffle_partitions(spark), "path", "start")
    fields = col("fields")
    return splits.mapInArrow(
        _read_splits, from_arrow_schema(_RECORD_SCHEMA)
    ).withColumns(
        {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "refers_to": fields["warc-refers-to"],
            "url": fields["warc-target-uri"],
            "page_id": fields["page-id"].try_cast("long"),
        }
    )


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``, the largest page id among pages that share a payload of at least ``min_bytes``.

    Only digests are aggregated. Payloads are shuffled only if there are too many duplicate digests to broadcast.
    """
    payload = null_to_empty("html").cast("binary")
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    groups = rows.where(F.length("payload") >= min_bytes).groupBy("digest")
    duplicates = groups.agg(
        F.max("page_id").alias("original"), F.count("*").alias("pages")
    ).where("pages > 1")
    return rows.join(staged(duplicates.drop("pages"), "originals"), "digest", "left")


def _encode_page_record(page: dict, timestamp: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return (
            "<"
            + uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id}/{page['digest']}").urn
            + ">"
        )

    is_revisit = page["original"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": timestamp,
        "WARC-Target-URI": page["url"] or "about:blank",
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["original"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        fields,
        _HTTP_HEADER % len(page["payload"]) + (b"" if is_revisit else page["payload"]),
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), unquote(re.sub("^file:/+", "/", uri))
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_file(folder: str, members: Iterator[bytes]) -> int:
    first = next(members, None)
    if first is None:
        return 0
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    count = 0
    fs.create_dir(path)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        for member in chain([first], members):
            archive.write(member)
            count += 1
    fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz")
    return count


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for record in _read_split(**split):
            rows.append(
                dict(
                    file=split["path"],
                    offset=record.offset,
                    fields=record.fields,
                    payload=record.payload,
                )
            )
            buffered_bytes += len(record.block) + record.end - record.offset
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_split(path: str, length: int, start: int, end: int) -> Iterator[WarcRecord]:
    fs, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES) as archive:
        try:
            yield from read_records_in_range(archive, length, start, end)
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from error
