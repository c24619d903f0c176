"""Deduplicates passages across a corpus by counting Rabin-Karp hashes of sliding word windows."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from vanebook.llm.exchange import map_reduce
from vanebook.llm.frames import WORD_PATTERN, null_to_empty, staged, unpack_row
from vanebook.llm.words import RollingHash, Words, concat_ranges, mark_run_starts

# Windows are ordered in the corpus by document id, then variant, then starting word position.
_WINDOW_DTYPE = np.dtype(
    [("hash", "<u8"), ("id", "<i8"), ("variant", "<i8"), ("start", "<i4")]
)
_KNOWN_DUPLICATE = 0
_BUCKET_HASH_BASE = 0xC2B2AE3D27D4EB4F
_MAX_ID = (1 << 63) - 1


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every word covered by a sequence of ``window`` words that also occurs earlier.

    "Earlier" is evaluated on the input and means in a document with a smaller id, or at a smaller start position in
    the same document. Words are split on ASCII whitespace and compared exactly. Adds ``n_words``, ``n_removed`` and
    ``removed``, the merged intervals of removed word positions (``start``, exclusive ``end``). Retained words keep
    their trailing whitespace.

    Null, empty and short texts are unchanged. Duplicate rows count as one document and get the same result. Different
    texts with the same id are ordered by hash, and null ids sort last. Empty input gives an empty result. Long texts
    are hashed in one piece. Other columns are preserved unless their names collide with the three added columns.

    Windows are compared by 64-bit hash within buckets of about a million, assigned by an independent hash, so the
    false positive probability per window is about 1e-13 regardless of corpus size.
    """
    rows = documents.select(
        struct("*").alias("row"), *_document_order_columns(documents)
    )
    # A record's bucket depends on its slice, so a retried task must see its texts in the same order.
    texts = rows.select("id", "variant", "row.text").sortWithinPartitions(
        "id", "variant"
    )
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0]
    mapper = partial(_emit_window_hashes, window=window)
    duplicates = map_reduce(
        texts,
        text_bytes,
        _WINDOW_DTYPE,
        mapper,
        _find_duplicate_windows,
        "id BIGINT, variant BIGINT, start INT",
    )
    starts = duplicates.groupBy("id", "variant").agg(
        sort_array(collect_list("start")).alias("starts")
    )
    intervals = staged(
        starts.select(
            "id", "variant", _merge_windows(col("starts"), window).alias("removed")
        ),
        "repeats",
    )

    # The intervals grow with the corpus, so never broadcast them. A shuffle hash join also avoids sorting the texts.
    rows = rows.join(intervals.hint("shuffle_hash"), ["id", "variant"], "left")
    rows = rows.withColumn("removed", coalesce("removed", array()))
    rows = rows.withColumn(
        "words",
        regexp_extract_all(
            null_to_empty("row.text"), lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0
        ),
    )
    words, removed = col("words"), col("removed")
    return unpack_row(
        rows,
        text=when(
            size(removed) > 0, array_join(_drop_covered_words(words, removed), "")
        ).otherwise(col("row.text")),
        n_words=size(words).cast("long"),
        n_removed=aggregate(
            removed,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        removed=removed,
    )


def _document_order_columns(documents: DataFrame) -> list[Column]:
    """Return the ``id`` and ``variant`` sort keys. With unique ids the variant is zero, saving 8 bytes per window."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id")
    has_unique_ids = documents.groupBy(doc_id).count().where("count > 1").isEmpty()
    return [
        doc_id,
        (lit(0).cast("long") if has_unique_ids else xxhash64("text")).alias("variant"),
    ]


def _emit_window_hashes(
    texts: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash and bucket each window. Duplicates within the slice are flagged early and spread evenly to avoid skew."""
    words = Words.of(texts["text"])
    hashes = words.hashes()
    counts = np.maximum(words.counts - window + 1, 0)
    window_starts = concat_ranges(words.first[:-1], counts)
    windows = np.empty(len(window_starts), _WINDOW_DTYPE)
    windows["hash"] = np.maximum(
        RollingHash(hashes).of_runs(window_starts, window), _KNOWN_DUPLICATE + 1
    )
    windows["start"] = concat_ranges(0, counts)
    for key in ("id", "variant"):
        windows[key] = np.repeat(texts[key].to_numpy(), counts)
    buckets = (
        RollingHash(hashes, _BUCKET_HASH_BASE).of_runs(window_starts, window) >> 24
    )
    duplicate_indices = _find_duplicate_indices(windows)
    windows["hash"][duplicate_indices] = _KNOWN_DUPLICATE
    buckets[duplicate_indices] = buckets[:1] + (duplicate_indices >> 8).astype(
        np.uint64
    )
    return windows, buckets


def _find_duplicate_windows(windows: np.ndarray) -> pa.Table:
    is_flagged = windows["hash"] == _KNOWN_DUPLICATE
    candidates = windows.compress(~is_flagged)
    duplicates = np.concatenate(
        [
            windows.compress(is_flagged),
            candidates.take(_find_duplicate_indices(candidates)),
        ]
    )
    return pa.table(
        {
            name: np.ascontiguousarray(duplicates[name])
            for name in ("id", "variant", "start")
        }
    )


def _find_duplicate_indices(windows: np.ndarray) -> np.ndarray:
    """Return the indices of windows whose hash also occurs at an earlier corpus position."""
    order = np.argsort(np.ascontiguousarray(windows["hash"]))
    is_run_start = mark_run_starts(windows["hash"][order])
    order = order[~(is_run_start & np.roll(is_run_start, -1))]
    order = order[
        np.lexsort([windows[name][order] for name in reversed(_WINDOW_DTYPE.names)])
    ]
    candidates = windows.take(order)
    ranks = np.cumsum(
        mark_run_starts(*(candidates[name] for name in _WINDOW_DTYPE.names))
    )
    return order[
        ranks
        > np.maximum.accumulate(np.where(mark_run_starts(candidates["hash"]), ranks, 0))
    ]


def _merge_windows(starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into intervals. ``starts`` must be sorted."""
    first_starts = F.filter(
        starts,
        lambda start, i: coalesce(start > get(starts, i - 1) + window, lit(True)),
    )
    last_starts = F.filter(
        starts,
        lambda start, i: coalesce(start + window < get(starts, i + 1), lit(True)),
    )
    return zip_with(
        first_starts,
        last_starts,
        lambda first, last: struct(first.alias("start"), (last + window).alias("end")),
    )


def _drop_covered_words(words: Column, intervals: Column) -> Column:
    starts = array_prepend(intervals["end"], 0)
    ends = array_append(intervals["start"], size(words))
    return flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
    )
