"""Exact Jaccard self-join on word shingles, computed as a blocked sparse product of the incidence matrix with itself.

Two linked texts must share at least ``percent`` of each text's shingles. All pruning relies on this bound alone:

1. Exact duplicates are collapsed into one matrix row.
2. A shingle unique to one text adds nothing to any overlap, so rows with too many unique shingles are dropped.
3. The remaining rows are multiplied in tiles, and only where their sizes and rarest shingles allow a link.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from vanebook.llm.blocked_product import BlockedProduct
from vanebook.llm.exchange import map_reduce
from vanebook.llm.frames import (
    null_to_empty,
    prepare_python_tasks,
    staged,
    staged_briefly,
    text_digest,
    unpack_row,
)
from vanebook.llm.incidence import Incidence
from vanebook.llm.words import mark_run_starts, mix64, iter_text_slices
from vanebook.operators.components import connected_components
from vanebook.operators.joins import join_aggregate, prefilter_by_keys

# Shingle hashes are truncated to 32 bits here. A collision only makes a unique shingle look shared, so no link is lost.
_ENTRY_DTYPE = np.dtype([("shingle", "<u4"), ("node", "<i8")])
_MULTIPLE_NODES = -1


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_entries: int = 1 << 18,
    count_links: bool = True,
) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` and ``component_id``, the smallest ID in the row's connected component.

    Two rows are linked if the Jaccard similarity of their shingle sets is greater than or equal to ``percent``.
    Text is split on ASCII whitespace and ASCII-lowercased, and shingles are compared by their 64-bit hashes.

    A text shorter than a shingle counts as one shingle. Null texts and texts without words have no shingles or links.
    Duplicate rows link to each other. Rows with a null ID link normally but never supply the component ID.
    Empty input gives empty output. Texts are never truncated. Existing columns are preserved unless they share a name
    with one of the three output columns.

    Counting links compares every pair of distinct near-duplicates. With ``count_links=False``, rows already known to be
    connected are not compared; the components are the same, but ``n_links`` is null.
    """
    clusters_df = _cluster_distinct_texts(
        documents, shingle_words, percent, block_entries, count_links
    )
    joined_df = _with_digests(documents).join(clusters_df, "digest")
    component_id = when(col("size") > 0, col("first.doc_id")).otherwise(
        col("row.doc_id")
    )
    return unpack_row(
        joined_df,
        n_shingles=col("size"),
        component_id=component_id,
        n_links=col("links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_entries: int = 1 << 18,
) -> DataFrame:
    """Keep the row with the smallest ID, unchanged, from each ``cluster_near_duplicates`` component.

    Exactly one row is kept on ties. Null texts and texts without words have no links, so all of them are kept.
    """
    clusters_df = _cluster_distinct_texts(
        documents, shingle_words, percent, block_entries, count_links=False
    )
    representatives_df = clusters_df.where("size > 0 AND digest = first.digest").select(
        "first"
    )
    keyed_df = _with_digests(documents).withColumn(
        "first", _dedup_sort_key(col("row.doc_id"), col("digest"))
    )
    tiebreak_window = Window.partitionBy("first").orderBy(
        xxhash64(to_json(col("row").dropFields("text")))
    )
    deduplicated_df = keyed_df.withColumn(
        "turn", row_number().over(tiebreak_window)
    ).where("turn = 1")
    blank_df = documents.where(
        btrim(null_to_empty("text"), lit(" \t\n\x0b\x0c\r")) == ""
    )
    return (
        deduplicated_df.join(representatives_df, "first", "left_semi")
        .select("row.*")
        .union(blank_df)
    )


def _with_digests(documents: DataFrame) -> DataFrame:
    return documents.select(struct("*").alias("row"), text_digest().alias("digest"))


def _dedup_sort_key(doc_id: Column, digest: Column) -> Column:
    return struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), digest.alias("digest")
    )


def _cluster_distinct_texts(
    documents: DataFrame,
    width: int,
    percent: int,
    block_entries: int,
    count_links: bool,
) -> DataFrame:
    """Return each distinct text's ``digest``, ``size``, ``links`` per copy and component representative (``first``)."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive, and percent from 1 to 100")
    prepare_python_tasks(documents.sparkSession)
    with staged_briefly(_deduplicate_texts(documents, width), "texts") as texts:
        nodes_df = staged(texts.drop("text", "bytes"), "nodes")
        matrix_df = _get_candidate_rows(texts, width, percent)
    product = BlockedProduct(matrix_df, percent, block_entries)
    if count_links:
        edges_df = product.all_links()
        nodes_df = nodes_df.join(
            edges_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        link_count = when(
            col("size") > 0, zeroifnull("links") + col("copies") - 1
        ).otherwise(0)
    else:
        edges_df = product.spanning_links()
        link_count = lit(None).cast("long")

    nodes_df = nodes_df.join(
        connected_components(edges_df, "node", "root"), "node", "left"
    )
    nodes_df = nodes_df.withColumn("component", coalesce("component", "node"))
    representatives_df = nodes_df.groupBy("component").agg(
        F.min(_dedup_sort_key(col("doc_id"), col("digest"))).alias("first")
    )
    clusters_df = join_aggregate(nodes_df, representatives_df, ["component"]).select(
        "digest", "size", link_count.alias("links"), "first"
    )
    return staged(clusters_df, "classes")


def _deduplicate_texts(documents: DataFrame, width: int) -> DataFrame:
    @arrow_udf("BIGINT")
    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    Incidence.of_texts(texts[text_slice], width).sizes
                    for text_slice in iter_text_slices(texts)
                ]
            )
        )

    by_digest = _with_digests(documents.select("doc_id", "text")).groupBy("digest")
    texts = by_digest.agg(
        F.min("row.doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("row.text").alias("text"),
    )
    with_sizes_df = texts.withColumns(
        {"size": count_shingles("text"), "bytes": octet_length("text")}
    )
    return with_sizes_df.withColumn("node", monotonically_increasing_id())


def _get_candidate_rows(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the ``shingles`` of texts that overlap enough with the rest of the corpus to possibly have a link."""

    @arrow_udf("ARRAY<BIGINT>")
    def compute_shingles(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                Incidence.of_texts(batch[text_slice], width).to_arrow()
                for text_slice in iter_text_slices(batch)
            ]
        )

    text_bytes = texts.agg(F.sum("bytes")).first()[0]
    emit_fn = partial(_emit_shingle_entries, width=width)
    unique_shingle_nodes_df = map_reduce(
        texts.select("node", "text"),
        text_bytes,
        _ENTRY_DTYPE,
        emit_fn,
        _find_unique_shingle_nodes,
        "node BIGINT",
    )
    counts_df = (
        texts.select("node", "size")
        .where("size > 0")
        .join(unique_shingle_nodes_df.groupBy("node").count(), "node", "left")
    )
    candidate_nodes_df = counts_df.where(
        100 * (col("size") - zeroifnull("count")) >= percent * col("size")
    )
    candidate_nodes_df = staged(candidate_nodes_df.select("node"), "linkable")
    candidates_df = prefilter_by_keys(texts, candidate_nodes_df, ["node"]).join(
        candidate_nodes_df, "node", "left_semi"
    )
    return staged(
        candidates_df.select(
            "node", "copies", "size", compute_shingles("text").alias("shingles")
        ),
        "matrix",
    )


def _emit_shingle_entries(
    texts: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Emit one entry per distinct shingle in the slice, so frequent shingles cannot cause bucket skew."""
    matrix = Incidence.of_texts(texts["text"], width)
    nodes = np.repeat(texts["node"].to_numpy(), matrix.sizes)
    order = np.argsort(matrix.shingles)
    is_run_start = mark_run_starts(matrix.shingles[order])
    is_unique = is_run_start & np.roll(is_run_start, -1)
    unique_indices = np.sort(order[is_unique])
    shared_indices = order[is_run_start & ~is_unique]
    hashes = mix64(matrix.shingles[np.concatenate([unique_indices, shared_indices])])
    entries = np.empty(len(hashes), _ENTRY_DTYPE)
    entries["shingle"], entries["node"] = hashes, np.concatenate(
        [nodes[unique_indices], np.full(len(shared_indices), _MULTIPLE_NODES)]
    )
    return entries, hashes >> 32


def _find_unique_shingle_nodes(entries: np.ndarray) -> pa.Table:
    order = np.argsort(np.ascontiguousarray(entries["shingle"]))
    is_run_start = mark_run_starts(entries["shingle"][order])
    nodes = entries["node"][order[is_run_start & np.roll(is_run_start, -1)]]
    return pa.table({"node": np.sort(nodes[nodes != _MULTIPLE_NODES])})
