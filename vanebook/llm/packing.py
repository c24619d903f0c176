"""Packs documents into training sequences by power-of-two decomposition.

Based on Pouransari et al., "Dataset Decomposition" (2024). Each sequence is a single chunk of one document. Sequences
are bucketed by length, so batches drawn from one bucket need neither padding nor attention masks.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    crc32,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
)

from vanebook.llm.frames import null_to_empty, prepare_python_tasks, unpack_row
from vanebook.llm.prefix_sums import prefix_sums
from vanebook.llm.tokens import encoder_for, get_tokenizer_path
from vanebook.llm.words import counts_to_offsets, iter_text_slices

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_LENGTH = 4096

_PIECES_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, token_ids BINARY"
)


def build_training_sequences(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Build training sequences with the default vocabulary and add ``ids_crc32``, a checksum of the token ids."""
    chunks = decompose(
        documents,
        get_tokenizer_path(VOCABULARY, tokenizer_folder),
        END_ID,
        SEQUENCE_LENGTH,
        by_word=True,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return bucket_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "token_ids")
    )


def decompose(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_length: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split it into chunks of power-of-two length, longest first.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``token_ids`` (packed little-endian uint32). Other
    input columns are dropped. ``tokenizer_path`` must be readable on every executor. ``by_word`` is several times
    faster, but only correct for vocabularies that split on whitespace and discard it. Requires no shuffle.

    A null or empty text yields only the EOS token. A long text yields as many full ``max_length`` chunks as possible.
    Duplicate rows and rows with a null id are processed like any other. Empty input gives empty output.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    prepare_python_tasks(documents.sparkSession)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threads by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = encoder_for(tokenizer_path, by_word)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                token_ids, token_counts = encoder.encode(batch["text"][row_slice])
                yield _pieces(
                    batch["doc_id"][row_slice],
                    np.insert(token_ids, np.cumsum(token_counts), eos_token_id),
                    token_counts + 1,
                    max_length,
                )

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8(null_to_empty("text")).alias("text")
    )
    return texts.mapInArrow(tokenize_and_chunk, _PIECES_SCHEMA)


def bucket_sequences(chunks: DataFrame) -> DataFrame:
    """Turn each chunk into a sequence by adding ``sequence_id``, ``offset`` (0) and ``bucket`` (log2 of its length).

    To avoid a shuffle, the ids are unique but not consecutive. Chunks from duplicate rows get distinct ids.
    """
    return chunks.withColumns(
        {
            "sequence_id": monotonically_increasing_id(),
            "offset": lit(0).cast("long"),
            "bucket": bit_count(col("length") - 1),
        }
    )


def renumber_by_bucket(sequences: DataFrame) -> DataFrame:
    """Assign consecutive sequence ids from 0, independent of partitioning, so that a batch is a range of ids.

    Ids are ordered by bucket (longest first), then by ``doc_id`` (nulls first) and ``start``. All columns are shuffled,
    so drop ``token_ids`` first if only the layout is needed.
    """
    cumulative_df, _ = prefix_sums(
        sequences, [-col("length"), col("doc_id"), col("start")], col("length")
    )
    return unpack_row(cumulative_df, sequence_id=col("rows_before"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to a new Parquet directory with one ``length=...`` partition per bucket, without a shuffle."""
    sequences.write.partitionBy("length").parquet(path)


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    chunk_sizes = max_length >> np.arange(max_length.bit_length())
    # A document can have any number of max-length chunks; the bits of the remainder give the smaller sizes.
    chunk_counts = token_counts[:, None] // chunk_sizes
    chunk_counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts.sum(axis=1))
    lengths = np.repeat(np.tile(chunk_sizes, len(token_counts)), chunk_counts.ravel())
    offsets = counts_to_offsets(lengths)
    buffers = [
        None,
        pa.py_buffer(4 * offsets),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": offsets[:-1] - counts_to_offsets(token_counts)[doc_indices],
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "token_ids": pa.Array.from_buffers(
                pa.large_binary(), len(lengths), buffers
            ).cast(pa.binary()),
        }
    )
