"""Detect benchmark contamination in documents using approximate word-level matching.

If an item is split into k + 1 pieces, any k edits leave at least one piece intact. The corpus is therefore searched for
exact piece matches, and only the text around each hit is verified with Myers' bit-parallel edit distance (1999).
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
)

from vanebook.llm.frames import (
    prepare_python_tasks,
    staged,
    text_digest,
    unique_column_name,
)
from vanebook.llm.pieces import Hits, PieceIndex
from vanebook.llm.words import Words, mark_run_starts, iter_text_slices

_MATCHES_SPARK_TYPE = "ARRAY<STRUCT<item_id: BIGINT, distance: INT, end_word: BIGINT>>"
_MATCH_ARROW_TYPE = pa.struct(
    [("item_id", pa.int64()), ("distance", pa.int32()), ("end_word", pa.int64())]
)

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Non-ASCII separators are replaced with a space. In scripts written without spaces, each character becomes a word.
_WORD_SPLIT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7f\p{L}\p{M}\p{N}]"
)


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    min_words: int = 5,
    block_bytes: int = 16 << 20,
    name: str = "matches",
) -> DataFrame:
    """Add an array column ``name`` listing the ``benchmark`` items (``item_id``, ``text``) found in each row's text.

    An item matches if its word-level edit distance to some passage is at most ``error_percent`` of its word count.
    Words are lowercased runs of letters and digits. Each match holds the ``item_id``, the minimum ``distance`` and
    ``end_word``, the word count up to the end of the first passage at that distance. Texts are never truncated.
    Empty input gives empty output, an empty benchmark matches nothing, and only the ``name`` column is overwritten.

    The benchmark is broadcast in blocks of about ``block_bytes``, with one corpus scan per block. A single block needs
    no shuffle. For additional blocks, only the matches are materialized, then joined to the documents once.

    Null and empty texts never match. Items shorter than ``min_words`` are ignored, as they are common phrases rather
    than leaks. Duplicate items count once; duplicate documents each get their matches. IDs may be null.
    """
    if not 0 <= error_percent < 100 or min_words < 1:
        raise ValueError("error_percent must be from 0 to 99, and min_words positive")
    prepare_python_tasks(documents.sparkSession)
    matchers = _broadcast_matchers(benchmark, error_percent, min_words, block_bytes)
    matched_df = documents.withColumn(name, _find_matches(next(matchers)))
    extra_dfs = [_materialize_matches(documents, matcher) for matcher in matchers]
    return (
        _append_matches(matched_df, extra_dfs, name) if extra_dfs else matched_df
    ).withColumn(name, sort_array(name))


def decontaminate(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows where ``find_benchmark_items`` finds a match. Other rows, including null and empty texts, are unchanged."""
    matches_col = unique_column_name(documents, "matches")
    return (
        find_benchmark_items(documents, benchmark, name=matches_col, **options)
        .where(size(matches_col) == 0)
        .drop(matches_col)
    )


def find_closest_passage(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match for a non-empty ``pattern`` in ``text``."""
    symbol_masks = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    all_bits = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    # Vertical deltas: bit i is set if the distance increases (v_pos) or decreases (v_neg) from row i to row i + 1.
    v_pos, v_neg, distance = all_bits, 0, len(pattern)
    best_match = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0) | v_neg
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        if h_pos & last_bit:
            distance += 1
        elif h_neg & last_bit:
            distance -= 1
            best_match = min(best_match, (distance, end))
        v_neg = (h_pos << 1) & diag_zero & all_bits
        v_pos = ((h_neg << 1) | ~((h_pos << 1) | diag_zero)) & all_bits
    return best_match


def _broadcast_matchers(
    benchmark: DataFrame, error_percent: int, min_words: int, block_bytes: int
) -> Iterator[Broadcast]:
    """Yield a broadcast matcher for each block of benchmark items. Always yields at least one."""
    items_df = benchmark.select(
        col("item_id").cast("long"), make_valid_utf8("text").alias("text")
    ).distinct()
    num_blocks = math.ceil(
        (items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 1) / block_bytes
    )
    for block_id in range(num_blocks):
        block_df = items_df.where(
            col("text").isNotNull()
            & (pmod(F.hash("item_id", "text"), lit(num_blocks)) == block_id)
        )
        yield benchmark.sparkSession.sparkContext.broadcast(
            _ItemMatcher(block_df.collect(), error_percent, min_words)
        )


def _materialize_matches(documents: DataFrame, matcher: Broadcast) -> DataFrame:
    """Stage the ``digest`` and ``matches`` of each distinct matching text, then destroy the broadcast matcher."""
    matches_df = documents.select(
        text_digest().alias("digest"), _find_matches(matcher).alias("matches")
    )
    staged_df = staged(matches_df.where(size("matches") > 0).distinct(), "matches")
    matcher.destroy()
    return staged_df


def _append_matches(
    matched_df: DataFrame, extra_dfs: list[DataFrame], name: str
) -> DataFrame:
    digest_col = unique_column_name(matched_df, "digest")
    extra_col = unique_column_name(matched_df, "more")
    matches_by_digest = reduce(DataFrame.union, extra_dfs).groupBy(
        col("digest").alias(digest_col)
    )
    # Staging gives Spark size statistics, so it shuffles the documents only if the matches are too large to broadcast.
    matches_by_digest = staged(
        matches_by_digest.agg(flatten(collect_list("matches")).alias(extra_col)),
        "matches",
    )
    joined_df = matched_df.withColumn(digest_col, text_digest()).join(
        matches_by_digest, digest_col, "left"
    )
    return joined_df.withColumn(name, concat(name, coalesce(extra_col, array()))).drop(
        digest_col, extra_col
    )


def _find_matches(matcher: Broadcast) -> Column:
    @arrow_udf(_MATCHES_SPARK_TYPE)
    def search(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                matcher.value.matches(texts[text_slice])
                for text_slice in iter_text_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return search.asNondeterministic()(make_valid_utf8("text"))


def _tokenize_normalised(texts: pa.Array) -> Words:
    return Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), _WORD_SPLIT_PATTERN, r" \1 "),
        _ASCII_SEPARATORS,
    )


class _ItemMatcher:
    """Matches texts against a block of benchmark items using an index of their pieces."""

    def __init__(self, items: list, error_percent: int, min_words: int):
        words = _tokenize_normalised(
            pa.array([item.text for item in items], pa.string())
        )
        self._item_ids = [item.item_id for item in items]
        self._words = words.hashes()
        self._first = words.first
        self._sizes = words.counts
        self._budgets = self._sizes * error_percent // 100
        self._pieces = PieceIndex(
            self._words,
            self._first,
            np.where(self._sizes >= min_words, self._budgets + 1, 0),
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        words = _tokenize_normalised(texts)
        hashes, best_matches = words.hashes(), {}
        for hits in self._pieces.hits(hashes):
            for text_idx, item_idx, start, end in self._suspect_passages(
                hits, words.first
            ):
                pattern = self._words[self._first[item_idx] : self._first[item_idx + 1]]
                distance, end_offset = find_closest_passage(
                    pattern.tolist(), hashes[start:end].tolist()
                )
                if distance <= self._budgets[item_idx]:
                    match = (distance, start + end_offset - int(words.first[text_idx]))
                    best_matches[text_idx, item_idx] = min(
                        match, best_matches.get((text_idx, item_idx), match)
                    )
        matches_by_text = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), match in best_matches.items():
            matches_by_text[text_idx].append((self._item_ids[item_idx], *match))
        return pa.array(matches_by_text, pa.list_(_MATCH_ARROW_TYPE))

    def _suspect_passages(
        self, hits: Hits, text_offsets: np.ndarray
    ) -> list[list[int]]:
        """Return [text index, item index, start word, end word] around the hits, merging overlaps to compare them once."""
        text_indices = np.searchsorted(text_offsets, hits.places, "right") - 1
        order = np.lexsort((hits.aligned, hits.items, text_indices))
        text_indices = text_indices[order]
        item_indices = hits.items[order]
        aligned_starts = hits.aligned[order]
        starts = np.maximum(
            aligned_starts - self._budgets[item_indices], text_offsets[text_indices]
        )
        ends = np.minimum(
            aligned_starts + self._sizes[item_indices] + self._budgets[item_indices],
            text_offsets[text_indices + 1],
        )
        is_start = mark_run_starts(text_indices, item_indices) | (
            starts > np.roll(ends, 1)
        )
        return np.column_stack(
            [
                text_indices[is_start],
                item_indices[is_start],
                starts[is_start],
                ends[np.roll(is_start, -1)],
            ]
        ).tolist()
