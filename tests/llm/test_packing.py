from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from vanebook.llm import tokens
from vanebook.llm.packing import (
    VOCABULARY,
    bucket_sequences,
    decompose,
    renumber_by_bucket,
    write_buckets,
)
from vanebook.llm.tokens import TextEncoder, WordEncoder, get_tokenizer_path

TEXT_FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        "'s",
        "'",
        "e",
        "́",
        "Σ",
        "İ",
        "<|endoftext|>",
        "12",
    ]
)


@pytest.fixture(scope="module")
def encoders():
    return TextEncoder(get_tokenizer_path(VOCABULARY)), WordEncoder(
        get_tokenizer_path(VOCABULARY)
    )


@pytest.mark.parametrize(
    "vocabulary, by_word", [(VOCABULARY, True), ("byte_bpe_50k.json", False)]
)
def test_splits_token_ids_into_power_of_two_chunks(spark, vocabulary, by_word):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        while start < len(token_ids):
            length = min(1024, 1 << (len(token_ids) - start).bit_length() - 1)
            expected[
                doc_id,
                start,
                length,
                len(token_ids),
                np.array(token_ids[start : start + length], "<u4").tobytes(),
            ] += 1
            start += length
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    assert (
        collect_multiset(
            decompose(docs_df, get_tokenizer_path(vocabulary), 2, 1024, by_word)
        )
        == expected
    )


def test_sequence_ids_are_contiguous_and_ordered_by_bucket(spark, tmp_path):
    chunks_df = decompose(
        create_documents_df(spark, EDGE_CASE_ROWS[:-1]),
        get_tokenizer_path(VOCABULARY),
        2,
        64,
        by_word=True,
    )
    sequences_df = bucket_sequences(chunks_df)
    rows = renumber_by_bucket(sequences_df).orderBy("sequence_id").collect()
    assert len(collect_multiset(sequences_df, "sequence_id")) == chunks_df.count()
    assert [row.sequence_id for row in rows] == list(range(chunks_df.count()))
    assert [row.length for row in rows] == sorted(
        (2**row.bucket for row in rows), reverse=True
    )
    assert {row.offset for row in rows} == {0}
    write_buckets(sequences_df, str(tmp_path / "buckets"))
    assert {
        len(row.token_ids)
        for row in spark.read.parquet(str(tmp_path / "buckets/length=64")).collect()
    } == {256}


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=4), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoder_matches_text_encoder(encoders, texts):
    text_encoding, word_encoding = (
        [part.tolist() for part in encoder.encode(pa.array(texts))]
        for encoder in encoders
    )
    assert word_encoding == text_encoding


def test_word_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 2_000)
    for seed in range(5):
        text_encoding, word_encoding = (
            encoder.encode(pa.array([generate_text(seed % 3, 300)]))[0].tolist()
            for encoder in encoders
        )
        assert word_encoding == text_encoding


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError):
        decompose(create_documents_df(spark, []), "unused", 2, 1000)
