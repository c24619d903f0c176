import pytest
import xxhash
from pyspark.sql.functions import col, length, lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from vanebook.llm import fingerprints
from vanebook.llm.fingerprints import (
    sketch_to_hex,
    estimate_containment,
    fingerprint_documents,
    merge_sketches,
    estimate_jaccard,
    sketch,
)


def reference_sketch(text, scale):
    words = (text or "").lower().encode().split()
    hashes = set()
    for start in range(max(len(words) - 4, 1) if words else 0):
        hash_value = 42
        for word in words[start : start + 5]:
            hash_value = xxhash.xxh64_intdigest(word, hash_value)
        hashes.add(hash_value - (hash_value >> 63 << 64))
    return sorted(
        hash_value for hash_value in hashes if hash_value + 2**63 < 2**64 // scale
    )


@pytest.mark.parametrize("scale", [1, 8])
def test_sketch_equals_shingle_hashes_below_threshold(spark, scale):
    sketches_df = fingerprint_documents(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)), scale
    )
    assert_input_columns_preserved(sketches_df)
    rows = sketches_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        row.sketch == reference_sketch(row.text, scale) for row in rows
    )


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    chapter = generate_text(1, 1_500)
    unrelated_text = generate_text(2, 1_500)
    texts_df = spark.createDataFrame(
        [
            (
                chapter,
                unrelated_text,
                f"{chapter} {unrelated_text}",
                f"{generate_text(3, 50_000)} {chapter}",
            )
        ]
    )
    contained, disjoint, half_contained, book = (
        sketch(col(name)) for name in texts_df.columns
    )
    containment_columns = [
        estimate_containment(query, book)
        for query in (contained, disjoint, half_contained)
    ]
    estimates = texts_df.select(
        *containment_columns,
        estimate_jaccard(contained, book),
        estimate_containment(half_contained, merge_sketches(book, disjoint)),
    ).first()
    assert estimates[:2] == (1, 0) and estimates[2] == pytest.approx(0.5, abs=0.08)
    assert estimates[3] < 0.05 and estimates[4] > 0.98


def test_empty_sketch_is_similar_only_to_empty_sketch(spark):
    empty = sketch(lit(""))
    non_empty = sketch(lit("one word"), scale=1)
    columns = [
        estimate_jaccard(empty, empty),
        estimate_jaccard(empty, non_empty),
        estimate_containment(empty, non_empty),
        sketch_to_hex(empty),
    ]
    assert spark.range(1).select(
        *columns, length(sketch_to_hex(non_empty))
    ).first() == (1, 0, None, "", 16)


def test_corpus_sketch_contains_concatenated_corpus_documents(spark):
    corpus_df = fingerprint_documents(
        create_documents_df(spark, [(i, generate_text(i % 5, 800)) for i in range(9)])
    )
    query_rows = [
        (1, f"{generate_text(1, 800)} {generate_text(2, 800)}"),
        (2, generate_text(9, 800)),
        (3, None),
    ]
    sketches_df = fingerprint_documents(create_documents_df(spark, query_rows))
    containment_by_id = dict(
        fingerprints.containment_in_corpus(
            sketches_df, fingerprints.build_corpus_sketch(corpus_df)
        ).collect()
    )
    assert containment_by_id == {1: pytest.approx(1, abs=0.02), 2: 0, 3: None}
