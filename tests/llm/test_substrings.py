import math
import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import fail_first_attempt
from vanebook.llm import exchange
from vanebook.llm.substrings import remove_repeated_passages


def brute_force(rows, window):
    seen_passages, results_by_doc = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: math.inf if row[0] is None else row[0]
    ):
        words, removed_indices = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen_passages:
                removed_indices.update(range(start, start + window))
            seen_passages.add(passage)
        results_by_doc[doc_id, text] = (
            len(words),
            len(removed_indices),
            *(word for i, word in enumerate(words) if i not in removed_indices),
        )
    return Counter((row[0], *results_by_doc[row]) for row in rows)


def generate_repetitive_rows():
    rng = random.Random(5)
    return [
        (number * 37 % 101, " ".join(rng.choices("abcAé", k=rng.randint(0, 60))))
        for number in range(101)
    ]


def summary(cleaned_df):
    rows = cleaned_df.collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, *(row.text or "").encode().split())
        for row in rows
    )


@pytest.mark.parametrize(
    "rows, window",
    [
        (generate_repetitive_rows(), 5),
        (generate_repetitive_rows(), 1),
        (
            [
                *EDGE_CASE_ROWS,
                (5, generate_text("no id", 30)),
                (2**62 + 2, generate_text("long", 50_000)),
            ],
            20,
        ),
        (
            [
                (number, generate_text(number % 3 and number, 30))
                for number in range(600)
            ],
            20,
        ),
    ],
    ids=["repetitive", "single words", "odd", "a third are copies"],
)
def test_passage_deduplication_matches_brute_force(spark, monkeypatch, rows, window):
    monkeypatch.setattr(exchange, "TEXT_BYTES_PER_BUCKET", 3_000)
    assert summary(
        remove_repeated_passages(create_documents_df(spark, rows), window)
    ) == brute_force(rows, window)


def test_multi_stage_shuffle_with_task_retries_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exchange, "TEXT_BYTES_PER_BUCKET", 100)
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 10)
    documents_df = fail_first_attempt(
        create_documents_df(spark, generate_repetitive_rows())
    )
    assert summary(remove_repeated_passages(documents_df, 5)) == brute_force(
        generate_repetitive_rows(), 5
    )


def test_merges_adjacent_windows_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, " a b c - d e f"),
        (2, "x\n\na b c d e f y\tz a b c"),
        (3, "o o o o o"),
        (4, None),
    ]
    cleaned_df = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows)), 3
    )
    assert_input_columns_preserved(cleaned_df)
    assert {row.doc_id: (row.text, row.removed) for row in cleaned_df.collect()} == {
        1: (" a b c - d e f", []),
        2: ("x\n\ny\tz ", [(1, 7), (9, 12)]),
        3: ("o ", [(1, 5)]),
        4: (None, []),
    }


def test_shared_passage_is_kept_once_across_texts_with_same_id(spark):
    cleaned_rows = remove_repeated_passages(
        create_documents_df(spark, [(1, "a b c x"), (1, "y a b c")]), 3
    ).collect()
    assert sorted(row.n_removed for row in cleaned_rows) == [0, 3]
