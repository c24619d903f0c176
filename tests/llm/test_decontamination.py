import random
from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from vanebook.llm.decontamination import (
    find_closest_passage,
    decontaminate,
    find_benchmark_items,
)
from vanebook.llm.frames import staged


def reference_best_match(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id BIGINT, text STRING")


@settings(max_examples=300)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_closest_passage(pattern, text) == reference_best_match(pattern, text)


def test_matches_brute_force_with_single_and_multiple_blocks(spark):
    rng = random.Random(4)
    items = [rng.choices("abc", k=rng.randint(3, 18)) for _ in range(25)]
    texts = [rng.choices("abcd", k=rng.randint(0, 70)) for _ in range(120)]
    expected = {
        doc_id: [
            (item_id, *match)
            for item_id, item in enumerate(items)
            if len(item) >= 5
            and (match := reference_best_match(item, text))[0] <= len(item) // 5
        ]
        for doc_id, text in enumerate(texts)
    }
    input_dfs = create_documents_df(
        spark, list(enumerate(map(" ".join, texts)))
    ), create_benchmark_df(spark, enumerate(map(" ".join, items)))
    assert sum(map(len, expected.values())) > 100
    for block_bytes in (1 << 20, 300):
        matches_df = find_benchmark_items(*input_dfs, block_bytes=block_bytes)
        assert {row.doc_id: row.matches for row in matches_df.collect()} == expected


def test_edit_threshold_is_exact_and_ignores_case_and_punctuation(spark):
    item = generate_text("item", 30)
    rows = [
        (1, f"{generate_text(1, 40_000)} {apply_random_edits(item, 6, 1)}"),
        (2, apply_random_edits(item, 7, 1)),
        (3, "“" + item.upper().replace(" ", ", \n") + "”"),
        (4, "他说今天天气非常不好啊"),
    ]
    benchmark_df = create_benchmark_df(
        spark, [(8, item), (8, item), (None, "今天天气非常好")]
    )
    result_rows = find_benchmark_items(
        create_documents_df(spark, rows), benchmark_df
    ).collect()
    distances = {
        row.doc_id: [(match.item_id, match.distance) for match in row.matches]
        for row in result_rows
    }
    assert distances == {1: [(8, 6)], 2: [], 3: [(8, 0)], 4: [(None, 1)]}


def test_empty_benchmark_and_edge_case_items_cause_no_false_positives(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    assert collect_multiset(
        decontaminate(docs_df, create_benchmark_df(spark, []))
    ) == collect_multiset(docs_df)
    benchmark_df = create_benchmark_df(
        spark, [(1, None), (2, ""), (3, "one"), (4, generate_text("repeated", 20))]
    )
    assert collect_multiset(decontaminate(docs_df, benchmark_df)) == collect_multiset(
        docs_df.where("NOT doc_id <=> 906")
    )


def test_items_with_shared_template_match_brute_force(spark):
    items = [
        f"{generate_text('template', 10)} {generate_text(i, i % 20)}"
        for i in range(120)
    ]
    texts = [
        f"{generate_text(-1, i % 9)} {apply_random_edits(item, i % 7, i)}"
        for i, item in enumerate(items[:50])
    ]
    expected = {
        doc_id: [
            (item_id, *match)
            for item_id, item in enumerate(map(str.split, items))
            if (match := reference_best_match(item, text.split()))[0] <= len(item) // 5
        ]
        for doc_id, text in enumerate(texts)
    }
    matches_df = find_benchmark_items(
        create_documents_df(spark, list(enumerate(texts))),
        create_benchmark_df(spark, enumerate(items)),
    )
    assert {row.doc_id: row.matches for row in matches_df.collect()} == expected


def test_multiple_blocks_preserve_edge_case_rows_and_columns_without_staging_text(
    spark,
):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    benchmark_df = create_benchmark_df(
        spark,
        enumerate(
            generate_text(seed, 20)
            for seed in ("repeated", "same id", "other text", "absent")
        ),
    )
    with patch("vanebook.llm.decontamination.staged", wraps=staged) as staged_spy:
        clean_df = decontaminate(docs_df, benchmark_df, block_bytes=250)
    assert staged_spy.called and not any(
        "text" in call.args[0].columns for call in staged_spy.call_args_list
    )
    assert clean_df.columns == docs_df.columns
    assert collect_multiset(clean_df) == collect_multiset(
        docs_df.where("doc_id IS NULL OR doc_id NOT IN (906, 907)")
    )
