from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    collect_multiset,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from vanebook.llm.frames import staged

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def write_benchmark(spark, output_dir, rows):
    spark.createDataFrame(rows, "item_id BIGINT, text STRING").write.parquet(
        str(output_dir / "benchmark.parquet")
    )


def test_each_stage_drops_or_modifies_only_expected_rows(spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id, 150, lang), lang, "web", 0)
        for doc_id, lang in enumerate(["aa", "bb"] * 10)
    ]
    # The email address is synthetic test data.
    target_rows = [
        (30, "404 !!!"),
        (31, apply_random_edits(rows[0][1], 2, 1)),
        (32, rows[1][1]),
    ]
    target_rows += [
        (
            33,
            f"{generate_text(33, 50)} {apply_random_edits(generate_text('item', 30), 3, 1)}",
        ),
        (34, f"{generate_text(34, 50)} jo@example.com"),
    ]
    edge_cases = [row for row in EDGE_CASE_ROWS if row[0] not in (903, 904, 905)]
    rows += [(*row, None, None, None) for row in target_rows + edge_cases]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    write_benchmark(spark, tmp_path, [(1, generate_text("item", 30))])

    affected_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = staged(stage(spark, docs_df, str(tmp_path)), name)
        assert output_df.dtypes == docs_df.dtypes
        assert_input_columns_preserved(output_df)
        affected_rows = collect_multiset(docs_df, "doc_id", "text") - collect_multiset(
            output_df, "doc_id", "text"
        )
        affected_ids_by_stage[name] = Counter(
            doc_id for doc_id, _ in affected_rows.elements()
        )
        docs_df = output_df
    assert affected_ids_by_stage == {
        "language_id": Counter([30, 900, 901, 902, None]),
        "near_duplicates": Counter([31, 32, 906]),
        "decontamination": Counter([33]),
        "personal_data": Counter([34]),
    }
    expected_text = f"{generate_text(34, 50)} [EMAIL]"
    assert docs_df.where("doc_id = 34").select("text", "n_chars").first() == (
        expected_text,
        len(expected_text),
    )
    assert collect_multiset(
        corpus_pipeline.pack(spark, docs_df, str(tmp_path)).where("start = 0"), "doc_id"
    ) == collect_multiset(docs_df, "doc_id")


def test_pipeline_retains_most_sample_documents(spark, data_root):
    first_sequences_df = corpus_pipeline.run(spark, str(data_root / "sf0.001")).where(
        "start = 0"
    )
    assert 140 < first_sequences_df.count() < 189


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    write_benchmark(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
