import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_input_columns_preserved,
    collect_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from vanebook.llm.byte_network import ByteNetwork
from vanebook.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from vanebook.llm.queries import predicted_languages

LABELLED_ROWS = [
    (lang, generate_text(seed, 40, lang)) for lang in SYLLABLES for seed in range(30)
]
LABELLED_ROWS += [(None, "unlabelled"), ("aa", None), ("zz", "123")]


def create_labelled_df(spark, rows=LABELLED_ROWS):
    return spark.createDataFrame(rows, "lang STRING, text STRING")


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(create_labelled_df(spark))


def test_identifies_language_of_held_out_documents(spark, data_root):
    predictions_df = predicted_languages(spark, data_root / "sf0.01").where("held_out")
    rows = predictions_df.join(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id"
    ).collect()
    assert (
        len(rows) > 250 and np.mean([row.lang == row.lang_pred for row in rows]) > 0.98
    )
    assert all(0 < row.score <= 1 for row in rows)


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rows = [
        (1, generate_text(1, 3_000, "aa") + " " + generate_text(2, 9_000, "bb")),
        (2, generate_text(3, 2, "cc")),
    ]
    assert set(
        collect_multiset(
            identify_languages(create_documents_df(spark, rows), model),
            "doc_id",
            "lang_pred",
        )
    ) == {(1, "bb"), (2, "cc")}


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 😀")])
    )
    predictions_df = identify_languages(docs_df, model)
    assert_input_columns_preserved(predictions_df, replaced=["score"])
    undetermined = collect_multiset(
        predictions_df.where("lang_pred = 'und'"), "doc_id", "score"
    )
    assert set(undetermined) == {(doc_id, 0) for doc_id in (1, 900, 901, 902, None)}
    filtered_df = filter_by_language(docs_df, model, min_score=0)
    assert_input_columns_preserved(filtered_df)
    assert filtered_df.count() == len(EDGE_CASE_ROWS) - 4


def test_filters_out_mixed_and_unselected_languages(spark, model):
    mixed_text = " ".join(
        generate_text(1, 900, lang).encode()[:5000].decode(errors="ignore")
        for lang in SYLLABLES
    )
    docs_df = create_documents_df(
        spark,
        [
            (1, mixed_text),
            (2, generate_text(2, 30, "aa")),
            (3, generate_text(3, 30, "bb")),
        ],
    )
    assert set(collect_multiset(filter_by_language(docs_df, model), "doc_id")) == {
        (2,),
        (3,),
    }
    assert set(
        collect_multiset(
            filter_by_language(docs_df, model, languages=("bb",)), "doc_id"
        )
    ) == {(3,)}


def test_training_is_independent_of_row_order(spark, model):
    retrained_model = train_language_model(
        create_labelled_df(spark, LABELLED_ROWS[::-1]).repartition(5)
    )
    assert retrained_model.languages == model.languages == ("aa", "bb", "cc")
    assert (retrained_model.network.weights == model.network.weights).all()


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    empty_model = train_language_model(create_labelled_df(spark, [(None, "abc")]))
    docs_df = create_documents_df(spark, [(1, "abc"), (2, "")])
    assert set(
        collect_multiset(identify_languages(docs_df, empty_model), "lang_pred", "score")
    ) == {("und", 0)}
    assert set(collect_multiset(filter_by_language(docs_df, empty_model))) == {
        (1, "abc")
    }


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    filters = [rng.normal(size=(width, 256, 16)) for width in (2, 3)]
    network = ByteNetwork(filters, rng.normal(size=(32, 3)) / 9, np.zeros(3))
    windows = rng.integers(5, size=(4, 12))
    labels = np.array([0, 1, 2, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(4), labels]).mean()

    for params, gradient in zip(
        [*filters, network.weights, network.bias], network.gradients(windows, labels)
    ):
        step = rng.normal(size=params.shape) * 1e-7
        loss_before = compute_loss()
        params += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
