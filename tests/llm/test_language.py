"""Tests for GRU training and full-text language identification."""

import random

import numpy as np
import pytest

from tallystar.llm import gru, queries
from tallystar.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents, read_rows

# Synthetic languages. The first two share an alphabet, so only character order distinguishes them.
SYLLABLES = {
    "aa": ["ka", "lo", "mi"],
    "bb": ["ko", "li", "ma"],
    "cc": ["жу", "ща", "ды"],
}


def generate_language_text(lang, seed, num_words=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_language_text(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    return spark.createDataFrame(
        [*rows, (None, "dd"), ("123", "ee"), ("no label", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, steps=150)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = gru.Weights(
        *(param.astype(np.float64) for param in gru.init_weights(3, 2, rng))
    )
    windows = rng.integers(4, size=(6, 3))
    labels = np.array([0, 1, 1])
    windows[4:, 1] = gru.PADDING

    def compute_loss():
        return -np.log(
            gru.predict(weights, windows)[:, labels, np.arange(3)][
                windows != gru.PADDING
            ]
        ).mean()

    for weight, gradient in zip(
        weights, gru.compute_gradients(weights, windows, labels)
    ):
        perturbation = rng.normal(0, 1e-7, weight.shape)
        baseline_loss = compute_loss()
        weight += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weight -= perturbation


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded = LanguageModel.load(spark, str(tmp_path))
    assert loaded.languages == model.languages and all(
        map(np.array_equal, loaded.weights, model.weights)
    )


def test_padding_does_not_affect_predictions(model):
    window = np.frombuffer(b"kalo mika", np.uint8).astype(np.intp)[:, None]
    padded = np.vstack([window, np.full((20, 1), gru.PADDING)])
    assert np.allclose(
        gru.predict(model.weights, padded)[: len(window)],
        gru.predict(model.weights, window),
    )


def test_prediction_uses_full_text_and_spans_cover_every_position(spark, model):
    prefix = generate_language_text("aa", 100, 300) + " "
    text = prefix + generate_language_text("bb", 101, 900)
    [row] = identify_languages(
        documents(spark, [(1, text)]), model, with_spans=True
    ).collect()
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.75, abs=0.03))
    labels = np.array(
        [span.lang for span in row.spans for _ in range(span.start, span.end)]
    )
    assert (row.spans[0].start, row.spans[-1].end, len(labels)) == (
        0,
        len(text),
        len(text),
    )
    assert (
        np.mean(labels[: len(prefix)] == "aa") > 0.98
        and np.mean(labels[len(prefix) :] == "bb") > 0.98
    )


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    rows = [
        *EDGE_CASE_ROWS,
        (1, "12 + 3 = 15 🙂"),
        (2, generate_language_text("cc", 7, 2)),
    ]
    predictions = identify_languages(
        documents(spark, rows), model, with_spans=True
    ).collect()
    assert sorted_rows((row.doc_id, row.text) for row in predictions) == sorted_rows(
        rows
    )
    undetermined = [
        (row.doc_id, row.score, row.spans)
        for row in predictions
        if row.lang_pred == "und"
    ]
    assert sorted_rows(undetermined) == sorted_rows(
        (doc_id, 0.0, []) for doc_id in (1, 900, 901, 902, None)
    )
    assert all(0 <= row.score <= 1 and row.block == "extra" for row in predictions)
    assert [row.lang_pred for row in predictions if row.doc_id == 2] == ["cc"]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_filter_drops_low_confidence_and_undetermined_documents(spark, model):
    mixed_text = " ".join(
        [
            generate_language_text("aa", 1, 130),
            generate_language_text("bb", 2, 130),
            generate_language_text("cc", 3, 70),
        ]
    )
    docs_df = documents(
        spark,
        [(1, generate_language_text("aa", 5)), (2, mixed_text), (3, "42"), (4, None)],
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1]


def test_model_without_training_data_predicts_undetermined(spark, labelled):
    empty_model = train_language_model(labelled.limit(0))
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    assert (
        sorted_rows(
            identify_languages(docs_df, empty_model).select("lang_pred", "score")
        )
        == [("und", 0.0)] * 2
    )
    assert filter_by_language_score(docs_df, empty_model).count() == 1


def test_training_does_not_depend_on_partitioning(labelled):
    model_a, model_b = (
        train_language_model(labelled.repartition(n), max_per_language=5, steps=2)
        for n in (1, 5)
    )
    assert all(map(np.array_equal, model_a.weights, model_b.weights))


def test_held_out_accuracy(spark, generated_dir):
    true_labels = dict(read_rows(generated_dir, columns=("doc_id", "lang")))
    predictions = queries.language_id(spark, generated_dir).collect()
    held_out_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(true_labels)
        and len(held_out_correct) > len(true_labels) / 5
    )
    assert np.mean(held_out_correct) >= 0.97
