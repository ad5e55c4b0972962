import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfcast.llm.language import ByteNetwork, fit_language_model
from shelfcast.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    make_documents,
    generate_text,
)
from tests.tables import collect_sorted

# Synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"xa": "abc de fgh", "xb": "cba ed hgf"}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork.random(3, 2, rng)
    network = ByteNetwork(
        *(param.astype(float) for param in network.parameters()), network.mask
    )
    windows = rng.integers(0, 256, (4, 12))
    labels = np.array([0, 2, 1, 2])

    def compute_perturbed_loss(param, step):
        param += step
        loss = -np.log(network.probabilities(windows)[range(4), labels]).mean()
        param -= step
        return loss

    for param, gradient in zip(
        network.parameters(), network.gradients(windows, labels)
    ):
        mask = network.mask if param is network.filters else 1
        step = rng.normal(size=param.shape) * mask / 1e6
        finite_diff = (
            compute_perturbed_loss(param, step) - compute_perturbed_loss(param, -step)
        ) / 2
        assert (gradient * step).sum() == pytest.approx(finite_diff, rel=1e-4)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    ground_truth = pq.read_table(f"{sample_dir}/documents.parquet").to_pandas()
    predictions = document_languages(spark, sample_dir).toPandas().merge(ground_truth)
    assert (
        len(predictions) == len(ground_truth) and predictions.score.between(0, 1).all()
    )
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() >= 0.95


def test_prediction_uses_full_text_and_handles_edge_cases(spark):
    rows = [
        (n, generate_text(n, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate(["xa", "xb"] * 20)
    ]
    model = fit_language_model(
        make_documents(spark, [*rows, (50, "123", "xc"), *EDGE_CASE_ROWS]), steps=60
    )
    mixed_language_text = f"{generate_text(1, 400, SYLLABLES['xa'])} {generate_text(2, 4000, SYLLABLES['xb'])}"
    cases = [
        (1, mixed_language_text),
        (2, generate_text(99, 8, SYLLABLES["xa"]).upper()),
        (3, "12 + 3!"),
    ]
    predictions_df = model.predict(make_documents(spark, [*cases, *EDGE_CASE_ROWS]))
    actual = collect_sorted(predictions_df, "doc_id", "lang_pred", "score")
    assert model.languages == ["xa", "xb"] and len(actual) == len(
        cases + EDGE_CASE_ROWS
    )
    assert {(1, "xb"), (2, "xa")} <= {row[:2] for row in actual}
    assert [row[0] for row in actual if row[1:] == ("und", 0)] == [None, -3, -2, -1, 3]
    assert_preserves_columns(predictions_df, replaced=["score"])


def test_model_trained_on_empty_corpus_predicts_undetermined(spark):
    model = fit_language_model(make_documents(spark, []))
    assert collect_sorted(
        model.predict(make_documents(spark, [(1, "abc")])), "lang_pred"
    ) == [("und",)]
    assert model.predict(make_documents(spark, [])).collect() == []
