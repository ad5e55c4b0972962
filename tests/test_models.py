"""Tests for model scoring, persistence and gradient boosting, using synthetic data."""

import tracemalloc
from math import inf

import numpy as np
import pytest
from shelfcast.models.scoring import prediction
from shelfcast.models.storage import load_models, save_models
from shelfcast.models.trees import ModelColumn, ModelError, Node, TreeModel
from shelfcast.plans.forecasts.jobs import score_requests
from shelfcast.plans.requests.jobs import align_model_inputs
from shelfcast.sources.tables import create_small_dataframe
from tests.tables import A, B, write_tables

COLUMNS = (
    ModelColumn("pvp_was_peer", "float"),
    ModelColumn("month", "int"),
    ModelColumn("leaflet", "category", (0, 2, 3)),
)
FEATURE_NAMES = [column.feature for column in COLUMNS]
ROW_SCHEMA = "pvp_was_peer double, month int, leaflet int, pvp_was double"


def make_stump(split_node, left_value, right_value):
    leaves = {
        1: Node("leaf", leaf_value=left_value),
        2: Node("leaf", leaf_value=right_value),
    }
    return {0: split_node._replace(left_node=1, right_node=2), **leaves}


MODEL = TreeModel(
    (*COLUMNS, ModelColumn("shelf_share", "float"), ModelColumn("pvp_was", "float")),
    {
        1: make_stump(Node("at_most", "pvp_was_peer", threshold=2.0), 1.0, 2.0),
        2: make_stump(
            Node("in_set", "leaflet", categories=(2,), null_left=True), 10.0, 20.0
        ),
        3: make_stump(Node("at_most", "shelf_share", threshold=9.0), 100.0, 200.0),
        4: make_stump(
            Node("at_most", "pvp_was", threshold=0.0, null_left=True), 1000.0, 2000.0
        ),
    },
)


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(0)
    peer_price = rng.integers(1, 25, 600) / 2
    month = rng.integers(1, 13, 600)
    leaflet = rng.choice([0, 2, 3], 600)
    price = peer_price + np.sin(month) - 4 * (leaflet == 2) + rng.normal(0, 0.3, 600)
    return list(
        zip(*(values.tolist() for values in (peer_price, month, leaflet, price)))
    )


def test_prediction_handles_numeric_splits_categorical_splits_and_missing_features(
    spark,
):
    cases = {(2.0, 0): 1221.0, (2.5, 2): 1212.0, (inf, 1): 1212.0, (-inf, 3): 1221.0}
    df = create_small_dataframe(
        spark,
        [(peer_price, 1, leaflet, 5.0) for peer_price, leaflet in cases],
        ROW_SCHEMA,
    )
    scored_rows = df.select("pvp_was_peer", "leaflet", prediction(MODEL)).collect()
    assert {row[:2]: row[2] for row in scored_rows} == cases


@pytest.mark.parametrize(
    "tree",
    [
        {1: Node("leaf")},
        {0: Node("at_most", "month", left_node=1, right_node=2), 1: Node("leaf")},
        {0: Node("at_most", "month", left_node=0, right_node=1), 1: Node("leaf")},
        make_stump(Node("at_most", "unlisted"), 1.0, 2.0),
        make_stump(Node("between", "month"), 1.0, 2.0),
        {0: Node("leaf", leaf_value=inf)},
    ],
    ids=[
        "no root",
        "no child",
        "cycle",
        "unlisted feature",
        "unknown test",
        "infinite leaf",
    ],
)
def test_malformed_tree_fails_validation(tree):
    with pytest.raises(ModelError):
        TreeModel(COLUMNS, {1: tree}).check()


def test_latest_saved_models_are_loaded_unchanged(spark, tmp_path):
    save_models(spark, tmp_path, {B: MODEL.up_to(1)}, {B: {}})
    save_models(spark, tmp_path, {A: MODEL}, {A: {"max_depth": 1}})
    assert load_models(spark, tmp_path, required=[A]) == {A: MODEL}
    with pytest.raises(ModelError, match=B):
        load_models(spark, tmp_path)


@pytest.mark.parametrize("job", [align_model_inputs, score_requests])
def test_missing_int_column_raises_model_error(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path,
        model_columns=[
            (competitor, 1, "shelf_count", "int", []) for competitor in (A, B)
        ],
        model_nodes=[(competitor, 1, 0, *Node("leaf")) for competitor in (A, B)],
    )
    with pytest.raises(ModelError, match="shelf_count"):
        job(spark, data_dir)


def make_train_validation_df(spark, training, validation=()):
    rows = [
        *((*row, A, False) for row in training),
        *((*row, A, True) for row in validation),
    ]
    return create_small_dataframe(
        spark, rows, f"{ROW_SCHEMA}, competitor string, is_validation boolean"
    )


def predict_samples(model, samples):
    return model.predict(dict(zip(FEATURE_NAMES, np.array(samples).T)), len(samples))


def fit_reference_boosting(samples, params):
    """Fit a reference gradient boosting model and return its in-sample predictions.

    Each round fits a greedy tree to the residuals, without row or feature subsampling.
    """
    features = np.array(samples)[:, :-1]
    labels = np.array(samples)[:, -1]

    def iter_candidate_splits(values, residuals, is_categorical):
        distinct_values = np.unique(values)
        if is_categorical:
            distinct_values = sorted(
                distinct_values, key=lambda value: residuals[values == value].mean()
            )
        for left_mask in (
            np.isin(values, distinct_values[:size])
            for size in range(1, len(distinct_values))
        ):
            if min(left_mask.sum(), (~left_mask).sum()) >= params.min_leaf_rows:
                yield sum(
                    residuals[mask].sum() ** 2 / mask.sum()
                    for mask in (left_mask, ~left_mask)
                ), left_mask

    def fit_tree(rows, residuals, remaining_depth):
        fitted = np.full(len(rows), residuals.mean())
        candidate_splits = [
            split
            for column, values in zip(COLUMNS, rows.T if remaining_depth else ())
            for split in iter_candidate_splits(
                values, residuals, column.dtype == "category"
            )
        ]
        if candidate_splits:
            _, left_mask = max(candidate_splits, key=lambda split: split[0])
            for mask in (left_mask, ~left_mask):
                fitted[mask] = fit_tree(
                    rows[mask], residuals[mask], remaining_depth - 1
                )
        return fitted

    predictions = np.full(len(labels), labels.mean())
    for _ in range(params.max_rounds):
        predictions += params.learning_rate * fit_tree(
            features, labels - predictions, params.max_depth
        )
    return predictions


def test_small_tree_fast_path_matches_tree_traversal(monkeypatch):
    rng = np.random.default_rng(0)
    batch = {
        name: rng.choice([np.nan, -inf, inf, 0, 2, 3, 9], 500)
        for name, *_ in MODEL.columns
    }
    unbalanced_tree = {
        **MODEL.trees[1],
        2: Node(
            "in_set",
            "leaflet",
            categories=(0, 3),
            null_left=True,
            left_node=4,
            right_node=3,
        ),
        3: Node("leaf", leaf_value=0.25),
        4: Node("leaf", leaf_value=0.5),
    }
    model = MODEL._replace(
        trees={**MODEL.trees, 5: unbalanced_tree, 6: {0: Node("leaf", leaf_value=7.0)}}
    )
    with monkeypatch.context() as patch:
        patch.delattr("shelfcast.models.trees._descend")
        fast_path_predictions = model.predict(batch, 500)
    monkeypatch.setattr("shelfcast.models.trees._SMALL_TREE_NODES", 0)
    assert np.array_equal(fast_path_predictions, model.predict(batch, 500))
