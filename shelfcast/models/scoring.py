"""Batch scoring of feature rows.

Spark builds and aligns the inputs. The trees are evaluated per Arrow batch, because a thousand
trees expressed as SQL would take Spark far too long to plan or compile.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shelfcast.functions.dates import date_key, date_from_key
from shelfcast.functions.values import (
    case_when,
    comma_separated,
    literal,
    is_in,
    only_if,
)
from shelfcast.models.trees import ModelColumn, ModelError, TreeModel
from shelfcast.operators.daily import DAILY_KEY
from shelfcast.operators.features import FEATURES, History, build_inference_features
from shelfcast.operators.frames import aggregate, assign, project
from shelfcast.operators.ledger import Forecaster
from shelfcast.schemas import FORECASTS, LEDGER_KEY
from shelfcast.sources.scratch import ScratchFolder

Models = Mapping[str, TreeModel]


def input_vector(model: TreeModel, features: Mapping[str, str] | None = None) -> str:
    """Return a SQL expression for the model's inputs as an array of doubles, in model order.

    ``features`` maps feature names to expressions, defaulting to the columns of the same name.
    Missing features and unseen categories become null. An ``int`` column is not nullable, so a
    missing one raises ``ModelError``.
    """
    feature_exprs = features or {name: name for name in FEATURES}

    def build_input_expr(column: ModelColumn) -> str:
        if column.dtype == "int" and column.feature not in feature_exprs:
            raise ModelError(
                f"a model needs the int column {column.feature!r}, which is not built"
            )
        expr = feature_exprs.get(column.feature, "null")
        is_category = column.dtype == "category"
        return only_if(is_in(expr, column.categories), expr) if is_category else expr

    values = comma_separated(
        f"double({build_input_expr(column)})" for column in model.inputs
    )
    return f"cast(array({values}) as array<double>)"


def input_vector_by_competitor(
    models: Models, features: Sequence[str] = FEATURES
) -> str:
    """Return a SQL expression for the input vector of each row's ``competitor`` model."""
    feature_exprs = {name: name for name in features}
    vectors = {
        name: input_vector(model, feature_exprs) for name, model in models.items()
    }
    return case_when("competitor", vectors, default="cast(null as array<double>)")


def prediction(model: TreeModel, features: Mapping[str, str] | None = None) -> Column:
    """Return the model's forecast as a column, without rounding or clipping."""

    @arrow_udf("double")
    def forecast(vectors: pa.Array) -> pa.Array:
        return pa.array(model.predict(model.unpack(vectors), len(vectors)))

    return forecast(F.expr(input_vector(model, features)))


def prediction_by_competitor(
    models: Models, features: Sequence[str] = FEATURES
) -> Column:
    """Return the forecast from each row's ``competitor`` model, or null if there is no model."""

    @arrow_udf("double")
    def forecast(competitors: pa.Array, vectors: pa.Array) -> pa.Array:
        result = pa.nulls(len(vectors), pa.float64())
        for name, model in models.items():
            mask = pc.equal(competitors, name)
            model_vectors = vectors.filter(mask)
            predictions = pa.array(
                model.predict(model.unpack(model_vectors), len(model_vectors))
            )
            result = pc.replace_with_mask(result, mask, predictions)
        return result

    return forecast("competitor", F.expr(input_vector_by_competitor(models, features)))


def forecast_keys(keys: DataFrame, history: History, models: Models) -> DataFrame:
    """Forecast distinct keys for both competitors, in competitor order; null without a model."""
    forecasts = {
        column: f"max({only_if(f'competitor = {literal(name)}', 'prediction')})"
        for name, column in zip(history.sellers.competitors, FORECASTS)
    }
    return aggregate(_predict_for_keys(keys, history, models), LEDGER_KEY, **forecasts)


def forecast_days(daily_df: DataFrame, history: History, models: Models) -> DataFrame:
    """Add ``prediction`` to daily rows, dropping rows whose competitor has no model."""
    keys = project(daily_df, "sku", time_key=date_key("time_key")).distinct()
    predictions = assign(
        _predict_for_keys(keys, history, models), time_key=date_from_key("time_key")
    )
    return daily_df.filter(is_in("competitor", models)).join(
        predictions, DAILY_KEY, "left"
    )


def make_forecaster(history: History, models: Models) -> Forecaster:
    """Create a forecaster that reads only the history needed for each batch of keys."""

    def forecast(keys: DataFrame) -> DataFrame:
        keys = ScratchFolder(keys.sparkSession).stage(keys)
        return forecast_keys(keys, history.narrowed_to(keys), models)

    return forecast


def _predict_for_keys(keys: DataFrame, history: History, models: Models) -> DataFrame:
    prediction_col = prediction_by_competitor(models, history.features)
    return build_inference_features(history, keys).select(
        *DAILY_KEY, prediction_col.alias("prediction")
    )
