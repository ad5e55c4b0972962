"""Recursive multi-step forecasting: each day treats earlier forecasts as observed prices.

A forecast affects later features in only two ways: it enters the rolling standard deviation
windows of its own series, and it becomes the latest peer price for the peer's series. The history
is therefore read once, and each step works on one row per sku without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from shelfcast.functions import moments
from shelfcast.functions.values import last_items, comma_separated, literal, only_if
from shelfcast.models.scoring import Models, prediction
from shelfcast.operators.daily import clean_observations
from shelfcast.operators.digests import (
    ROLLING_STD_WINDOWS,
    TAIL_ROWS,
    latest_rolling_std,
    digest,
)
from shelfcast.operators.features import FEATURES, History, build_inference_features
from shelfcast.operators.frames import aggregate, project
from shelfcast.schemas import FORECAST_COLUMNS, FORECASTS, SERIES_KEY
from shelfcast.sellers import COMPETITORS, SELLERS
from shelfcast.sources.scratch import ScratchFolder


def forecast_recursively(
    keys: DataFrame, horizon: int, history: History, models: Models
) -> DataFrame:
    """Forecast ``keys``, which must cover the ``horizon`` days after the history for every sku."""
    scratch = ScratchFolder(keys.sparkSession)
    state = _build_initial_state(keys, history)
    step_forecasts = []
    for step in range(horizon):
        forecasts = {
            column: prediction(
                models[name], _build_step_features(name, follows_forecast=step > 0)
            )
            for name, column in FORECAST_COLUMNS.items()
        }
        scored = scratch.stage(state.withColumns(forecasts))
        time_key_expr = f"{_column('ahead', COMPETITORS[0])}[0].time_key"
        step_forecasts.append(
            project(scored, "sku", *FORECASTS, time_key=time_key_expr)
        )
        state = _advance_state(scored)
    return reduce(DataFrame.union, step_forecasts)


def _column(name: str, competitor: str) -> str:
    return f"{name}_{COMPETITORS.index(competitor)}"


def _build_initial_state(keys: DataFrame, history: History) -> DataFrame:
    """Build one row per sku with each competitor's future features, recent prices and moments.

    All rolling standard deviations derive from the last two, so none are computed for past days.
    """
    feature_struct = f"struct(time_key, {comma_separated(name for name in FEATURES if name not in ROLLING_STD_WINDOWS)})"
    daily_features = build_inference_features(history, keys, with_deviations=False)
    future_features = aggregate(
        daily_features, SERIES_KEY, ahead=f"sort_array(collect_list({feature_struct}))"
    )
    history_digest = digest(clean_observations(history.prices, COMPETITORS), SERIES_KEY)
    field_exprs = {
        "ahead": "ahead",
        "recent": "coalesce(tail.price, array())",
        "summary": f"coalesce(summary, {moments.EMPTY_MOMENTS})",
    }
    state_exprs = {
        _column(
            field, name
        ): f"first({only_if(f'competitor = {literal(name)}', expr)}, true)"
        for name in COMPETITORS
        for field, expr in field_exprs.items()
    }
    return aggregate(
        future_features.join(history_digest, SERIES_KEY, "left"), ["sku"], **state_exprs
    )


def _build_step_features(competitor: str, follows_forecast: bool) -> dict[str, str]:
    features = {name: f"{_column('ahead', competitor)}[0].{name}" for name in FEATURES}
    if follows_forecast:
        peer = SELLERS.competitor_rivalries[competitor]["peer"]
        features |= {"pvp_was_peer": FORECAST_COLUMNS[peer], "peer_price_missing": "0"}
    recent_col = _column("recent", competitor)
    summary_col = _column("summary", competitor)
    # The forecast day has no price yet, but still counts as the last row of each window.
    for name, window_size in ROLLING_STD_WINDOWS.items():
        features[name] = latest_rolling_std(recent_col, summary_col, window_size - 1)
    return features


def _advance_state(scored: DataFrame) -> DataFrame:
    """Advance the state by one day, appending the latest forecast to each series."""
    state_exprs = {}
    for name, forecast_col in FORECAST_COLUMNS.items():
        ahead_col, recent_col, summary_col = (
            _column(field, name) for field in ("ahead", "recent", "summary")
        )
        state_exprs[ahead_col] = f"slice({ahead_col}, 2, size({ahead_col}))"
        state_exprs[recent_col] = last_items(
            f"array_append({recent_col}, {forecast_col})", TAIL_ROWS
        )
        state_exprs[summary_col] = moments.add(summary_col, forecast_col)
    return project(scored, "sku", *FORECASTS, **state_exprs)
