"""Batch scoring of forecast requests against a caller-supplied history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.models.scoring import prediction_by_competitor
from shelfcast.models.storage import load_models
from shelfcast.operators.features import History, build_inference_features
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.requests import (
    get_distinct_request_keys,
    filter_valid_requests,
)
from shelfcast.plans.inputs import quarantine_invalid_requests
from shelfcast.schemas import LEDGER_KEY
from shelfcast.sources.publishing import publish
from shelfcast.sources.scratch import ScratchFolder


def serve_forecasts(
    requests_df: DataFrame,
    history: History,
    models_dir: str,
    output_features: Sequence[str],
    output: str,
) -> DataFrame:
    """Return ``output_features`` and the model's ``forecast`` per valid request and competitor.

    Publishes the result to ``request_forecasts`` and quarantines invalid requests.
    """
    spark = requests_df.sparkSession
    forecast_col = prediction_by_competitor(
        load_models(spark, models_dir, history.sellers.competitors), history.features
    )
    quarantine_invalid_requests(requests_df, output)
    requests_df = filter_valid_requests(requests_df)
    with ScratchFolder(spark) as scratch:
        keys_df = scratch.stage(get_distinct_request_keys(requests_df))
        scored_df = build_inference_features(
            history.narrowed_to(keys_df), keys_df
        ).withColumn("forecast", forecast_col)
        forecasts_df = lookup_join(requests_df, scored_df, LEDGER_KEY, salt_by="seq")
        forecasts_df = forecasts_df.select(
            "seq", "competitor", *LEDGER_KEY, *output_features, "forecast"
        )
        return publish(forecasts_df, f"{output}/request_forecasts")
