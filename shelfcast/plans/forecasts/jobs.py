"""Jobs that run inference with the stored models.

``models`` is the path where a training job published them. It defaults to the ``model_columns``
and ``model_nodes`` tables in the data folder. A missing or invalid model fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.dates import date_key, date_from_key
from shelfcast.functions.values import finite_or_null, explode_literals, only_if
from shelfcast.models.evaluation import error_curve, with_validation_flag
from shelfcast.models.params import Boosting
from shelfcast.models.recursion import forecast_recursively
from shelfcast.models.scoring import forecast_days, forecast_keys, make_forecaster
from shelfcast.models.storage import load_models
from shelfcast.operators.daily import (
    DAILY_KEY,
    SERIES_WINDOW,
    get_last_observed_day,
    shelf_prices,
)
from shelfcast.operators.features import (
    History,
    build_training_features,
    drop_infinite_rows,
)
from shelfcast.operators.frames import aggregate, assign, project
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.ledger import unpivot_competitors
from shelfcast.operators.requests import (
    get_distinct_request_keys,
    filter_valid_requests,
)
from shelfcast.plans.forecasts.serving import serve_forecasts
from shelfcast.plans.ingest.delivery import FEED_TABLES, load_feed, union_delivered_rows
from shelfcast.plans.inputs import (
    HOLDOUT_DAYS,
    get_cutoff_date_literal,
    read_history,
    read_ledger,
    load_forecaster,
)
from shelfcast.schemas import FORECAST_COLUMNS, FORECASTS, LEDGER_KEY
from shelfcast.sellers import COMPETITORS, SELLERS, Sellers
from shelfcast.sources.publishing import publish
from shelfcast.sources.scratch import resolve_output_folder
from shelfcast.sources.tables import read_optional_table, read_table, read_table_at


def score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    sellers: Sellers = SELLERS,
    extra_columns: Sequence[str] = (),
    delivered: str | None = None,
) -> DataFrame:
    """Forecast both competitors' prices for every valid request, including unknown skus."""
    requests_df = filter_valid_requests(
        read_table(spark, data_dir, "forecast_requests")
    )
    forecaster = make_forecaster(
        read_history(spark, data_dir, sellers, extra_columns, delivered),
        load_models(spark, models or data_dir, sellers.competitors),
    )
    scored_df = lookup_join(
        requests_df,
        forecaster(get_distinct_request_keys(requests_df)),
        LEDGER_KEY,
        salt_by="seq",
    )
    return scored_df.toDF(
        *requests_df.columns,
        *(f"pvp_is_{name.lower()}" for name in sellers.competitors),
    )


def forecast_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    price_files: str | None = None,
    campaign_files: str | None = None,
    structure_files: str | None = None,
    requests: str | None = None,
    models: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Ingest delivered price, campaign and hierarchy CSV files, then score the requests.

    Loads the given folders, or the ``csv_lines`` table if none are given, as the ingest jobs do.
    All rows ingested into ``output`` so far are appended to the data folder's history, if any.
    Each forecast includes the features most affected by the three feeds.
    """
    output = resolve_output_folder(spark, output)
    feed_dirs = dict(zip(FEED_TABLES, (price_files, campaign_files, structure_files)))
    tables = {}
    for feed, table_name in FEED_TABLES.items():
        if feed_dirs[feed] or not any(feed_dirs.values()):
            load_feed(spark, data_dir, feed, feed_dirs[feed], output)
        tables[feed] = union_delivered_rows(
            read_optional_table(spark, data_dir, table_name), feed, output
        )
    requests_df = read_table_at(spark, requests, data_dir, "forecast_requests")
    output_features = [
        "campaign_type",
        "structure_level_2",
        "pvp_was_peer",
        "pvp_was_chain",
    ]
    return serve_forecasts(
        requests_df, History(**tables), models or data_dir, output_features, output
    )


def forecast_with_extra_columns(
    spark: SparkSession,
    data_dir: str,
    extra_columns: Sequence[str],
    *,
    models: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Forecast with extra numeric price history columns as features, and output their values.

    Each takes the competitor's first known value for the sku on the requested day, defaulting to 0.
    """
    history = read_history(spark, data_dir, extra_columns=extra_columns)
    requests_df = read_table(spark, data_dir, "forecast_requests")
    output = resolve_output_folder(spark, output)
    return serve_forecasts(
        requests_df, history, models or data_dir, extra_columns, output
    )


def forecast_next_week(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 7,
    models: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Forecast every known sku for ``days`` days after the history ends, using only observed data.

    Writes to ``forecasts``, partitioned by date. A later run overwrites only the dates it covers.
    """
    history = read_history(spark, data_dir)
    as_of_date = get_last_observed_day(history.prices)
    stored_models = load_models(spark, models or data_dir)
    forecasts_df = forecast_keys(
        _build_future_keys(history, as_of_date, days), history, stored_models
    )
    path = f"{resolve_output_folder(spark, output)}/forecasts"
    return publish(
        _with_horizon(forecasts_df, as_of_date), path, "time_key", keep_others=True
    )


def recursive_forecast(
    spark: SparkSession, data_dir: str, *, days: int = 7, models: str | None = None
) -> DataFrame:
    """Forecast every known sku day by day, using each day's forecasts as input for the next."""
    history = read_history(spark, data_dir)
    as_of_date = get_last_observed_day(history.prices)
    stored_models = load_models(spark, models or data_dir)
    forecasts_df = forecast_recursively(
        _build_future_keys(history, as_of_date, days), days, history, stored_models
    )
    return _with_horizon(forecasts_df, as_of_date)


def rescore_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    ledger: str | None = None,
) -> DataFrame:
    """Rescore every ledger key and report the drift from the stored forecast."""
    ledger_df = filter_valid_requests(read_ledger(spark, data_dir, ledger))
    rescored_df = load_forecaster(spark, data_dir, models or data_dir)(
        project(ledger_df, *LEDGER_KEY)
    )
    stored_columns = {
        name: f"stored_{column}" for name, column in FORECAST_COLUMNS.items()
    }
    stored_df = project(
        ledger_df,
        *LEDGER_KEY,
        **dict(zip(stored_columns.values(), map(finite_or_null, FORECASTS))),
    )
    comparison_df = unpivot_competitors(
        stored_df.join(rescored_df, LEDGER_KEY),
        stored_forecast=stored_columns,
        new_forecast=FORECAST_COLUMNS,
    )
    drift_expr = "new_forecast - stored_forecast"
    return project(
        comparison_df, *DAILY_KEY, "stored_forecast", "new_forecast", drift=drift_expr
    )


def backtest_stored_models(
    spark: SparkSession,
    data_dir: str,
    *,
    days_back: int = HOLDOUT_DAYS,
    models: str | None = None,
) -> DataFrame:
    """Compare model MAE by forecast horizon against a naive last-known-price baseline.

    Both forecast shelf prices for the last ``days_back`` days using only data up to the cutoff.
    """
    history = read_history(spark, data_dir)
    cutoff = get_cutoff_date_literal(history, days_back)
    last_known_price = f"last({only_if(f'time_key <= {cutoff}', 'pvp_was')}, true) {SERIES_WINDOW.so_far}"
    daily_df = assign(shelf_prices(history.prices, COMPETITORS), naive=last_known_price)
    holdout_df = daily_df.filter(f"time_key > {cutoff} and naive is not null")
    scored_df = forecast_days(
        holdout_df, history.until(cutoff), load_models(spark, models or data_dir)
    )
    return aggregate(
        assign(scored_df, horizon=f"datediff(time_key, {cutoff})"),
        ["competitor", "horizon"],
        n_cases="count(*)",
        model_mae="avg(abs(prediction - pvp_was))",
        naive_mae="avg(abs(naive - pvp_was))",
    )


def stored_model_error_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    validation_days: int = HOLDOUT_DAYS,
    patience: int = Boosting.patience,
    models: str | None = None,
) -> DataFrame:
    """Compute each model's error per boosting round and flag the early stopping point."""
    history = read_history(spark, data_dir)
    features_df = with_validation_flag(
        drop_infinite_rows(build_training_features(history)),
        get_last_observed_day(history.prices),
        validation_days,
    )
    curve_df = error_curve(
        features_df, load_models(spark, models or data_dir), patience
    )
    return curve_df.drop("n_train", "n_validation")


def _build_future_keys(history: History, as_of_date: str, days: int) -> DataFrame:
    """Build a key for every sku in any seller's history, for ``days`` days after ``as_of_date``."""
    if days < 1:
        raise ValueError(f"days must be at least 1, got {days}")
    skus_df = (
        history.prices.select("sku")
        .filter(f"sku is not null and {as_of_date} is not null")
        .distinct()
    )
    horizons_df = assign(skus_df, horizon=explode_literals(range(1, days + 1)))
    return project(
        horizons_df, "sku", time_key=date_key(f"date_add({as_of_date}, horizon)")
    )


def _with_horizon(forecasts_df: DataFrame, as_of_date: str) -> DataFrame:
    horizon_expr = f"datediff({date_from_key('time_key')}, {as_of_date}) as horizon"
    return project(forecasts_df, "sku", horizon_expr, "time_key", *FORECASTS)
