"""Jobs for the forecast requests table. A valid request has a sku and a valid yyyyMMdd date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.dates import date_key
from shelfcast.functions.values import (
    case_when,
    comma_separated,
    literal,
    is_in,
    explode_literals,
    only_if,
)
from shelfcast.functions.windows import OrderedWindow
from shelfcast.models.scoring import input_vector_by_competitor
from shelfcast.models.storage import load_column_lists
from shelfcast.models.trees import TreeModel
from shelfcast.operators.daily import (
    DAILY_KEY,
    DAILY_VALUES,
    get_last_observed_day,
    clean_observations,
)
from shelfcast.operators.features import FEATURES
from shelfcast.operators.frames import aggregate, assign, project
from shelfcast.operators.joins import fits_broadcast, lookup_join
from shelfcast.operators.requests import (
    REQUEST_DAY,
    get_distinct_request_keys,
    build_request_features,
    filter_valid_requests,
)
from shelfcast.operators.skew import estimate_frequent_values
from shelfcast.plans.inputs import (
    HOLDOUT_DAYS,
    get_cutoff_date_literal,
    read_history,
    quarantine_invalid_requests,
)
from shelfcast.schemas import LEDGER_KEY, SERIES_KEY
from shelfcast.sellers import COMPETITORS, SELLERS, Sellers
from shelfcast.sources.scratch import resolve_output_folder
from shelfcast.sources.tables import read_table


def request_features(
    spark: SparkSession,
    data_dir: str,
    *,
    sellers: Sellers = SELLERS,
    extra_columns: Sequence[str] = (),
    delivered: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build both competitors' 30 features for every request: observed, gap, future or unknown.

    A request's features do not depend on the rest of the batch. Invalid requests are quarantined
    in ``rejected_requests`` with their error.
    """
    requests_df = _read_requests(spark, data_dir)
    quarantine_invalid_requests(requests_df, resolve_output_folder(spark, output))
    history = read_history(spark, data_dir, sellers, extra_columns, delivered)
    return build_request_features(requests_df, history)


def cutoff_request_features(
    spark: SparkSession, data_dir: str, *, days_back: int = HOLDOUT_DAYS
) -> DataFrame:
    """Build point-in-time request features as of ``days_back`` days ago, excluding later prices."""
    history = read_history(spark, data_dir)
    cutoff = get_cutoff_date_literal(history, days_back)
    features_df = build_request_features(
        _read_requests(spark, data_dir), history.until(cutoff)
    )
    return project(
        features_df, "seq", "competitor", *LEDGER_KEY, f"{cutoff} as cutoff", *FEATURES
    )


def align_model_inputs(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Align each request's features with the stored model's input schema, one row per input.

    Unseen categories and model columns that no job builds are null. ``int`` columns are not
    nullable, so the job fails if one is missing.
    """
    model_columns = load_column_lists(spark, models or data_dir)
    stub_models = {
        name: TreeModel(model_columns[name], {})
        for name in COMPETITORS
        if name in model_columns
    }
    feature_names = {
        competitor: f"array({comma_separated(literal(column.feature) for column in model.inputs)})"
        for competitor, model in stub_models.items()
    }
    features_df = build_request_features(
        _read_requests(spark, data_dir), read_history(spark, data_dir)
    )
    inputs_expr = (
        f"posexplode({input_vector_by_competitor(stub_models)}) as (place, input_value)"
    )
    return project(
        project(
            features_df.filter(is_in("competitor", stub_models)),
            "seq",
            "competitor",
            inputs_expr,
        ),
        "seq",
        "competitor",
        input_no="place + 1",
        feature=f"string(({case_when('competitor', feature_names, default='array()')})[place])",
        input_value="input_value",
    )


def request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return competitor history for requested skus, plus a placeholder row per requested day."""
    prices_df = read_table(spark, data_dir, "product_prices")
    requests_df = filter_valid_requests(_read_requests(spark, data_dir))
    skus_df = requests_df.select("sku").distinct()
    history_df = lookup_join(
        clean_observations(prices_df, COMPETITORS),
        skus_df,
        ["sku"],
        "left_semi",
        small=fits_broadcast(skus_df),
        salt_by="src_ord",
    )
    combined_df = project(
        history_df, *DAILY_KEY, "src_ord", *DAILY_VALUES, is_target="false"
    ).unionByName(
        assign(_get_requested_days(requests_df), is_target="true"),
        allowMissingColumns=True,
    )
    return assign(combined_df, last_observed=get_last_observed_day(prices_df))


def request_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request by history coverage: observed, gap, future or no history."""
    prices_df = read_table(spark, data_dir, "product_prices")
    requests_df = filter_valid_requests(_read_requests(spark, data_dir))
    observed_df = project(
        clean_observations(prices_df, COMPETITORS), *DAILY_KEY, is_asked="false"
    )
    daily_df = aggregate(
        observed_df.unionByName(
            assign(_get_requested_days(requests_df), is_asked="true")
        ),
        DAILY_KEY,
        n_rows="count_if(not is_asked)",
        is_asked="bool_or(is_asked)",
    )
    series_window = OrderedWindow(SERIES_KEY, ["time_key"])
    case_expr = f"""case
        when sum(n_rows) {series_window.whole} = 0 then 'no_history'
        when n_rows > 0 then 'observed'
        when time_key > {get_last_observed_day(prices_df)} then 'future'
        else 'gap'
    end"""
    last_seen = f"max({only_if('n_rows > 0', 'time_key')}) {series_window.before}"
    coverage_exprs = {
        "request_case": case_expr,
        "n_earlier_rows": f"coalesce(sum(n_rows) {series_window.before}, 0)",
        "days_since_seen": f"datediff(time_key, {last_seen})",
    }
    coverage_df = assign(
        daily_df, time_key=date_key("time_key"), **coverage_exprs
    ).filter("is_asked")
    joined_df = lookup_join(requests_df, coverage_df, LEDGER_KEY, salt_by="seq")
    return project(joined_df, "seq", *DAILY_KEY, *coverage_exprs)


def approx_hot_skus(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find skus that account for at least ``share`` of all requests, using a frequency sketch.

    Counts can be overestimated by a tenth of that share, so skus just below it may be included.
    """
    hot_skus_df = estimate_frequent_values(
        _read_requests(spark, data_dir), "sku", share, error=share / 10
    )
    return hot_skus_df.toDF("sku", "n_requests", "total_requests")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def _get_requested_days(requests_df: DataFrame) -> DataFrame:
    """Return one row per competitor, requested sku and date."""
    keys_df = get_distinct_request_keys(requests_df)
    return project(
        keys_df, "sku", competitor=explode_literals(COMPETITORS), time_key=REQUEST_DAY
    )
