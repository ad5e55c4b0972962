"""Accuracy reports for the ledger stored at ``ledger``, or ``forecast_prices`` by default.

A *pair* is one competitor's forecast and the corresponding actual, both finite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.sketches import quantile_columns
from shelfcast.functions.values import all_not_null, only_if, nan_to_null
from shelfcast.functions.windows import OrderedWindow
from shelfcast.operators.campaigns import with_campaign
from shelfcast.operators.categories import CATEGORY, with_category
from shelfcast.operators.daily import DAILY_KEY, get_last_observed_day, shelf_prices
from shelfcast.operators.frames import aggregate, assign, project
from shelfcast.operators.ledger import (
    ERROR_AGGREGATES,
    build_dated_forecast_pairs,
    build_forecast_pairs,
)
from shelfcast.operators.ordering import get_top_skus
from shelfcast.operators.requests import REQUEST_DAY
from shelfcast.plans.inputs import read_ledger
from shelfcast.schemas import ACTUALS, SERIES_KEY
from shelfcast.sellers import COMPETITORS
from shelfcast.sources.tables import read_table


def forecast_accuracy(
    spark: SparkSession, data_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """Report bias, MAE, RMSE and MAPE per competitor, category and month."""
    structures = read_table(spark, data_dir, "product_structures")
    return aggregate(
        with_category(
            build_dated_forecast_pairs(read_ledger(spark, data_dir, ledger)), structures
        ),
        ["competitor", CATEGORY, "month_key"],
        **ERROR_AGGREGATES,
        rmse="sqrt(avg(error * error))",
        mape=f"avg({only_if('actual > 0', 'try_divide(abs(error), actual)')})",
    )


def forecast_error_by_campaign(
    spark: SparkSession, data_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """Report errors per competitor and campaign code; days without a campaign have a null code."""
    campaigns = read_table(spark, data_dir, "chain_campaigns")
    pairs = with_campaign(
        build_dated_forecast_pairs(read_ledger(spark, data_dir, ledger)), campaigns
    )
    return aggregate(pairs, ["competitor", "chain_campaign"], **ERROR_AGGREGATES)


def worst_forecast_skus(
    spark: SparkSession, data_dir: str, *, top: int = 10, ledger: str | None = None
) -> DataFrame:
    """List the skus with the largest mean absolute error for each competitor and category."""
    pairs = build_forecast_pairs(read_ledger(spark, data_dir, ledger))
    structures = read_table(spark, data_dir, "product_structures")
    sku_errors = with_category(
        aggregate(pairs, SERIES_KEY, **ERROR_AGGREGATES), structures
    )
    worst_skus = get_top_skus(
        sku_errors, ["competitor", CATEGORY], "mae", "error_rank", top
    )
    return project(
        worst_skus, "competitor", CATEGORY, "error_rank", "sku", "n_pairs", "mae"
    )


def forecast_vs_last_price(
    spark: SparkSession, data_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """Compare forecasts per month with a naive baseline: the last shelf price before their date."""
    prices = shelf_prices(read_table(spark, data_dir, "product_prices"), COMPETITORS)
    timeline = build_dated_forecast_pairs(
        read_ledger(spark, data_dir, ledger)
    ).unionByName(project(prices, *DAILY_KEY, "pvp_was"), allowMissingColumns=True)
    # Forecast pairs have a null shelf price, so they sort before the same day's price row.
    series_window = OrderedWindow(SERIES_KEY, ["time_key", "pvp_was nulls first"])
    with_baseline = assign(
        timeline, naive_error=f"last(pvp_was, true) {series_window.so_far} - actual"
    )
    return aggregate(
        with_baseline.filter("naive_error is not null"),
        ["competitor", "month_key"],
        n_pairs="count(*)",
        model_mae="avg(abs(error))",
        naive_mae="avg(abs(naive_error))",
        n_model_better="count_if(abs(error) < abs(naive_error))",
    )


def overdue_actuals(
    spark: SparkSession, data_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """List skus with forecasts on or before the last observed day that still lack an actual."""
    as_of_date = get_last_observed_day(read_table(spark, data_dir, "product_prices"))
    dated_ledger = assign(read_ledger(spark, data_dir, ledger), day=REQUEST_DAY)
    overdue_day = only_if(f"not {all_not_null(map(nan_to_null, ACTUALS))}", "day")
    sku_stats = aggregate(
        dated_ledger.filter(f"day <= {as_of_date}"),
        ["sku"],
        n_due="count(*)",
        n_overdue=f"count({overdue_day})",
        oldest_overdue=f"min({overdue_day})",
    )
    return assign(
        sku_stats.filter("n_overdue > 0"),
        days_waiting=f"datediff({as_of_date}, oldest_overdue)",
    )


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """Report approximate p50, p90 and p95 absolute error per competitor and month."""
    return aggregate(
        build_dated_forecast_pairs(read_ledger(spark, data_dir, ledger)),
        ["competitor", "month_key"],
        n_pairs="count(*)",
        **quantile_columns("abs(error)", (50, 90, 95)),
    )
