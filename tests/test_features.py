"""Tests for feature generation, using hand-computed expected values and invariants."""

import logging
from datetime import date
from math import inf

import pytest

from shelfcast.operators.features import FEATURES, History, build_training_features
from shelfcast.operators.requests import build_request_features
from shelfcast.plans.features.jobs import training_features
from shelfcast.plans.requests.jobs import request_features
from shelfcast.sellers import Sellers
from shelfcast.sources.tables import SchemaError, enforce_schema
from tests.tables import (
    CHAIN,
    A,
    B,
    day,
    frame,
    number_rows,
    collect_sorted,
    write_tables,
)


def april(day_of_month):
    return date(2024, 4, day_of_month)


def make_history(spark, prices, campaigns=(), structures=()):
    return History(
        frame(spark, "product_prices", number_rows(prices)),
        frame(spark, "chain_campaigns", campaigns),
        frame(spark, "product_structures", number_rows(structures)),
    )


def assert_columns(rows, expected):
    for name, values in expected.items():
        assert [row[name] for row in rows] == pytest.approx(values, abs=1e-6), name


@pytest.fixture(scope="module")
def one_week(spark):
    prices = [
        ("1", april(22), A, 10.0, None),
        ("1", april(23), A, 12.0, "weekly"),
        ("1", april(25), A, 14.0, "themed"),
        ("1", april(26), A, 8.0, "flyer"),
        ("1", april(23), B, 12.0, None),
        ("1", april(24), B, 20.0, "short"),
        ("1", april(26), B, 9.0, None),
        ("1", april(22), CHAIN, 11.0, None),
        ("1", april(23), CHAIN, 13.0, None),
    ]
    campaigns = [
        (A, april(23), april(23), "A2"),
        (A, april(22), april(25), "C1"),
        (A, april(22), april(25), "C1"),
        (A, april(26), april(28), "Z9"),
        (A, april(30), april(20), "A1"),
        (A, april(25), april(25), None),
    ]
    return make_history(spark, prices, campaigns, [("1", 202), ("1", 101)])


def test_training_features_match_expected_values(one_week):
    rows = sorted(
        row
        for row in build_training_features(one_week).collect()
        if row.competitor == A
    )
    assert len(FEATURES) == 30
    assert_columns(
        rows,
        {
            "day_of_week": [0, 1, 3, 4],
            "holiday_flag": [0, 0, 1, 0],
            "leaflet": [0, 2, 1, 0],
            "campaign_active": [1, 1, 1, 1],
            "campaign_type": [1, 4, 1, 0],
            "structure_level_2": [202, 202, 202, 202],
            "rolling_std_7": [2.581989, 1.414214, 2, 2.581989],
            "pvp_was_peer": [0, 12, 12, 9],
            "pvp_was_chain": [11, 13, 13, 13],
            "delta_price_peer": [10, 0, 2, -1],
            "peer_price_missing": [1, 0, 0, 0],
            "lag1_price_peer": [0, 0, 0, 20],
            "lag1_price_chain": [0, 11, 0, 0],
            "delta_peer_lag1": [10, 12, 14, -12],
            "is_cheapest": [1, 0, 0, 1],
            "is_most_expensive": [0, 0, 1, 0],
            "is_cheaper_than_peer": [1, 0, 0, 1],
            "price_rank": [3, 1, 3, 1],
        },
    )


def test_request_features_handle_gap_observed_and_future_dates_and_unknown_sku(
    spark, one_week
):
    keys = [("1", 20240424), ("1", 20240425), ("1", 20240501), ("9", 20240501)]
    features_df = build_request_features(
        frame(spark, "forecast_requests", number_rows(keys)), one_week
    )
    assert_columns(
        sorted(row for row in features_df.collect() if row.competitor == A),
        {
            "leaflet": [0, 1, 0, 0],
            "campaign_type": [1, 1, 0, 0],
            "structure_level_2": [202, 202, 202, 0],
            "rolling_std_7": [1.414214, 2, 2.581989, 0],
            "pvp_was_peer": [20, 12, 9, 0],
            "pvp_was_chain": [13, 13, 13, 0],
            "delta_price_peer": [0, 2, 0, 0],
            "peer_price_missing": [0, 0, 0, 1],
            "lag1_price_peer": [12, 0, 0, 0],
            "is_cheapest": [0, 0, 0, 0],
            "is_most_expensive": [0, 1, 0, 0],
            "price_rank": [3, 3, 3, 3],
        },
    )


def test_windows_and_lags_are_row_based_and_handle_duplicate_rival_prices(spark):
    irregular_series = list(enumerate([0, 1, 5, 6, 20, 21, 40, 41], start=1))
    prices_with_nulls = [1.0, 3.0, *[None] * 7, 100.0]
    prices = [
        *(
            ("rows", day(offset), seller, float(price), None)
            for price, offset in irregular_series
            for seller in (A, B)
        ),
        *(
            ("nulls", day(offset), A, price, None)
            for offset, price in enumerate(prices_with_nulls)
        ),
        *(
            ("twice", day(offset), B, price, None)
            for offset, price in [(0, None), (0, 5.0), (1, inf)]
        ),
        *(
            ("twice", day(offset), seller, 4.0, None)
            for offset in (0, 1)
            for seller in (A, CHAIN)
        ),
    ]
    requested_days = [
        ("rows", 41),
        ("rows", 42),
        ("nulls", 8),
        ("twice", 0),
        ("twice", 1),
        ("nulls", -5),
    ]
    keys = [(sku, int(f"{day(offset):%Y%m%d}")) for sku, offset in requested_days]
    requests_df = frame(spark, "forecast_requests", number_rows(keys))
    rows = build_request_features(requests_df, make_history(spark, prices)).collect()
    latest, future, null_price, duplicate_day, next_day, before_history = sorted(
        r for r in rows if r.competitor == A
    )
    assert (latest.rolling_std_7, latest.rolling_std_14) == pytest.approx(
        (2.160247, 2.449490)
    )
    assert latest.lag7_price_peer == 1
    assert future.rolling_std_7 == pytest.approx(1.870829)
    assert null_price.rolling_std_7 == pytest.approx(1.414214)
    assert (duplicate_day.pvp_was_peer, duplicate_day.price_rank) == (5, 1)
    assert (next_day.lag1_price_peer, next_day.pvp_was_peer, next_day.price_rank) == (
        0,
        inf,
        3,
    )
    assert before_history.rolling_std_7 == pytest.approx(56.589163)


def test_training_features_support_custom_sellers_and_single_competitor_overwrite(
    spark, tmp_path, caplog
):
    sellers = Sellers("us", ("Joe's", "mart"))

    def run_job(price, input_sellers=(*sellers.everyone, "mart"), **options):
        rows = [("1", day(0), seller, price, None) for seller in input_sellers]
        data_dir = write_tables(
            tmp_path / f"data_{price}", product_prices=number_rows(rows)
        )
        training_features(spark, data_dir, sellers=sellers, output=tmp_path, **options)
        output_df = spark.read.parquet(f"{tmp_path}/training_features")
        return collect_sorted(output_df, "competitor", "pvp_was_peer")

    with caplog.at_level(logging.WARNING):
        run_job(1.0)
    assert """{'us': 0, "Joe's": 0, 'mart': 1}""" in caplog.text
    assert run_job(2.0, competitor="mart") == [("Joe's", 1.0), ("mart", 2.0)]
    assert run_job(3.0, input_sellers=["mart"]) == [("mart", 0.0)]


def test_enforce_schema_rejects_mismatches_and_widens_types(spark):
    df = spark.sql("select 1 as src_ord, 5 as sku")
    expected_error = (
        "sku must be string but is int; structure_level_2 must be bigint but is absent"
    )
    with pytest.raises(SchemaError, match=expected_error):
        enforce_schema(df, "product_structures")
    widened_df = enforce_schema(
        df.selectExpr("1 seq", "'a' sku", "2 time_key", "3 x"), "forecast_requests"
    )
    assert widened_df.dtypes == [
        ("seq", "bigint"),
        ("sku", "string"),
        ("time_key", "int"),
    ]
