"""Tests that rolling standard deviations match a Python reference regardless of partitioning."""

import math
from collections import defaultdict
from statistics import stdev

import pytest

from shelfcast.operators.daily import clean_observations
from shelfcast.operators.digests import ROLLING_STD_WINDOWS
from shelfcast.operators.volatility import (
    compute_day_boundary_stddevs,
    compute_rolling_stddevs,
)
from tests.odd_tables import make_edge_case_prices
from tests.tables import A, B, frame, override_conf

PRICES = make_edge_case_prices(seed=11, hot_rows=1500, other_rows=400)


@pytest.fixture(scope="module")
def expected():
    """Return the three rolling standard deviations for each observation, keyed by ``src_ord``."""
    series = defaultdict(list)
    for src_ord, sku, day, seller, price, _ in PRICES:
        if None not in (sku, day, seller):
            is_valid_price = price is not None and math.isfinite(price)
            series[seller, sku].append(
                (day, src_ord, price if is_valid_price else None)
            )

    def compute_stddev_with_fallback(*windows):
        non_null_windows = (
            [price for price in prices if price is not None] for prices in windows
        )
        return next(
            (stdev(prices) for prices in non_null_windows if len(prices) > 1), 0.0
        )

    stddevs = {}
    for rows in series.values():
        _, src_ords, prices = zip(*sorted(rows))
        for end, src_ord in enumerate(src_ords, start=1):
            stddevs[src_ord] = [
                compute_stddev_with_fallback(
                    prices[:end][-window_size:], prices[:end], prices
                )
                for window_size in ROLLING_STD_WINDOWS.values()
            ]
    return stddevs


def assert_deviations(row, expected):
    """Assert that the row's rolling standard deviations match the expected values.

    There is no absolute tolerance, so constant prices must give exactly 0.
    """
    assert [row[name] for name in ROLLING_STD_WINDOWS] == pytest.approx(
        expected, rel=1e-9, abs=0
    ), row


@pytest.mark.parametrize(
    "partitions", [1, 4, 90], ids=["unsplit", "long blocks", "short blocks"]
)
def test_rolling_stddevs_match_reference_for_every_observation(
    spark, expected, partitions
):
    observations_df = clean_observations(frame(spark, "product_prices", PRICES))
    with override_conf(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        rows = compute_rolling_stddevs(observations_df).collect()
    assert sorted(row.src_ord for row in rows) == sorted(expected)
    for row in rows:
        assert_deviations(row, expected[row.src_ord])


def test_first_row_per_day_matches_reference_when_hot_days_are_pruned(spark, expected):
    observations_df = clean_observations(frame(spark, "product_prices", PRICES), [A, B])
    rows_by_day = defaultdict(list)
    for row in compute_day_boundary_stddevs(observations_df, [A, B]).collect():
        rows_by_day[row.competitor, row.sku, row.time_key].append(row)
    assert max(map(len, rows_by_day.values())) == max(ROLLING_STD_WINDOWS.values())
    assert (
        sum(row.n_rows for rows in rows_by_day.values() for row in rows)
        == observations_df.count()
    )
    for rows in rows_by_day.values():
        first_row = min(rows, key=lambda row: row.src_ord)
        assert_deviations(first_row, expected[first_row.src_ord])
