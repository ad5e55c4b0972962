"""Test jobs with no exact SQL equivalent against brute force or their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from shelfcast.plans.accuracy.jobs import approx_error_quantiles
from shelfcast.plans.forecasts.jobs import recursive_forecast
from shelfcast.plans.market.jobs import (
    approx_assortment_size,
    approx_price_quantiles,
    promotion_effect_model,
)
from shelfcast.plans.requests.jobs import approx_hot_skus
from tests.comparison import connect, run_sql_definition
from tests.tables import CHAIN, A, B, day, number_rows, collect_sorted, write_tables


def month_keys(dates):
    return [date.year * 100 + date.month for date in dates]


def assert_quantiles(df, groups, count_col, percentiles):
    key_cols = df.columns[: df.columns.index(count_col)]
    rows_by_key = {tuple(row[name] for name in key_cols): row for row in df.collect()}
    assert rows_by_key.keys() == groups.groups.keys()
    for key, values in groups:
        assert rows_by_key[key][count_col] == len(values)
        for percentile in percentiles:
            estimate = rows_by_key[key][f"p{percentile}"]
            assert (values == estimate).any()
            assert (values < estimate).mean() <= percentile / 100 + 0.01
            assert (values <= estimate).mean() >= percentile / 100 - 0.01


def test_error_quantiles_are_within_one_percent_rank_error(spark, odd_dir):
    pairs = run_sql_definition(odd_dir, "ledger_pairs").to_pandas().dropna(subset="day")
    groups = pairs.assign(size=pairs.error.abs()).groupby(["competitor", "month_key"])[
        "size"
    ]
    assert_quantiles(
        approx_error_quantiles(spark, odd_dir), groups, "n_pairs", (50, 90, 95)
    )


def test_assortment_sizes_are_within_five_percent(spark, tmp_path):
    september = [
        (str(sku), day(0), A, None, "short" if sku % 4 else "") for sku in range(40_000)
    ]
    october = [(str(sku), day(30), A, 1.0, "Short") for sku in range(30_000, 50_000)]
    competitor_b_rows = [
        ("1", day(0), B, 1.0, "weekly"),
        (None, day(0), B, 1.0, "weekly"),
    ]
    data_dir = write_tables(
        tmp_path,
        product_prices=number_rows(september + october + competitor_b_rows * 3),
    )
    expected = [
        (A, 0, 60_000, 50_000, 30_000),
        (A, 202409, 40_000, 40_000, 30_000),
        (A, 202410, 20_000, 20_000, 0),
        (B, 0, 3, 1, 1),
        (B, 202409, 3, 1, 1),
    ]
    for row, exact in zip(
        collect_sorted(approx_assortment_size(spark, data_dir)), expected, strict=True
    ):
        assert row[:3] == exact[:3] and row[3:] == pytest.approx(exact[3:], rel=0.05)


def test_hot_skus_are_found_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    counts = {"third": 33_000, "": 2_000, "just in": 500, "out": 399}
    skus = [sku for sku, count in counts.items() for _ in range(count)]
    skus += [str(i) for i in range(100_000 - len(skus))] + [None] * 5_000
    np.random.default_rng(0).shuffle(skus)
    data_dir = write_tables(
        tmp_path, forecast_requests=number_rows((sku, 0) for sku in skus)
    )
    rows = approx_hot_skus(spark, data_dir).collect()
    assert {row.sku for row in rows} == counts.keys() - {"out"}
    for row in rows:
        assert (
            row.total_requests == 100_000
            and abs(row.n_requests - counts[row.sku]) <= 50
        )


def test_promotion_effects_match_regression_with_sku_fixed_effects(spark, odd_dir):
    daily_prices = run_sql_definition(odd_dir, "shelf_prices").to_pandas()
    daily_prices = daily_prices.merge(
        run_sql_definition(odd_dir, "campaign_days").to_pandas(), how="left"
    )
    fitted = {row[:2]: row for row in promotion_effect_model(spark, odd_dir).collect()}
    assert len(fitted) == 12
    for seller in (CHAIN, A, B):
        seller_prices = daily_prices[daily_prices.competitor == seller]
        terms = {
            kind: seller_prices.leaflet == kind
            for kind in ("themed", "weekly", "short")
        }
        terms["campaign"] = seller_prices.chain_campaign.notna()
        design_matrix = np.column_stack(
            [*terms.values(), pd.get_dummies(seller_prices.sku)]
        ).astype(float)
        for term, coefficient in zip(
            terms, np.linalg.lstsq(design_matrix, np.log(seller_prices.price))[0]
        ):
            assert fitted[seller, term][2:] == (
                pytest.approx(coefficient, abs=1e-9),
                len(seller_prices),
            )


def test_promotion_effects_are_null_when_terms_are_collinear(spark, tmp_path):
    leaflets = ["themed", "weekly", "short", None, None, None, None]
    prices = [
        ("1", day(offset), A, 1.0 + offset, leaflet)
        for offset, leaflet in enumerate(leaflets)
    ]
    campaigns = [(A, day(0), day(0), "C1")]
    data_dir = write_tables(
        tmp_path, product_prices=number_rows(prices), chain_campaigns=campaigns
    )
    effects_df = promotion_effect_model(spark, data_dir)
    assert (
        collect_sorted(effects_df, "competitor", "coefficient", "n_days")
        == [(A, None, 7)] * 4
    )
