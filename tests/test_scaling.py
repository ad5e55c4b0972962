"""Tests for the query plan properties that jobs rely on with large tables or skewed keys."""

import pyarrow.parquet as pq
import pytest

from shelfcast.models import recursion
from shelfcast.operators import joins, skew
from shelfcast.operators.categories import categorise_observations, get_first_categories
from shelfcast.operators.daily import clean_observations
from shelfcast.operators.digests import digest
from shelfcast.operators.features import (
    build_inference_features,
    build_training_features,
)
from shelfcast.operators.requests import (
    get_distinct_request_keys,
    filter_valid_requests,
)
from shelfcast.operators.skew import split_hot_skus
from shelfcast.plans.features import jobs as feature_jobs
from shelfcast.plans.features.jobs import campaign_features
from shelfcast.plans.history.jobs import (
    duplicate_price_keys,
    ordered_price_series,
    price_lags,
)
from shelfcast.plans.inputs import get_cutoff_date_literal, read_history
from shelfcast.plans.market.jobs import campaign_price_effect
from shelfcast.plans.requests.jobs import request_features
from shelfcast.schemas import SERIES_KEY
from shelfcast.sources.tables import read_table
from tests.odd_tables import HOT_SKU
from tests.tables import (
    A,
    day,
    number_rows,
    override_conf,
    collect_sorted,
    write_tables,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df, capsys):
    with override_conf(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        df.explain()
    return capsys.readouterr().out


def test_sku_is_hot_only_if_it_would_fill_a_partition(spark, sample_dir, odd_dir):
    def get_hot_rows(data_dir):
        return split_hot_skus(
            clean_observations(read_table(spark, data_dir, "product_prices"))
        )[1]

    assert get_hot_rows(sample_dir) is None
    assert set(collect_sorted(get_hot_rows(odd_dir), "sku")) == {(HOT_SKU,)}


@pytest.fixture
def skewed(spark):
    """Return skewed prices (1/3 with SKU 0, 1/6 with a null SKU) and their product hierarchy."""
    sku_expr = "case when id % 3 = 0 then 0 when id % 6 != 1 then id % 997 end"
    prices_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id src_ord", f"string({sku_expr}) sku"
    )
    structures_df = spark.range(997).selectExpr(
        "id src_ord", "string(id) sku", "id structure_level_2"
    )
    return prices_df, structures_df


def test_salting_balances_skewed_join_without_aqe(spark, skewed):
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with override_conf(spark, NO_BROADCASTS | no_aqe_conf):
        joined_df = categorise_observations(*skewed)
        joined_pdf = joined_df.selectExpr("*", "spark_partition_id() task").toPandas()
    assert sorted(joined_pdf.src_ord) == list(range(60_000))
    assert joined_pdf.structure_level_2.equals(joined_pdf.sku.astype(float))
    assert joined_pdf.task.value_counts().max() < 2 * 60_000 / 16


def test_aqe_splits_skewed_partition_in_join_with_aggregated_table(
    spark, skewed, capsys
):
    prices_df, structures_df = skewed
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with override_conf(spark, NO_BROADCASTS | low_threshold_conf):
        joined_df = joins.lookup_join(
            prices_df, get_first_categories(structures_df), ["sku"]
        )
        assert len(joined_df.collect()) == 60_000
        assert "SortMergeJoin(skew=true)" in get_query_plan(joined_df, capsys)


def test_features_shuffle_prices_once_and_avoid_python_udfs(spark, sample_dir, capsys):
    history = read_history(spark, sample_dir)
    keys_df = get_distinct_request_keys(
        filter_valid_requests(read_table(spark, sample_dir, "forecast_requests"))
    )
    with override_conf(spark, NO_BROADCASTS):
        training_plan = get_query_plan(build_training_features(history), capsys)
        inference_plan = get_query_plan(
            build_inference_features(
                history.until(get_cutoff_date_literal(history, 28)), keys_df
            ),
            capsys,
        )
    for plan in (training_plan, inference_plan):
        above_first_price_scan = plan[: plan.index("FileScan")]
        assert above_first_price_scan.count("Exchange") == 1
        assert not any(
            node in plan for node in ("Python", "Cartesian", "NestedLoop", "SinglePart")
        )
    assert "next_rolling_std" not in training_plan
    assert "LessThanOrEqual(time_key,2024-10-03)" in inference_plan


def test_digest_applies_window_group_limit_before_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(
        digest(read_table(spark, sample_dir, "product_prices"), SERIES_KEY), capsys
    )
    assert "row_number(), 30, Partial" in plan


def test_training_features_scan_prices_once_with_hot_sku(spark, odd_dir, capsys):
    plan = get_query_plan(build_training_features(read_history(spark, odd_dir)), capsys)
    assert (
        "row_number(), 30, Partial" in plan
        and plan.count("product_prices.parquet") == 1
    )


def test_open_ended_campaign_is_clipped_to_observed_date_range(spark, tmp_path, capsys):
    open_ended_campaigns = [
        (A, day(1), day(2_900_000), "C1"),
        (A, day(1), day(2_800_000), "C2"),
    ]
    prices = number_rows(
        ("1", day(offset), A, 4.0 / (1 + offset), None) for offset in (0, 1)
    )
    data_dir = write_tables(
        tmp_path / "near", chain_campaigns=open_ended_campaigns, product_prices=prices
    )
    with override_conf(spark, NO_BROADCASTS):
        features_df = campaign_features(spark, data_dir)
        effects_df = campaign_price_effect(spark, data_dir)
        assert all(
            "BroadcastHashJoin" in get_query_plan(df, capsys)
            for df in (features_df, effects_df)
        )
    assert collect_sorted(features_df, "src_ord", "campaign_type") == [(1, 0), (2, 1)]
    assert collect_sorted(effects_df, "chain_campaign", "mean_ratio") == [
        ("C1", 0.5),
        ("C2", 0.5),
    ]


def test_clipped_calendar_too_large_to_broadcast_uses_salted_join(
    spark, tmp_path, capsys
):
    prices = number_rows(
        (str(sku), day(2_900_000 * (sku == 0)), A, 1.0, None) for sku in range(400)
    )
    open_ended_campaigns = [(A, day(0), day(2_900_000), "C1")]
    data_dir = write_tables(
        tmp_path, chain_campaigns=open_ended_campaigns, product_prices=prices
    )
    for job in (campaign_features, campaign_price_effect):
        plan = get_query_plan(job(spark, data_dir), capsys)
        assert "Broadcast" not in plan and "salt#" in plan


def test_filter_by_skus_uses_salted_join_above_broadcast_threshold(
    spark, skewed, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    prices_df, structures_df = skewed
    filtered_df = joins.filter_by_skus(
        prices_df, structures_df.where("src_ord < 2"), salt_by="src_ord"
    )
    assert "salt#" in get_query_plan(filtered_df, capsys)
    assert collect_sorted(filtered_df) == collect_sorted(
        prices_df.where("sku in ('0', '1')")
    )


def test_ordered_export_is_globally_sorted_across_multiple_files(
    spark, odd_dir, tmp_path
):
    n_rows = ordered_price_series(spark, odd_dir, output=tmp_path).count()
    files = sorted((tmp_path / "ordered_prices").glob("*.parquet"))
    parts = [pq.read_table(file)["file_position"] for file in files]
    assert max(map(len, parts)) < n_rows / 2
    assert [position for part in parts for position in part.to_pylist()] == list(
        range(n_rows)
    )


@pytest.mark.parametrize(
    "job",
    [
        feature_jobs.price_position,
        feature_jobs.rival_lag_deltas,
        feature_jobs.rival_price_age,
        feature_jobs.rival_prices,
        feature_jobs.chain_competitive_features,
        feature_jobs.rival_list_features,
        duplicate_price_keys,
        price_lags,
    ],
)
def test_aggregation_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch, capsys, job
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    prices = number_rows((str(sku), day(0), A, 1.0, None) for sku in range(130))
    plan = get_query_plan(
        job(spark, write_tables(tmp_path, product_prices=prices)), capsys
    )
    first_shuffle = plan[plan.rindex("Exchange") :]
    assert (
        ", 13), REPARTITION_BY_NUM" in first_shuffle
        and "Aggregate" not in first_shuffle
    )


def test_feature_partition_count_scales_without_extra_shuffles(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    prices = number_rows((str(sku), day(0), A, 1.0, None) for sku in range(130))
    data_dir = write_tables(
        tmp_path, product_prices=prices, forecast_requests=[(1, "7", 20240902)]
    )
    history = read_history(spark, data_dir)
    keys_df = get_distinct_request_keys(
        read_table(spark, data_dir, "forecast_requests")
    )
    with override_conf(spark, NO_BROADCASTS):
        for features_df in (
            build_training_features(history),
            build_inference_features(history, keys_df),
        ):
            above_first_price_scan = get_query_plan(features_df, capsys).partition(
                "FileScan"
            )[0]
            assert above_first_price_scan.count("Exchange") == 1
            assert ", 16), REPARTITION_BY_NUM" in above_first_price_scan


def test_train_serve_skew_aggregates_features_before_unpivoting(
    spark, tmp_path, capsys
):
    prices = number_rows(("1", day(offset), A, 1.0, None) for offset in range(3))
    report_df = feature_jobs.train_serve_skew(
        spark, write_tables(tmp_path, product_prices=prices)
    )
    assert "posexplode" not in get_query_plan(report_df, capsys)
    assert collect_sorted(
        report_df.where("feature = 'day_of_month'").drop("feature")
    ) == [
        (A, 3, 2.0, 0.0, 0, None, None),
        ("competitorB", 0, None, None, 0, None, None),
    ]


def test_recursive_forecast_initial_state_skips_historical_stddevs(
    spark, tmp_path, capsys
):
    prices = number_rows(
        ("1", day(offset), A, 1.0 + offset, None) for offset in range(3)
    )
    data_dir = write_tables(
        tmp_path, product_prices=prices, forecast_requests=[(1, "1", 20240904)]
    )
    keys_df = get_distinct_request_keys(
        read_table(spark, data_dir, "forecast_requests")
    )
    state_df = recursion._build_initial_state(keys_df, read_history(spark, data_dir))
    assert "stddev" not in get_query_plan(state_df, capsys)
    assert state_df.first().recent_0 == [1.0, 2.0, 3.0]
