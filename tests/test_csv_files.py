"""Tests for CSV ingestion and export. The malformed lines are synthetic."""

import csv
import math

from shelfcast.functions.text import csv_fields
from shelfcast.models.trees import Node
from shelfcast.plans.features.jobs import refresh_training_features, training_features
from shelfcast.plans.forecasts.jobs import forecast_from_files
from shelfcast.plans.ingest.jobs import load_price_files, merge_price_files
from shelfcast.sources.csv_files import read_lines
from shelfcast.sources.store import CommitLog, Table
from shelfcast.sources.tables import create_small_dataframe
from tests.comparison import assert_same_rows
from tests.tables import (
    A,
    B,
    day,
    number_rows,
    override_conf,
    collect_sorted,
    write_tables,
)

HEADER = "sku,time_key,competitor,pvp_was,leaflet"
CAMPAIGN_TREE = [
    Node("at_most", "campaign_type", left_node=1, right_node=2),
    Node("leaf", leaf_value=9.0),
    Node("leaf", leaf_value=6.0),
]


def write_csv_file(output_dir, file_name, *lines):
    output_dir.mkdir(exist_ok=True)
    (output_dir / file_name).write_text("\n".join(lines) + "\n")
    return str(output_dir)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    file_lines = [f"line {i}" if i % 7 else "" for i in range(1, 501)]
    write_csv_file(tmp_path, "a+b 100%.csv", *file_lines)
    (tmp_path / "windows.csv").write_bytes(b"one\r\ntwo")
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = read_lines(spark, tmp_path)
    expected = [("a+b 100%.csv", *line) for line in enumerate(file_lines, start=1)]
    assert collect_sorted(lines_df) == [
        *expected,
        ("windows.csv", 1, "one"),
        ("windows.csv", 2, "two"),
    ]


def test_long_quoted_fields_are_not_truncated(spark):
    remark = 'say "hi", ' * 50_000
    line = '1,"' + remark.replace('"', '""') + '",' + "," * 20_000
    fields = (
        create_small_dataframe(spark, [(line,)], "line string")
        .selectExpr(csv_fields("line"))
        .first()[0]
    )
    assert fields == ["1", remark, *[""] * 20_001]


def test_incremental_load_appends_only_new_files(spark, tmp_path):
    csv_dir = write_csv_file(
        tmp_path / "in", "1.csv", HEADER, f"007,2024-09-01,{A},2.5,", "007,oops"
    )
    load_price_files(spark, "", files=csv_dir, output=tmp_path)
    write_csv_file(tmp_path / "in", "2.csv", "pvp_was,remark,sku", '3,"x, y",8')
    load_price_files(spark, "", files=csv_dir, output=tmp_path)
    assert collect_sorted(
        Table(spark, tmp_path / "delivered_prices").read().drop("file_id")
    ) == [
        ("1.csv", 2, "007", day(0), A, 2.5, None, 0),
        ("2.csv", 2, "8", None, None, 3.0, None, 1),
    ]
    quarantine_df = Table(spark, tmp_path / "quarantined_prices").read().drop("file_id")
    assert collect_sorted(quarantine_df) == [("1.csv", 3, "007,oops", "bad_shape")]


def test_new_files_with_reused_names_are_loaded(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    for subdir, offset in [("mon", 0), ("tue", 1), ("tue", 2), ("tue", 2)]:
        csv_dir = write_csv_file(
            tmp_path / subdir, "prices.csv", HEADER, f"1,{day(offset)},{A},5,"
        )
        load_price_files(spark, data_dir, files=csv_dir, output=tmp_path)
        if offset < 2:
            refreshed_df = refresh_training_features(
                spark, data_dir, files=csv_dir, output=tmp_path
            )
    loaded_df = Table(spark, tmp_path / "delivered_prices").read()
    assert collect_sorted(loaded_df, "src_ord", "time_key") == [
        (0, day(0)),
        (1, day(1)),
        (2, day(2)),
    ]
    assert collect_sorted(refreshed_df, "time_key", "is_new") == [
        (day(0), False),
        (day(1), True),
    ]


def test_forecast_from_files_uses_all_three_feeds(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        forecast_requests=[(1, "1", 20240903)],
        model_columns=[(name, 1, "campaign_type", "int", []) for name in (A, B)],
        model_nodes=[
            (name, 1, node_id, *node)
            for name in (A, B)
            for node_id, node in enumerate(CAMPAIGN_TREE)
        ],
    )
    job_args = {
        "requests": f"{data_dir}/forecast_requests.parquet",
        "models": data_dir,
        "output": tmp_path,
    }
    prices_dir = write_csv_file(
        tmp_path / "p", "a.csv", HEADER, f"1,{day(0)},{A},3,", f"1,{day(0)},{B},4,"
    )
    structures_dir = write_csv_file(
        tmp_path / "s", "a.csv", "sku,structure_level_2", "1,7", "1,8"
    )
    feed_dirs = {"price_files": prices_dir, "structure_files": structures_dir}
    forecasts_df = forecast_from_files(spark, tmp_path, **feed_dirs, **job_args)
    assert [row[4:] for row in collect_sorted(forecasts_df)] == [
        (0, 7, 4, 0, 9),
        (0, 7, 3, 0, 9),
    ]

    lines = [
        "competitor,start_date,end_date,chain_campaign",
        f"{A},{day(1)},{day(5)},A1",
    ]
    campaigns_dir = write_csv_file(tmp_path / "c", "a.csv", *lines)
    forecasts_df = forecast_from_files(
        spark, tmp_path, campaign_files=campaigns_dir, **job_args
    )
    assert [row[4:] for row in collect_sorted(forecasts_df)] == [
        (3, 7, 4, 0, 6),
        (0, 7, 3, 0, 9),
    ]


def test_merge_fills_nulls_without_overwriting_and_is_idempotent(spark, tmp_path):
    existing_rows = [("1", day(0), A, 1.0, None), ("1", day(1), A, 2.0, "short")]
    data_dir = write_tables(
        tmp_path / "data", product_prices=number_rows(existing_rows)
    )
    late_lines = [
        f"1,2024-09-0{day_of_month},{A},9,weekly" for day_of_month in (1, 2, 3)
    ]
    csv_dir = write_csv_file(tmp_path / "in", "late.csv", HEADER, *late_lines)
    expected_values = [
        (day(0), 1.0, "weekly"),
        (day(1), 2.0, "short"),
        (day(2), 9.0, "weekly"),
    ]
    for changes in (["filled", "unchanged", "inserted"], ["unchanged"] * 3):
        merged_df = merge_price_files(spark, data_dir, files=csv_dir, output=tmp_path)
        expected = [(*row, change) for row, change in zip(expected_values, changes)]
        assert (
            collect_sorted(merged_df, "time_key", "pvp_was", "leaflet", "change")
            == expected
        )


def test_refresh_ingests_each_file_once_and_upserts_only_affected_skus(spark, tmp_path):
    existing_rows = [
        (sku, day(offset), A, 1.0 + offset, None)
        for sku in "123"
        for offset in (0, 2, 4)
    ]
    data_dir = write_tables(
        tmp_path / "data", product_prices=number_rows(existing_rows)
    )
    csv_dir = write_csv_file(
        tmp_path / "in", "b.csv", HEADER, f"1,{day(1)},{A},7,", f"2,{day(2)},{B},8,"
    )
    refresh_training_features(spark, data_dir, files=csv_dir, output=tmp_path)
    write_csv_file(
        tmp_path / "in", "a.csv", HEADER, f"1,{day(1)},{A},9,", f"1,{day(3)},{A},6,"
    )
    refreshed_df = refresh_training_features(
        spark, data_dir, files=csv_dir, output=tmp_path
    )

    late_rows = [("1", 1, A, 7.0), ("2", 2, B, 8.0), ("1", 1, A, 9.0), ("1", 3, A, 6.0)]
    all_rows = existing_rows + [
        (sku, day(offset), seller, price, None)
        for sku, offset, seller, price in late_rows
    ]
    combined_dir = write_tables(
        tmp_path / "together", product_prices=number_rows(all_rows)
    )
    assert_same_rows(
        refreshed_df.drop("is_new"), training_features(spark, combined_dir)
    )
    assert collect_sorted(refreshed_df.filter("is_new"), "sku", "time_key") == [
        ("1", day(3))
    ]
    last_upsert = CommitLog(spark, tmp_path / "current_features").current()[-1]
    assert set(collect_sorted(spark.read.parquet(last_upsert), "sku")) == {("1",)}


def test_reading_refreshed_features_does_not_shuffle_recomputed_rows(
    spark, tmp_path, capsys
):
    existing_rows = [(sku, day(0), A, 1.0, None) for sku in "12"]
    data_dir = write_tables(
        tmp_path / "data", product_prices=number_rows(existing_rows)
    )
    csv_dir = write_csv_file(
        tmp_path / "in", "a.csv", HEADER, f"1,{day(0)},{B},7,", f"3,{day(0)},{A},8,"
    )
    refreshed_df = refresh_training_features(
        spark, data_dir, files=csv_dir, output=tmp_path
    )
    refreshed_df.explain()
    assert "Exchange hashpartitioning(competitor" not in capsys.readouterr().out
    expected = [(A, "1", False), (A, "2", False), (A, "3", True), (B, "1", True)]
    assert collect_sorted(refreshed_df, "competitor", "sku", "is_new") == expected
