import json
import math

import pyarrow.parquet as pq
import pytest
from shelfcast.plans.service.jobs import (
    actuals_batch,
    apply_ledger_run,
    ledger_insert,
    parse_forecast_calls,
    replay_service_calls,
    service_responses,
)
from shelfcast.sources.store import CommitLog
from tests.service_log import DAY, write_service_tables
from tests.tables import collect_sorted, write_tables


def test_ledger_run_applies_request_before_report_with_same_seq(spark, tmp_path):
    data_dir = write_service_tables(tmp_path / "data")
    reports = [(5, "tie", DAY, 1.0, 1.0), (4, "early", DAY, 1.0, 1.0)]
    requests = [(5, "tie", DAY), (6, "early", DAY)]
    bulk_dir = write_tables(
        tmp_path / "bulk", forecast_requests=requests, actual_prices=reports
    )
    input_paths = {
        "requests": f"{bulk_dir}/forecast_requests.parquet",
        "reports": f"{bulk_dir}/actual_prices.parquet",
    }
    ledger_df = apply_ledger_run(
        spark, data_dir, tmp_path / "ledger", "monday", **input_paths, output=tmp_path
    )
    expected = [
        ("early", "monday", None),
        ("old", None, None),
        ("tie", "monday", "monday"),
    ]
    assert collect_sorted(ledger_df, "sku", "forecast_run", "actual_run") == expected
    rejected_df = spark.read.parquet(*CommitLog(spark, tmp_path / "rejected").current())
    assert collect_sorted(rejected_df, "run", "seq", "error") == [
        ("monday", 4, "not_found")
    ]


def test_rejected_calls_are_quarantined_with_payload(spark, tmp_path):
    calls_path = f"{write_service_tables(tmp_path / 'data')}/service_calls.parquet"
    parse_forecast_calls(spark, "", calls=calls_path, output=tmp_path)
    valid_df = spark.read.parquet(f"{tmp_path}/valid_requests")
    assert collect_sorted(valid_df, "seq") == [(2,), (3,), (6,), (11,)]
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_requests")
    assert collect_sorted(rejected_df) == [(8, "bad_json", '{"sku":')]
