"""Minimal service test data: one stored key, two single-leaf models and a synthetic call log."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

from shelfcast.operators.calls import ACTUALS_ENDPOINT, FORECAST_ENDPOINT
from tests.tables import A, B, number_rows, write_tables

DAY = 20240501
SENT_AT = datetime(2024, 4, 30, 23, 59)


def make_forecast_call(sku: str) -> tuple:
    return SENT_AT, FORECAST_ENDPOINT, json.dumps({"sku": sku, "time_key": DAY})


def make_actuals_call(sku: str, price: float) -> tuple:
    actuals = {f"pvp_is_{A}_actual": price, f"pvp_is_{B}_actual": price + 1}
    return (
        SENT_AT,
        ACTUALS_ENDPOINT,
        json.dumps({"sku": sku, "time_key": DAY, **actuals}),
    )


CALLS = number_rows(
    [
        make_actuals_call("new", 9.0),
        make_forecast_call("new"),
        make_forecast_call("new"),
        make_actuals_call("new", 9.5),
        make_actuals_call("new", 9.75),
        make_forecast_call("old"),
        make_actuals_call("old", 3.0),
        (SENT_AT, FORECAST_ENDPOINT, '{"sku":'),
        make_actuals_call("unasked", 1.0),
        make_actuals_call("early", 1.0),
        make_forecast_call("early"),
    ]
)
EXPECTED_LEDGER = [
    ("early", DAY, 10.0, 11.0, None, None, 11, None),
    ("new", DAY, 10.0, 11.0, 9.75, 10.75, 2, 5),
    ("old", DAY, 1.0, None, 3.0, 4.0, None, 7),
]
EXPECTED_REJECTIONS = [
    (1, "not_found"),
    (8, "bad_json"),
    (9, "not_found"),
    (10, "not_found"),
]


def write_service_tables(output_dir: Path) -> str:
    leaf_values = {A: 10.0, B: 11.0}
    return write_tables(
        output_dir,
        service_calls=CALLS + CALLS[:2],
        forecast_prices=[("old", DAY, 1.0, None, None, None)],
        model_columns=[(name, 1, "month", "int", []) for name in leaf_values],
        model_nodes=[
            (name, 1, 0, "leaf", "", 0.0, [], False, -1, -1, leaf_values[name])
            for name in leaf_values
        ],
    )
