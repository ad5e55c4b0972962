"""Test call validation against Python's JSON parser. All payloads are synthetic."""

import json
import math
import random
import re
from datetime import datetime
from decimal import Decimal

from shelfcast.operators.calls import ACTUALS_ENDPOINT, ENDPOINTS, parse_calls
from tests.tables import frame, number_rows

FIELDS = ["sku", "time_key", "pvp_is_competitorA_actual", "pvp_is_competitorB_actual"]
VALUES = [
    *"""7 -7 0 -0 1.0 1.5 1e2 true null [] {} [1] {"a":1,"a":2} NaN 1e999 01 +1 .5""".split(),
    *"20240501 20240501.0 2.0240501e7 202405010e-1 20240501.5 20240230 2147483648".split(),
    *r'''"" "true" "1.5" "-5" "5.0" "1e1" ".5" "2,5" "nan" "Infinity" "1d" "\t5" "5\n"'''.split(),
    *r'''"20240501" "020240501" "٢٠" "maçã" "🛒" "\x" "a\"b"'''.split(),
    '" 20240501 "',
    "1" * 45,
]


def expected_call(endpoint, payload):
    """Return a call's four parsed fields and error code according to the documented rules."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        body = json.loads(payload, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        body = None
    if not isinstance(body, dict):
        return (None,) * 4 + ("bad_json",)
    raw_values = [
        body.get(name)
        for name in (FIELDS if endpoint == ACTUALS_ENDPOINT else FIELDS[:2])
    ]
    if None in raw_values:
        return (None,) * 4 + ("missing_field",)
    values = [
        str(raw_values[0]) if type(raw_values[0]) in (str, int) else None,
        parse_time_key(raw_values[1]),
    ]
    values += map(parse_price, raw_values[2:])
    if None in values:
        return (None,) * 4 + ("bad_value",)
    if endpoint != ACTUALS_ENDPOINT and not is_date(values[1]):
        return (None,) * 4 + ("bad_date",)
    return (*values, None, None, None)[:5]


def parse_time_key(value):
    is_digits = type(value) is str and re.fullmatch(" *[0-9]+ *", value)
    is_integral = type(value) in (int, Decimal) and value == int(value)
    return (
        int(value)
        if (is_digits or is_integral) and -(2**31) <= int(value) < 2**31
        else None
    )


def parse_price(value):
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    is_number = (
        type(value) in (int, Decimal)
        or type(value) is str
        and re.fullmatch(pattern, value)
    )
    return float(value) if is_number and math.isfinite(float(value)) else None


def is_date(key):
    try:
        return len(str(key)) == 8 and datetime.strptime(str(key), "%Y%m%d")
    except ValueError:
        return False


def generate_payloads():
    valid_fields = dict(zip(FIELDS, ['"007"', "20240501", "9.5", '"11"']))

    def build_payload(fields):
        return (
            "{"
            + ", ".join(f'"{name}": {value}' for name, value in fields.items())
            + "}"
        )

    payload = build_payload(valid_fields)
    yield from (
        None,
        "",
        " ",
        "null",
        "5",
        '"a"',
        "{}",
        f"[{payload}]",
        payload.replace('"', "'"),
    )
    yield from (
        payload + suffix
        for suffix in (" \n", " x", "]", "}", ",{}", payload, ',{"seal":1}]')
    )
    yield from (
        payload[:-1] + suffix
        for suffix in (', "sku": 8}', ', "sku": null}', ', "seal": []}')
    )
    yield from (payload.replace("sku", "SKU"), payload.replace("sku", "sk\\u0075"))
    yield from (
        build_payload(valid_fields | {name: value})
        for name in [*FIELDS, "note"]
        for value in VALUES
    )
    rng = random.Random(3)
    for _ in range(1500):
        pos = rng.randrange(len(payload))
        yield payload[:pos] + rng.choice(["", *'{}[]",:\\ \n0.e-']) + payload[
            pos + rng.randrange(3) :
        ]


def test_call_validation_matches_strict_json_parser(spark):
    calls = number_rows(
        (None, endpoint, payload)
        for payload in generate_payloads()
        for endpoint in ENDPOINTS
    )
    parsed = {
        row.seq: row
        for row in parse_calls(frame(spark, "service_calls", calls * 2)).collect()
    }
    assert len(parsed) == len(calls)
    for seq, _, endpoint, payload in calls:
        expected = expected_call(endpoint, payload)
        assert parsed[seq][3:8] == expected, (endpoint, payload)
        assert parsed[seq].payload == (payload if expected[-1] else None)
