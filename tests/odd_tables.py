"""Edge-case rows for the sample tables. All data, including corrupted text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.operators.calls import ACTUALS_ENDPOINT, FORECAST_ENDPOINT
from shelfcast.schemas import TABLE_SCHEMAS
from tests.tables import CHAIN, A, B, make_arrow_table, day, number_rows

HOT_SKU = "hot's ${sku}"
SKUS = [
    HOT_SKU,
    "",
    " 7",
    "007",
    'a,"b"',
    "two\nlines",
    "back\\slash",
    "maçã🛒",
    "～",
    "NA",
]
DATE_KEYS = [
    20240901,
    20240904,
    20240920,
    20241015,
    20241031,
    20241101,
    20150604,
    20000229,
]
INVALID_DATE_KEYS = [20240230, 19000229, 0, -20241105, 241105, 2147483647]

_EDGE_CASE_OFFSET = 10**12


def make_edge_case_prices(seed: int, hot_rows: int, other_rows: int) -> list[tuple]:
    """Generate price rows in random order: a hot SKU skewed towards one day, plus short series."""
    rng = random.Random(seed)

    def sample_price(seller: str | None, offset: int) -> float | None:
        if 15 <= offset < 30 or offset < 2:
            return rng.choice([None] * 150 + [nan, inf, 3.3])
        if seller == B and offset < 40:
            return rng.choice([0.1, 0.1, None])
        return rng.choice(
            [None, nan, inf, -inf, 0.0, -1.0, *[1.99, 2.49, 2.99, 3.49] * 6]
        )

    rows = []
    for i in range(hot_rows + other_rows):
        is_hot = i < hot_rows
        sku = HOT_SKU if is_hot else rng.choice([*SKUS[1:], None])
        seller = rng.choice([A, B, CHAIN] * 10 + ["Chain", None])
        offset = 35 if is_hot and i % 3 == 0 else rng.choice([*range(3), *range(4, 61)])
        leaflet = rng.choice(
            [None, None, "", "themed", "weekly", "short", "Weekly", "unknown"]
        )
        price_date = None if rng.random() < 0.01 else day(offset)
        rows.append((sku, price_date, seller, sample_price(seller, offset), leaflet))
    rng.shuffle(rows)
    return number_rows(rows, start=-len(rows))


def write_with_edge_cases(sample_dir: str, output_dir: Path) -> str:
    """Write the sample tables to ``output_dir`` with the edge-case rows appended."""
    edge_case_rows = _make_edge_case_rows()
    for table in TABLE_SCHEMAS:
        edge_cases = make_arrow_table(table, edge_case_rows.get(table, ()))
        sample = pq.read_table(f"{sample_dir}/{table}.parquet").cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def _make_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    keys = [(sku, key) for sku in SKUS for key in DATE_KEYS + INVALID_DATE_KEYS]
    nullable_keys = [*keys, (None, 20241101), (HOT_SKU, None)]
    hot_key = (HOT_SKU, 20241102)

    def sample_skewed_keys(n_uniform: int, n_hot: int) -> list[tuple]:
        """Return keys in random order, with one hot key frequent enough to trigger salting."""
        return rng.sample(
            rng.choices(nullable_keys, k=n_uniform) + [hot_key] * n_hot,
            n_uniform + n_hot,
        )

    def sample_prices(count: int) -> list[float | None]:
        return rng.choices(
            [None, None, nan, inf, 0.0, -2.5, 1.25, 2.0, 3.75, 4.5], k=count
        )

    def make_call(sku: str | None, time_key: int | None) -> tuple:
        prices = [2, " 2.5 ", "1e1", "x"]
        actuals = {f"pvp_is_{name}_actual": rng.choice(prices) for name in (A, B)}
        sent_at = rng.choice(
            [None, datetime(2024, 10, 27) + timedelta(hours=rng.randrange(30))]
        )
        endpoint = rng.choice([FORECAST_ENDPOINT, ACTUALS_ENDPOINT] * 5 + [""])
        return (
            sent_at,
            endpoint,
            json.dumps({"sku": sku, "time_key": time_key, **actuals}),
        )

    calls = number_rows(
        (make_call(*key) for key in sample_skewed_keys(300, 1200)), _EDGE_CASE_OFFSET
    )
    return {
        "product_prices": make_edge_case_prices(seed=1, hot_rows=3600, other_rows=600),
        "chain_campaigns": [
            (A, day(0), day(9), "A3"),
            (A, day(0), day(9), "C1"),
            (B, day(5), day(5), "🛒"),
            (B, day(5), day(5), "～"),
            ("Chain", day(9), day(2), "C1"),
            ("nobody", date(2031, 1, 1), date(2031, 1, 2), ""),
            (None, None, None, None),
            (None, None, None, None),
        ],
        "product_structures": number_rows(
            [(HOT_SKU, None), (HOT_SKU, 101), ("", -5), ("007", 2**40), (None, 7)],
            start=-9,
        ),
        "forecast_requests": number_rows(
            sample_skewed_keys(250, 300), _EDGE_CASE_OFFSET
        ),
        "actual_prices": number_rows(
            ((*key, *sample_prices(2)) for key in sample_skewed_keys(250, 300)),
            _EDGE_CASE_OFFSET,
        ),
        "forecast_prices": [(*key, *sample_prices(4)) for key in rng.sample(keys, 70)],
        "service_calls": calls + calls[:20],
        "csv_lines": _make_edge_case_csv_lines(),
    }


def _make_edge_case_csv_lines() -> list[tuple]:
    files = {
        ("A first.csv", "prices"): [
            '"pvp_was",sku,competitor,time_key',
            f"9.5,{HOT_SKU},{A},2024-09-20",
            f"+.5e1,{HOT_SKU},{B},2024-09-04",
            f'5.,"a,""b""",{CHAIN},2024-11-05',
            f'1,"open,{A},2024-11-05',
            f'1,mid"dle,{A},2024-11-05',
            f'1,"tail"ing,{A},2024-11-05',
            f"Infinity,007,{A},2024-11-05",
            f" 1,007,{A},2024-11-05",
            f"1d,007,{A},2024-02-30",
            f"1,007,{A},2024-1-05",
            f'"NaN",null,{A},NA',
            " ",
            "",
            '"pvp_was",sku,competitor,time_key',
        ],
        ("broken header.csv", "prices"): ['sku,"time_key', "007,2024-11-05"],
        ("codes.csv", "structures"): [
            "structure_level_2",
            *"203.0 2.03e2 203.5 -7 +8 0.0 9223372036854775807 9223372036854775808 0x1F .".split(),
        ],
        ("intervals.csv", "campaigns"): [
            "end_date,start_date",
            "2024-01-01,2024-02-01",
            "x,NA",
        ],
    }
    lines = [
        (file_name, line_number, feed, text)
        for (file_name, feed), file_lines in files.items()
        for line_number, text in enumerate(file_lines, start=1)
    ]
    return [*lines, ("headless.csv", 2, "prices", f"007,2024-11-05,{A},1,")]
