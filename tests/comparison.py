"""Helpers for comparing Spark results with reference results from DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.plans.definitions import build_sql_definition
from shelfcast.schemas import TABLE_SCHEMAS


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            connection.read_parquet(str(path)).create_view(table)
    return connection


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(data_dir: str | Path, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return its result."""
    return run_sql(data_dir, build_sql_definition(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        mismatch_mask = _compute_mismatch_mask(actual[field.name], expected[field.name])
        if mismatch_mask.any():
            row_index = int(mismatch_mask.argmax())
            raise AssertionError(
                f"{mismatch_mask.sum()} rows differ in {field.name}, for example\n"
                f"  actual   {actual.slice(row_index, 1).to_pylist()}\n"
                f"  expected {expected.slice(row_index, 1).to_pylist()}"
            )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _compute_mismatch_mask(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> np.ndarray:
    if not pa.types.is_floating(actual.type):
        if actual.equals(expected):
            return np.zeros(len(actual), dtype=bool)
        return np.array(
            [a != b for a, b in zip(actual.to_pylist(), expected.to_pylist())]
        )
    is_close = np.isclose(
        actual.to_numpy(), expected.to_numpy(), 1e-9, 1e-9, equal_nan=True
    )
    return ~is_close | (actual.is_null().to_numpy() != expected.is_null().to_numpy())
