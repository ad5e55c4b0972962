"""Test helpers for creating a local Spark session and input tables from inline rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfcast.schemas import TABLE_SCHEMAS, table_ddl
from shelfcast.session import build_session
from shelfcast.sources.tables import create_small_dataframe

A = "competitorA"
B = "competitorB"
CHAIN = "chain"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
}


def build_local_session() -> SparkSession:
    settings = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "3g",
        # Tests run many small plans once each, so using only the C1 JIT compiler is fastest.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("shelfcast tests", settings)


@contextmanager
def override_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def day(offset: int) -> date:
    """Return the date ``offset`` days after 1 September 2024."""
    return date(2024, 9, 1) + timedelta(offset)


def number_rows(rows: Iterable[Sequence], start: int = 1) -> list[tuple]:
    """Prepend a row number to each row, for use as ``src_ord`` or ``seq``."""
    return [(row_number, *row) for row_number, row in enumerate(rows, start)]


def make_arrow_table(table: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def frame(spark: SparkSession, table: str, rows: Iterable[Sequence] = ()) -> DataFrame:
    return create_small_dataframe(spark, rows, table_ddl(table))


def write_tables(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order, nulls first."""
    selected_df = df.select(*(columns or df.columns))
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
