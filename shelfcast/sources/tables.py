"""Readers for input tables: files or directories named ``<table>.parquet`` in a data directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from shelfcast.schemas import TABLE_SCHEMAS, table_ddl
from shelfcast.sources.folders import HadoopPath

# Source types that are accepted and cast to each declared type.
_COMPATIBLE_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    "double": {"float"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def enforce_schema(
    df: DataFrame, table: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the declared columns of ``table`` and the numeric ``extra_columns``.

    Raises a ``SchemaError`` listing every violation if validation fails.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    expected_types = TABLE_SCHEMAS[table]
    errors = [
        f"{name} must be {dtype} but is {actual_types.get(name, 'absent')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) not in {dtype, *_COMPATIBLE_TYPES.get(dtype, ())}
    ]
    numeric_columns = {
        field.name.lower()
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    }
    errors += [
        f"{name} must be a further numeric column with a plain name"
        for name in extra_columns
        if not name.isidentifier()
        or name.lower() not in numeric_columns - expected_types.keys()
    ]
    expected_types = expected_types | dict.fromkeys(extra_columns, "double")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    if df.dtypes == list(expected_types.items()):
        return df
    return df.selectExpr(
        *(f"cast({name} as {dtype}) {name}" for name, dtype in expected_types.items())
    )


def read_table(
    spark: SparkSession, data_dir: str, table: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    return enforce_schema(
        spark.read.parquet(f"{data_dir}/{table}.parquet"), table, extra_columns
    )


def read_table_at(
    spark: SparkSession, path: str | None, data_dir: str, table: str
) -> DataFrame:
    """Read an input table from ``path`` if given, otherwise from ``data_dir``."""
    return enforce_schema(
        spark.read.parquet(str(path or f"{data_dir}/{table}.parquet")), table
    )


def read_optional_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame with its schema if it does not exist."""
    if HadoopPath(spark, data_dir).holds(f"{table}.parquet"):
        return read_table(spark, data_dir, table)
    return create_small_dataframe(spark, [], table_ddl(table))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
