"""Stage intermediate tables and join their results back to the documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from shelfcast.operators.joins import fits_broadcast, lookup_join
from shelfcast.sources.scratch import ScratchFolder

DOC_ID = "bigint(doc_id)"
# Surrogate key that distinguishes rows with null or duplicate ids; only identical rows share it.
ROW_KEY = f"xxhash64({DOC_ID}, text is null, text)"


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder for the lifetime of the application."""
    return ScratchFolder(df.sparkSession).stage(df)


def join_staged(
    df: DataFrame,
    staged_df: DataFrame,
    key: Sequence[str],
    how: str,
    salt_by: str | None = None,
) -> DataFrame:
    """Join to a staged table, broadcasting it if small enough and salting hot keys otherwise."""
    return lookup_join(
        df, staged_df, key, how, small=fits_broadcast(staged_df), salt_by=salt_by
    )


def join_staged_results(
    docs: DataFrame, results_df: DataFrame, how: str, **key: str
) -> DataFrame:
    """Join documents to a staged table on keys given as expressions over the documents.

    The original document columns are nested in the ``doc`` struct to avoid name collisions.
    """
    key_exprs = (f"{expr} as {name}" for name, expr in key.items())
    return join_staged(
        docs.selectExpr("struct(*) as doc", *key_exprs), results_df, list(key), how
    )


def flatten_doc(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten the ``doc`` struct, then ``struct_col``, whose fields replace same-named columns."""
    df = df.select("doc", struct_col.alias("added"))
    added_names = {name.lower() for name in df.schema["added"].dataType.names}
    doc_names = [
        name
        for name in df.schema["doc"].dataType.names
        if name.lower() not in added_names
    ]
    return df.select(*(col("doc")[name].alias(name) for name in doc_names), "added.*")


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct computed from the documents as top-level columns."""
    return flatten_doc(
        docs.select(struct("*").alias("doc"), struct_col.alias("added")), col("added")
    )
