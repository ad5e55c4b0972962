"""Equivalents of ``withColumns`` and ``groupBy().agg()`` that take SQL expression strings."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, /, *kept: str, **named_exprs: str) -> DataFrame:
    """Select the ``kept`` columns or expressions, followed by the aliased ``named_exprs``."""
    return df.selectExpr(
        *kept, *(f"{expr} as `{name}`" for name, expr in named_exprs.items())
    )


def assign(df: DataFrame, /, **named_exprs: str) -> DataFrame:
    """Add or replace columns, preserving their order. Expressions resolve against the input."""
    existing_cols = {name: f"`{name}`" for name in df.columns}
    assigned_cols = {name: f"{expr} as `{name}`" for name, expr in named_exprs.items()}
    if existing_cols.keys().isdisjoint(assigned_cols):
        return df.selectExpr("*", *assigned_cols.values())
    return df.selectExpr(*{**existing_cols, **assigned_cols}.values())


def aggregate(df: DataFrame, key: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by ``key`` and compute the named aggregates."""
    return df.groupBy(*key).agg(
        *(F.expr(f"{expr} as `{name}`") for name, expr in agg_exprs.items())
    )


def aggregate_scalar(df: DataFrame, agg_expr: str) -> Any:
    """Run one aggregate over all rows and return its value."""
    return df.selectExpr(agg_expr).first()[0]
