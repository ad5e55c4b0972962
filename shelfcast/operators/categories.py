"""Resolve one category per product from a hierarchy that may contain duplicate products."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.operators.frames import aggregate, assign
from shelfcast.operators.joins import lookup_join

CATEGORY = "structure_level_2"
# Missing categories default to 0 in features and reports.
CATEGORY_OR_ZERO = f"coalesce({CATEGORY}, 0L)"


def get_first_categories(structures: DataFrame) -> DataFrame:
    """Return the category from each SKU's first hierarchy row, even if it is null."""
    return aggregate(structures, ["sku"], **{CATEGORY: f"min_by({CATEGORY}, src_ord)"})


def categorise_observations(df: DataFrame, structures: DataFrame) -> DataFrame:
    """Add the category (null if missing) to price rows, salting the join to handle SKU skew."""
    return lookup_join(df, get_first_categories(structures), ["sku"], salt_by="src_ord")


def with_category(df: DataFrame, structures: DataFrame) -> DataFrame:
    """Add the category (0 if missing) at daily or coarser grain, preserving SKU partitioning."""
    joined_df = df.join(get_first_categories(structures), "sku", "left")
    return assign(joined_df, **{CATEGORY: CATEGORY_OR_ZERO})
