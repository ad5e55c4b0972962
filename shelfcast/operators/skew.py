"""Data skew detection: find hot keys that have too many rows for one task."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.operators.frames import aggregate, assign, project

# Minimum share of rows for a key to count as hot. This bounds the number of hot keys.
_MIN_HOT_SHARE = 1e-4
# Minimum row count for a hot key: splitting a smaller one would cost more than it saves.
_MIN_HOT_ROWS = 256
# Sketches are first merged in this many groups so that no single task merges them all.
_SKETCH_GROUPS = 256
# A task needs about 200 MB to group and sort this many price rows.
ROWS_PER_TASK = 500_000


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame) -> int:
    """Return a partition count that bounds rows per task as the table grows. Triggers a count."""
    return max(get_shuffle_partitions(df), math.ceil(df.count() / ROWS_PER_TASK))


def transform_per_sku(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a per-sku ``transform``, which must group by sku and day first, with bounded task size.

    A regular sku has about one row per group, so map-side aggregation would only hold a whole
    input split in memory. Those rows are shuffled first. Hot skus do use map-side aggregation.
    """
    tasks = estimate_partition_count(df)
    regular_df, hot_df = split_hot_skus(df, tasks)
    result = transform(regular_df.repartition(tasks, "sku"))
    return result if hot_df is None else result.union(transform(hot_df))


def repartition_by_sku(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Repartition by sku, using a fixed partition count so that unions preserve partitioning."""
    return df.repartition(tasks or get_shuffle_partitions(df), "sku")


def estimate_frequent_values(
    df: DataFrame, value: str, min_share: float, error: float
) -> DataFrame:
    """Return each ``value`` whose estimated ``n_rows`` is at least ``min_share`` of ``total_rows``.

    Runs in one pass and shuffles only sketches. Estimates never undercount, and overcount by at
    most ``error`` times the total; ``error`` must be less than half of ``min_share``.
    Null values are ignored.
    """
    max_items_tracked = math.ceil(3 / error)
    values = project(df, value=value).filter("value is not null")
    sketches = aggregate(
        assign(values, lot=f"spark_partition_id() % {_SKETCH_GROUPS}"),
        ["lot"],
        sketch=f"approx_top_k_accumulate(value, {max_items_tracked})",
        n_rows="count(*)",
    )
    # Group by a constant so that an empty table yields no rows instead of an unreadable sketch.
    merged = aggregate(
        assign(sketches, lot="0"),
        ["lot"],
        sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
        total_rows="sum(n_rows)",
    )
    counts_expr = (
        f"inline(approx_top_k_estimate(sketch, {max_items_tracked})) as (value, n_rows)"
    )
    return project(merged, counts_expr, "total_rows").filter(
        f"n_rows / total_rows >= {min_share}d"
    )


def hot_values(
    df: DataFrame, value: str, tasks: int | None = None
) -> dict[str | int, float]:
    """Map each value that would fill an average shuffle partition to how many it would fill.

    Results are in descending order of frequency. There are at most 15,000 for any table size.
    """
    tasks = tasks or get_shuffle_partitions(df)
    min_share = max(1 / tasks, _MIN_HOT_SHARE)
    frequent_values = estimate_frequent_values(
        df, value, min_share, error=min_share / 3
    )
    hot_counts = frequent_values.filter(f"n_rows >= {_MIN_HOT_ROWS}").collect()
    sorted_counts = sorted(hot_counts, key=lambda row: (-row.n_rows, row.value))
    return {row.value: tasks * row.n_rows / row.total_rows for row in sorted_counts}


def split_hot_skus(
    df: DataFrame, tasks: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows with a sku into regular skus (safe to shuffle by sku) and hot skus, if any."""
    hot_skus = sorted(hot_values(df, "sku", tasks))
    if not hot_skus:
        return df, None
    is_hot = col("sku").isin(hot_skus)
    return df.filter(~is_hot), df.filter(is_hot)
