"""Order-dependent operations on groups that are too large for one task.

Each group is split into blocks of consecutive rows. Blocks are processed independently and get
the state of preceding blocks from a summary with one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.values import comma_separated
from shelfcast.functions.windows import OrderedWindow
from shelfcast.operators.frames import aggregate, assign, project
from shelfcast.operators.joins import fits_broadcast, lookup_join
from shelfcast.operators.skew import split_hot_skus, get_shuffle_partitions
from shelfcast.schemas import SERIES_KEY, SERIES_ORDER
from shelfcast.sources.scratch import checkpoint

BLOCK_KEY = [*SERIES_KEY, "block"]
SERIES_ROW_WINDOW = OrderedWindow(SERIES_KEY, SERIES_ORDER)
SERIES_BLOCK_WINDOW = OrderedWindow(SERIES_KEY, ["block"])

# Part file numbers have five digits, so filename order matches row order only up to this limit.
_MAX_BLOCKS = 100_000


def range_partition_into_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows into balanced partitions; add ``block`` and a ``row_id`` consecutive within it.

    Spark samples range boundaries randomly, so the result is checkpointed: all downstream uses
    and task retries must see the same blocks.
    """
    partitioned = df.repartitionByRange(
        min(get_shuffle_partitions(df), _MAX_BLOCKS), *order_by
    )
    sorted_df = partitioned.sortWithinPartitions(*order_by)
    return checkpoint(
        assign(
            sorted_df,
            block="spark_partition_id()",
            row_id="monotonically_increasing_id()",
        )
    )


def repartition_by_block(df: DataFrame) -> DataFrame:
    """Put each block in its own partition; hash partitioning would cause collisions."""
    return df.repartitionById(get_shuffle_partitions(df), "block")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Sort by ``order_by``, which must be unique, and add consecutive global row numbers."""
    blocks = range_partition_into_blocks(df, order_by)
    block_stats = aggregate(
        blocks, ["block"], first_id="min(row_id)", n_rows="count(*)"
    ).collect()
    offsets = [0] * (max((stats.block for stats in block_stats), default=0) + 1)
    for block, first_id, n_rows in sorted(block_stats):
        offsets[block] = start - first_id
        start += n_rows
    row_number_expr = f"row_id + array({comma_separated(map(str, offsets))})[block]"
    return project(blocks, *df.columns, **{output_col: row_number_expr})


def with_series_position(observations: DataFrame) -> DataFrame:
    """Add a 1-based ``series_position`` per seller and sku, ordered by day and then file order."""
    regular_df, hot_df = split_hot_skus(observations)
    numbered = assign(
        regular_df, series_position=f"bigint(row_number() {SERIES_ROW_WINDOW.over})"
    )
    if hot_df is None:
        return numbered
    blocks = range_partition_into_blocks(hot_df, [*SERIES_KEY, *SERIES_ORDER])
    hot_numbered = with_position_in_group(
        blocks, SERIES_BLOCK_WINDOW, "series_position"
    )
    return numbered.union(project(hot_numbered, *numbered.columns))


def with_position_in_group(
    df: DataFrame, block_window: OrderedWindow, output_col: str
) -> DataFrame:
    """Number each group's rows from 1, given a stable ``row_id`` consecutive within each block.

    Only one row per block is shuffled, provided the offsets are small enough to broadcast.
    """
    join_key = [*block_window.key, *block_window.order]
    offset_expr = f"coalesce(sum(count(*)) {block_window.before}, 0) + 1 - min(row_id)"
    offsets = aggregate(df, join_key, shift=offset_expr)
    joined = lookup_join(df, offsets, join_key, small=fits_broadcast(offsets))
    return assign(joined, **{output_col: "row_id + shift"})


def get_top_skus(
    df: DataFrame, group_by: Sequence[str], score: str, rank_col: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` highest-scoring skus in each group, with their rank in ``rank_col``.

    Scores are rounded to six decimals and ties go to the smaller sku, so floating-point summation
    order cannot change the ranking. Spark also applies the limit before the shuffle.
    """
    rank_window = OrderedWindow(group_by, [f"round({score}, 6) desc", "sku"])
    return assign(df, **{rank_col: f"row_number() {rank_window.over}"}).filter(
        f"{rank_col} <= {top_n}"
    )
