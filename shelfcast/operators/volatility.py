"""Rolling standard deviations of prices.

``rolling_std_<w>`` is the sample standard deviation of the finite prices in a series' last w rows.
Windows count rows, not days, including duplicates and missing prices. With fewer than two prices,
it falls back to the expanding window, then the full series (including later rows), then 0.

A regular sku needs a single window. For a hot sku, no task processes the full series: each gets
the rows its rolling windows cover, and the two fallbacks, ``so_far_std`` and ``series_std``, come
from mergeable summaries of the remaining rows. Both paths give the same results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions import moments
from shelfcast.functions.promotions import leaflet_code
from shelfcast.functions.values import (
    finite_or_null,
    first_non_null,
    last_items,
    is_in,
    only_if,
    struct,
    nan_to_null,
)
from shelfcast.functions.windows import OrderedWindow
from shelfcast.operators.daily import SERIES_WINDOW, aggregate_daily
from shelfcast.operators.digests import ROLLING_STD_WINDOWS, TAIL_ROWS, digest
from shelfcast.operators.frames import assign, project
from shelfcast.operators.ordering import (
    BLOCK_KEY,
    SERIES_BLOCK_WINDOW,
    SERIES_ROW_WINDOW,
    repartition_by_block,
    range_partition_into_blocks,
)
from shelfcast.operators.skew import repartition_by_sku, split_hot_skus
from shelfcast.schemas import DAY_KEY, SERIES_KEY, SERIES_ORDER
from shelfcast.sources.scratch import ScratchFolder

# Maps each rolling stddev to the column holding its value for a next row that has no price.
NEXT_DEVIATIONS = {name: f"next_{name}" for name in ROLLING_STD_WINDOWS}


def compute_rolling_stddevs(observations: DataFrame) -> DataFrame:
    """Compute rolling stddevs for every observation. Hot series are split into blocks."""
    columns = ["src_ord", "competitor", "sku", "time_key", *ROLLING_STD_WINDOWS]
    regular_df, hot_df = split_hot_skus(
        project(observations, *DAY_KEY, "src_ord", "pvp_was")
    )
    regular_df = _as_complete_series(repartition_by_sku(regular_df))
    regular_stddevs = project(
        _with_rolling_stddevs(regular_df, SERIES_ROW_WINDOW), *columns
    )
    if hot_df is None:
        return regular_stddevs
    block_window = OrderedWindow(BLOCK_KEY, ["side", *SERIES_ORDER])
    blocks = repartition_by_block(
        _with_block_context(
            range_partition_into_blocks(hot_df, [*SERIES_KEY, *SERIES_ORDER])
        )
    )
    blocks = assign(
        _with_merged_summaries(
            blocks, block_window, so_far=block_window.so_far, whole=block_window.whole
        ),
        so_far_std=moments.sample_stddev("so_far"),
        series_std=moments.sample_stddev("whole"),
    )
    hot_stddevs = _with_rolling_stddevs(blocks, block_window).filter("side = 0")
    return regular_stddevs.union(project(hot_stddevs, *columns))


def compute_day_boundary_stddevs(
    observations: DataFrame, sellers: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Compute stddevs for ``sellers`` at each day's first and last row, partitioned by sku.

    Daily features read only these values, so each day of a hot sku is reduced to its first row and
    the rows that later days' windows cover. Regular skus need one scan and one shuffle.
    A day's first row holds its ``first_row_price`` and ``leaflet`` code, its first non-null
    ``pvp_was`` is the daily price, and its ``n_rows`` values sum to the observation count.
    Other sellers' days are kept, each as its own window partition, which adds little cost.
    """
    df = project(
        observations, *DAY_KEY, "src_ord", "pvp_was", leaflet=leaflet_code("leaflet")
    )
    regular_df, hot_df = split_hot_skus(df, tasks)
    df = _as_complete_series(assign(regular_df, first_row_price="pvp_was", n_rows="1L"))
    is_target_seller = is_in("competitor", sellers)
    if hot_df is not None:
        hot_df = ScratchFolder(hot_df.sparkSession).stage(hot_df)
        other_sellers_daily = assign(
            aggregate_daily(hot_df.filter(f"not {is_target_seller}")), src_ord="0L"
        )
        df = df.unionByName(_get_day_boundary_rows(hot_df.filter(is_target_seller)))
        df = df.unionByName(other_sellers_daily, allowMissingColumns=True)
    df = assign(
        repartition_by_sku(df, tasks),
        lone_day=only_if(f"not {is_target_seller}", "time_key"),
    )
    return _with_rolling_stddevs(
        df, OrderedWindow([*SERIES_KEY, "lone_day"], SERIES_ORDER)
    )


def _with_rolling_stddevs(df: DataFrame, window: OrderedWindow) -> DataFrame:
    """Add the ``ROLLING_STD_WINDOWS`` and ``NEXT_DEVIATIONS`` columns and fill ``series_std``."""

    def stddev_expr(over: str) -> str:
        return nan_to_null(f"stddev_samp(price) {over}")

    window_sizes = {
        **ROLLING_STD_WINDOWS,
        **{
            NEXT_DEVIATIONS[name]: size - 1
            for name, size in ROLLING_STD_WINDOWS.items()
        },
    }
    stddevs = assign(
        df,
        so_far_std=f"coalesce({nan_to_null('so_far_std')}, {stddev_expr(window.so_far)})",
        series_std=f"coalesce({nan_to_null('series_std')}, {stddev_expr(window.whole)}, 0d)",
        **{name: stddev_expr(window.last(size)) for name, size in window_sizes.items()},
    )
    fallback_exprs = {
        name: f"coalesce({name}, so_far_std, series_std)" for name in window_sizes
    }
    return assign(stddevs, **fallback_exprs)


def _as_complete_series(observations: DataFrame) -> DataFrame:
    """Add ``price`` and null fallback columns; for a complete series the window computes them."""
    null_double = "double(null)"
    return assign(
        observations,
        price=finite_or_null("pvp_was"),
        so_far_std=null_double,
        series_std=null_double,
    )


def _get_day_boundary_rows(observations: DataFrame) -> DataFrame:
    """Return each day's first and trailing rows, with fallbacks as of the day's start and end."""
    daily_df = digest(
        observations,
        DAY_KEY,
        first_ord="min(src_ord)",
        pvp_was=first_non_null("pvp_was", "src_ord"),
        first_row_price="min_by(pvp_was, src_ord)",
        leaflet="min_by(leaflet, src_ord)",
    )
    first_price = finite_or_null("first_row_price")
    daily_df = assign(
        _with_merged_summaries(
            daily_df,
            SERIES_WINDOW,
            earlier=SERIES_WINDOW.before,
            whole=SERIES_WINDOW.whole,
        ),
        opening=moments.add("earlier", first_price),
        closing=moments.merge("earlier", "summary"),
    )
    # The oldest tail entry is either the day's first row or outside every later day's window,
    # so it is safe to replace it with the first row.
    return project(
        project(daily_df, "*", "posexplode(tail) as (place, entry)"),
        *DAY_KEY,
        "pvp_was",
        "first_row_price",
        "leaflet",
        src_ord="if(place = 0, first_ord, entry.src_ord)",
        price=f"if(place = 0, {first_price}, entry.price)",
        n_rows="if(place = 0, n_rows, 0L)",
        so_far_std=f"if(place = 0, {moments.sample_stddev('opening')}, {moments.sample_stddev('closing')})",
        series_std=moments.sample_stddev("whole"),
    )


def _with_block_context(blocks: DataFrame) -> DataFrame:
    """Return each block's rows (``side`` 0) plus context rows for the rest of its series.

    Side -2 summarises all earlier blocks, side -1 copies the rows just before the block, and
    side 1 summarises all later blocks.
    """
    context_df = _with_merged_summaries(
        digest(blocks, BLOCK_KEY),
        SERIES_BLOCK_WINDOW,
        earlier=SERIES_BLOCK_WINDOW.before,
        later=SERIES_BLOCK_WINDOW.after,
    )
    lookback_frame = SERIES_BLOCK_WINDOW.frame(
        f"rows between {TAIL_ROWS} preceding and 1 preceding"
    )
    context_df = assign(
        context_df, lead_in=f"flatten(collect_list(tail) {lookback_frame})"
    )
    context_rows_expr = f"""concat(
        array({struct(side="-2", summary="earlier", entry="null")}),
        transform(
            {last_items("lead_in", TAIL_ROWS)},
            entry -> {struct(side="-1", summary=moments.EMPTY_MOMENTS, entry="entry")}
        ),
        array({struct(side="1", summary="later", entry="null")})
    )"""
    context_df = project(context_df, *BLOCK_KEY, f"inline({context_rows_expr})")
    price = finite_or_null("pvp_was")
    return assign(
        blocks, side="0", price=price, summary=moments.moments_from_price(price)
    ).unionByName(
        project(context_df, *BLOCK_KEY, "side", "summary", "entry.*"),
        allowMissingColumns=True,
    )


def _with_merged_summaries(
    df: DataFrame, window: OrderedWindow, **window_frames: str
) -> DataFrame:
    """Add one column per named window frame that merges the ``summary`` of all rows in it."""
    first_mean = (
        f"first({only_if('summary.n > 0', 'summary.mean')}, true) {window.whole}"
    )
    sum_exprs = {
        name: moments.window_moment_sums("summary", "origin", over)
        for name, over in window_frames.items()
    }
    totals = assign(assign(df, origin=first_mean), **sum_exprs)
    return assign(
        totals,
        **{name: moments.moments_from_sums(name, "origin") for name in window_frames},
    )
