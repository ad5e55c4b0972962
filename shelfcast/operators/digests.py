"""Fixed-size, mergeable digests that summarize any segment of a price series.

A digest holds ``n_rows``, the ``summary`` of all finite prices (see ``functions.moments``), the
``last_priced`` row and a ``tail`` of the latest rows. This is all the state needed for rolling
standard deviations, and digests of disjoint rows can be merged in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions import moments
from shelfcast.functions.values import (
    finite_or_null,
    last_items,
    comma_separated,
    only_if,
)
from shelfcast.functions.windows import OrderedWindow
from shelfcast.operators.frames import aggregate, assign, project
from shelfcast.schemas import SERIES_KEY, SERIES_ORDER

# Rolling standard deviation columns and their window sizes, in observations.
ROLLING_STD_WINDOWS = {f"rolling_std_{size}": size for size in (7, 14, 30)}
TAIL_ROWS = max(ROLLING_STD_WINDOWS.values())


def digest(observations: DataFrame, key: Sequence[str], **extra_aggs: str) -> DataFrame:
    """Compute one digest per ``key``, plus any ``extra_aggs`` over the observations.

    Both join inputs are reduced before their shuffle: the totals by partial aggregation, and the
    tail because Spark first applies the row-number limit within each input partition.
    """
    df = assign(observations, price=finite_or_null("pvp_was"))
    row_struct = f"struct({comma_separated(SERIES_ORDER)}, price)"
    totals_df = aggregate(
        df,
        key,
        n_rows="count(*)",
        summary=moments.aggregate_moments("price"),
        last_priced=f"max({only_if('price is not null', row_struct)})",
        **extra_aggs,
    )
    recency_window = OrderedWindow(key, [f"{name} desc" for name in SERIES_ORDER])
    ranked_df = assign(df, recency=f"row_number() {recency_window.over}")
    recent_df = ranked_df.filter(f"recency <= {TAIL_ROWS}")
    tails_df = aggregate(recent_df, key, tail=f"sort_array(collect_list({row_struct}))")
    return totals_df.join(tails_df.hint("merge"), list(key))


def merge_digests(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Merge each incoming digest with the existing digest for its series, if there is one."""
    merge_exprs = {
        "n_rows": "old.n_rows + n_rows",
        "summary": moments.merge("old.summary", "summary"),
        "last_priced": "greatest(old.last_priced, last_priced)",
        "tail": last_items("sort_array(old.tail || tail)", TAIL_ROWS),
    }
    old_df = project(
        existing_df, *SERIES_KEY, old=f"struct({comma_separated(merge_exprs)})"
    )
    return project(
        incoming_df.join(old_df, SERIES_KEY, "left"),
        *SERIES_KEY,
        **{
            name: f"if(old is null, {name}, {expr})"
            for name, expr in merge_exprs.items()
        },
    )


def latest_rolling_std(recent_prices: str, summary: str, window_size: int) -> str:
    """Return SQL for the standard deviation of prices in a series' last ``window_size`` rows.

    Falls back to the standard deviation of the whole series, then to 0.
    """
    window_moments = moments.moments_from_array(last_items(recent_prices, window_size))
    window_stddev = f"transform(array({window_moments}), recent -> {moments.sample_stddev('recent')})[0]"
    return f"coalesce({window_stddev}, {moments.sample_stddev(summary)}, 0d)"


def with_current_values(digests: DataFrame) -> DataFrame:
    """Add each series' ``last_day``, ``last_price`` and latest rolling standard deviations."""
    stddev_exprs = {
        name: latest_rolling_std("tail.price", "summary", size)
        for name, size in ROLLING_STD_WINDOWS.items()
    }
    last_day = "element_at(tail, -1).time_key"
    return assign(
        digests, last_day=last_day, last_price="last_priced.price", **stddev_exprs
    )
