"""Aggregate raw price observations to one row per seller, SKU and day.

Partial aggregation runs before the shuffle, and each resulting series has at most one row per
calendar day. Windows over daily rows are therefore safe however often a product was observed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.values import (
    all_not_null,
    first_non_null,
    is_finite,
    comma_separated,
    literal,
    is_in,
    only_if,
    nan_to_null,
)
from shelfcast.functions.windows import OrderedWindow
from shelfcast.operators.frames import aggregate, assign, project, aggregate_scalar
from shelfcast.schemas import DAY_KEY, SERIES_KEY

SERIES_WINDOW = OrderedWindow(SERIES_KEY, ["time_key"])
DAILY_KEY = ["competitor", "sku", "time_key"]
DAILY_VALUES = ["pvp_was", "leaflet"]


def clean_observations(
    prices: DataFrame, sellers: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with null keys, convert NaN prices to null and optionally filter to ``sellers``."""
    if sellers is not None:
        prices = prices.filter(is_in("competitor", sellers))
    return assign(prices.filter(all_not_null(DAY_KEY)), pvp_was=nan_to_null("pvp_was"))


def get_last_observed_day(prices: DataFrame) -> str:
    """Return the latest date as a SQL literal, which allows predicate pushdown."""
    max_date = aggregate_scalar(prices, "string(max(time_key))")
    return "date(null)" if max_date is None else f"date({literal(max_date)})"


def aggregate_daily(df: DataFrame, order: str = "src_ord") -> DataFrame:
    """Aggregate observations to one row per seller, SKU and day.

    ``pvp_was`` and ``leaflet`` are each the day's first non-null value, so they can come from
    different rows. ``first_row_price`` is the first row's price, even if it is null.
    """
    return aggregate(
        df,
        DAILY_KEY,
        **{name: first_non_null(name, order) for name in DAILY_VALUES},
        first_row_price=f"min_by(pvp_was, {order})",
        n_rows="count(*)",
    )


def merge_daily(incoming_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    """Merge possibly out-of-order observations into a previous result of this function.

    Each daily value records the position of its source row in ``<name>_ord``.
    """
    ordinal_exprs = {
        f"{name}_ord": only_if(f"{name} is not null", "src_ord")
        for name in DAILY_VALUES
    }
    partials_df = project(
        incoming_df, *DAILY_KEY, *DAILY_VALUES, **ordinal_exprs, n_rows="1L"
    )
    return aggregate(
        partials_df if existing_df is None else partials_df.unionByName(existing_df),
        DAILY_KEY,
        **{
            name: f"min_by({name}, {ordinal_col})"
            for name, ordinal_col in zip(DAILY_VALUES, ordinal_exprs)
        },
        **{ordinal_col: f"min({ordinal_col})" for ordinal_col in ordinal_exprs},
        n_rows="sum(n_rows)",
    )


def compute_daily_upserts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the daily rows to upsert, with the change type in ``change``.

    Incoming rows add days (``inserted``) and fill nulls (``filled``) but never overwrite a value.
    """
    values_struct = f"struct({comma_separated(DAILY_VALUES)})"
    joined_df = incoming_df.join(
        project(existing_df, *DAILY_KEY, old=values_struct), DAILY_KEY, "left"
    )
    merged_df = assign(
        joined_df, **{name: f"coalesce(old.{name}, {name})" for name in DAILY_VALUES}
    )
    changed_df = merged_df.filter(f"old is distinct from {values_struct}")
    return project(
        changed_df,
        *DAILY_KEY,
        *DAILY_VALUES,
        change="if(old is null, 'inserted', 'filled')",
    )


def shelf_prices(prices: DataFrame, sellers: Sequence[str] | None = None) -> DataFrame:
    """Return each day's first finite, positive price and the leaflet from the same row."""
    agg_exprs = {name: f"min_by({name}, src_ord)" for name in DAILY_VALUES}
    return aggregate(_filter_valid_prices(prices, sellers), DAY_KEY, **agg_exprs)


def pivot_shelf_prices(
    prices: DataFrame, seller_columns: Mapping[str, str]
) -> DataFrame:
    """Pivot shelf prices (see ``shelf_prices``) to one row per SKU and day.

    ``seller_columns`` maps each seller to its output column.
    """
    agg_exprs = {
        column: f"min_by(pvp_was, {only_if(f'competitor = {literal(seller)}', 'src_ord')})"
        for seller, column in seller_columns.items()
    }
    return aggregate(
        _filter_valid_prices(prices, list(seller_columns)),
        ["sku", "time_key"],
        **agg_exprs,
    )


def _filter_valid_prices(prices: DataFrame, sellers: Sequence[str] | None) -> DataFrame:
    return clean_observations(
        prices.filter(f"pvp_was > 0 and {is_finite('pvp_was')}"), sellers
    )
