"""Features that compare a seller's prices with its rivals' prices.

All sellers are pivoted into one row per sku and day. A single window then computes all lagged and
forward-filled prices, so there are no self-joins and duplicate rows cannot fan out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions import comparisons
from shelfcast.functions.values import (
    first_non_null,
    flag,
    literal,
    inline_structs,
    only_if,
    struct,
)
from shelfcast.functions.windows import OrderedWindow
from shelfcast.operators.daily import clean_observations
from shelfcast.operators.frames import aggregate, assign, project
from shelfcast.operators.skew import transform_per_sku
from shelfcast.sellers import Rivalries

# Price lag offsets, in observed days.
LAGS = (1, 7)

# A request-only row sorts just before the observed row for the same date, if any.
TIMELINE_WINDOW = OrderedWindow(["sku"], ["time_key", "is_observed"])

_OVERALL_RANK_COLUMNS = ("is_cheapest", "is_most_expensive", "price_rank")


class RivalFeatureBuilder:
    """Builds price comparison features for the given target sellers and their rivals.

    ``price_columns``, ``lag_columns``, ``bound_columns`` and ``standing_columns`` map feature
    names to their SQL expressions.
    """

    def __init__(self, rivalries: Rivalries) -> None:
        self.rivalries = rivalries
        self.sellers = sorted(
            set(rivalries).union(*(rivals.values() for rivals in rivalries.values()))
        )
        self.labels = list(next(iter(rivalries.values())))

        prices = {label: f"seen_{label}" for label in self.labels}
        self.price_columns: dict[str, str] = {}
        self.lag_columns: dict[str, str] = {}
        for label, price in prices.items():
            lagged = {lag: f"lag{lag}_{label}" for lag in LAGS}
            self.price_columns |= comparisons.price_columns("pvp_was", label, price)
            self.lag_columns |= comparisons.lag_columns("pvp_was", label, lagged)
        self.bound_columns = comparisons.bound_columns(prices)
        self.standing_columns = comparisons.standing_columns("pvp_was", prices)

    def column(self, seller: str, name: str) -> str:
        """Return the pivoted column name for a seller's value."""
        return f"s{self.sellers.index(seller)}_{name}"

    def compare(self, prices: DataFrame) -> DataFrame:
        """Build comparison features from raw prices, one row per target seller, sku and day."""
        return self.per_seller(self._from_prices(prices)).filter("n_rows > 0")

    def compare_by_rival(self, prices: DataFrame) -> DataFrame:
        """Like ``compare``, but with a row per rival, so sellers can have any number of rivals."""
        rival_structs = []
        for seller, rivals in self.rivalries.items():
            own_price = self.column(seller, "pvp_was")
            rival_prices = {label: self._seen_price(seller, label) for label in rivals}
            rank_exprs = comparisons.standing_columns(own_price, rival_prices)
            for label, rival in rivals.items():
                lagged = {lag: self._lagged_price(rival, lag) for lag in LAGS}
                rival_struct = struct(
                    competitor=literal(seller),
                    sku="sku",
                    time_key="time_key",
                    rival=literal(rival),
                    pvp_was=own_price,
                    rival_price=rival_prices[label],
                    delta_price=comparisons.price_gap(own_price, rival_prices[label]),
                    price_missing=flag(f"{rival_prices[label]} is null"),
                    **{
                        f"lag{lag}_price": f"coalesce({price}, 0d)"
                        for lag, price in lagged.items()
                    },
                    **{
                        f"delta_lag{lag}": comparisons.price_gap(own_price, lagged[lag])
                        for lag in LAGS
                    },
                    is_cheaper=rank_exprs[f"is_cheaper_than_{label}"],
                    **{name: rank_exprs[name] for name in _OVERALL_RANK_COLUMNS},
                    is_present=self._is_present(seller),
                )
                rival_structs.append(rival_struct)
        unpivoted = project(self._from_prices(prices), inline_structs(rival_structs))
        return unpivoted.filter("is_present").drop("is_present")

    def days(
        self, df: DataFrame, opening: Sequence[str] = (), closing: Sequence[str] = ()
    ) -> DataFrame:
        """Pivot to one row per sku and day on which any seller has an observation.

        Each seller gets ``n_rows`` (null if it has none), its first non-null ``pvp_was`` and its
        ``first_row_price``. Target sellers also get the ``opening`` columns from their first row
        and the ``closing`` columns from their last.
        """
        agg_exprs = {}
        for seller in self.sellers:
            is_seller = f"competitor = {literal(seller)}"
            order_by = only_if(is_seller, "src_ord")
            seller_exprs = {
                "n_rows": f"sum({only_if(is_seller, 'n_rows')})",
                "pvp_was": first_non_null("pvp_was", order_by),
                "first_row_price": f"min_by(first_row_price, {order_by})",
            }
            if seller in self.rivalries:
                seller_exprs |= {
                    name: f"min_by({name}, {order_by})" for name in opening
                }
                seller_exprs |= {
                    name: f"max_by({name}, {order_by})" for name in closing
                }
            agg_exprs |= {
                self.column(seller, name): expr for name, expr in seller_exprs.items()
            }
        return aggregate(df, ["sku", "time_key"], is_observed="true", **agg_exprs)

    def with_past(self, daily_df: DataFrame, **extra_exprs: str) -> DataFrame:
        """Add lagged and forward-filled prices, plus any ``extra_exprs`` over ``TIMELINE_WINDOW``.

        Lags count a rival's own observed days. A rival's price is forward-filled over the target
        seller's days, so prices from days when that seller had no row are ignored.
        """
        window_exprs = {}
        for seller, rivals in self.rivalries.items():
            for label, rival in rivals.items():
                first_price = f"coalesce({self.column(rival, 'first_row_price')}, 0d)"
                observed_price = only_if(self._is_present(rival), first_price)
                for lag in LAGS:
                    lagged = f"lag({observed_price}, {lag}) ignore nulls {TIMELINE_WINDOW.over}"
                    window_exprs[self.column(rival, f"lag{lag}")] = lagged
                price = self.column(rival, "pvp_was")
                is_seen = f"{self._is_present(seller)} and {price} is not null"
                for name, value in {
                    f"seen_{label}": price,
                    f"seen_on_{label}": "time_key",
                }.items():
                    forward_filled = f"last({only_if(is_seen, value)}, true) {TIMELINE_WINDOW.so_far}"
                    window_exprs[self.column(seller, name)] = forward_filled
        return assign(daily_df, **window_exprs, **extra_exprs)

    def per_seller(
        self, daily_df: DataFrame, seller_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Unpivot the ``with_past`` output to one row per target seller, keeping ``seller_cols``.

        Rows include all comparison features and each rival's price date, ``seen_on_<label>``.
        """
        seller_structs = []
        for seller, rivals in self.rivalries.items():
            names = [
                "n_rows",
                "pvp_was",
                *seller_cols,
                *(f"seen_on_{label}" for label in self.labels),
            ]
            fields = {name: self.column(seller, name) for name in names}
            for label in self.labels:
                fields[f"seen_{label}"] = self._seen_price(seller, label)
                for lag in LAGS:
                    fields[f"lag{lag}_{label}"] = self._lagged_price(rivals[label], lag)
            seller_structs.append(struct(competitor=literal(seller), **fields))
        return assign(
            project(daily_df, "sku", "time_key", inline_structs(seller_structs)),
            **self.price_columns,
            **self.lag_columns,
            **self.bound_columns,
            **self.standing_columns,
        )

    def _from_prices(self, prices: DataFrame) -> DataFrame:
        observations = assign(
            clean_observations(prices, self.sellers),
            first_row_price="pvp_was",
            n_rows="1L",
        )
        return transform_per_sku(observations, lambda df: self.with_past(self.days(df)))

    def _seen_price(self, seller: str, label: str) -> str:
        same_day_price = self.column(self.rivalries[seller][label], "pvp_was")
        return f"coalesce({same_day_price}, {self.column(seller, f'seen_{label}')})"

    def _lagged_price(self, rival: str, lag: int) -> str:
        return only_if(self._is_present(rival), self.column(rival, f"lag{lag}"))

    def _is_present(self, seller: str) -> str:
        return f"{self.column(seller, 'n_rows')} is not null"
