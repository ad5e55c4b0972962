"""Features comparing a seller's price with competitor prices, which are keyed by column label."""

from __future__ import annotations

from collections.abc import Mapping

from shelfcast.functions.values import flag, is_finite, comma_separated, nan_to_null

# Sentinel that replaces a missing competitor price in comparisons.
MISSING_RIVAL_PRICE = "1e12"


def price_gap(own_price: str, other_price: str) -> str:
    """Return ``own_price - other_price``, treating a null ``other_price`` as 0. NaN becomes null."""
    return nan_to_null(f"{own_price} - coalesce({other_price}, 0d)")


def price_columns(own_price: str, label: str, price: str) -> dict[str, str]:
    """Return a competitor's price, the price gap and a missing-price flag."""
    return {
        f"pvp_was_{label}": price,
        f"delta_price_{label}": price_gap(own_price, price),
        f"{label}_price_missing": flag(f"{price} is null"),
    }


def lag_columns(
    own_price: str, label: str, lagged: Mapping[int, str]
) -> dict[str, str]:
    """Return a competitor's lagged prices (0 if missing) and the price gap for each lag."""
    return {
        **{
            f"lag{lag}_price_{label}": f"coalesce({expr}, 0d)"
            for lag, expr in lagged.items()
        },
        **{
            f"delta_{label}_lag{lag}": price_gap(own_price, expr)
            for lag, expr in lagged.items()
        },
    }


def bound_columns(prices: Mapping[str, str]) -> dict[str, str]:
    """Return the minimum and maximum competitor price."""
    filled_prices = (
        f"array({comma_separated(map(_fill_missing_price, prices.values()))})"
    )
    return {
        "rival_min": f"array_min({filled_prices})",
        "rival_max": f"array_max({filled_prices})",
    }


def standing_columns(own_price: str, prices: Mapping[str, str]) -> dict[str, str]:
    """Return strict price comparison flags and the seller's price rank.

    The flags treat a missing competitor price as very high, but any missing or infinite price
    ranks the seller last. A seller can therefore be cheapest and ranked last on the same day.
    """
    min_price, max_price = bound_columns(prices).values()
    n_cheaper = " + ".join(flag(f"{price} < {own_price}") for price in prices.values())
    return {
        "is_cheapest": flag(f"{own_price} < {min_price}"),
        "is_most_expensive": flag(f"{own_price} > {max_price}"),
        **{
            f"is_cheaper_than_{label}": flag(
                f"{own_price} < {_fill_missing_price(price)}"
            )
            for label, price in prices.items()
        },
        "price_rank": f"1 + if({is_finite(own_price, *prices.values())}, {n_cheaper}, {len(prices)})",
    }


def _fill_missing_price(price: str) -> str:
    return f"coalesce({price}, {MISSING_RIVAL_PRICE})"
