"""Least-squares regression of log prices on promotions, with product fixed effects.

Demeaning every variable within its product removes the per-product intercepts (Frisch-Waugh-Lovell
theorem). Spark aggregates the rows into each seller's normal equations, which are 4 by 4
regardless of the number of products.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Row

from shelfcast.functions.promotions import LEAFLET_CODES
from shelfcast.functions.values import flag, comma_separated, literal
from shelfcast.operators.frames import aggregate, project
from shelfcast.schemas import SERIES_KEY
from shelfcast.sources.tables import create_small_dataframe

REGRESSION_TERMS = {
    **{kind: flag(f"leaflet = {literal(kind)}") for kind in LEAFLET_CODES},
    "campaign": "campaign_active",
}


def fit_promotion_effects(daily_prices: DataFrame) -> DataFrame:
    """Estimate each term's effect on the log price per seller; null if the terms are collinear.

    ``daily_prices`` holds the shelf prices and campaign flags of a small number of sellers.
    """
    rows = [
        (seller.competitor, term, coefficient, seller.n_days)
        for seller in _build_normal_equations(daily_prices).collect()
        for term, coefficient in zip(REGRESSION_TERMS, _solve(seller))
    ]
    schema = "competitor string, term string, coefficient double, n_days bigint"
    return create_small_dataframe(daily_prices.sparkSession, rows, schema)


def _build_normal_equations(daily_prices: DataFrame) -> DataFrame:
    """Compute each seller's centred cross-products of the terms with each other and the log price.

    ``weighted`` holds the same cross-products weighted by each product's day count. Those between
    terms are integers, so they can be checked for collinearity without rounding error.
    """
    pairs = {
        f"{left}_{right}": (left, right)
        for left, right in product(REGRESSION_TERMS, [*REGRESSION_TERMS, "y"])
    }
    per_product = aggregate(
        project(daily_prices, *SERIES_KEY, **REGRESSION_TERMS, y="ln(pvp_was)"),
        SERIES_KEY,
        n="count(*)",
        **{
            name: f"count(*) * sum({left} * {right}) - sum({left}) * sum({right})"
            for name, (left, right) in pairs.items()
        },
    )
    return aggregate(
        per_product,
        ["competitor"],
        n_days="sum(n)",
        centred=f"array({comma_separated(f'sum({name} / n)' for name in pairs)})",
        weighted=f"array({comma_separated(f'double(sum({name}))' for name in pairs)})",
    )


def _solve(seller: Row) -> list[float | None]:
    shape = (len(REGRESSION_TERMS), len(REGRESSION_TERMS) + 1)
    if np.linalg.matrix_rank(np.reshape(seller.weighted, shape)[:, :-1]) < len(
        REGRESSION_TERMS
    ):
        return [None] * len(REGRESSION_TERMS)
    equations = np.reshape(seller.centred, shape)
    return np.linalg.solve(equations[:, :-1], equations[:, -1]).tolist()
