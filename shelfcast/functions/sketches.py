"""Approximate aggregates whose state stays small regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence

from shelfcast.functions.values import comma_separated

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2**14 registers give distinct counts a standard error of about 0.8%.
DISTINCT_PRECISION = 14


def quantile_columns(value: str, percents: Sequence[int]) -> dict[str, str]:
    """Build ``p<percent>`` aggregates from one sketch. Each returns a value from the group."""
    quantiles = comma_separated(f"{percent / 100}d" for percent in percents)
    sketch = f"percentile_approx({value}, array({quantiles}), {QUANTILE_ACCURACY})"
    return {
        f"p{percent}": f"{sketch}[{index}]" for index, percent in enumerate(percents)
    }


def distinct_sketch(value: str) -> str:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    return f"hll_sketch_agg({value}, {DISTINCT_PRECISION})"


def distinct_estimate(sketches: str) -> str:
    """Merge a group's HyperLogLog sketches and estimate the distinct count."""
    return f"hll_sketch_estimate(hll_union_agg({sketches}))"
