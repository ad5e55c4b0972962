"""Mergeable price moments for computing standard deviations.

Moments are stored as a ``struct<n, mean, m2>``: the count, the mean and the sum of squared
deviations from the mean. The state has a fixed size regardless of row count. All formulas operate
on price differences, so identical prices give a standard deviation of exactly 0.
"""

from shelfcast.functions.values import flag, only_if, struct

EMPTY_MOMENTS = struct(n="0L", mean="0d", m2="0d")


def moments_from_price(price: str) -> str:
    """Return the moments of a single price, or empty moments if it is null."""
    n = f"bigint({flag(f'{price} is not null')})"
    return struct(n=n, mean=f"coalesce({price}, 0d)", m2="0d")


def aggregate_moments(price: str) -> str:
    """Aggregate a group's non-null prices into moments."""
    has_variance = f"min({price}) < max({price})"
    return struct(
        n=f"count({price})",
        mean=f"if({has_variance}, avg({price}), coalesce(min({price}), 0d))",
        m2=f"if({has_variance}, var_pop({price}) * count({price}), 0d)",
    )


def moments_from_array(prices: str) -> str:
    """Compute the moments of an array's non-null prices."""
    return f"aggregate({prices}, {EMPTY_MOMENTS}, (so_far, item) -> {add('so_far', 'item')})"


def add(moments: str, price: str) -> str:
    """Update the moments with one price using Welford's algorithm. A null price is ignored."""
    n = f"({moments}.n + 1)"
    delta = f"({price} - {moments}.mean)"
    updated = struct(
        n=n,
        mean=f"{moments}.mean + {delta} / {n}",
        m2=f"{moments}.m2 + {moments}.n / {n} * {delta} * {delta}",
    )
    return f"if({price} is null, {moments}, {updated})"


def merge(left: str, right: str) -> str:
    """Merge the moments of two disjoint sets of prices (Chan, Golub and LeVeque)."""
    n = f"({left}.n + {right}.n)"
    delta = f"({right}.mean - {left}.mean)"
    shift = f"({right}.n / greatest({n}, 1) * {delta})"
    return struct(
        n=n,
        mean=f"{left}.mean + {shift}",
        m2=f"{left}.m2 + {right}.m2 + {left}.n * {shift} * {delta}",
    )


def window_moment_sums(moments: str, ref_price: str, window: str) -> str:
    """Compute additive moment sums over a window frame, centred on a nearby reference price."""
    n = f"{moments}.n"
    offset = f"({moments}.mean - {ref_price})"
    return struct(
        n=f"sum({n}) {window}",
        offsets=f"sum({n} * {offset}) {window}",
        squares=f"sum({moments}.m2 + {n} * {offset} * {offset}) {window}",
    )


def moments_from_sums(sums: str, ref_price: str) -> str:
    """Convert the output of ``window_moment_sums`` back to moments."""
    offset = f"try_divide({sums}.offsets, {sums}.n)"
    m2 = f"greatest({sums}.squares - {sums}.offsets * {offset}, 0d)"
    return f"if({sums}.n > 0, {struct(n=f'{sums}.n', mean=f'{ref_price} + {offset}', m2=m2)}, {EMPTY_MOMENTS})"


def sample_stddev(moments: str) -> str:
    """Return the sample standard deviation, or null for fewer than two prices."""
    return only_if(
        f"{moments}.n > 1", f"sqrt(try_divide({moments}.m2, {moments}.n - 1))"
    )
