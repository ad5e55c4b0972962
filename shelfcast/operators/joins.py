"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from shelfcast.functions.values import all_not_null, comma_separated, is_in
from shelfcast.operators.frames import assign, project, aggregate_scalar
from shelfcast.operators.skew import hot_values

BROADCAST_BYTES = 32 * 2**20

# Number of salt buckets for each shuffle partition that a hot key would fill.
_SALT_BUCKETS_PER_PARTITION = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    *,
    small: bool | None = None,
    salt_by: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key. Null keys never match.

    ``small`` sets a join hint from the table's measured size: broadcast if true, sort-merge if
    false. Use it when the planner's size estimate is unreliable, such as after an explode.

    ``salt_by`` names a column that varies within a key and enables salting. An extra pass over
    ``df`` detects hot keys; their rows are spread across salt buckets and their lookup rows are
    replicated to each bucket.

    Adaptive query execution can split any remaining skew, but only if both sides come directly
    from a shuffle. Packing the join key in a struct forces a shuffle even if the lookup table is
    already grouped by that key.
    """
    value_cols = [name for name in lookup_df.columns if name not in key]
    lookup_df = lookup_df.filter(all_not_null(key))
    if salt_by and not small and (hot_keys := hot_values(df, _key_hash_expr(key))):
        df, lookup_df = _salt_hot_keys(df, lookup_df, key, hot_keys, salt_by)
        key = [*key, "salt"]
    key_struct = f"struct({comma_separated(key)})"
    keyed_df = project(lookup_df, *value_cols, lookup_key=key_struct)
    if small is not None:
        keyed_df = keyed_df.hint("broadcast" if small else "merge")
    return df.join(keyed_df, expr(f"{key_struct} = lookup_key"), how).drop(
        "lookup_key", "salt"
    )


def fits_broadcast(df: DataFrame, copies: str = "1") -> bool:
    """Return whether ``df`` fits the broadcast threshold, counting each row ``copies`` times."""
    size_bytes = aggregate_scalar(
        df, f"sum(double(octet_length(to_json(struct(*)))) * ({copies}))"
    )
    return (size_bytes or 0) <= BROADCAST_BYTES


def filter_by_skus(
    df: DataFrame, skus_df: DataFrame, salt_by: str | None = None
) -> DataFrame:
    """Semi-join to the SKUs in ``skus_df``, by broadcast if they fit and else by a salted join."""
    distinct_skus_df = skus_df.select("sku").distinct()
    if fits_broadcast(distinct_skus_df):
        return df.join(broadcast(distinct_skus_df), "sku", "left_semi")
    return lookup_join(
        df, distinct_skus_df, ["sku"], "left_semi", small=False, salt_by=salt_by
    )


def _key_hash_expr(key: Sequence[str]) -> str:
    return f"xxhash64({comma_separated(key)})"


def _salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    hot_keys: dict[int, float],
    salt_by: str,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both sides. It is 0 for keys whose hash is not in ``hot_keys``."""
    map_entries = (
        f"{key_hash}L, {math.ceil(partitions * _SALT_BUCKETS_PER_PARTITION)}"
        for key_hash, partitions in hot_keys.items()
    )
    num_buckets = f"if({is_in(_key_hash_expr(key), hot_keys)}, map({comma_separated(map_entries)})[{_key_hash_expr(key)}], 1)"
    return (
        assign(df, salt=f"pmod(hash({salt_by}), {num_buckets})"),
        assign(lookup_df, salt=f"explode(sequence(0, {num_buckets} - 1))"),
    )
