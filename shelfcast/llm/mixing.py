"""Mix sources to target weights using Poisson resampling."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide, when

from shelfcast.llm.staging import ROW_KEY, join_staged, stage, flatten_doc
from shelfcast.operators.frames import aggregate, assign, project

# Null-safe join key: a null source matches itself and never collides with a named source.
_SOURCE_KEY = "coalesce(concat('=', source), '')"


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: str = "length(text)",
) -> DataFrame:
    """Return the total ``size``, ``target_weight`` and sampling ``rate`` of each ``source``.

    The target size of the mix is ``epochs`` times the corpus size, allocated by ``weights``.
    Unlisted sources get zero weight, and the weight of an absent or zero-size source is
    redistributed. By default, a source's weight is its size to the power ``1 / temperature``.
    ``size`` is an SQL expression per document, such as ``1`` or a token count; null counts as 0.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "temperature must be positive, epochs and weights finite and not negative"
        )
    doc_sizes = project(docs, "source", size=f"double(coalesce({size}, 0))")
    source_sizes = stage(aggregate(doc_sizes, ["source"], size="sum(size)"))
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    weight = when(col("size") > 0, weight).otherwise(0.0)
    total_size, total_weight = source_sizes.agg(F.sum("size"), F.sum(weight)).first()
    target_weight = weight / (total_weight or 1.0)
    rate = try_divide(target_weight * epochs * (total_size or 0.0), col("size"))
    return source_sizes.withColumns(
        {"target_weight": target_weight, "rate": coalesce(rate, lit(0.0))}
    )


def mix_sources(docs: DataFrame, rates: DataFrame, *, seed: int = 0) -> DataFrame:
    """Replicate each document by a Poisson-distributed count whose mean is its source's ``rate``.

    Adds ``rate``, ``n_copies``, ``copy_no`` (one-based) and ``shuffle_key``, a uniform value in
    [0, 1) that orders the result across and within partitions. Both random values are derived from
    hashes of the seed, id and text, so task retries and reruns give the same rows in the same order.

    Null is treated as a separate source, and sources without a rate are dropped. Null ids and null,
    empty or very long texts are sampled normally; duplicate rows get the same count. Empty input
    gives empty output.
    """
    keyed_docs = project(docs, doc="struct(*)", source_key=_SOURCE_KEY, row_key=ROW_KEY)
    keyed_rates = project(rates, "rate", source_key=_SOURCE_KEY).filter("rate > 0")
    keyed_docs = join_staged(
        keyed_docs, keyed_rates, ["source_key"], "inner", salt_by="row_key"
    )
    with_counts = assign(
        keyed_docs, n_copies=poisson_quantile("rate", _uniform(f"{seed}L, row_key"))
    )
    copies = assign(
        with_counts, copy_no="explode(if(n_copies > 0, sequence(1, n_copies), null))"
    )
    copies = assign(copies, shuffle_key=_uniform(f"{seed}L, row_key, copy_no"))
    mixed = flatten_doc(copies, struct("rate", "n_copies", "copy_no", "shuffle_key"))

    # The key is uniform, so equal ranges balance partitions without a global sort's sampling pass.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = (col("shuffle_key") * n_partitions).cast("int")
    return mixed.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def poisson_quantile(mean: str, uniform: str) -> str:
    """Build SQL for the smallest count at which the Poisson CDF exceeds ``uniform``.

    Probabilities are tracked in log space, since ``exp(-mean)`` underflows for large means. The sum
    is truncated where the remaining tail is far below double precision.
    """
    return f"""aggregate(
        sequence(1, int({mean} + 10 * sqrt({mean}) + 15)),
        named_struct('n', 0, 'log_mass', -double({mean}), 'rest', {uniform} - exp(-{mean})),
        (walk, step) -> if(walk.rest < 0, walk, named_struct(
            'n', step,
            'log_mass', walk.log_mass + ln({mean} / step),
            'rest', walk.rest - exp(walk.log_mass + ln({mean} / step)))),
        walk -> walk.n)"""


def _uniform(hash_inputs: str) -> str:
    return f"(shiftrightunsigned(xxhash64({hash_inputs}), 12) / {2**52}d)"


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    weight = when(lit(False), 0.0)
    for source, value in weights.items():
        weight = weight.when(col("source").eqNullSafe(source), float(value))
    return weight.otherwise(0.0)
