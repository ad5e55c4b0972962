"""Link similar members within groups of any size without materialising all pairs.

Members are compared in tiles of bounded size. A tile tests only pairs that it has not yet
connected, and returns at most one link per member. A group that fits in a block is a single tile. A
larger group is first split into blocks, with a few probe members replicated to all of them, which
connects a large cluster of duplicates in linear time. Members outside the largest connected
component are then compared with every block of the group, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.batches import run_starts
from shelfcast.llm.staging import join_staged
from shelfcast.operators.frames import aggregate, assign, project
from shelfcast.sources.scratch import ScratchFolder

# The factory takes a batch and returns a predicate that tests which row index pairs are linked.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
PairPredicateFactory = Callable[[pa.RecordBatch], PairPredicate]

_BLOCK_PER_PROBE_LOAD = 32


@dataclass(frozen=True)
class Tiling:
    """Block size limits, which do not affect results. A tile holds at most about two blocks."""

    block_rows: int = 1024
    block_bytes: int = 16 * 2**20

    def spanning_links(
        self, members: DataFrame, compare: PairPredicateFactory, scratch: ScratchFolder
    ) -> DataFrame:
        """Return (doc_id, other) links with the same components as all linked pairs within groups.

        ``members`` must be staged and have ``group``, ``doc_id``, ``n_bytes`` and the columns that
        ``compare`` reads.
        """
        load_expr = (
            f"least(greatest(n_bytes / {self.block_bytes}, 1 / {self.block_rows}), 1)"
        )
        members = assign(members, load=load_expr)
        group_sizes = aggregate(members, ["group"], blocks="int(ceil(sum(load)))")
        large_groups = scratch.stage(group_sizes.filter("blocks > 1"))
        links = _link_tiles(_build_probe_tiles(members, large_groups), compare)
        if not large_groups.isEmpty():
            links = scratch.stage(links)
            pair_tiles = _build_block_pair_tiles(
                _mark_largest_component(members, large_groups, links, scratch), scratch
            )
            links = links.unionByName(_link_tiles(pair_tiles, compare))
        return links.select("doc_id", "other")


def _build_probe_tiles(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    df = assign(
        join_staged(members, large_groups, ["group"], "left", "doc_id"),
        blocks="nvl(blocks, 1)",
    )
    df = assign(
        df, leads=f"pmod(xxhash64(doc_id), blocks * {_BLOCK_PER_PROBE_LOAD}L) = 0"
    )
    tile_expr = (
        "explode(if(leads, sequence(0, blocks - 1), array(pmod(hash(doc_id), blocks))))"
    )
    return assign(df, tile=tile_expr, side="0", joined="false")


def _mark_largest_component(
    members: DataFrame,
    large_groups: DataFrame,
    links: DataFrame,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return large groups' members, with ``joined`` set if linked to the group's most common root."""
    links = join_staged(links, large_groups, ["group"], "left_semi", "doc_id")
    component_sizes = aggregate(links, ["group", "other"], size="count(*)")
    top_roots = scratch.stage(
        aggregate(component_sizes, ["group"], other="max_by(other, (size, other))")
    )
    connected = join_staged(links, top_roots, ["group", "other"], "left_semi", "doc_id")
    connected = project(
        connected, "group", doc_id="explode(array(doc_id, other))", joined="true"
    ).distinct()
    df = join_staged(members, large_groups, ["group"], "left_semi", "doc_id")
    return scratch.stage(
        df.join(connected, ["group", "doc_id"], "left").fillna({"joined": False})
    )


def _build_block_pair_tiles(members: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Pair each block of non-``joined`` members with itself and every other block in its group."""
    block_counts = aggregate(
        members,
        ["group"],
        loose="ceil(sum(if(joined, 0, load)))",
        tied="ceil(sum(if(joined, load, 0)))",
    )
    unresolved_groups = scratch.stage(block_counts.filter("loose > 0"))
    df = join_staged(members, unresolved_groups, ["group"], "inner", "doc_id")
    block_expr = (
        "if(joined, loose + pmod(hash(doc_id), tied), pmod(hash(doc_id), loose))"
    )
    partner_expr = "explode(sequence(0, loose + if(joined, 0, tied) - 1))"
    df = assign(df, block=block_expr, partner=partner_expr)
    return assign(
        df,
        tile="least(block, partner) * (loose + tied) + greatest(block, partner)",
        side="case when block < partner then 1 when block > partner then 2 else 0 end",
        leads="joined",
    )


def _link_tiles(df: DataFrame, compare: PairPredicateFactory) -> DataFrame:
    """Link each member to the first member of its component in a tile, sorting ``leads`` first.

    Members marked ``joined`` start in one component. Two members that are both on ``side`` 1, or
    both on ``side`` 2, are not compared.
    """
    sorted_df = df.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", df["leads"].desc(), "doc_id"
    )
    emit_links = partial(_emit_tile_links, compare=compare)
    return sorted_df.mapInArrow(emit_links, "group long, doc_id long, other long")


def _emit_tile_links(
    batches: Iterator[pa.RecordBatch], compare: PairPredicateFactory
) -> Iterator[pa.RecordBatch]:
    for batch in _iter_complete_tiles(batches):
        doc_ids = batch["doc_id"].to_numpy()
        root_ids = doc_ids[_find_roots(batch, compare(batch))]
        links = pa.record_batch(
            {"group": batch["group"], "doc_id": doc_ids, "other": root_ids}
        )
        yield links.filter(doc_ids != root_ids)


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    groups = batch["group"].to_numpy()
    tiles = batch["tile"].to_numpy()
    return np.flatnonzero(run_starts(groups) | run_starts(tiles))


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = int(_tile_starts(combined)[-1])
        pending = [combined[last_tile_start:]]
        if last_tile_start:
            yield combined[:last_tile_start]
    yield from pending


def _find_roots(batch: pa.RecordBatch, is_linked: PairPredicate) -> np.ndarray:
    """Return the index of the first row in each row's connected component.

    All tiles are processed together, comparing pairs in order of increasing row distance.
    """
    starts = _tile_starts(batch)
    sizes = np.diff(starts, append=len(batch))
    tile_end = np.repeat(starts + sizes, sizes)
    side = batch["side"].to_numpy()
    left = np.arange(len(batch))
    roots = np.where(
        batch["joined"].to_numpy(zero_copy_only=False), np.repeat(starts, sizes), left
    )
    for distance in range(1, sizes.max()):
        left = left[left + distance < tile_end[left]]
        right = left + distance
        candidates = left[
            (roots[left] != roots[right]) & (side[left] & side[right] == 0)
        ]
        if len(candidates):
            matches = candidates[is_linked(candidates, candidates + distance)]
            roots = _union_components(roots, matches, matches + distance)
    return roots


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
