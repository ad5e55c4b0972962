"""Patience diff: find the common blocks of two sequences, anchored on items unique in both."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Block(NamedTuple):
    start: int
    other_start: int
    length: int


def find_common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[Block]:
    """Return matching blocks that appear in the same order in both sequences.

    Each anchor in the longest order-preserving chain is extended in both directions, and the gaps
    between the resulting blocks are aligned in the same way.
    """
    blocks, gaps = [], [(0, len(left), 0, len(right))]
    while gaps:
        left_lo, left_hi, right_lo, right_hi = gaps.pop()
        anchors = _longest_increasing_subsequence(
            _find_anchors(left[left_lo:left_hi], right[right_lo:right_hi])
        )
        for i, j in [(left_lo + i, right_lo + j) for i, j in anchors]:
            if i < left_lo or j < right_lo:
                continue
            while i > left_lo and j > right_lo and left[i - 1] == right[j - 1]:
                i, j = i - 1, j - 1
            gaps.append((left_lo, i, right_lo, j))
            left_lo, right_lo = i, j
            while (
                left_lo < left_hi
                and right_lo < right_hi
                and left[left_lo] == right[right_lo]
            ):
                left_lo, right_lo = left_lo + 1, right_lo + 1
            blocks.append(Block(i, j, left_lo - i))
        if anchors:
            gaps.append((left_lo, left_hi, right_lo, right_hi))
    return sorted(blocks)


def _find_anchors(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return index pairs of items unique in both sequences, falling back to first occurrences."""
    left_first = {item: i for i, item in reversed(list(enumerate(left)))}
    right_first = {item: j for j, item in reversed(list(enumerate(right)))}
    counts = Counter([*left, *right])
    shared = left_first.keys() & right_first.keys()
    unique = [item for item in shared if counts[item] == 2]
    return sorted((left_first[item], right_first[item]) for item in unique or shared)


def _longest_increasing_subsequence(
    anchors: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence whose second index also increases, using patience sorting."""
    pile_tops, predecessors = [], {}
    for anchor in anchors:
        pile = bisect_left(pile_tops, anchor[1], key=lambda top: top[1])
        predecessors[anchor] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [anchor]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
