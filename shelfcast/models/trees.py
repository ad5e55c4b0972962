"""Tree ensemble representation and vectorized batch inference.

Stored and newly trained models share this format, so every scoring job can serve either.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Training table columns that a model may list but never receives as input.
NON_FEATURES = ("pvp_was", "time_key", "sku", "competitor")

# Up to this many nodes, testing all rows at every node is cheaper than gathering at every level.
_SMALL_TREE_NODES = 63


class ModelError(ValueError):
    """Raised when a model is missing, is malformed or requires an unavailable input."""


class ModelColumn(NamedTuple):
    """A training column. ``categories`` lists the allowed values of a ``category`` column."""

    feature: str
    dtype: str
    categories: tuple[int, ...] = ()


class Node(NamedTuple):
    """A ``leaf``, or a numeric (``at_most``) or categorical (``in_set``) split; matches go left."""

    node_kind: str
    feature: str = ""
    threshold: float = 0.0
    categories: tuple[int, ...] = ()
    null_left: bool = False
    left_node: int = -1
    right_node: int = -1
    leaf_value: float = 0.0


Tree = Mapping[int, Node]
Batch = Mapping[str, np.ndarray]


class TreeModel(NamedTuple):
    """An additive tree ensemble with ordered columns and trees keyed by boosting round."""

    columns: tuple[ModelColumn, ...]
    trees: Mapping[int, Tree]

    @property
    def inputs(self) -> list[ModelColumn]:
        return [column for column in self.columns if column.feature not in NON_FEATURES]

    @property
    def rounds(self) -> list[int]:
        return sorted(self.trees)

    def rounds_using(self, feature: str) -> list[int]:
        """Return the boosting rounds whose tree splits on ``feature``."""
        split_features = {
            n: {node.feature for node in tree.values()}
            for n, tree in self.trees.items()
        }
        return [
            round_num
            for round_num in self.rounds
            if feature in split_features[round_num]
        ]

    def up_to(self, last_round: int) -> TreeModel:
        """Return the model truncated after ``last_round``."""
        return TreeModel(
            self.columns, {n: t for n, t in self.trees.items() if n <= last_round}
        )

    def check(self) -> None:
        """Raise ``ModelError`` unless every path of every tree ends in a finite leaf."""
        features = {column.feature for column in self.columns}
        for round_num, tree in self.trees.items():
            unvisited, stack = dict(tree), [0]
            while stack:
                node = unvisited.pop(stack.pop(), None)
                if node is None:
                    raise ModelError(
                        f"tree {round_num} lacks a node or reaches one twice"
                    )
                if node.node_kind in ("at_most", "in_set") and node.feature in features:
                    stack += [node.left_node, node.right_node]
                elif node.node_kind != "leaf" or not np.isfinite(node.leaf_value):
                    raise ModelError(f"tree {round_num} has an invalid node: {node}")

    def unpack(self, vectors: pa.Array) -> Batch:
        """Convert Arrow feature vectors to one NumPy array per column, with nulls as NaN."""
        flat = vectors.flatten().to_numpy(zero_copy_only=False)
        feature_arrays = np.ascontiguousarray(
            flat.reshape(len(vectors), len(self.inputs)).T
        )
        placeholders = dict.fromkeys(NON_FEATURES, np.full(len(vectors), np.nan))
        return placeholders | {
            column.feature: array for column, array in zip(self.inputs, feature_arrays)
        }

    def predict(
        self, batch: Batch, size: int, rounds: Iterable[int] | None = None
    ) -> np.ndarray:
        """Predict ``size`` rows by summing their leaf values over ``rounds`` (default: all)."""
        return sum(self.leaf_values(batch, size, rounds), np.zeros(size))

    def leaf_values(
        self, batch: Batch, size: int, rounds: Iterable[int] | None = None
    ) -> Iterator[np.ndarray]:
        """Yield an array of per-row leaf values for each boosting round."""
        values = np.concatenate([np.zeros(size), *batch.values()])
        starts = {name: index * size for index, name in enumerate(["", *batch])}
        for round_num in self.rounds if rounds is None else rounds:
            evaluate = (
                _evaluate_tree
                if len(self.trees[round_num]) <= _SMALL_TREE_NODES
                else _descend
            )
            yield evaluate(self.trees[round_num], values, starts, size)


def _evaluate_tree(
    tree: Tree, values: np.ndarray, starts: Mapping[str, int], size: int
) -> np.ndarray:
    """Evaluate a tree node by node, testing a full column and passing each child a row mask."""
    leaves = []
    leaf_indices = np.zeros(size, np.uint8)
    queue = [(tree[0], np.ones(size, bool))]
    for node, mask in queue:
        if node.node_kind == "leaf":
            leaf_indices += mask.view(np.uint8) * len(leaves)
            leaves.append(node.leaf_value)
            continue
        inputs = values[starts.get(node.feature, 0) :][:size]
        if node.node_kind == "in_set":
            left_mask = mask.copy()
            left_mask[mask] = np.isin(inputs[mask], node.categories)
        else:
            left_mask = mask & (inputs <= node.threshold)
        if node.null_left:
            left_mask |= mask & np.isnan(inputs)
        queue += [
            (tree[node.left_node], left_mask),
            (tree[node.right_node], mask ^ left_mask),
        ]
    return np.take(leaves, leaf_indices)


def _descend(
    tree: Tree, values: np.ndarray, starts: Mapping[str, int], size: int
) -> np.ndarray:
    """Evaluate a tree level by level, with one gather per level regardless of its node count."""
    level, row_indices = [tree[0]], np.arange(size)
    node_indices = np.zeros_like(row_indices)
    while any(node.node_kind != "leaf" for node in level):
        feature_offsets = [starts.get(node.feature, 0) for node in level]
        inputs = values.take(np.take(feature_offsets, node_indices) + row_indices)
        left_mask = inputs <= np.take([node.threshold for node in level], node_indices)
        for index, node in enumerate(level):
            if node.node_kind == "in_set":
                node_rows = np.flatnonzero(node_indices == index)
                left_mask[node_rows] = np.isin(inputs[node_rows], node.categories)
        if any(null_left_flags := [node.null_left for node in level]):
            left_mask |= np.isnan(inputs) & np.take(null_left_flags, node_indices)

        # Carry leaves to the next level unchanged so their rows need no special handling.
        next_level, child_indices = [], []
        for node in level:
            is_leaf = node.node_kind == "leaf"
            child_indices += [len(next_level), len(next_level) + (not is_leaf)]
            next_level += (
                [node] if is_leaf else [tree[node.right_node], tree[node.left_node]]
            )
        level, node_indices = next_level, np.take(
            child_indices, 2 * node_indices + left_mask
        )
    return np.take([node.leaf_value for node in level], node_indices)
