"""Array-backed decision trees with vectorized evaluation over Arrow batches.

A forest can have millions of nodes, far beyond what Spark can compile as nested conditions.
This module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate limit on the number of cells in a matrix allocated for one chunk of a batch.
MAX_BATCH_CELLS = 4_000_000


class Tree(NamedTuple):
    """A decision tree stored as arrays indexed by node ID, with the root at index 0.

    ``children[n]`` is (left, right), and leaves point to themselves. A row goes left if its input
    at index ``feature`` is at most ``threshold``. ``depth`` is the number of splits on the longest
    path.
    """

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def from_links(cls, feature, threshold, left, right, value) -> Tree:
        """Build a tree from node lists in which a leaf has a negative ``left``."""
        is_leaf = np.asarray(left) < 0
        node_ids = np.arange(len(is_leaf))
        children = np.column_stack(
            [np.where(is_leaf, node_ids, left), np.where(is_leaf, node_ids, right)]
        )
        depth, level = 0, np.zeros(1, dtype=np.intp)
        while len(splits := level[~is_leaf[level]]):
            depth, level = depth + 1, children[splits].ravel()
        return cls(
            np.where(is_leaf, 0, feature).astype(np.int32),
            np.where(is_leaf, 0.0, threshold),
            children.astype(np.int32),
            np.array(value, dtype=np.float64),
            depth,
        )

    @property
    def is_leaf(self) -> np.ndarray:
        """Boolean mask of the leaf nodes."""
        return self.children[:, 0] == np.arange(len(self.value))

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf value for each input row."""
        flat_inputs = inputs.ravel()
        row_offsets = np.arange(len(inputs)) * inputs.shape[1]
        node = np.zeros(1, dtype=np.intp)
        for _ in range(self.depth):
            feature_values = flat_inputs.take(row_offsets + self.feature.take(node))
            goes_right = feature_values > self.threshold.take(node)
            node = self.children.take(2 * node + goes_right).astype(np.intp)
        return np.broadcast_to(self.value.take(node), len(inputs))

    def leaf_boxes(self) -> Iterator[tuple[float, dict[int, tuple[float, float]]]]:
        """Yield each leaf's value and the ``(low, high]`` bounds of the features on its path."""
        stack = [(0, {})]
        while stack:
            node, bounds = stack.pop()
            left, right = self.children[node]
            if left == node:
                yield self.value[node], bounds
                continue
            feature = self.feature[node]
            threshold = self.threshold[node]
            low, high = bounds.get(feature, (-math.inf, math.inf))
            stack.append((left, bounds | {feature: (low, min(high, threshold))}))
            stack.append((right, bounds | {feature: (max(low, threshold), high)}))


class LeafGame(NamedTuple):
    """Precomputed Shapley terms for one leaf.

    ``needed`` holds the feature bounds that the baseline violates, and ``others`` those it
    satisfies. ``stakes[b]`` is the weighted leaf value for a row that violates ``b`` of ``others``.
    """

    needed: list[tuple[int, float, float]]
    others: list[tuple[int, float, float]]
    stakes: np.ndarray


def sum_of_leaves(trees: tuple[Tree, ...], inputs: np.ndarray) -> np.ndarray:
    """Sum the tree predictions for each row, in tree order."""
    total = np.zeros(len(inputs))
    for tree in trees:
        total += tree.predict(inputs)
    return total


def sum_of_sparse_leaves(
    trees: tuple[Tree, ...], num_features: int, indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute ``sum_of_leaves`` for sparse rows given as ``indices`` and ``values``.

    The index ``num_features`` is padding. One small dense buffer is reused across chunks.
    """
    chunk_size = max(MAX_BATCH_CELLS // (num_features + 1), 1)
    buffer = np.zeros((min(chunk_size, len(indices)), num_features + 1))
    total = np.zeros(len(indices))
    for start in range(0, len(indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        inputs = buffer[: len(indices[chunk])]
        np.put_along_axis(inputs, indices[chunk], values[chunk], axis=1)
        total[chunk] = sum_of_leaves(trees, inputs)
        np.put_along_axis(inputs, indices[chunk], 0.0, axis=1)
    return total


def build_leaf_games(trees: tuple[Tree, ...], baseline: np.ndarray) -> list[LeafGame]:
    """Precompute the per-leaf terms for ``shapley_values``. Intended to run once per task."""
    games = []
    for leaf_value, bounds in (leaf for tree in trees for leaf in tree.leaf_boxes()):
        violated, satisfied = [], []
        for feature, (low, high) in bounds.items():
            (satisfied if low < baseline[feature] <= high else violated).append(
                (feature, low, high)
            )
        payoffs = [
            leaf_value / math.comb(len(violated) + b, b)
            for b in range(len(satisfied) + 1)
        ]
        games.append(LeafGame(violated, satisfied, np.array(payoffs)))
    return games


def shapley_values(games: list[LeafGame], inputs: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values of ``sum_of_leaves`` per row and feature, against one baseline.

    A hybrid of row and baseline reaches a leaf if it takes from the row all ``a`` features where
    the baseline is outside the leaf's bounds, and none of the ``b`` features where the row is.
    Averaged over all permutations, the former share a gain of ``1 / C(a + b, a)`` of the leaf
    value, and the latter share an equal loss. The cost is therefore linear in the number of
    leaves, with no subsets to enumerate.
    """
    columns = np.ascontiguousarray(inputs.T)
    contributions = np.zeros_like(columns)
    for baseline_violated, baseline_satisfied, payoffs in games:
        rows = np.arange(len(inputs))
        for feature, low, high in baseline_violated:
            values = columns[feature].take(rows)
            rows = rows[(low < values) & (values <= high)]
        if not len(rows):
            continue
        checks = (
            (columns[feature].take(rows), low, high)
            for feature, low, high in baseline_satisfied
        )
        violation_masks = [
            (values <= low) | (values > high) for values, low, high in checks
        ]
        num_violations = sum(violation_masks)
        payoff = payoffs.take(num_violations)
        for feature, *_ in baseline_violated:
            contributions[feature][rows] += payoff / len(baseline_violated)
        penalty = payoff / np.maximum(num_violations, 1)
        for (feature, *_), mask in zip(baseline_satisfied, violation_masks):
            contributions[feature][rows] -= penalty * mask
    return contributions.T


def arrow_to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to matrix rows. Null lists become rows of zeros."""
    values = list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    if not list_array.null_count:
        return values
    matrix = np.zeros((len(list_array), width))
    matrix[list_array.is_valid().to_numpy(zero_copy_only=False)] = values
    return matrix


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to Arrow lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
