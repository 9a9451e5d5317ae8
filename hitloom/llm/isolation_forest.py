"""Isolation forests (Liu, Ting and Zhou 2008): anomalies take fewer random splits to isolate than normal rows."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def average_path_length(row_count: int) -> float:
    """Return the expected number of random splits needed to isolate one of `row_count` rows."""
    return 2 * sum(1 / k for k in range(2, row_count + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Isolation trees stored as arrays of shape [tree, node], where node n has children 2n and 2n + 1.

    Every row descends to the last level. From a leaf down, thresholds are infinite, so rows always go left.

    Attributes:
        path_lengths: For each last-level node, the leaf's depth plus the expected number of remaining splits.
        usual_length: The average path length for the per-tree sample size, used to normalize scores.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def grow(
        cls, sample: np.ndarray, trees: int, rows_per_tree: int, seed: int
    ) -> IsolationForest:
        rng = np.random.default_rng(seed)
        subsample_size = min(rows_per_tree, len(sample))
        max_depth = math.ceil(math.log2(max(subsample_size, 1)))
        shape = (trees, 2 << max_depth)
        forest = cls(
            np.zeros(shape, np.int64),
            np.full(shape, np.inf),
            np.zeros(shape),
            average_path_length(subsample_size),
        )

        def split_node(tree: int, node: int, rows: np.ndarray) -> None:
            depth = node.bit_length() - 1
            low = rows.min(axis=0, initial=np.inf)
            high = rows.max(axis=0, initial=-np.inf)
            splittable_features = np.flatnonzero(low < high)
            if depth == max_depth or not len(splittable_features):
                forest.path_lengths[tree, node << (max_depth - depth)] = (
                    depth + average_path_length(len(rows))
                )
                return
            forest.features[tree, node] = feature = splittable_features[
                rng.integers(len(splittable_features))
            ]
            forest.cuts[tree, node] = threshold = rng.uniform(
                low[feature], high[feature]
            )
            split_node(tree, 2 * node, rows[rows[:, feature] <= threshold])
            split_node(tree, 2 * node + 1, rows[rows[:, feature] > threshold])

        for tree in range(trees):
            split_node(
                tree, 1, sample[rng.choice(len(sample), subsample_size, replace=False)]
            )
        return forest

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1.

        A row with average path length scores 0.5, as does every row if the trees were fit on fewer than two rows.
        """
        if not self.usual_length:
            return np.full(len(rows), 0.5)
        max_depth = self.cuts.shape[1].bit_length() - 2
        total_path_length = np.zeros(len(rows))
        row_indices = np.arange(len(rows))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(rows), np.int64)
            for _ in range(max_depth):
                nodes = 2 * nodes + (
                    rows[row_indices, features[nodes]] > thresholds[nodes]
                )
            total_path_length += path_lengths[nodes]
        return 2 ** (-total_path_length / len(self.cuts) / self.usual_length)
