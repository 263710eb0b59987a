"""Histogram gradient boosting for binary classification, with the trees flattened into arrays."""

from dataclasses import dataclass

import numpy as np


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class FlatTrees:
    """Complete binary trees, one per row of each array. Node n has children 2n + 1 and 2n + 2.

    A sample goes to the right child if its ``feature`` value exceeds ``threshold``, which is
    infinite for nodes that do not split.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict probabilities by traversing all trees for all samples, one level at a time."""
        n_trees, n_splits = self.feature.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(features), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(features, self.feature[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.threshold[trees, nodes])
        return logistic(self.prior + self.leaf[trees, nodes - n_splits].sum(axis=1))


@dataclass(frozen=True)
class HistogramBoosting:
    """Newton boosting with logistic loss, using each feature's quantiles as split candidates.

    ``l2`` regularizes the leaf values, and a split must reduce the loss by at least ``min_gain``.
    """

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    l2: float = 1.0
    min_gain: float = 1.0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> FlatTrees:
        """Fit trees to 0/1 labels. With no training data, every predicted probability is 0.5."""
        quantiles = np.arange(1, self.bins) / self.bins
        bin_edges = np.full((features.shape[1], self.bins), np.inf)
        if len(features):
            bin_edges[:, :-1] = np.quantile(features, quantiles, axis=0).T
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, features.T, strict=True)]
        )

        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        log_odds = np.full(len(labels), prior)
        fitted_trees = []
        for _ in range(self.trees):
            p = logistic(log_odds)
            split_features, split_bins, leaf_values, leaf_indices = self._grow(
                binned, labels - p, p * (1 - p)
            )
            fitted_trees.append(
                (split_features, bin_edges[split_features, split_bins], leaf_values)
            )
            log_odds += leaf_values[leaf_indices]
        return FlatTrees(prior, *map(np.array, zip(*fitted_trees, strict=True)))

    def _grow(
        self, binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple:
        """Grow one tree level-wise and return its splits, leaf values and each sample's leaf."""
        rows = np.arange(binned.shape[1])
        node, split_features, split_bins = np.zeros_like(rows), [], []
        for level in range(self.depth):
            hist_indices = node * self.bins + binned
            g, h = (
                self._sums_up_to_bin(hist_indices, weights, 2**level)
                for weights in (residuals, hessians)
            )
            score = g**2 / (h + self.l2) + (g[..., -1:] - g) ** 2 / (
                h[..., -1:] - h + self.l2
            )
            gain = (score - score[..., -1:]).reshape(2**level, -1) / 2
            best_feature, best_bin = np.divmod(gain.argmax(axis=1), self.bins)
            best_bin[gain.max(axis=1) < self.min_gain] = self.bins - 1
            split_features.append(best_feature)
            split_bins.append(best_bin)
            node = 2 * node + (binned[best_feature[node], rows] > best_bin[node])
        g, h = (
            np.bincount(node, weights, 2**self.depth)
            for weights in (residuals, hessians)
        )
        leaf_values = self.learning_rate * g / (h + self.l2)
        return (
            np.concatenate(split_features),
            np.concatenate(split_bins),
            leaf_values,
            node,
        )

    def _sums_up_to_bin(
        self, hist_indices: np.ndarray, weights: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Return cumulative histograms indexed by node, feature and bin."""
        histograms = [
            np.bincount(indices, weights, n_nodes * self.bins).reshape(n_nodes, -1)
            for indices in hist_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)
