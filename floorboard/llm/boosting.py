"""Gradient-boosted trees for binary classification, small enough to ship in a task closure.

Trees are grown level-wise on histograms of binned features, using the second-order gain from Chen
and Guestrin (2016).
"""

from typing import NamedTuple

import numpy as np

NUM_BINS = 32
LEARNING_RATE = 0.3
L2_REGULARIZATION = 1.0
# Fraction of features sampled per tree, so that no single feature dominates the model.
FEATURE_FRACTION = 0.5


class BoostedTrees(NamedTuple):
    """Full binary trees in heap order, one per row. Samples above a split threshold go right."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log odds of class 1. ``samples`` has shape (n_features, n_samples)."""
        n_samples = samples.shape[1]
        n_internal_nodes = self.cuts.shape[1]
        values = samples.ravel()
        sample_indices = np.arange(n_samples)
        logits = np.zeros(n_samples)
        for offsets, thresholds, leaves in zip(
            self.features * n_samples, self.cuts, self.leaves
        ):
            node = np.zeros(n_samples, np.intp)
            for _ in range(n_internal_nodes.bit_length()):
                node = (
                    2 * node
                    + 1
                    + (values[offsets[node] + sample_indices] > thresholds[node])
                )
            logits += leaves[node - n_internal_nodes]
        return logits


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> BoostedTrees:
    """Fit boosted trees with logistic loss. ``samples`` has shape (n_features, n_samples)."""
    bin_edges = np.quantile(
        samples, np.arange(NUM_BINS) / (NUM_BINS - 1), axis=1, method="lower"
    ).T
    bin_edges[:, -1] = np.inf
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples)], np.uint8
    )
    rng = np.random.default_rng(0)
    log_odds, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        prob = 1 / (1 + np.exp(-log_odds))
        grad, hess = prob - labels, prob * (1 - prob)
        feature_subset = rng.permutation(len(samples))[
            : max(int(FEATURE_FRACTION * len(samples)), 1)
        ]
        node, features, thresholds = np.zeros(len(labels), np.intp), [], []
        for level in range(depth):
            gains = [
                _compute_split_gains(node * NUM_BINS + binned[f], grad, hess, 2**level)
                for f in feature_subset
            ]
            best_idx, best_bin = np.divmod(np.hstack(gains).argmax(axis=1), NUM_BINS)
            feature = feature_subset[best_idx]
            features.extend(feature)
            thresholds.extend(bin_edges[feature, best_bin])
            node = 2 * node + (
                binned[feature[node], np.arange(len(labels))] > best_bin[node]
            )
        grad_sums, hess_sums = (
            np.bincount(node, weights, 2**depth) for weights in (grad, hess)
        )
        leaves = -LEARNING_RATE * grad_sums / (hess_sums + L2_REGULARIZATION)
        log_odds += leaves[node]
        trees.append((features, thresholds, leaves))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _compute_split_gains(
    hist_indices: np.ndarray, grad: np.ndarray, hess: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return one feature's split gain per node and bin, where that bin and lower ones go left."""
    grad_left, hess_left = (
        np.bincount(hist_indices, weights, n_nodes * NUM_BINS)
        .reshape(n_nodes, NUM_BINS)
        .cumsum(axis=1)
        for weights in (grad, hess)
    )
    right_gain = (grad_left[:, -1:] - grad_left) ** 2 / (
        hess_left[:, -1:] - hess_left + L2_REGULARIZATION
    )
    return grad_left**2 / (hess_left + L2_REGULARIZATION) + right_gain
