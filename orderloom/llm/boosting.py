"""Gradient-boosted decision trees for binary classification on small count features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from orderloom.llm.numeric import sigmoid

# Feature values are integers below this limit, so each value gets its own histogram bin.
NUM_BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order. A row goes right if feature > threshold (`cuts`)."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of features."""
        row_indices = np.arange(len(inputs))
        n_internal_nodes = self.features.shape[1]
        margins = np.zeros(len(inputs))
        for feature, threshold, leaf_values in zip(
            self.features, self.cuts, self.leaves
        ):
            node = np.zeros(len(inputs), np.int64)
            for _ in range(n_internal_nodes.bit_length()):
                node = (
                    2 * node
                    + 1
                    + (inputs[row_indices, feature[node]] > threshold[node])
                )
            margins += leaf_values[node - n_internal_nodes]
        return sigmoid(margins)


def fit_trees(
    inputs: np.ndarray,
    targets: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees sequentially, each as a Newton step on the current ensemble's logistic loss."""
    n_rows, n_features = inputs.shape
    feature_bins = np.arange(n_features) * NUM_BINS + inputs
    features, thresholds = np.zeros((2, trees, 2**depth - 1), np.int64)
    leaves = np.zeros((trees, 2**depth))
    margins = np.zeros(n_rows)
    for tree in range(trees):
        predicted = sigmoid(margins)
        derivatives = targets - predicted, predicted * (1 - predicted)
        node = np.zeros(n_rows, np.int64)
        for n_nodes in 2 ** np.arange(depth):
            bins = (node[:, None] * n_features * NUM_BINS + feature_bins).ravel()
            neg_grad, hess = (
                np.bincount(
                    bins,
                    np.repeat(derivative, n_features),
                    n_nodes * n_features * NUM_BINS,
                )
                .reshape(n_nodes, n_features, NUM_BINS)
                .cumsum(axis=2)
                for derivative in derivatives
            )
            right_neg_grad = neg_grad[..., -1:] - neg_grad
            right_hess = hess[..., -1:] - hess
            gain = neg_grad**2 / (hess + 1) + right_neg_grad**2 / (right_hess + 1)
            feature, threshold = np.divmod(
                gain.reshape(n_nodes, -1).argmax(axis=1), NUM_BINS
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            features[tree, level], thresholds[tree, level] = feature, threshold
            node = 2 * node + (
                inputs[np.arange(n_rows), feature[node]] > threshold[node]
            )
        neg_grad, hess = (
            np.bincount(node, derivative, 2**depth) for derivative in derivatives
        )
        leaves[tree] = learning_rate * neg_grad / (hess + 1)
        margins += leaves[tree, node]
    return BoostedTrees(features, thresholds, leaves)
