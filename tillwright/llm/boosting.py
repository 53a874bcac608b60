"""Gradient-boosted oblivious trees, trained on a bounded sample. All nodes at a tree level share the same split.

Inference takes only a few vectorized column comparisons, so a task can classify DOM nodes as fast as it parses them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 24
_L2_REGULARIZATION = 3.0


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble. Splits test ``feature > threshold`` and are indexed by (tree, level); leaves by (tree, leaf)."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the log-odds of label 1 from a ``feature_matrix`` of shape (num_features, num_samples)."""
        logits = np.zeros(feature_matrix.shape[1], np.float32)
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            logits += leaves.take(_leaf_indices(feature_matrix, features, thresholds))
        return logits


def _leaf_indices(
    feature_matrix: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_ids = np.zeros(feature_matrix.shape[1], np.uint8)
    for feature, threshold in zip(features, thresholds):
        leaf_ids += leaf_ids + (feature_matrix[feature] > threshold)
    return leaf_ids


def fit_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    num_trees: int = 180,
    depth: int = 6,
    learning_rate: float = 0.3,
    rows_per_tree: int = 4000,
    seed: int = 0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the weighted logistic loss. ``depth`` must be at most 8.

    Splits are chosen on about ``rows_per_tree`` rows, sampled by gradient magnitude and weighted by inverse
    probability to correct the sampling bias. Leaf values are computed from all rows.
    """
    if not 1 <= depth <= 8:
        raise ValueError("depth must be from 1 to 8")
    rng = np.random.default_rng(seed)
    model = BoostedTrees(
        np.zeros((num_trees, depth), int),
        np.zeros((num_trees, depth), np.float32),
        np.zeros((num_trees, 2**depth), np.float32),
    )
    if not len(labels):
        return model
    bin_edges = np.stack(
        [
            np.sort(column)[np.arange(_NUM_BINS - 1) * len(column) // (_NUM_BINS - 1)]
            for column in feature_matrix
        ]
    )
    bins = np.column_stack(
        [
            np.searchsorted(edges, column).astype(np.uint8)
            for edges, column in zip(bin_edges, feature_matrix)
        ]
    )
    logits = np.zeros(len(labels))
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        probabilities = (1 + np.tanh(logits / 2)) / 2
        gradients, hessians = weights * (
            probabilities - labels
        ), weights * probabilities * (1 - probabilities)
        importance = np.abs(gradients) + 1e-4
        sample_probs = np.minimum(importance * (rows_per_tree / importance.sum()), 1)
        rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        features[:], split_bins = _grow_tree(
            bins[rows],
            gradients[rows] / sample_probs[rows],
            hessians[rows] / sample_probs[rows],
            depth,
        )
        thresholds[:] = bin_edges[features, split_bins]
        leaf_ids = _leaf_indices(feature_matrix, features, thresholds)
        grad_sums, hess_sums = (
            np.bincount(leaf_ids, values, len(leaves))
            for values in (gradients, hessians)
        )
        leaves[:] = -learning_rate * grad_sums / (hess_sums + _L2_REGULARIZATION)
        logits += leaves[leaf_ids]
    return model


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> np.ndarray:
    """Greedily choose each level's split feature and bin to maximize the total gain across that level's nodes."""
    num_rows, num_features = bins.shape
    flat_bins = bins + np.arange(num_features) * _NUM_BINS
    node_ids = np.zeros(num_rows, int)
    splits = []
    hist_weights = [np.repeat(values, num_features) for values in (gradients, hessians)]
    for level in range(depth):
        shape, hist_indices = (2**level, num_features, _NUM_BINS), (
            node_ids[:, None] * (num_features * _NUM_BINS) + flat_bins
        ).ravel()
        left_grad, left_hess = (
            np.bincount(hist_indices, weights, np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for weights in hist_weights
        )
        right_grad = left_grad[..., -1:] - left_grad
        right_hess = left_hess[..., -1:] - left_hess
        gains = (
            left_grad**2 / (left_hess + _L2_REGULARIZATION)
            + right_grad**2 / (right_hess + _L2_REGULARIZATION)
        ).sum(axis=0)
        feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        splits.append((feature, split_bin))
        node_ids = 2 * node_ids + (bins[:, feature] > split_bin)
    return np.transpose(splits)
