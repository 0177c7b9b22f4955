"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

import json
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_rows: int = 2
    min_gain: float = 0.5


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row, with node `n`'s children at `2n + 1` and `2n + 2`.

    A sample goes right if its value for `features[tree, node]` exceeds `thresholds[tree, node]`, which
    is infinite for nodes that do not split. The log odds are `bias` plus the sum of the `leaves` reached.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row. Traversal is level by level, vectorised over rows and trees."""
        tree_indices = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(matrix), len(tree_indices)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                matrix, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return _sigmoid(
            self.bias
            + self.leaves[tree_indices, nodes - num_internal_nodes].sum(axis=1)
        )

    def to_json(self) -> str:
        return json.dumps(
            {name: np.asarray(value).tolist() for name, value in vars(self).items()}
        )

    @classmethod
    def from_json(cls, text: str) -> Self:
        fields = json.loads(text)
        return cls(
            fields.pop("bias"),
            **{name: np.array(value) for name, value in fields.items()}
        )


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return `num_bins` ascending edges, each midway between a quantile and the next value. The last is infinite."""
    values = np.append(np.unique(column), np.inf).astype(np.float64)
    quantiles = np.quantile(
        column, np.arange(1, num_bins + 1) / num_bins, method="inverted_cdf"
    )
    lower_indices = np.searchsorted(values, quantiles)
    return (values[lower_indices] + values[lower_indices + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    derivatives: tuple[np.ndarray, np.ndarray],
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""
    node_offsets = nodes * settings.bins
    histograms = np.array(
        [
            [
                np.bincount(bin_indices, weights, num_nodes * settings.bins)
                for weights in (*derivatives, None)
            ]
            for bin_indices in (node_offsets + column for column in binned)
        ]
    )
    # Cumulative gradients, hessians and row counts, each indexed by node, feature and bin.
    left = (
        histograms.reshape(len(binned), 3, num_nodes, -1)
        .transpose(1, 2, 0, 3)
        .cumsum(axis=3)
    )
    parent = left[..., -1:]
    right = parent - left
    scores = [
        gradient**2 / (hessian + settings.l2)
        for gradient, hessian, _ in (left, right, parent)
    ]
    has_min_rows = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    gains = np.where(has_min_rows, scores[0] + scores[1] - scores[2], 0).reshape(
        num_nodes, -1
    )
    feature, split_bin = np.divmod(gains.argmax(axis=1), settings.bins)
    return feature, np.where(
        gains.max(axis=1) > settings.min_gain, split_bin, settings.bins - 1
    )


def fit_trees(
    matrix: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit an ensemble by Newton boosting on the logistic loss, growing each tree level by level on binned features.

    With no training examples, no tree splits and the model predicts 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    leaf_count = 2**settings.depth
    leaves = np.zeros((settings.trees, leaf_count))
    features = np.zeros((settings.trees, leaf_count - 1), np.int64)
    thresholds = np.full(features.shape, np.inf)
    if not len(labels):
        return BoostedTrees(bias, features, thresholds, leaves)

    edges = np.array([_compute_bin_edges(column, settings.bins) for column in matrix.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, matrix.T)
        ]
    )
    row_indices = np.arange(len(labels))
    margins = np.full(len(labels), bias)
    for tree in range(settings.trees):
        probabilities = _sigmoid(margins)
        derivatives = probabilities - labels, probabilities * (1 - probabilities)
        nodes = np.zeros(len(labels), np.int64)
        for num_nodes in (2**level for level in range(settings.depth)):
            feature, split_bin = _find_best_splits(
                binned, nodes, num_nodes, derivatives, settings
            )
            features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature, split_bin
            ]
            nodes = 2 * nodes + (binned[feature[nodes], row_indices] > split_bin[nodes])
        gradient, hessian = (
            np.bincount(nodes, weights, leaf_count) for weights in derivatives
        )
        leaves[tree] = -settings.learning_rate * gradient / (hessian + settings.l2)
        margins += leaves[tree, nodes]
    return BoostedTrees(bias, features, thresholds, leaves)
