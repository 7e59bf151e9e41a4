"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 256


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees, one per array row, with nodes in heap order.

    A sample goes to the right child if its feature value exceeds the node's threshold. Nodes that
    do not split have an infinite threshold.
    """

    base_margin: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, vectorised over samples and trees at each level."""
        num_trees, num_splits = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.base_margin + self.leaves[trees, nodes - num_splits].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingTrainer:
    """Gradient boosting trainer. A split must reduce the logistic loss by at least `least_gain`."""

    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.2
    l2_penalty: float = 1.0
    least_gain: float = 3.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit trees to 0/1 labels. With no training samples, the model always predicts 0.5."""
        edges = np.array([_compute_bin_edges(values) for values in samples.T])
        bins = np.array(list(map(np.searchsorted, edges, samples.T)))
        base_margin = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        margins = np.full(len(labels), base_margin)
        fitted_trees = []
        for _ in range(self.trees):
            probabilities = _sigmoid(margins)
            features, split_bins, leaves, leaf_indices = self._grow(
                bins, probabilities - labels, probabilities * (1 - probabilities)
            )
            margins += leaves[leaf_indices]
            fitted_trees.append((features, edges[features, split_bins], leaves))
        return BoostedTrees(
            float(base_margin), *map(np.array, zip(*fitted_trees, strict=True))
        )

    def _grow(
        self, bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow a tree and return its split features and bins, leaf values and leaf assignments."""
        sample_indices = np.arange(len(gradients))
        nodes = np.zeros(len(sample_indices), np.int64)
        levels = []
        for level in range(self.depth):
            bin_ids = nodes * _NUM_BINS + bins
            features, split_bins = self._best_splits(
                *(
                    _build_histograms(bin_ids, w, 2**level)
                    for w in (gradients, hessians)
                )
            )
            nodes = 2 * nodes + (
                bins[features[nodes], sample_indices] > split_bins[nodes]
            )
            levels.append((features, split_bins))
        gradient, hessian = (
            np.bincount(nodes, w, 2**self.depth) for w in (gradients, hessians)
        )
        leaves = -self.learning_rate * gradient / (hessian + self.l2_penalty)
        return *np.hstack(levels), leaves, nodes

    def _best_splits(
        self, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best split feature and the last bin assigned to its left child."""
        left = gradients.cumsum(axis=2), hessians.cumsum(axis=2)
        parent = [cumulative[:, :, -1:] for cumulative in left]
        right = map(np.subtract, parent, left)
        gains = self._gain(*left) + self._gain(*right) - self._gain(*parent)
        gains = gains.reshape(len(gains), -1)
        features, split_bins = np.divmod(gains.argmax(axis=1), _NUM_BINS)
        return features, np.where(
            gains.max(axis=1) >= self.least_gain, split_bins, _NUM_BINS - 1
        )

    def _gain(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + self.l2_penalty) / 2


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute the upper edges of quantile bins, each midway between two observed values."""
    edges = np.full(_NUM_BINS, np.inf)
    ordered = np.sort(values).astype(np.float64)
    if len(ordered):
        quantiles = np.unique(
            ordered[np.arange(1, _NUM_BINS) * len(ordered) // _NUM_BINS]
        )
        lower = quantiles[quantiles < ordered[-1]]
        edges[: len(lower)] = (
            lower + ordered[np.searchsorted(ordered, lower, "right")]
        ) / 2
    return edges


def _build_histograms(
    bin_ids: np.ndarray, weights: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Sum the weights by node, feature and bin."""
    sums = np.array(
        [np.bincount(feature, weights, num_nodes * _NUM_BINS) for feature in bin_ids]
    )
    return sums.reshape(len(bin_ids), num_nodes, _NUM_BINS).swapaxes(0, 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
