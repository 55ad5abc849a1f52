"""Gradient-boosted classification trees with monotonic constraints, stored as flat node arrays."""

from dataclasses import dataclass

import numpy as np

_N_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble. Node ``i`` routes a row to ``left[i]``, or ``left[i] + 1`` if its feature exceeds the threshold.

    Leaves point to themselves, so all rows can traverse all trees in ``depth`` vectorized steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of a feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    n_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.2,
    min_leaf_rows: int = 3,
) -> Forest:
    """Fit trees to boolean labels using Newton boosting on the logistic loss.

    The predicted probability is non-decreasing in features with constraint 1, non-increasing in those
    with -1, and unconstrained in those with 0. With no training rows, the model predicts 0.5.
    """
    bin_edges = np.quantile(
        features if len(features) else np.zeros((1, len(constraints))),
        np.arange(1, _N_BINS) / _N_BINS,
        axis=0,
    ).T
    bins = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, features.T, strict=True)
        ],
        axis=1,
    )
    bias = float(np.log((labels.sum() + 1) / ((~labels).sum() + 1)))
    margins = np.full(len(features), bias)
    nodes = []
    roots = []
    for _ in range(n_trees):
        probs = _sigmoid(margins)
        grad_stats = np.stack(
            [labels - probs, probs * (1 - probs), np.ones(len(features))]
        )
        roots.append(len(nodes))
        nodes.append(None)
        stack = [(roots[-1], np.arange(len(features)), (-np.inf, np.inf), max_depth)]
        while stack:
            node, indices, bounds, remaining_depth = stack.pop()
            split = remaining_depth and _find_best_split(
                bins[indices],
                grad_stats[:, indices],
                constraints,
                bounds,
                min_leaf_rows,
            )
            if not split:
                value = (
                    learning_rate
                    * _newton_step(grad_stats[:, indices].sum(axis=1), bounds)[0]
                )
                nodes[node] = (0, np.inf, node, value)
                margins[indices] += value
                continue
            feature, split_bin, midpoint = split
            is_left = bins[indices, feature] <= split_bin
            children = indices[is_left], indices[~is_left]
            threshold = (
                features[children[0], feature].max()
                + features[children[1], feature].min()
            ) / 2
            nodes[node] = (feature, threshold, len(nodes), 0.0)
            # Bounding the two subtrees on opposite sides of the midpoint makes the whole tree monotonic.
            lower_range = (bounds[0], midpoint)
            upper_range = (midpoint, bounds[1])
            split_bounds = {
                1: (lower_range, upper_range),
                0: (bounds, bounds),
                -1: (upper_range, lower_range),
            }[constraints[feature]]
            for child_indices, child_bounds in zip(children, split_bounds):
                stack.append(
                    (len(nodes), child_indices, child_bounds, remaining_depth - 1)
                )
                nodes.append(None)
    return Forest(*map(np.array, zip(*nodes)), np.array(roots), max_depth, bias)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _newton_step(
    grad_sums: np.ndarray, bounds: tuple[float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within ``bounds`` and its loss reduction, given summed gradient statistics."""
    residual = grad_sums[0]
    hessian = grad_sums[1] + _L2_PENALTY
    value = np.clip(residual / hessian, *bounds)
    return value, value * (residual - value * hessian / 2)


def _find_best_split(
    bins: np.ndarray,
    grad_stats: np.ndarray,
    constraints: np.ndarray,
    bounds: tuple[float, float],
    min_leaf_rows: int,
) -> tuple[int, int, float] | None:
    """Return the feature, last left bin and child value midpoint of the valid split with the highest gain, if any."""
    histograms = np.array(
        [
            [np.bincount(column, stat, _N_BINS) for column in bins.T]
            for stat in grad_stats
        ]
    )
    left = histograms.cumsum(axis=2)
    total = histograms.sum(axis=2, keepdims=True)
    right = total - left
    (left_value, left_gain), (right_value, right_gain) = _newton_step(
        left, bounds
    ), _newton_step(right, bounds)
    is_valid = (np.minimum(left[2], right[2]) >= min_leaf_rows) & (
        constraints[:, None] * (right_value - left_value) >= 0
    )
    gains = np.where(
        is_valid, left_gain + right_gain - _newton_step(total, bounds)[1], 0
    )
    best = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (*best, (left_value[best] + right_value[best]) / 2)
        if gains[best] > 1e-6
        else None
    )
