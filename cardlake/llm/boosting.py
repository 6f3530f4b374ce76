"""Gradient-boosted trees and isotonic calibration, fitted on a bounded sample of dense features."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees that predict log-odds. Node i has children 2i + 1 and 2i + 2."""

    prior: float
    split_features: np.ndarray
    split_values: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 3,
        learning_rate: float = 0.2,
    ) -> "BoostedTrees":
        """Fit each tree as a Newton step on the logistic loss, splitting at feature quantiles."""
        edges = np.array(list(map(_bin_edges, features.T)))
        bins = np.column_stack(list(map(np.searchsorted, edges, features.T)))
        prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        margins, trees = np.full(len(labels), prior), []
        for _ in range(num_trees):
            probs = 1 / (1 + np.exp(-margins))
            split_features, split_bins, leaf_values, leaf_idx = _fit_tree(
                bins, labels - probs, probs * (1 - probs), depth
            )
            margins += learning_rate * leaf_values[leaf_idx]
            trees.append(
                (
                    split_features,
                    edges[split_features, split_bins],
                    learning_rate * leaf_values,
                )
            )
        return cls(prior, *map(np.array, zip(*trees)))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row of features."""
        num_trees, num_splits = self.split_features.shape
        tree_idx = np.arange(num_trees)
        node_idx = np.zeros((len(features), num_trees), np.intp)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(
                features, self.split_features[tree_idx, node_idx], axis=1
            )
            node_idx = (
                2 * node_idx + 1 + (values > self.split_values[tree_idx, node_idx])
            )
        return self.prior + self.leaves[tree_idx, node_idx - num_splits].sum(axis=1)


@dataclass(frozen=True)
class Isotonic:
    """Isotonic regression: a non-decreasing, piecewise linear map from score to probability."""

    scores: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit with the pool adjacent violators algorithm. With no labels, every probability is 0."""
        unique_scores, inverse = np.unique(scores, return_inverse=True)
        counts = np.bincount(inverse)
        pools: list[np.ndarray] = []
        for pool in np.column_stack(
            [counts, np.bincount(inverse, labels), unique_scores * counts]
        ):
            while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
                pool = pool + pools.pop()
            pools.append(pool)
        counts, label_sums, score_sums = np.array(pools or [[1.0, 0.0, 0.0]]).T
        return cls(score_sums / counts, label_sums / counts)

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.chances)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge, the midpoint between a quantile and the next greater value."""
    sorted_values = np.append(np.sort(values), np.inf)
    quantiles = sorted_values[
        np.linspace(0, max(len(values) - 1, 0), _NUM_BINS, dtype=int)
    ]
    return (
        quantiles
        + sorted_values[np.searchsorted(sorted_values[:-1], quantiles, "right")]
    ) / 2


def _fit_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Fit one tree. Return its split features, split bins, leaf values and each row's leaf index."""
    num_rows, num_features = bins.shape
    node_idx, split_features, split_bins = np.zeros(num_rows, np.intp), [], []
    for level in range(depth):
        histogram_idx = (
            (node_idx[:, None] * num_features + np.arange(num_features)) * _NUM_BINS
            + bins
        ).ravel()
        residual_sums, hessian_sums = (
            np.bincount(
                histogram_idx,
                np.repeat(values, num_features),
                minlength=(num_features << level) * _NUM_BINS,
            )
            .reshape(-1, num_features, _NUM_BINS)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        gains = residual_sums**2 / (hessian_sums + _LEAF_PENALTY) + (
            (residual_sums[..., -1:] - residual_sums) ** 2
            / (hessian_sums[..., -1:] - hessian_sums + _LEAF_PENALTY)
        )
        # Round the gains so that ties go to the first feature regardless of floating-point error.
        best_feature, best_bin = np.divmod(
            gains.reshape(1 << level, -1).round(9).argmax(axis=1), _NUM_BINS
        )
        node_idx = 2 * node_idx + (
            bins[np.arange(num_rows), best_feature[node_idx]] > best_bin[node_idx]
        )
        split_features.extend(best_feature)
        split_bins.extend(best_bin)
    residual_sums, hessian_sums = (
        np.bincount(node_idx, values, 1 << depth) for values in (residuals, hessians)
    )
    return (
        np.array(split_features),
        np.array(split_bins),
        residual_sums / (hessian_sums + _LEAF_PENALTY),
        node_idx,
    )
