"""Gradient-boosted trees for binary classification: logistic loss, Newton steps and binned features (Friedman, 2001).

Training on a bounded sample takes seconds within a single task. Spark ML would launch a job for every level of every
tree, and its model could not score document nodes in the code that parses them.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np

_NUM_BINS = 32
_FEATURE_SUBSAMPLE_RATE = 0.5
_L2_REGULARIZATION = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees stored in level order. A row goes right if its feature exceeds the threshold.

    Attributes:
        features: Per tree, the index of the split feature at each internal node.
        thresholds: Per tree, the split threshold at each internal node.
        leaves: Per tree, each leaf's contribution to the log odds.
    """

    features: list[list[int]]
    thresholds: list[list[float]]
    leaves: list[list[float]]

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        step: float,
    ) -> "BoostedTrees":
        """Train on an (n_samples, n_features) matrix and boolean labels. The result is independent of row order."""
        edges = np.quantile(
            samples, np.arange(1, _NUM_BINS + 1) / _NUM_BINS, axis=0, method="lower"
        ).T
        # The first edge gives a binary feature's rare value its own bin; the last covers values above the sample range.
        edges[:, 0], edges[:, -1] = samples.min(axis=0), np.finfo(samples.dtype).max
        binned = np.array(
            [*map(np.searchsorted, edges, samples.T), labels], np.uint8
        ).T.copy()
        unique_rows, weights = np.unique(
            binned.view(f"V{binned.shape[1]}"), return_counts=True
        )
        *bins, targets = (
            unique_rows.view(np.uint8).reshape(len(unique_rows), -1).T.copy()
        )
        bins = np.array(bins)
        rng = np.random.default_rng(0)
        logits = np.zeros(len(unique_rows))

        model = cls([], [], [])
        for _ in range(trees):
            probs = 1 / (1 + np.exp(-logits))
            residuals = weights * (targets - probs)
            hessians = weights * probs * (1 - probs)
            node_ids = np.zeros(len(unique_rows), np.intp)
            splits = []
            for level in range(depth):
                feature_subset = np.sort(
                    rng.permutation(len(bins))[
                        : int(np.ceil(_FEATURE_SUBSAMPLE_RATE * len(bins)))
                    ]
                )
                best_idx, last_left_bin = _find_best_splits(
                    bins[feature_subset], node_ids, 2**level, residuals, hessians
                )
                splits.append((feature_subset[best_idx], last_left_bin))
                node_ids = 2 * node_ids + (
                    bins[feature_subset[best_idx][node_ids], np.arange(len(node_ids))]
                    > last_left_bin[node_ids]
                )
            leaves = (
                step
                * np.bincount(node_ids, residuals, 2**depth)
                / (np.bincount(node_ids, hessians, 2**depth) + _L2_REGULARIZATION)
            )
            logits += leaves[node_ids]
            features, last_left_bins = np.hstack(splits)
            model.features.append(features.tolist())
            model.thresholds.append(edges[features, last_left_bins].tolist())
            model.leaves.append(leaves.tolist())
        return model

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row of an (n_samples, n_features) matrix."""
        values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        logits = np.zeros(len(samples))
        for tree in zip(self.features, self.thresholds, self.leaves):
            features, thresholds, leaves = map(np.array, tree)
            node_ids = np.zeros(len(samples), np.intp)
            for _ in range(len(features).bit_length()):
                node_ids = (
                    2 * node_ids
                    + 1
                    + (values[row_offsets + features[node_ids]] > thresholds[node_ids])
                )
            logits += leaves[node_ids - len(features)]
        return logits

    def to_json(self) -> str:
        """Serialize the model to JSON for reuse in later runs."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "BoostedTrees":
        """Deserialize a model from the output of ``to_json``."""
        return cls(**json.loads(text))


def _find_best_splits(
    bins: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-side bin with the highest gain for each node. The final bin means no split."""
    left_sums = np.empty((2, num_nodes, len(bins), _NUM_BINS))
    for feature, column in enumerate(bins):
        histogram_idx = node_ids * _NUM_BINS + column
        for stat_idx, values in enumerate((residuals, hessians)):
            left_sums[stat_idx, :, feature] = (
                np.bincount(histogram_idx, values, num_nodes * _NUM_BINS)
                .reshape(num_nodes, _NUM_BINS)
                .cumsum(axis=1)
            )
    gains = sum(
        residual**2 / (hessian + _L2_REGULARIZATION)
        for residual, hessian in (left_sums, left_sums[..., -1:] - left_sums)
    )
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)
