"""Gradient-boosted trees trained on a bounded sample and compiled to a SQL expression for scoring."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_TREES = 30
_DEPTH = 4
_SHRINKAGE = 0.4
_PENALTY = 1.0
_LEAST_GAIN = 1.0


class Split(NamedTuple):
    """A tree node that routes feature values <= ``limit`` to ``low``. Each child is another split or a leaf value."""

    feature: int
    limit: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier that predicts ``sigmoid(slope * margin + intercept)``, where margin is the sum of leaf values."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fitted(cls, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Fit the model with one Newton step on the logistic loss per tree. Features must be small non-negative integers."""
        trees, margins = [], np.zeros(len(labels))
        for _ in range(_TREES):
            predicted = _sigmoid(margins)
            trees.append(
                _grow_tree(
                    features, labels - predicted, predicted * (1 - predicted), _DEPTH
                )
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated by Platt scaling on held-out data, regularized towards the uncalibrated model."""
        inputs = np.column_stack([self._margins(features), np.ones(len(labels))])
        weights = prior = np.array([1.0, 0.0])
        for _ in range(50):
            predicted = _sigmoid(inputs @ weights)
            hessian = inputs.T @ (
                inputs * (predicted * (1 - predicted))[:, None]
            ) + np.eye(2)
            step = np.linalg.solve(
                hessian, inputs.T @ (labels - predicted) - (weights - prior)
            )
            weights = weights + np.clip(step, -0.25, 0.25)
        return BoostedTrees(self.trees, *weights.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self._margins(features) + self.intercept)

    def sql(self, feature_sql: Callable[[int], str]) -> str:
        """Build a SQL expression for the predicted probability. ``feature_sql`` maps a feature index to its SQL."""

        def tree_to_sql(tree: Split | float) -> str:
            if not isinstance(tree, Split):
                return f"{tree!r}D"
            return f"IF({feature_sql(tree.feature)} <= {tree.limit}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

        return f"1 / (1 + exp(-({self.slope!r}D * ({' + '.join(map(tree_to_sql, self.trees))}) + {self.intercept!r}D)))"

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    left_mask = features[:, tree.feature] <= tree.limit
    return np.where(
        left_mask, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Split | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = _LEAST_GAIN + residual_sum**2 / (hessian_sum + _PENALTY)
    best_split = None
    for feature, values in enumerate(features.T if depth else []):
        left_residual, left_hessian = (
            np.cumsum(np.bincount(values, weights, 1))
            for weights in (residuals, hessians)
        )
        gains = left_residual**2 / (left_hessian + _PENALTY) + (
            residual_sum - left_residual
        ) ** 2 / (hessian_sum - left_hessian + _PENALTY)
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(_SHRINKAGE * residual_sum / (hessian_sum + _PENALTY))
    left_mask = features[:, best_split[0]] <= best_split[1]
    return Split(
        *best_split,
        *(
            _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1)
            for mask in (left_mask, ~left_mask)
        ),
    )
