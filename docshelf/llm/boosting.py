"""Gradient-boosted trees trained on a bounded sample and evaluated as a SQL expression.

Training uses logistic loss with Newton steps for leaf values (Friedman, "Greedy Function
Approximation", 2001). Trees compile to nested conditionals, so scoring runs entirely in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from docshelf.llm.calibration import fit_logistic, sigmoid

BINS = 64
LEARNING_RATE = 0.4
LEAF_PENALTY = 1.0
MIN_GAIN = 0.1


class Split(NamedTuple):
    feature: int
    limit: float
    at_most: Split | float
    above: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """Binary classifier where P(label = 1) is ``sigmoid(slope * sum of trees + intercept)``."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4
    ) -> BoostedTrees:
        """Fit the model. Given one class it always predicts that class; given no data, class 0."""
        if labels.all() or not labels.any():
            return cls((), intercept=10.0 if labels.any() else -10.0)
        edges = [_bin_edges(column) for column in features.T]
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges, features.T)]
        )
        ensemble, margins = [], np.zeros(len(labels))
        for _ in range(trees):
            probs = sigmoid(margins)
            ensemble.append(
                _grow_tree(bins, edges, labels - probs, probs * (1 - probs), depth)
            )
            margins += _values(ensemble[-1], features)
        return cls(tuple(ensemble))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Apply Platt scaling using held-out examples. No-op unless both classes are present."""
        if labels.all() or not labels.any():
            return self
        return BoostedTrees(
            self.trees, *fit_logistic(self._sums(features), labels).tolist()
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self._sums(features) + self.intercept)

    def sql(self, features: Sequence[str]) -> str:
        """Build the SQL for the predicted probability, given an expression for each feature."""
        total = " + ".join(
            _tree_to_sql(tree, features) for tree in self.trees or (0.0,)
        )
        return f"1 / (1 + exp(-({self.slope!r}D * ({total}) + {self.intercept!r}D)))"

    def _sums(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_values(tree, features) for tree in self.trees), np.zeros(len(features))
        )


def _bin_edges(column: np.ndarray) -> np.ndarray:
    unique_values = np.unique(column)
    if len(unique_values) > BINS:
        unique_values = np.unique(
            np.quantile(column, np.linspace(0, 1, BINS), method="nearest")
        )
    return (unique_values[:-1] + unique_values[1:]) / 2


def _grow_tree(
    bins: np.ndarray,
    edges: list[np.ndarray],
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Split | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = residual_sum**2 / (hessian_sum + LEAF_PENALTY) + MIN_GAIN
    best_split = None
    for feature, thresholds in enumerate(edges if depth else ()):
        left_residual, left_hessian = (
            np.bincount(bins[:, feature], values, BINS).cumsum()[: len(thresholds)]
            for values in (residuals, hessians)
        )
        gains = left_residual**2 / (left_hessian + LEAF_PENALTY)
        gains += (residual_sum - left_residual) ** 2 / (
            hessian_sum - left_hessian + LEAF_PENALTY
        )
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = (feature, gains.argmax())
    if best_split is None:
        return float(LEARNING_RATE * residual_sum / (hessian_sum + LEAF_PENALTY))
    feature, split_bin = best_split
    is_left = bins[:, feature] <= split_bin
    children = (
        _grow_tree(bins[mask], edges, residuals[mask], hessians[mask], depth - 1)
        for mask in (is_left, ~is_left)
    )
    return Split(feature, float(edges[feature][split_bin]), *children)


def _values(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_left = features[:, tree.feature] <= tree.limit
    return np.where(
        is_left, _values(tree.at_most, features), _values(tree.above, features)
    )


def _tree_to_sql(tree: Split | float, features: Sequence[str]) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    branches = (
        f"{_tree_to_sql(tree.at_most, features)}, {_tree_to_sql(tree.above, features)}"
    )
    return f"if({features[tree.feature]} <= {tree.limit!r}D, {branches})"
