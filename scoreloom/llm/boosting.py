"""Gradient-boosted decision trees, fitted in NumPy and applied as a Spark SQL expression."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from scoreloom.functions.sql import Sql

_L2_PENALTY = 1.0
_MIN_GAIN = 0.1
_MIN_LEAF_ROWS = 5


class Split(NamedTuple):
    """An internal tree node. Leaves are represented as plain floats."""

    feature: int
    threshold: float
    below: "Split | float"
    above: "Split | float"


Tree = Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log-odds of the positive class."""

    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        max_depth: int,
        learning_rate: float,
    ) -> "BoostedTrees":
        """Fit the ensemble by Newton boosting on the logistic loss."""
        feature_bins = [np.unique(column, return_inverse=True) for column in features.T]
        margins, trees = np.zeros(len(labels)), []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            builder = _TreeBuilder(
                feature_bins, labels - probs, probs * (1 - probs), learning_rate
            )
            trees.append(builder.grow(np.arange(len(labels)), max_depth))
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def margin_sql(self, features: Sql) -> Sql:
        """Return the SQL equivalent of ``margins`` for an ``array<double>`` expression."""
        tree_exprs = ", ".join(_tree_to_sql(tree, features) for tree in self.trees)
        return f"aggregate(array({tree_exprs}), 0D, (margin, leaf) -> margin + leaf)"


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that map held-out margins to calibrated log-odds."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    # Use an upper bound on the Hessian instead of the exact one, so no step can overshoot.
    inverse_hessian = np.linalg.inv(inputs.T @ inputs / 4 + _L2_PENALTY * np.eye(2))
    coefficients = np.array([1.0, 0.0])
    for _ in range(500):
        coefficients += inverse_hessian @ (
            inputs.T @ (targets - sigmoid(inputs @ coefficients))
        )
    return float(coefficients[0]), float(coefficients[1])


@dataclass(frozen=True)
class _TreeBuilder:
    levels: list[tuple[np.ndarray, np.ndarray]]
    residuals: np.ndarray
    curvatures: np.ndarray
    rate: float

    def grow(self, rows: np.ndarray, max_depth: int) -> Tree:
        residual_sum = self.residuals[rows].sum()
        hessian_sum = self.curvatures[rows].sum()
        features = range(len(self.levels) if max_depth and len(rows) else 0)
        candidate_splits = [
            (*self._best_cut(rows, feature), feature) for feature in features
        ]
        score, split_bin, feature = max(candidate_splits, default=(0, 0, 0))
        if score - residual_sum**2 / (hessian_sum + _L2_PENALTY) < _MIN_GAIN:
            return round(
                float(self.rate * residual_sum / (hessian_sum + _L2_PENALTY)), 5
            )
        bin_values, bin_ids = self.levels[feature]
        is_below = bin_ids[rows] <= split_bin
        return Split(
            feature,
            float(bin_values[split_bin] + bin_values[bin_ids[rows][~is_below].min()])
            / 2,
            self.grow(rows[is_below], max_depth - 1),
            self.grow(rows[~is_below], max_depth - 1),
        )

    def _best_cut(self, rows: np.ndarray, feature: int) -> tuple[float, int]:
        """Return the score of the feature's best split and the last bin of its ``below`` child."""
        bin_ids = self.levels[feature][1][rows]
        weights = (None, self.residuals[rows], self.curvatures[rows])
        below = np.cumsum([np.bincount(bin_ids, weight) for weight in weights], axis=1)
        above = below[:, -1:] - below
        scores = sum(side[1] ** 2 / (side[2] + _L2_PENALTY) for side in (below, above))
        scores[np.minimum(below[0], above[0]) < _MIN_LEAF_ROWS] = 0
        return float(scores.max()), int(scores.argmax())


def _predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_below = features[:, tree.feature] <= tree.threshold
    return np.where(
        is_below,
        _predict_tree(tree.below, features),
        _predict_tree(tree.above, features),
    )


def _tree_to_sql(tree: Tree, features: Sql) -> Sql:
    if not isinstance(tree, Split):
        return f"{tree}D"
    below = _tree_to_sql(tree.below, features)
    above = _tree_to_sql(tree.above, features)
    condition = f"{features}[{tree.feature}] <= {tree.threshold}D"
    return f"CASE WHEN {condition} THEN {below} ELSE {above} END"
