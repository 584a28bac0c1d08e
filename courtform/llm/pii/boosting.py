"""Gradient-boosted trees, trained on a bounded sample and evaluated as one SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Branch:
    """A split node that routes rows with ``feature`` <= ``limit`` to ``low``. Leaves are floats."""

    feature: int
    limit: int
    low: "Branch | float"
    high: "Branch | float"


Tree = Branch | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    learning_rate: float,
) -> list[Tree]:
    """Fit trees to non-negative integer features, each as a Newton step on the logistic loss."""
    num_features = features.shape[1]
    bins = np.minimum(features, _BINS - 1) + _BINS * np.arange(num_features)

    def grow_tree(
        rows: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth_left: int
    ) -> Tree:
        resid_sum = residuals[rows].sum()
        hess_sum = hessians[rows].sum()
        leaf = float(learning_rate * resid_sum / (hess_sum + _L2_PENALTY))
        if not depth_left:
            return leaf
        left_resid, left_hess = (
            np.bincount(
                bins[rows].ravel(),
                np.repeat(values[rows], num_features),
                _BINS * num_features,
            )
            .reshape(num_features, _BINS)
            .cumsum(axis=1)
            for values in (residuals, hessians)
        )
        gains = left_resid**2 / (left_hess + _L2_PENALTY) - resid_sum**2 / (
            hess_sum + _L2_PENALTY
        )
        gains += (resid_sum - left_resid) ** 2 / (hess_sum - left_hess + _L2_PENALTY)
        if gains.max() < 1e-3:
            return leaf
        feature, threshold = divmod(int(gains.argmax()), _BINS)
        is_left = features[rows, feature] <= threshold
        children = (
            grow_tree(subset, residuals, hessians, depth_left - 1)
            for subset in (rows[is_left], rows[~is_left])
        )
        return Branch(feature, threshold, *children)

    trees, scores = [], np.zeros(len(labels))
    for _ in range(num_trees):
        probs = sigmoid(scores)
        trees.append(
            grow_tree(
                np.arange(len(labels)), labels - probs, probs * (1 - probs), max_depth
            )
        )
        scores += predict_margins(trees[-1:], features)
    return trees


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return the raw margin (sum of tree outputs) for each row of features."""

    def predict(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, Branch):
            return tree
        return np.where(
            features[:, tree.feature] <= tree.limit,
            predict(tree.low),
            predict(tree.high),
        )

    return sum(map(predict, trees), np.zeros(len(features)))


def margin_sql(trees: Sequence[Tree], features_sql: str) -> str:
    """Return the SQL equivalent of `predict_margins` for the given feature array expression."""

    def to_sql(tree: Tree) -> str:
        if not isinstance(tree, Branch):
            return f"{tree!r}D"
        condition = f"{features_sql}[{tree.feature}] <= {tree.limit}"
        return f"IF({condition}, {to_sql(tree.low)}, {to_sql(tree.high)})"

    return f"aggregate(array({', '.join(map(to_sql, trees))}), 0D, (total, leaf) -> total + leaf)"


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling to held-out scores and return the slope and intercept (Platt, 1999)."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([scores, np.ones(len(scores))])
    weights = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(weights[0]), float(weights[1])


def find_precision_threshold(
    precision: float, probs: np.ndarray, labels: np.ndarray
) -> float:
    """Return the lowest threshold >= 0.5 that achieves ``precision``, or 1.0 if none does."""
    for threshold in (0.5, *np.unique(probs[probs > 0.5])):
        selected = labels[probs >= threshold]
        if selected.sum() >= precision * len(selected):
            return float(threshold)
    return 1.0


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(scores / 2)) / 2
