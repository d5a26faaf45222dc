"""Gradient-boosted trees for binary classification, trained on a sample and scored as a Spark expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillhouse.functions import quote_identifier

# L2 regularization that shrinks leaf values towards 0, and the minimum loss reduction required for a split.
LEAF_L2_PENALTY = 1.0
MIN_GAIN = 0.5


@dataclass(frozen=True)
class Branch:
    """Split node that routes rows with ``feature`` at most ``threshold`` to ``low``. Leaves are plain floats."""

    feature: int
    threshold: float
    low: "Branch | float"
    high: "Branch | float"


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class BoostedTrees:
    names: tuple[str, ...]
    trees: tuple[Branch | float, ...]

    @classmethod
    def fit(
        cls,
        feature_names: Sequence[str],
        X: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 24,
        max_depth: int = 4,
        learning_rate: float = 0.5,
    ) -> "BoostedTrees":
        """Fit the ensemble, with each tree taking a Newton step on the remaining logistic loss (Friedman, 2001).

        Every distinct value is a candidate split threshold, so features should be binary flags or small counts.
        """
        splits = [
            (i, float(value))
            for i, column in enumerate(X.T)
            for value in np.unique(column)
        ]
        low_mask = np.column_stack([X[:, i] <= value for i, value in splits])

        def build_tree(
            indices: np.ndarray, grad_stats: np.ndarray, remaining_depth: int
        ) -> Branch | float:
            def score_leaf(sums: np.ndarray) -> np.ndarray:
                return sums[0] ** 2 / (sums[1] + LEAF_L2_PENALTY) / 2

            node_sums = grad_stats[:, indices].sum(axis=1)
            if remaining_depth:
                low_sums = grad_stats[:, indices] @ low_mask[indices]
                gains = (
                    score_leaf(low_sums)
                    + score_leaf(node_sums[:, None] - low_sums)
                    - score_leaf(node_sums)
                )
                best = gains.round(9).argmax()
                if gains[best] >= MIN_GAIN:
                    children = (
                        indices[low_mask[indices, best]],
                        indices[~low_mask[indices, best]],
                    )
                    return Branch(
                        *splits[best],
                        *(
                            build_tree(child, grad_stats, remaining_depth - 1)
                            for child in children
                        ),
                    )
            return float(
                learning_rate * node_sums[0] / (node_sums[1] + LEAF_L2_PENALTY)
            )

        trees, margins = [], np.zeros(len(X))
        for _ in range(num_trees):
            probs = sigmoid(margins)
            trees.append(
                build_tree(
                    np.arange(len(X)),
                    np.stack([labels - probs, probs * (1 - probs)]),
                    max_depth,
                )
            )
            margins += _predict_tree(trees[-1], X)
        return cls(tuple(feature_names), tuple(trees))

    def margins(self, X: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of the feature matrix ``X``."""
        return sum((_predict_tree(tree, X) for tree in self.trees), np.zeros(len(X)))

    def margin_column(self) -> Column:
        """Build a Spark expression that computes ``margins`` from the feature columns in ``names``."""

        def to_sql(node: Branch | float) -> str:
            if not isinstance(node, Branch):
                return f"{node!r}D"
            return f"IF({quote_identifier(self.names[node.feature])} <= {node.threshold!r}D, {to_sql(node.low)}, {to_sql(node.high)})"

        return expr(" + ".join(map(to_sql, self.trees)))


def _predict_tree(node: Branch | float, X: np.ndarray) -> np.ndarray | float:
    if not isinstance(node, Branch):
        return node
    return np.where(
        X[:, node.feature] <= node.threshold,
        _predict_tree(node.low, X),
        _predict_tree(node.high, X),
    )


def calibrate(
    margins: np.ndarray, labels: np.ndarray, num_iterations: int = 50
) -> tuple[float, float]:
    """Fit Platt scaling on held-out ``margins`` and ``labels``; return the slope and intercept (Platt, 1999)."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(num_iterations):
        probs = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        coefficients += 0.5 * np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])
