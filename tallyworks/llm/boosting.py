"""Gradient-boosted trees, trained on a bounded sample and compiled to SQL for inference."""

from dataclasses import dataclass

import numpy as np

from tallyworks.llm.calibration import sigmoid


@dataclass(frozen=True)
class Split:
    """Tree node that routes rows to `low` if their `feature` value is at most `limit`, else `high`.

    A numeric child is a leaf value.
    """

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble whose leaf values sum to the log-odds of the positive class."""

    trees: list[Split | float]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 40,
        max_depth: int = 4,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss. Features must be small non-negative integers."""
        trees, margins = [], np.zeros(len(labels))
        for _ in range(num_trees):
            probs = sigmoid(margins)
            residuals = learning_rate * (labels - probs)
            trees.append(
                _grow_tree(features, residuals, probs * (1 - probs), max_depth)
            )
            margins += _predict_tree(trees[-1], features)
        return cls(trees)

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def sql(self, features_expr: str) -> str:
        """Return a SQL expression for the margin, given a SQL expression for the feature array."""

        def node_to_sql(node: Split | float) -> str:
            if not isinstance(node, Split):
                return f"{node:.17e}"
            condition = f"{features_expr}[{node.feature}] <= {node.limit}"
            return f"if({condition}, {node_to_sql(node.low)}, {node_to_sql(node.high)})"

        return " + ".join(map(node_to_sql, self.trees))


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, max_depth: int
) -> Split | float:
    """Grow a tree using histogram-based split finding.

    The `+ 1` in each denominator is L2 regularization, which shrinks leaves with few samples.
    """
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_score = residual_sum**2 / (hessian_sum + 1) + 1e-3
    best_split = None
    for feature, values in enumerate(features.T if max_depth and len(features) else []):
        low_residual, low_hessian = (
            np.bincount(values, weights).cumsum() for weights in (residuals, hessians)
        )
        scores = low_residual**2 / (low_hessian + 1) + (
            residual_sum - low_residual
        ) ** 2 / (hessian_sum - low_hessian + 1)
        if scores.max() > best_score:
            best_score = scores.max()
            best_split = (feature, int(scores.argmax()))
    if best_split is None:
        return float(residual_sum / (hessian_sum + 1))
    low_mask = features[:, best_split[0]] <= best_split[1]
    low_residual, high_residual = (
        _grow_tree(features[mask], residuals[mask], hessians[mask], max_depth - 1)
        for mask in (low_mask, ~low_mask)
    )
    return Split(*best_split, low_residual, high_residual)


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(node, Split):
        return node
    low_mask = features[:, node.feature] <= node.limit
    return np.where(
        low_mask, _predict_tree(node.low, features), _predict_tree(node.high, features)
    )
