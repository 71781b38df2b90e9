"""Gradient-boosted trees fitted on a small table of counts and evaluated as a SQL expression."""

from typing import NamedTuple

import numpy as np

# The L2 penalty on leaf values, and the minimum loss reduction required to split a node.
LEAF_L2_PENALTY = 1.0
MIN_SPLIT_GAIN = 1.0


class Split(NamedTuple):
    """A tree node that routes rows with a feature value <= ``limit`` to ``low``. Children are splits or leaf values."""

    feature: int
    limit: int
    low: "Tree"
    high: "Tree"


Tree = Split | float


class BoostedTrees(NamedTuple):
    """A tree ensemble whose leaf values sum to the log odds of the positive class."""

    trees: tuple[Tree, ...]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of integer features."""
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def sql(self, features_sql: str) -> str:
        """Build a SQL expression for the log odds, given an expression for the feature array."""

        def to_sql(tree: Tree) -> str:
            if not isinstance(tree, Split):
                return f"{tree!r}D"
            return f"if({features_sql}[{tree.feature}] <= {tree.limit}, {to_sql(tree.low)}, {to_sql(tree.high)})"

        return " + ".join(map(to_sql, self.trees))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees that minimise log loss with second-order steps (Friedman, 2001). ``counts`` are sample weights."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(num_trees):
        probs = sigmoid(margins)
        trees.append(
            _build_tree(
                features,
                counts * (labels - probs),
                counts * probs * (1 - probs),
                max_depth,
                learning_rate,
            )
        )
        margins += _predict_tree(trees[-1], features)
    return BoostedTrees(tuple(trees))


def calibrate(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling on held-out margins and return the slope and intercept (Platt, 1999)."""
    positives = counts @ labels
    negatives = counts @ (1 - labels)
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design, coefs = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, design @ candidate) - targets * (design @ candidate)
        )

    for _ in range(30):
        probs = sigmoid(design @ coefs)
        hessian = (design.T * counts * probs * (1 - probs)) @ design + np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (counts * (targets - probs)))
        # Use a line search because a full Newton step can overshoot when the classes are nearly separable.
        coefs = min((coefs + step / 2**halvings for halvings in range(10)), key=loss)
    return float(coefs[0]), float(coefs[1])


def _predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    return np.where(
        features[:, tree.feature] <= tree.limit,
        _predict_tree(tree.low, features),
        _predict_tree(tree.high, features),
    )


def _build_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Tree:
    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return np.square(residual_sum) / (hessian_sum + LEAF_L2_PENALTY)

    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_score = score_leaf(residual_sum, hessian_sum) + MIN_SPLIT_GAIN
    best_split = None
    for feature, values in enumerate(features.T if max_depth else ()):
        left_residual, left_hessian = (
            np.bincount(values, weights).cumsum() for weights in (residuals, hessians)
        )
        scores = score_leaf(left_residual, left_hessian) + score_leaf(
            residual_sum - left_residual, hessian_sum - left_hessian
        )
        if scores.max() > best_score:
            best_score = scores.max()
            best_split = (feature, int(scores.argmax()))
    if best_split is None:
        return float(learning_rate * residual_sum / (hessian_sum + LEAF_L2_PENALTY))
    is_left = features[:, best_split[0]] <= best_split[1]
    children = (
        _build_tree(
            features[mask],
            residuals[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (is_left, ~is_left)
    )
    return Split(*best_split, *children)
