"""Gradient-boosted trees that are fitted to a bounded sample and applied as a native column expression.

MLlib models score through a vector UDF. These trees compile to nested ``CASE`` expressions, which support codegen.
Training uses Newton boosting with logistic loss (Friedman 2001; Chen and Guestrin 2016).
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from fleetloom.functions.text import quote_name

Features = Mapping[str, np.ndarray]
PENALTY, MIN_GAIN = 1.0, 0.1


@dataclass(frozen=True)
class Split:
    """A tree node. Rows with ``feature <= cut`` go to ``low``, others to ``high``. A child is a split or a leaf value."""

    feature: str
    cut: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: Features,
        labels: np.ndarray,
        num_rounds: int = 30,
        max_depth: int = 4,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit to binary labels. Each round adds a tree that corrects the log-odds of the previous trees."""
        trees, margin = [], np.zeros(len(labels))
        for _ in range(num_rounds):
            probs = 1 / (1 + np.exp(-margin))
            trees.append(
                _grow_tree(
                    features,
                    labels - probs,
                    probs * (1 - probs),
                    max_depth,
                    learning_rate,
                )
            )
            margin += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def predict(self, features: Features) -> np.ndarray:
        """Return positive-class probabilities for in-memory rows."""
        base_margin = np.zeros(len(next(iter(features.values()))))
        return 1 / (
            1
            + np.exp(
                -sum(
                    (_predict_tree(tree, features) for tree in self.trees), base_margin
                )
            )
        )

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over columns named after the features."""
        return expr(f"1 / (1 + exp(-({' + '.join(map(_tree_to_sql, self.trees))})))")


def _grow_tree(
    features: Features,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    def score_node(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + PENALTY)

    total_residual = residuals.sum()
    total_hessian = hessians.sum()
    best_split = None
    best_score = score_node(total_residual, total_hessian) + MIN_GAIN
    for name, values in features.items() if max_depth else ():
        unique_values, bin_indices = np.unique(values, return_inverse=True)
        low_residual, low_hessian = (
            np.bincount(bin_indices, weights).cumsum()[:-1]
            for weights in (residuals, hessians)
        )
        scores = score_node(low_residual, low_hessian) + score_node(
            total_residual - low_residual, total_hessian - low_hessian
        )
        if len(scores) and scores.max() > best_score:
            best_split = (
                name,
                float(unique_values[scores.argmax() : scores.argmax() + 2].mean()),
            )
            best_score = scores.max()
    if best_split is None:
        return float(learning_rate * total_residual / (total_hessian + PENALTY))

    def grow_child(mask: np.ndarray) -> Split | float:
        child_features = {name: values[mask] for name, values in features.items()}
        return _grow_tree(
            child_features,
            residuals[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )

    low_mask = features[best_split[0]] <= best_split[1]
    return Split(*best_split, grow_child(low_mask), grow_child(~low_mask))


def _predict_tree(tree: Split | float, features: Features) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    return np.where(
        features[tree.feature] <= tree.cut,
        _predict_tree(tree.low, features),
        _predict_tree(tree.high, features),
    )


def _tree_to_sql(tree: Split | float) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    return f"CASE WHEN {quote_name(tree.feature)} <= {tree.cut!r}D THEN {_tree_to_sql(tree.low)} ELSE {_tree_to_sql(tree.high)} END"
