"""Gradient-boosted trees trained on a bounded sample and converted to a SQL expression for scoring at scale.

The trees are oblivious: all nodes at a level share the same split. Each tree reduces to a few comparisons and a
lookup, which Spark compiles to compact, branchless code.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLITS_PER_FEATURE = 12
RIDGE = 1.0


class Tree(NamedTuple):
    """An oblivious tree. Each level's ``feature > threshold`` split sets one leaf index bit, lowest bit first."""

    questions: list[tuple[str, int]]
    leaves: list[float]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    n_trees: int = 50,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> list[Tree]:
    """Fit trees by Newton boosting on the logistic loss. ``features`` has one integer column per feature name."""
    quantiles = np.linspace(0, 1, SPLITS_PER_FEATURE, endpoint=False)
    feature_thresholds = [
        np.unique(np.quantile(column, quantiles, method="lower"))
        for column in features.T
    ]
    splits = [
        (name, int(threshold))
        for name, thresholds in zip(feature_names, feature_thresholds)
        for threshold in thresholds
    ]
    split_masks = np.hstack(
        [
            column[:, None] > thresholds
            for column, thresholds in zip(features.T, feature_thresholds)
        ]
    )

    # Collapse rows with identical outcomes on every candidate split into one weighted row.
    split_masks, group_ids, weights = np.unique(
        split_masks, axis=0, return_inverse=True, return_counts=True
    )
    positive_counts = np.bincount(group_ids, labels)
    split_indicators = split_masks.astype(float)
    log_odds, trees = np.zeros(len(split_masks)), []
    for _ in range(n_trees):
        probs = sigmoid(log_odds)
        gradient_stats = np.stack(
            [positive_counts - weights * probs, weights * probs * (1 - probs)]
        )
        leaf_ids, split_ids = np.zeros(len(split_masks), int), []
        for level in range(depth):
            leaf_stats = gradient_stats[:, None] * (
                leaf_ids == np.arange(1 << level)[:, None]
            )
            right_stats = leaf_stats @ split_indicators
            left_stats = leaf_stats.sum(axis=2, keepdims=True) - right_stats
            gains = sum(
                (neg_grad**2 / (hess + RIDGE)).sum(axis=0)
                for neg_grad, hess in (right_stats, left_stats)
            )
            split_ids.append(gains.round(6).argmax())
            leaf_ids += split_masks[:, split_ids[-1]] * (1 << level)
        neg_grad, hess = (
            np.bincount(leaf_ids, stat, 1 << depth) for stat in gradient_stats
        )
        leaf_values = (learning_rate * neg_grad / (hess + RIDGE)).round(6)
        log_odds += leaf_values[leaf_ids]
        trees.append(
            Tree([splits[split_id] for split_id in split_ids], leaf_values.tolist())
        )
    return trees


def predict_margins(
    trees: Sequence[Tree], features: np.ndarray, feature_names: Sequence[str]
) -> np.ndarray:
    """Return the raw margin (the sum of the tree outputs) for each row of a sample."""
    columns = dict(zip(feature_names, features.T))
    margins = np.zeros(len(features))
    for tree in trees:
        leaf_ids = sum(
            (columns[name] > threshold) * (1 << level)
            for level, (name, threshold) in enumerate(tree.questions)
        )
        margins += np.take(tree.leaves, leaf_ids)
    return margins


def margin_column(trees: Sequence[Tree]) -> Column:
    """Build a column expression for the raw margin. Input column names must match the feature names."""

    def tree_to_sql(tree: Tree) -> str:
        leaf_id_sql = " | ".join(
            f"if({name} > {threshold}, {1 << level}, 0)"
            for level, (name, threshold) in enumerate(tree.questions)
        )
        return f"get(array({', '.join(f'{value}D' for value in tree.leaves)}), {leaf_id_sql})"

    return F.expr(
        f"aggregate(array({', '.join(map(tree_to_sql, trees))}), 0D, (total, leaf) -> total + leaf)"
    )


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    # Use an upper bound on the Hessian of the loss so that no step overshoots.
    inv_hessian_bound = np.linalg.pinv(design_matrix.T @ design_matrix / 4)
    coefficients = np.array([1.0, 0.0])
    while True:
        step = inv_hessian_bound @ (
            design_matrix.T @ (targets - sigmoid(design_matrix @ coefficients))
        )
        coefficients += step
        if np.abs(step).max() < 1e-5:
            return float(coefficients[0]), float(coefficients[1])


def best_threshold(
    probs: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the threshold with the lowest misclassification cost, breaking ties by distance to the Bayes threshold."""
    bayes_threshold = 1 / (1 + false_negative_cost)
    thresholds = np.array(
        sorted(
            [bayes_threshold, *np.linspace(0.1, 0.9, 17)],
            key=lambda t: abs(t - bayes_threshold),
        )
    )
    predictions = probs >= thresholds[:, None]
    return float(
        thresholds[
            (
                (predictions & ~labels).sum(axis=1)
                + false_negative_cost * (~predictions & labels).sum(axis=1)
            ).argmin()
        ]
    )
