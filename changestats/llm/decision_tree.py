"""A small classification tree using Gini impurity and cost-complexity pruning (Breiman et al., 1984)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A leaf with its ``prediction``, or a split on one feature with the subtrees ``at_most`` and ``above``."""

    prediction: bool
    feature: int = -1
    threshold: float = 0.0
    at_most: DecisionTree | None = None
    above: DecisionTree | None = None

    def predict(self, features: Sequence[float]) -> bool:
        node = self
        while node.at_most and node.above:
            node = (
                node.at_most if features[node.feature] <= node.threshold else node.above
            )
        return node.prediction

    def tests(self) -> int:
        return (
            1 + self.at_most.tests() + self.above.tests()
            if self.at_most and self.above
            else 0
        )

    def describe(self, feature_names: Sequence[str], indent: str = "") -> str:
        """Format the tree as human-readable nested conditions."""
        if not (self.at_most and self.above):
            return f"{indent}{self.prediction}\n"
        at_most, above = (
            branch.describe(feature_names, indent + "  ")
            for branch in (self.at_most, self.above)
        )
        return f"{indent}if {feature_names[self.feature]} <= {self.threshold:g}\n{at_most}{indent}else\n{above}"


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_gain: float = 0.0
) -> DecisionTree:
    """Fit a tree to boolean ``labels``, keeping only subtrees that fix more than ``min_gain`` errors per split.

    Ties between splits are broken by lowest feature index. A leaf with equal class counts predicts ``True``.
    """
    leaf = DecisionTree(bool(2 * labels.sum() >= len(labels)))
    if max_depth == 0 or labels.all() or not labels.any():
        return leaf
    splits = [
        (*split, i)
        for i, column in enumerate(features.T)
        if (split := _find_best_split(column, labels))
    ]
    if not splits:
        return leaf
    _, threshold, feature = min(
        splits, key=lambda split: (round(split[0], 9), split[2])
    )
    is_left = features[:, feature] <= threshold
    at_most, above = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_gain)
        for mask in (is_left, ~is_left)
    )
    tree = DecisionTree(leaf.prediction, feature, threshold, at_most, above)
    error_reduction = np.sum(labels != leaf.prediction) - np.sum(
        labels != [tree.predict(row) for row in features]
    )
    return tree if error_reduction > min_gain * tree.tests() else leaf


def _find_best_split(
    values: np.ndarray, labels: np.ndarray
) -> tuple[float, float] | None:
    """Return ``(impurity, threshold)`` for the lowest-impurity split, or ``None`` if all ``values`` are equal."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    positives = np.cumsum(labels[order])
    split_idx = np.flatnonzero(values[1:] > values[:-1])
    if not len(split_idx):
        return None
    sides = [
        (positives[split_idx], split_idx + 1),
        (positives[-1] - positives[split_idx], len(values) - split_idx - 1),
    ]
    impurity = sum(
        n_positive * (size - n_positive) / size for n_positive, size in sides
    )
    best_idx = split_idx[np.argmin(impurity)]
    return float(impurity.min()), float(values[best_idx] + values[best_idx + 1]) / 2
