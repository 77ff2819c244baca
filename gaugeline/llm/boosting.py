"""Gradient-boosted trees trained on a bounded sample and compiled to a single SQL expression for inference."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from gaugeline.llm.fitting import sigmoid

_LEAF_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


class _Split(NamedTuple):
    feature: int
    limit: int
    low: "_Split | float"
    high: "_Split | float"


def _grow_tree(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> _Split | float:
    """Grow a tree using histogram-based split finding, with Newton-step leaf values."""
    g_sum, h_sum = gradients.sum(), hessians.sum()
    best_gain = g_sum**2 / (h_sum + _LEAF_L2_PENALTY) + _MIN_GAIN
    best_split = None
    for feature, values in enumerate(features.T if depth and len(features) else ()):
        g_left = np.bincount(values, gradients).cumsum()
        h_left = np.bincount(values, hessians).cumsum()
        gains = g_left**2 / (h_left + _LEAF_L2_PENALTY) + (g_sum - g_left) ** 2 / (
            h_sum - h_left + _LEAF_L2_PENALTY
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if not best_split:
        return float(-g_sum / (h_sum + _LEAF_L2_PENALTY))
    is_left = features[:, best_split[0]] <= best_split[1]
    return _Split(
        *best_split,
        *(
            _grow_tree(features[mask], gradients[mask], hessians[mask], depth - 1)
            for mask in (is_left, ~is_left)
        ),
    )


def _predict_tree(tree: _Split | float, features: np.ndarray) -> np.ndarray | float:
    if isinstance(tree, float):
        return tree
    return np.where(
        features[:, tree.feature] <= tree.limit,
        _predict_tree(tree.low, features),
        _predict_tree(tree.high, features),
    )


def _tree_to_sql(tree: _Split | float, cols: Sequence[str]) -> str:
    if isinstance(tree, float):
        return f"{tree}D"
    return f"IF({cols[tree.feature]} <= {tree.limit}, {_tree_to_sql(tree.low, cols)}, {_tree_to_sql(tree.high, cols)})"


class BoostedTrees:
    """Binary classifier trained with logistic loss. Features must be small non-negative integers."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 20,
        depth: int = 5,
        learning_rate: float = 0.6,
    ):
        self._trees, self._rate = [], learning_rate
        margins = np.zeros(len(labels))
        for _ in range(n_trees):
            probs = sigmoid(margins)
            self._trees.append(
                _grow_tree(features, probs - labels, probs * (1 - probs), depth)
            )
            margins += learning_rate * _predict_tree(self._trees[-1], features)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of each row."""
        return self._rate * sum(
            (_predict_tree(tree, features) for tree in self._trees),
            np.zeros(len(features)),
        )

    def margin_sql(self, feature_cols: Sequence[str]) -> str:
        """Return a SQL expression equivalent to ``margins`` over the given feature columns."""
        return f"{self._rate}D * ({' + '.join(_tree_to_sql(tree, feature_cols) for tree in self._trees)})"
