"""Gradient-boosted trees for binary classification, fitted on a small sample and applied as a SQL expression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_BINS = 32
_L2_PENALTY = 1.0
_MIN_SAMPLES_PER_LEAF = 5


def fit_log_odds(
    features: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    trees: int,
    depth: int,
    rate: float,
) -> str:
    """Fit the model and return the positive-class log-odds as a SQL expression over the ``feature_names`` columns.

    Each tree takes a Newton step on the logistic loss and splits at feature quantiles. The prior is slightly below
    0.5, so an empty training set predicts the negative class.
    """
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return f"{bias}D"
    bin_edges = [
        np.unique(np.quantile(column, np.arange(1, _BINS) / _BINS, method="lower"))
        for column in features.T
    ]
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    log_odds = np.full(len(labels), bias)

    def grow_tree(
        rows: np.ndarray, grad: np.ndarray, hess: np.ndarray, remaining_depth: int
    ) -> str:
        split = (
            _find_best_split(bins[:, rows], grad[rows], hess[rows])
            if remaining_depth
            else None
        )
        if split is None:
            leaf_value = -rate * grad[rows].sum() / (hess[rows].sum() + _L2_PENALTY)
            log_odds[rows] += leaf_value
            return f"{leaf_value}D"
        feature, split_bin = split
        left_mask = bins[feature, rows] <= split_bin
        subtrees = ", ".join(
            grow_tree(rows[mask], grad, hess, remaining_depth - 1)
            for mask in (left_mask, ~left_mask)
        )
        return f"IF({feature_names[feature]} <= {bin_edges[feature][split_bin]}D, {subtrees})"

    tree_exprs = []
    for _ in range(trees):
        probs = 1 / (1 + np.exp(-log_odds))
        tree_exprs.append(
            grow_tree(
                np.arange(len(labels)), probs - labels, probs * (1 - probs), depth
            )
        )
    # Aggregate over an array so codegen does not inline every tree into one method too large for the JIT compiler.
    return f"aggregate(array({', '.join(tree_exprs)}), {bias}D, (total, term) -> total + term)"


def _find_best_split(
    bins: np.ndarray, grad: np.ndarray, hess: np.ndarray
) -> tuple[int, int] | None:
    """Return the highest-gain split as (feature, last bin of the left child), or None if no split reduces the loss."""
    histograms = [
        [np.bincount(feature, weights, _BINS) for feature in bins]
        for weights in (grad, hess, None)
    ]
    left_grad, left_hess, left_counts = np.cumsum(histograms, axis=2)
    gains = (
        left_grad**2 / (left_hess + _L2_PENALTY)
        + (grad.sum() - left_grad) ** 2 / (hess.sum() - left_hess + _L2_PENALTY)
        - grad.sum() ** 2 / (hess.sum() + _L2_PENALTY)
    )
    gains[np.minimum(left_counts, len(grad) - left_counts) < _MIN_SAMPLES_PER_LEAF] = 0
    return divmod(int(gains.argmax()), _BINS) if gains.max() > 1e-6 else None
