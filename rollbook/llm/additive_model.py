"""A generalized additive classifier with pairwise interactions (Lou et al., KDD 2013).

The log-odds are a sum of lookup-table terms: one main effect per feature and a few pairwise
interactions. Training uses cyclic boosting, which updates each term in turn with a shallow tree
that splits only on that term's features. Inference needs only binning and table lookups.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for cyclic boosting.

    Attributes:
        bins: Maximum number of bins per main effect.
        pair_bins: Maximum number of bins per axis of an interaction term.
        pairs: Number of pairwise interaction terms.
        cycles: Number of boosting rounds per term.
        rate: Learning rate applied to each tree.
        damping: L2 regularization added to a leaf's Hessian to shrink updates from small leaves.
    """

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 60
    rate: float = 0.05
    damping: float = 2.0


class Term(NamedTuple):
    """A model term, stored as bin edges and a lookup table with one axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bin_indices = [
            np.searchsorted(edges, samples[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


class AdditiveModel(NamedTuple):
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: Sequence[Term]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _sigmoid(log_odds)


def fit(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the model to a feature matrix and binary (0/1) labels.

    If either class is missing, the model predicts the smoothed label mean (0.5 for empty input).
    """
    n_positive = labels.sum()
    intercept = float(np.log((n_positive + 0.5) / (len(labels) - n_positive + 0.5)))
    if n_positive in (0, len(labels)):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)
    bin_edges = [_quantile_bin_edges(column, config.bins) for column in samples.T]
    main_effects = [
        _empty_term((feature,), bin_edges) for feature in range(len(bin_edges))
    ]
    _boost(main_effects, samples, labels, log_odds, config)
    interactions = _select_interaction_terms(
        samples, _gradients_and_hessians(labels, log_odds), config
    )
    _boost(interactions, samples, labels, log_odds, config)
    return AdditiveModel(intercept, main_effects + interactions)


def _boost(
    terms: Sequence[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    config: BoostingConfig,
) -> None:
    """Run cyclic boosting, updating the term tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(samples) for term in terms]
    for _ in range(config.cycles):
        for term, cells in zip(terms, cells_by_term):
            hist = _histogram(
                cells, _gradients_and_hessians(labels, log_odds), term.table.shape
            )
            update = config.rate * _fit_tree(hist, config.damping)[1]
            term.table[...] += update
            log_odds += update.ravel()[cells]


def _select_interaction_terms(
    samples: np.ndarray, grad_hess: np.ndarray, config: BoostingConfig
) -> list[Term]:
    """Return zeroed terms for the feature pairs with the best single-tree gain on the residuals."""
    bin_edges = [_quantile_bin_edges(column, config.pair_bins) for column in samples.T]
    bin_indices = [
        np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)
    ]

    def compute_gain(term: Term) -> float:
        cells = np.ravel_multi_index(
            [bin_indices[feature] for feature in term.features], term.table.shape
        )
        return _fit_tree(
            _histogram(cells, grad_hess, term.table.shape), config.damping
        )[0]

    candidates = [
        _empty_term(pair, bin_edges)
        for pair in itertools.combinations(range(len(bin_edges)), 2)
    ]
    return sorted(candidates, key=compute_gain, reverse=True)[: config.pairs]


def _fit_tree(
    hist: np.ndarray, l2_reg: float, depth: int = 2
) -> tuple[float, np.ndarray]:
    """Fit a greedy tree to a gradient/Hessian histogram and return its gain and per-cell values."""

    def score_leaf(totals: np.ndarray) -> np.ndarray:
        return totals[0] ** 2 / (totals[1] + l2_reg)

    total = hist.reshape(2, -1).sum(axis=1)
    splits = []
    for axis in range(1, hist.ndim if depth else 1):
        marginal_hist = (
            np.moveaxis(hist, axis, 1).reshape(2, hist.shape[axis], -1).sum(axis=2)
        )
        left_sums = marginal_hist.cumsum(axis=1)[:, :-1]
        gains = (
            score_leaf(left_sums)
            + score_leaf(total[:, None] - left_sums)
            - score_leaf(total)
        )
        if len(gains) and gains.max() > 0:
            splits.append((gains.max(), axis, gains.argmax() + 1))
    if not splits:
        return 0.0, np.full(hist.shape[1:], total[0] / (total[1] + l2_reg))
    gain, axis, split_idx = max(splits)
    gains, values = zip(
        *(
            _fit_tree(child, l2_reg, depth - 1)
            for child in np.split(hist, [split_idx], axis)
        )
    )
    return gain + sum(gains), np.concatenate(values, axis - 1)


def _quantile_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute roughly equal-frequency bin edges at midpoints between observed values."""
    distinct = np.unique(values).astype(np.float64)
    quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    lower_indices = np.unique(np.searchsorted(distinct, quantiles))
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _empty_term(features: tuple[int, ...], bin_edges: Sequence[np.ndarray]) -> Term:
    term_edges = tuple(bin_edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
    )


def _histogram(
    cells: np.ndarray, grad_hess: np.ndarray, shape: tuple[int, ...]
) -> np.ndarray:
    sums = [np.bincount(cells, weights, np.prod(shape)) for weights in grad_hess]
    return np.reshape(sums, (2, *shape))


def _gradients_and_hessians(labels: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Compute the per-sample gradient and negative Hessian of the log-likelihood."""
    probs = _sigmoid(log_odds)
    return np.array([labels - probs, probs * (1 - probs)])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
