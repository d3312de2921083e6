"""A generalised additive model with pairwise interactions, for binary classification.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions"
(2013). Features are binned by quantile. Cyclic boosting fits a shallow tree to one feature at a time,
so each feature's trees sum to a single lookup table. The feature pairs that best explain the residuals
get two-dimensional tables in the same way. A score is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_L2_PENALTY = 5.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: bin counts, number of pairwise interactions, boosting rounds and learning rate."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    cycles: int = 50
    rate: float = 0.08


@dataclass(frozen=True)
class Term:
    """Per-bin log-odds contributions of a single feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], bin_edges: Sequence[np.ndarray]) -> Term:
        """Create a term with a zero-filled table, given the bin edges of all features."""
        term_edges = tuple(bin_edges[feature] for feature in features)
        return cls(
            features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, values[feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus additive terms. ``values`` always has shape ``(n_features, n_samples)``."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> AdditiveModel:
        """Fit a model to 0/1 labels. With no training samples, the model always predicts 0.5."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return cls(intercept, ())
        log_odds = np.full(len(labels), intercept)
        bin_edges = [_quantile_edges(feature, config.bins) for feature in values]
        main_effects = [
            Term.blank((feature,), bin_edges) for feature in range(len(values))
        ]
        _boost(main_effects, values, labels, log_odds, config)
        interactions = _select_top_interactions(
            values, *_derivatives(labels, log_odds), config
        )
        _boost(interactions, values, labels, log_odds, config)
        return cls(intercept, (*main_effects, *interactions))

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each sample."""
        log_odds = np.full(values.shape[1], self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _logistic(log_odds)


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    config: BoostingConfig,
):
    """Run cyclic boosting, updating the term tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(config.cycles):
        for term, cells in zip(terms, cells_by_term):
            hist = _histograms(cells, term.table.shape, *_derivatives(labels, log_odds))
            step = config.rate * (
                _fit_univariate_tree(hist, depth=2)
                if len(term.features) == 1
                else _fit_pair_tree(hist)[1]
            )
            term.table[...] += step
            log_odds += step.take(cells)


def _select_top_interactions(
    values: np.ndarray, neg_grad: np.ndarray, hess: np.ndarray, config: BoostingConfig
) -> list[Term]:
    bin_edges = [_quantile_edges(feature, config.pair_bins) for feature in values]
    bins = [
        np.searchsorted(edges, feature) for edges, feature in zip(bin_edges, values)
    ]

    def compute_gain(term: Term) -> float:
        row_bins, col_bins = (bins[feature] for feature in term.features)
        return _fit_pair_tree(
            _histograms(
                row_bins * term.table.shape[1] + col_bins,
                term.table.shape,
                neg_grad,
                hess,
            )
        )[0]

    nonconstant_features = [
        feature for feature, edges in enumerate(bin_edges) if len(edges)
    ]
    candidates = [
        Term.blank(pair, bin_edges) for pair in combinations(nonconstant_features, 2)
    ]
    return sorted(candidates, key=compute_gain, reverse=True)[: config.pairs]


def _fit_univariate_tree(hist: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return the Newton step for each bin."""
    if depth == 0 or hist.shape[1] == 1:
        neg_grad, hess = hist.sum(axis=1)
        return np.full(hist.shape[1], neg_grad / (hess + _L2_PENALTY))
    split = 1 + _split_gains(hist).argmax()
    return np.concatenate(
        [
            _fit_univariate_tree(hist[:, :split], depth - 1),
            _fit_univariate_tree(hist[:, split:], depth - 1),
        ]
    )


def _fit_pair_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and steps of the best tree that splits on one feature, then each child on the other."""

    def split_rows_first(grid: np.ndarray) -> tuple[float, np.ndarray]:
        left = grid.cumsum(axis=1)[:, :-1]
        right = grid.sum(axis=1, keepdims=True) - left
        gains = _split_gains(left).max(axis=-1) + _split_gains(right).max(axis=-1)
        split = gains.argmax()
        child_steps = [
            _fit_univariate_tree(child[:, split], depth=1) for child in (left, right)
        ]
        return gains[split], np.repeat(
            child_steps, [split + 1, len(gains) - split], axis=0
        )

    (gain, steps), (transposed_gain, transposed_steps) = split_rows_first(
        hist
    ), split_rows_first(hist.swapaxes(1, 2))
    return (
        (gain, steps)
        if gain >= transposed_gain
        else (transposed_gain, transposed_steps.T)
    )


def _split_gains(hist: np.ndarray) -> np.ndarray:
    left = hist.cumsum(axis=-1)[..., :-1]
    return sum(
        neg_grad**2 / (hess + _L2_PENALTY)
        for neg_grad, hess in (left, hist.sum(axis=-1, keepdims=True) - left)
    )


def _histograms(
    cells: np.ndarray, shape: tuple[int, ...], *weights: np.ndarray
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(cells, weight, np.prod(shape)).reshape(shape)
            for weight in weights
        ]
    )


def _derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probability = _logistic(log_odds)
    return labels - probability, probability * (1 - probability)


def _quantile_edges(feature: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between each quantile and the next distinct value, so ties share a bin."""
    unique_values = np.unique(feature)
    quantiles = np.quantile(feature, np.arange(1, num_bins) / num_bins, method="lower")
    lower_idx = np.unique(
        np.minimum(np.searchsorted(unique_values, quantiles), len(unique_values) - 2)
    )
    lower_idx = lower_idx[lower_idx >= 0]
    return (unique_values[lower_idx] + unique_values[lower_idx + 1]) / 2


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
