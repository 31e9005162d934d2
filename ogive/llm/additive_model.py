"""A generalised additive model with pairwise interactions, as lookup tables (Lou, Caruana, Gehrke and Hooker 2013)."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to each leaf's Hessian sum to shrink updates for leaves with few or confidently classified samples.
LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Each cycle adds one shallow tree, scaled by the learning ``rate``, to every term."""

    bins: int = 64
    leaves: int = 3
    cycles: int = 60
    pairs: int = 8
    pair_bins: int = 16
    pair_cycles: int = 20
    rate: float = 0.05


@dataclass
class Term:
    """A lookup table of log-odds with one axis per feature, binned by that feature's ``edges``."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    @classmethod
    def empty(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> "Term":
        """Create a zero-initialised term for ``features``, given the bin edges of all features."""
        term_edges = [edges[feature] for feature in features]
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the flat table index of each sample. ``values`` has shape ``(n_features, n_samples)``."""
        bin_indices = [
            np.searchsorted(bin_edges, values[feature])
            for feature, bin_edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass
class AdditiveModel:
    """A binary classifier whose log-odds are the intercept plus one table entry per term."""

    intercept: float
    terms: list[Term]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample (column) of ``values``."""
        log_odds = np.full(values.shape[1], self.intercept, float)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Boost one main effect per feature, then interactions for the feature pairs that best explain the residuals.

    If either class is absent, return an intercept-only model that predicts the smoothed positive rate.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    intercept = float(np.log((n_positive + 1) / (n_negative + 1)))
    if not n_positive or not n_negative:
        return AdditiveModel(intercept, [])

    log_odds = np.full(len(labels), intercept)
    main_edges, pair_edges = (
        [_compute_bin_edges(row, n_bins) for row in values]
        for n_bins in (config.bins, config.pair_bins)
    )
    main_terms = [Term.empty((feature,), main_edges) for feature in range(len(values))]
    _boost(main_terms, config.cycles, values, labels, log_odds, config)
    pair_terms = [
        Term.empty(pair, pair_edges)
        for pair in _rank_feature_pairs(values, pair_edges, labels, log_odds)[
            : config.pairs
        ]
    ]
    _boost(pair_terms, config.pair_cycles, values, labels, log_odds, config)
    return AdditiveModel(intercept, main_terms + pair_terms)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return half quantile and half equal-width bin edges, so that a rare group far in a tail gets its own bins."""
    quantiles = np.quantile(values, np.linspace(0.005, 0.995, n_bins // 2))
    return np.unique(
        [*quantiles, *np.linspace(quantiles[0], quantiles[-1], n_bins // 2)]
    )


def _derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _histogram(
    cell_indices: np.ndarray,
    shape: tuple[int, ...],
    derivatives: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    """Return the residual and Hessian sums per cell, stacked along the first axis."""
    return np.stack(
        [
            np.bincount(cell_indices, weights, np.prod(shape)).reshape(shape)
            for weights in derivatives
        ]
    )


def _boost(
    terms: list[Term],
    cycles: int,
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    config: BoostingConfig,
) -> None:
    """Run cyclic gradient boosting, updating the terms' tables and ``log_odds`` in place."""
    terms_with_indices = [(term, term.cells(values)) for term in terms]
    for term, cell_indices in terms_with_indices * cycles:
        histogram = _histogram(
            cell_indices, term.table.shape, _derivatives(labels, log_odds)
        )
        tree = (
            _fit_univariate_tree(histogram, config.leaves)
            if term.table.ndim == 1
            else _fit_interaction_tree(histogram)[1]
        )
        term.table += config.rate * tree
        log_odds += (config.rate * tree).take(cell_indices)


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + LEAF_L2_PENALTY)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the total leaf gain for a split after each bin of the last axis. The last entry represents no split."""
    left_sums = histogram.cumsum(axis=-1)
    return _leaf_gain(left_sums) + _leaf_gain(left_sums[..., -1:] - left_sums)


def _fit_univariate_tree(histogram: np.ndarray, max_leaves: int) -> np.ndarray:
    """Grow a single-feature tree best-first and return its value for each bin."""
    bounds = [0, histogram.shape[1]]
    for _ in range(max_leaves - 1):
        gains = (
            _split_gains(leaf) for leaf in np.split(histogram, bounds[1:-1], axis=1)
        )
        bounds = sorted(
            {
                *bounds,
                int(np.concatenate([gain - gain[-1] for gain in gains]).argmax()) + 1,
            }
        )
    return np.repeat(
        _leaf_value(np.add.reduceat(histogram, bounds[:-1], axis=1)), np.diff(bounds)
    )


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and cell values of the best tree that splits on one feature, then on the other in each child."""

    def fit_row_split(histogram: np.ndarray) -> tuple[float, np.ndarray]:
        left_sums = histogram.cumsum(axis=1)
        gains = _split_gains(left_sums).max(axis=1) + _split_gains(
            left_sums[:, -1:] - left_sums
        ).max(axis=1)
        split = int(gains.argmax())
        subtrees = [
            _fit_univariate_tree(child, 2)
            for child in (left_sums[:, split], left_sums[:, -1] - left_sums[:, split])
        ]
        return gains[split], np.repeat(
            subtrees, [split + 1, len(gains) - split - 1], axis=0
        )

    (row_gain, row_tree), (col_gain, col_tree) = fit_row_split(
        histogram
    ), fit_row_split(histogram.swapaxes(1, 2))
    return (row_gain, row_tree) if row_gain >= col_gain else (col_gain, col_tree.T)


def _rank_feature_pairs(
    values: np.ndarray,
    edges: list[np.ndarray],
    labels: np.ndarray,
    log_odds: np.ndarray,
) -> list[tuple[int, int]]:
    derivatives = _derivatives(labels, log_odds)
    bin_indices = [
        np.searchsorted(bin_edges, row)
        for bin_edges, row in zip(edges, values, strict=True)
    ]

    def interaction_gain(pair: tuple[int, int]) -> float:
        first, second = pair
        shape = (len(edges[first]) + 1, len(edges[second]) + 1)
        return _fit_interaction_tree(
            _histogram(
                bin_indices[first] * shape[1] + bin_indices[second], shape, derivatives
            )
        )[0]

    return sorted(
        combinations(range(len(values)), 2), key=interaction_gain, reverse=True
    )
