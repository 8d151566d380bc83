"""A generalised additive model with pairwise interactions (GA2M) for binary classification.

Based on Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013). The log odds are a sum of lookup
tables: one per feature and one per selected feature pair. Cyclic gradient boosting updates each table in turn with a
shallow tree scaled by the learning rate. Each tree uses only its table's features and can be merged into that table,
so inference takes a few array lookups regardless of the number of trees. Inspecting the tables explains a prediction.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters.

    Main effects are trained for ``cycles`` rounds, with up to ``bins`` bins per feature and ``leaves`` leaves per tree.
    The top ``pairs`` feature pairs by gain on the residuals are then trained for ``pair_cycles`` rounds, with trees of
    depth two and up to ``pair_bins`` bins per feature. ``damping`` is the L2 regularisation term added to each leaf's
    Hessian sum, which keeps the values of nearly empty leaves small.
    """

    cycles: int = 60
    bins: int = 64
    leaves: int = 3
    pairs: int = 6
    pair_cycles: int = 30
    pair_bins: int = 16
    learning_rate: float = 0.05
    damping: float = 2.0


@dataclass
class Term:
    """A lookup table of log odds with one axis for each of its ``features``, binned by ``edges``."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass
class AdditiveModel:
    """A binary classifier whose log odds of label 1 are ``intercept`` plus one entry from each of its ``terms``."""

    intercept: float
    terms: list[Term]

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        return sum(
            (term.table.ravel()[term.cells(samples)] for term in self.terms),
            np.full(len(samples), self.intercept),
        )

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return _logistic(self.log_odds(samples))

    def to_json(self) -> str:
        payload = {
            "intercept": self.intercept,
            "terms": [vars(term) for term in self.terms],
        }
        return json.dumps(payload, default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> AdditiveModel:
        payload = json.loads(text)
        terms = [
            Term(
                tuple(term["features"]),
                list(map(np.array, term["edges"])),
                np.array(term["table"]),
            )
            for term in payload["terms"]
        ]
        return cls(payload["intercept"], terms)


def fit(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a model to a matrix of finite features and 0/1 labels. With no samples, the model always predicts 0.5."""
    model = AdditiveModel(
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), []
    )
    main_edges, pair_edges = (
        [_compute_bin_edges(values, bins) for values in samples.T]
        for bins in (params.bins, params.pair_bins)
    )
    main_terms = [
        _init_term((feature,), main_edges) for feature in range(len(main_edges))
    ]
    _boost(model, main_terms, params.cycles, samples, labels, params)

    derivatives = _gradients_and_hessians(model.log_odds(samples), labels)

    def interaction_gain(term: Term) -> float:
        return _fit_interaction_tree(
            _build_gradient_histogram(term, term.cells(samples), derivatives),
            params.damping,
        )[0]

    pair_terms = [
        _init_term(pair, pair_edges) for pair in combinations(range(len(pair_edges)), 2)
    ]
    top_pair_terms = sorted(pair_terms, key=interaction_gain, reverse=True)[
        : params.pairs
    ]
    _boost(model, top_pair_terms, params.pair_cycles, samples, labels, params)
    return model


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return edges for approximately equal-frequency bins, each midway between two adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    bin_ids = (np.cumsum(counts) - counts / 2) * bins // max(len(values), 1)
    split_indices = np.flatnonzero(np.diff(bin_ids))
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = [edges[feature] for feature in features]
    return Term(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _boost(
    model: AdditiveModel,
    terms: list[Term],
    cycles: int,
    samples: np.ndarray,
    labels: np.ndarray,
    params: BoostingParams,
) -> None:
    log_odds = model.log_odds(samples)
    cells_by_term = [term.cells(samples) for term in terms]
    for _ in range(cycles):
        for term, cells in zip(terms, cells_by_term):
            histogram = _build_gradient_histogram(
                term, cells, _gradients_and_hessians(log_odds, labels)
            )
            if len(term.features) == 1:
                tree = _fit_main_effect_tree(histogram, params.leaves, params.damping)
            else:
                tree = _fit_interaction_tree(histogram, params.damping)[1]
            step = params.learning_rate * tree
            term.table += step
            log_odds += step.ravel()[cells]
    model.terms += terms


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _gradients_and_hessians(
    log_odds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negated Hessian of each sample's log likelihood."""
    probabilities = _logistic(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_gradient_histogram(
    term: Term, cells: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Sum the gradients and Hessians per cell of the term's table, and stack the two sums on the last axis."""
    sums = [np.bincount(cells, weights, term.table.size) for weights in derivatives]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _leaf_value(sums: np.ndarray, damping: float) -> np.ndarray:
    """Return a leaf's Newton step from its gradient and Hessian sums."""
    return sums[..., 0] / (sums[..., 1] + damping)


def _leaf_gain(sums: np.ndarray, damping: float) -> np.ndarray:
    """Return twice the estimated log likelihood gain of a leaf's Newton step."""
    return sums[..., 0] * _leaf_value(sums, damping)


def _split_gains(histogram: np.ndarray, damping: float) -> np.ndarray:
    """Return the combined gain of both leaves for a split after each bin on the last bin axis."""
    left_sums = histogram.cumsum(axis=-2)
    return _leaf_gain(left_sums, damping) + _leaf_gain(
        left_sums[..., -1:, :] - left_sums, damping
    )


def _fit_main_effect_tree(
    histogram: np.ndarray, max_leaves: int, damping: float
) -> np.ndarray:
    """Grow a tree leaf-wise, always taking the split with the highest gain, and return its value for each bin."""
    bounds = [0, len(histogram)]
    for _ in range(max_leaves - 1):
        leaves = [histogram[start:end] for start, end in pairwise(bounds)]
        gains = np.concatenate(
            [
                _split_gains(leaf, damping) - _leaf_gain(leaf.sum(axis=0), damping)
                for leaf in leaves
            ]
        )
        bounds = sorted({*bounds, int(gains.argmax()) + 1})
    return np.repeat(
        _leaf_value(np.add.reduceat(histogram, bounds[:-1]), damping), np.diff(bounds)
    )


def _fit_interaction_tree(
    histogram: np.ndarray, damping: float
) -> tuple[float, np.ndarray]:
    """Return the gain and values of the best tree that splits on one feature, then on the other in each child."""

    def fit_first_axis(grid: np.ndarray) -> tuple[float, np.ndarray]:
        left_sums = grid.cumsum(axis=0)
        children = np.stack([left_sums, left_sums[-1] - left_sums])
        gains = _split_gains(children, damping).max(axis=-1).sum(axis=0)
        split = int(gains.argmax())
        values = [
            _fit_main_effect_tree(child, 2, damping) for child in children[:, split]
        ]
        return float(gains[split]), np.repeat(
            values, [split + 1, len(grid) - split - 1], axis=0
        )

    gain, values = fit_first_axis(histogram)
    swapped_gain, swapped_values = fit_first_axis(histogram.swapaxes(0, 1))
    return (gain, values) if gain >= swapped_gain else (swapped_gain, swapped_values.T)
