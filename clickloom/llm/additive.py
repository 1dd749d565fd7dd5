"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

The log-odds are a sum of table lookups: one per binned feature, and one for each of a few
selected feature pairs. Each table can be inspected independently to interpret the model.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from math import log

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Cyclic boosting hyperparameters. Each round updates every table in turn with one scaled, shallow tree."""

    bins: int = 32
    rounds: int = 80
    pairs: int = 6
    pair_rounds: int = 30
    depth: int = 2
    learning_rate: float = 0.08
    shrinkage: float = 3.0


DEFAULT_BOOSTING = BoostingConfig()


@dataclass(frozen=True)
class AdditiveModel:
    """Bin `edges` for each feature, and a log-odds lookup table for each feature and selected pair."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return bin indices with shape (n_features, n_rows)."""
        return np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T, strict=True)
            ]
        )

    def score(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def fit_additive(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = DEFAULT_BOOSTING
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    With no training rows, every score is 0.5. With a single class, every score is the smoothed base rate.
    """
    num_positives = float(labels.sum())
    edges = [_bin_edges(values, config.bins) for values in features.T]
    model = AdditiveModel(
        edges, log((num_positives + 1) / (len(labels) - num_positives + 1)), {}
    )
    if 0 < num_positives < len(labels):
        trainer = _BoostingTrainer(model, model.bins(features), labels, config)
        nonconstant_features = [
            feature for feature, feature_edges in enumerate(edges) if len(feature_edges)
        ]
        trainer.boost([(feature,) for feature in nonconstant_features], config.rounds)
        trainer.boost(
            trainer.strongest(list(combinations(nonconstant_features, 2))),
            config.pair_rounds,
        )
    return model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges midway between distinct values: half at quantiles, and half in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, num_bins // 2) * len(values) / (num_bins // 2)
    )
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 2]
    split_indices = np.union1d(
        quantile_indices[quantile_indices < len(distinct) - 1], gap_indices
    )
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


class _BoostingTrainer:
    """Newton boosting with log loss. Trees are grown on histograms of per-cell residual and Hessian sums."""

    def __init__(
        self,
        model: AdditiveModel,
        bins: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig,
    ) -> None:
        self.model = model
        self.bins = bins
        self.labels = labels
        self.boosting = config
        self.log_odds = np.full(len(labels), model.intercept)

    def boost(self, terms: Sequence[Term], num_rounds: int) -> None:
        cells = {term: self._cells(term) for term in terms}
        self.model.tables.update({term: np.zeros(self._shape(term)) for term in terms})
        for _ in range(num_rounds):
            for term in terms:
                step = self.boosting.learning_rate * self._tree(
                    self._histogram(term, cells[term]), self.boosting.depth
                )
                self.model.tables[term] += step
                self.log_odds += step.ravel()[cells[term]]

    def strongest(self, pairs: list[Term]) -> list[Term]:
        """Return the top pairs by the gain of their best four-quadrant split (the paper's FAST ranking)."""
        gains = {
            pair: sum(
                self._quadrant_gains(self._histogram(pair, self._cells(pair)))
            ).max()
            for pair in pairs
        }
        return sorted(pairs, key=gains.get, reverse=True)[: self.boosting.pairs]

    def _shape(self, term: Term) -> tuple[int, ...]:
        return tuple(len(self.model.edges[feature]) + 1 for feature in term)

    def _cells(self, term: Term) -> np.ndarray:
        return np.ravel_multi_index(self.bins[list(term)], self._shape(term))

    def _histogram(self, term: Term, cells: np.ndarray) -> np.ndarray:
        shape = self._shape(term)
        predicted = _sigmoid(self.log_odds)
        weights = self.labels - predicted, predicted * (1 - predicted)
        return np.array(
            [
                np.bincount(cells, weight, np.prod(shape)).reshape(shape)
                for weight in weights
            ]
        )

    def _gain(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + self.boosting.shrinkage)

    def _quadrant_gains(self, histogram: np.ndarray) -> list[np.ndarray]:
        """Return the low-left, low-right, high-left and high-right gains for every two-axis split of a pair."""
        prefix = histogram.cumsum(axis=1).cumsum(axis=2)
        rows = prefix[:, :, -1:]
        columns = prefix[:, -1:, :]
        totals = prefix[:, -1:, -1:]
        return [
            self._gain(sums)
            for sums in (
                prefix,
                rows - prefix,
                columns - prefix,
                totals - rows - columns + prefix,
            )
        ]

    def _cut_gains(self, histogram: np.ndarray, look_ahead: bool) -> np.ndarray:
        """Return the gain of a split after each row. With `look_ahead`, include each side's best column split."""
        if not look_ahead:
            prefix = histogram.sum(axis=2).cumsum(axis=1)
            return (self._gain(prefix) + self._gain(prefix[:, -1:] - prefix))[:-1]
        low_left, low_right, high_left, high_right = self._quadrant_gains(histogram)
        return (
            (low_left + low_right).max(axis=1) + (high_left + high_right).max(axis=1)
        )[:-1]

    def _tree(self, histogram: np.ndarray, depth: int) -> np.ndarray:
        """Fit a regression tree of at most `depth` levels and return its prediction for each cell.

        A pure interaction has no gain from any single split, so a pair's splits are chosen two levels at a time.
        """
        totals = histogram.reshape(2, -1).sum(axis=1)
        best_gain, best_split = self._gain(totals), None
        for axis in range(1, histogram.ndim) if depth else ():
            axis_histogram = histogram.swapaxes(1, axis).reshape(
                2, histogram.shape[axis], -1
            )
            gains = self._cut_gains(
                axis_histogram, look_ahead=depth > 1 and histogram.ndim > 2
            )
            if gains.max(initial=0) > best_gain:
                best_gain = gains.max()
                best_split = (axis, gains.argmax() + 1)
        if best_split is None:
            return np.full(
                histogram.shape[1:], totals[0] / (totals[1] + self.boosting.shrinkage)
            )
        axis, split = best_split
        return np.concatenate(
            [
                self._tree(child, depth - 1)
                for child in np.split(histogram, [split], axis)
            ],
            axis - 1,
        )
