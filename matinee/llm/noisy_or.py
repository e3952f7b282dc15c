"""Noisy-OR multiple-instance learning: a logistic instance model trained on bag-level labels."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from matinee.defaults import SEED
from matinee.llm.optimise import minimise, sigmoid

# Fraction of a positive bag's instances dropped at each step. Without dropout, a few features
# would explain all bags, and features that only co-occur with them would get no weight.
DROPOUT = 0.5

# Prior on the bias, expressed as a pseudo-count of negative instances with no features. Without it,
# training on a few short examples would classify very large bags as positive on size alone.
MAX_FEATURELESS_INSTANCES = 1_000_000

_STEPS, _RATE = 400, 0.2
_FIRST_BIAS = -10.0
_FIRST_LEAK = -4.0
_FIRST_WEIGHT = 1.0
_MIN_LOGIT = -14.0
_CALIBRATION_REG_PARAM = 1.0


@dataclass(frozen=True)
class Bags:
    """Sparse bags of `sizes` instances, which are numbered consecutively across bags.

    `instances` lists only those with features. Hit `i` means that `instances[hit_instances[i]]`
    has the feature `hit_features[i]`.
    """

    sizes: np.ndarray
    instances: np.ndarray
    hit_instances: np.ndarray
    hit_features: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The bag index of each entry in `instances`."""
        return np.searchsorted(np.cumsum(self.sizes), self.instances, "right")


@dataclass(frozen=True)
class NoisyOr:
    """A calibrated noisy-OR model: P(bag) = 1 - (1 - P(leak)) * product of (1 - P(instance)).

    The leak term accounts for positive bags that no feature explains, so that size alone does not
    make a bag positive. Instances are not truly independent, so the log-odds are scaled and
    shifted to fit the labels (Platt scaling), which preserves the ranking.
    """

    weights: np.ndarray
    bias: float
    leak: float
    stretch: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(cls, bags: Bags, labels: np.ndarray, l1_penalties: np.ndarray) -> Self:
        """Maximise the likelihood of the bag labels, subject to non-negative weights.

        `l1_penalties` holds each feature's log-likelihood penalty per unit of weight.
        """
        bag_idx = bags.owners
        num_features = len(l1_penalties)
        rng = np.random.default_rng(SEED)
        num_featureless = bags.sizes - np.bincount(bag_idx, minlength=len(labels))

        def gradient(params: np.ndarray) -> np.ndarray:
            model = cls(params[2:], *params[:2])
            is_dropped = labels[bag_idx] & _sample_dropout(bag_idx, len(labels), rng)
            logits = np.where(is_dropped, -np.inf, model._logits(bags))
            hazards = model._hazards(logits, bag_idx, num_featureless)
            bag_grad = np.where(labels, np.exp(-hazards) / np.expm1(-hazards), 1.0)
            logit_grad = bag_grad[bag_idx] * sigmoid(logits)
            bias_grad = logit_grad.sum() + (
                bag_grad @ num_featureless + MAX_FEATURELESS_INSTANCES
            ) * sigmoid(model.bias)
            weight_grad = np.bincount(
                bags.hit_features, logit_grad[bags.hit_instances], num_features
            )
            return np.r_[
                bias_grad,
                bag_grad.sum() * sigmoid(model.leak),
                weight_grad + l1_penalties,
            ]

        initial_params = np.r_[
            _FIRST_BIAS, _FIRST_LEAK, np.full(num_features, _FIRST_WEIGHT)
        ]
        lower_bounds = np.r_[_MIN_LOGIT, _MIN_LOGIT, np.zeros(num_features)]
        params = minimise(gradient, initial_params, _STEPS, _RATE, lower_bounds)
        return cls(params[2:], *params[:2])._calibrated(bags, labels)

    def instance_scores(self, bags: Bags) -> np.ndarray:
        """Score each entry in `bags.instances` as a single-instance bag."""
        return self._scores(
            np.logaddexp(0, self._logits(bags)) + np.logaddexp(0, self.leak)
        )

    def bag_scores(self, bags: Bags) -> np.ndarray:
        """Return the probability that each bag is positive."""
        return self._scores(self._bag_hazards(bags))

    def _logits(self, bags: Bags) -> np.ndarray:
        hit_weights = self.weights[bags.hit_features]
        return self.bias + np.bincount(
            bags.hit_instances, hit_weights, len(bags.instances)
        )

    def _hazards(
        self, logits: np.ndarray, bag_idx: np.ndarray, num_featureless: np.ndarray
    ) -> np.ndarray:
        """Return -log P(bag is negative) for each bag, before calibration."""
        feature_hazards = np.bincount(
            bag_idx, np.logaddexp(0, logits), len(num_featureless)
        )
        return (
            feature_hazards
            + num_featureless * np.logaddexp(0, self.bias)
            + np.logaddexp(0, self.leak)
        )

    def _bag_hazards(self, bags: Bags) -> np.ndarray:
        num_featureless = bags.sizes - np.bincount(
            bags.owners, minlength=len(bags.sizes)
        )
        return self._hazards(self._logits(bags), bags.owners, num_featureless)

    def _scores(self, hazards: np.ndarray) -> np.ndarray:
        return sigmoid(self.stretch * _log_odds(hazards) + self.shift)

    def _calibrated(self, bags: Bags, labels: np.ndarray) -> Self:
        log_odds = _log_odds(self._bag_hazards(bags))
        initial_params = np.array([1.0, 0.0])

        def gradient(params: np.ndarray) -> np.ndarray:
            errors = sigmoid(params[0] * log_odds + params[1]) - labels
            return [errors @ log_odds, errors.sum()] + _CALIBRATION_REG_PARAM * (
                params - initial_params
            )

        scale, shift = minimise(
            gradient, initial_params, _STEPS, _RATE, np.array([0.1, -np.inf])
        )
        return replace(self, stretch=scale, shift=shift)


def _sample_dropout(
    bag_idx: np.ndarray, num_bags: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample a mask of instances to drop, keeping at least one per bag."""
    draws = rng.random(len(bag_idx))
    max_draws = np.zeros(num_bags)
    np.maximum.at(max_draws, bag_idx, draws)
    return draws < np.minimum(max_draws[bag_idx], DROPOUT)


def _log_odds(hazards: np.ndarray) -> np.ndarray:
    return hazards + np.log(-np.expm1(-hazards))
