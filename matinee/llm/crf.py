"""A linear-chain conditional random field (CRF) with two labels: drop (0) and keep (1)."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np

from matinee.llm.optimise import minimise, sigmoid
from matinee.llm.ragged import lengths_to_offsets, parent_indices

# L2 regularization strength: the precision of the Gaussian prior on every weight.
REG_PARAM = 0.3

_MIN_OCCURRENCES = 3
_STEPS, _RATE = 120, 0.3


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: feature weights for the keep label and `transitions[link type][from][to]`."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    @classmethod
    def fit(
        cls,
        features: Sequence[Sequence[Sequence[str]]],
        links: Sequence[Sequence[bool]],
        labels: Sequence[Sequence[bool]],
    ) -> Self:
        """Fit the model by maximising the conditional likelihood of the label sequences."""
        steps = list(chain.from_iterable(features))
        counts = Counter(chain.from_iterable(steps))
        names = sorted(
            name for name, count in counts.items() if count >= _MIN_OCCURRENCES
        )
        feature_ids = {name: index for index, name in enumerate(names)}
        occurrences = [
            (idx, feature_ids[name])
            for idx, step in enumerate(steps)
            for name in step
            if name in feature_ids
        ]
        step_idx, feature_idx = np.array(sorted(occurrences), np.int64).reshape(-1, 2).T
        link_types, y_true = (
            np.fromiter(chain.from_iterable(seqs), np.int64) for seqs in (links, labels)
        )
        lattice = Lattice(
            lengths_to_offsets(np.fromiter(map(len, labels), np.int64)), link_types
        )
        observed = np.zeros((2, 2, 2))
        np.add.at(
            observed,
            (
                link_types[lattice.inner],
                y_true[lattice.inner - 1],
                y_true[lattice.inner],
            ),
            1,
        )

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            scores = np.bincount(
                step_idx, params[observed.size :][feature_idx], len(steps)
            )
            keep_probs, expected = lattice.marginals(
                scores, params[: observed.size].reshape(observed.shape)
            )
            weight_grad = np.bincount(
                feature_idx, (keep_probs - y_true)[step_idx], len(names)
            )
            return (
                np.r_[(expected - observed).ravel(), weight_grad] + REG_PARAM * params
            )

        params = minimise(
            compute_gradient, np.zeros(observed.size + len(names)), _STEPS, _RATE
        )
        weights = dict(zip(names, params[observed.size :].tolist(), strict=True))
        return cls(weights, params[: observed.size].reshape(observed.shape).tolist())

    def decode(
        self, features: Sequence[Sequence[str]], links: Sequence[bool]
    ) -> list[bool]:
        """Return the most likely labels of one sequence using Viterbi. Ties resolve to drop."""
        best, backpointers = [0.0, 0.0], []
        for step_features, link_type in zip(features, links, strict=True):
            trans = (
                self.transitions[link_type]
                if backpointers
                else ((0.0, 0.0), (0.0, 0.0))
            )
            path_scores = [
                (best[0] + trans[0][label], best[1] + trans[1][label])
                for label in (0, 1)
            ]
            backpointers.append(
                [from_keep > from_drop for from_drop, from_keep in path_scores]
            )
            score = sum(self.weights.get(name, 0.0) for name in step_features)
            best = [max(path_scores[0]), max(path_scores[1]) + score]
        labels, label = [], best[1] > best[0]
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[int(label)]
        return labels[::-1]


class Lattice:
    """Concatenated sequences for vectorized inference. `inner` indexes steps with a predecessor."""

    def __init__(self, offsets: np.ndarray, link_types: np.ndarray):
        positions = np.arange(len(link_types)) - offsets[parent_indices(offsets)]
        self._kinds = link_types
        self.inner = np.flatnonzero(positions)
        by_position = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )
        self._columns = by_position[1:]

    def marginals(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-step keep probabilities and expected transition counts by forward-backward.

        With two labels, each message is a scalar: the log-odds of the keep label.
        """
        (drop_drop, drop_keep), (keep_drop, keep_keep) = transitions[
            self._kinds
        ].transpose(1, 2, 0)
        forward = scores.astype(float)
        backward = np.zeros(len(scores))
        for idx in self._columns:
            prev_message = forward[idx - 1]
            forward[idx] += np.logaddexp(drop_keep[idx], prev_message + keep_keep[idx])
            forward[idx] -= np.logaddexp(drop_drop[idx], prev_message + keep_drop[idx])
        for idx in reversed(self._columns):
            next_message = scores[idx] + backward[idx]
            backward[idx - 1] = np.logaddexp(
                keep_drop[idx], next_message + keep_keep[idx]
            )
            backward[idx - 1] -= np.logaddexp(
                drop_drop[idx], next_message + drop_keep[idx]
            )
        idx = self.inner
        link_types = self._kinds[self.inner]
        pairwise = transitions[link_types]
        pairwise[:, 1, :] += forward[idx - 1, None]
        pairwise[:, :, 1] += (scores[idx] + backward[idx])[:, None]
        pairwise = np.exp(pairwise - pairwise.max(axis=(1, 2), keepdims=True))
        pairwise /= pairwise.sum(axis=(1, 2), keepdims=True)
        expected = np.array(
            [pairwise[link_types == link_type].sum(axis=0) for link_type in (0, 1)]
        )
        return sigmoid(forward + backward), expected
