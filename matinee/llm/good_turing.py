"""Good-Turing discounts, and Katz backoff weights that redistribute the discounted mass."""

from dataclasses import dataclass
from typing import Self

import numpy as np

# Counts above this threshold are considered reliable and are not discounted.
KATZ_LIMIT = 5


def count_of_counts(
    counts: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the number of n-grams with each count up to KATZ_LIMIT + 1.

    If given, `weights` is the number of n-grams that each entry of `counts` represents.
    """
    size = KATZ_LIMIT + 2
    return np.bincount(np.minimum(counts, size), weights, size + 1)[:size].astype(
        np.int64
    )


@dataclass(frozen=True)
class Discounts:
    """Discount amounts indexed by count. The last entry, 0, covers counts above KATZ_LIMIT."""

    amounts: np.ndarray

    @classmethod
    def of(cls, count_freqs: np.ndarray) -> Self:
        """Estimate discounts whose total mass equals that of the singleton n-grams.

        A count is left undiscounted if the counts of counts are too sparse or irregular to give a
        factor in (0, 1].
        """
        counts = np.arange(1, KATZ_LIMIT + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            turing_ratios = (
                (counts + 1) * count_freqs[counts + 1] / (counts * count_freqs[counts])
            )
            correction = (KATZ_LIMIT + 1) * count_freqs[KATZ_LIMIT + 1] / count_freqs[1]
            factors = (turing_ratios - correction) / (1 - correction)
        factors = np.where((factors > 0) & (factors <= 1), factors, 1)
        return cls(np.r_[0, counts * (1 - factors), 0])

    def taken_from(self, counts: np.ndarray) -> np.ndarray:
        """Return the discount amount for each count."""
        return self.amounts.take(counts, mode="clip")

    def probability(self, counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
        """Return each n-gram's discounted relative frequency in its context, or 0 if unseen."""
        return (counts - self.taken_from(counts)) / np.maximum(totals, 1)


def backoff_weights(
    totals: np.ndarray, discount_totals: np.ndarray, lower_order_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's total and the backoff weight that makes its probabilities sum to 1.

    `lower_order_mass` is the probability that the lower-order context assigns to the words seen
    after this context. A context with no discounted mass gets 1 added to its total, so that no word
    has zero probability.
    """
    no_discount = discount_totals == 0
    totals = totals + no_discount
    return totals, (discount_totals + no_discount) / totals / np.maximum(
        1 - lower_order_mass, np.finfo(float).eps
    )
