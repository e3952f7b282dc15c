"""Sufficient statistics for fitting and evaluating a linear model.

The statistics are computed in a single pass and are additive across datasets, so tuning the
regularisation, evaluating a model or adding new ratings never rescans the existing ratings.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matinee.defaults import RIDGE_REG_PARAM
from matinee.functions.vectors import from_matrix, to_matrix
from matinee.models.linear import LinearRanker
from matinee.operators.features import INTERCEPT, MAX_FEATURES
from matinee.operators.partitioning import collect_array_sum

# A variance below this fraction of the squared mean is rounding error; treat the column as constant.
_EPSILON = 1e-13


def _sum_outer_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = None
    for batch in batches:
        matrix = np.column_stack(
            [np.ones(len(batch)), to_matrix(batch["features"]), batch["label"]]
        )
        sums = matrix.T @ matrix if sums is None else sums + matrix.T @ matrix
    if sums is not None:
        yield pa.record_batch({"sums": from_matrix(sums.reshape(1, -1))})


@dataclass(frozen=True)
class Moments:
    """Regression statistics. `sums` is the Gram matrix of the rows `[1, *features, label]`."""

    names: Sequence[str]
    sums: np.ndarray

    @classmethod
    def of(cls, examples: DataFrame, feature_names: Sequence[str]) -> Self:
        """Compute the moments of a DataFrame with `label` and `features` columns."""
        return cls.of_batches(examples.select("label", "features"), feature_names, iter)

    @classmethod
    def of_batches(
        cls, df: DataFrame, feature_names: Sequence[str], to_examples: Callable
    ) -> Self:
        """Compute moments, using `to_examples` to map Arrow batches to `label` and `features`."""
        if len(feature_names) > MAX_FEATURES:
            raise ValueError(f"more than {MAX_FEATURES} features")
        dim = len(feature_names) + 2
        partial_sums = df.mapInArrow(
            lambda batches: _sum_outer_products(to_examples(batches)),
            "sums array<double>",
        )
        return cls(
            feature_names,
            collect_array_sum(partial_sums, "sums", dim * dim).reshape(dim, dim),
        )

    def __add__(self, other: Self) -> Self:
        return type(self)(self.names, self.sums + other.sums)

    @property
    def count(self) -> int:
        """The number of examples."""
        return round(self.sums[0, 0])

    @property
    def means(self) -> np.ndarray:
        """The mean of each feature, followed by that of the label."""
        return self.sums[0, 1:] / max(self.count, 1)

    @property
    def deviations(self) -> np.ndarray:
        """The population standard deviation of each feature, followed by that of the label."""
        variances = np.diag(self._covariances())
        return np.sqrt(np.where(variances > _EPSILON * self.means**2, variances, 0.0))

    def ridge(self, reg_param: float = RIDGE_REG_PARAM) -> LinearRanker:
        """Solve ridge regression in closed form, matching `fit_ranker` on the same examples.

        Minimises `MSE + reg_param / sd(label) * sum(var(feature) * weight**2)`.
        Constant features get a weight of 0.
        """
        stddevs, means = self.deviations, self.means
        weights = np.zeros(len(self.names))
        nonconstant = np.flatnonzero(stddevs[:-1])
        if stddevs[-1] > 0 and len(nonconstant):
            covariances = self._covariances()
            scale = stddevs[nonconstant]
            normal_matrix = covariances[np.ix_(nonconstant, nonconstant)] / np.outer(
                scale, scale
            )
            normal_matrix += np.eye(len(nonconstant)) * reg_param / stddevs[-1]
            solution = np.linalg.lstsq(
                normal_matrix, covariances[nonconstant, -1] / scale, rcond=1e-10
            )[0]
            weights[nonconstant] = solution / scale
        intercept = float(means[-1] - means[:-1] @ weights)
        return LinearRanker(
            {INTERCEPT: intercept, **dict(zip(self.names, weights.tolist()))}
        )

    def rmse(self, ranker: LinearRanker) -> float | None:
        """Return the ranker's root mean squared error, or None if there are no examples."""
        if not self.count:
            return None
        residual_weights = np.append(
            [ranker.weights.get(name, 0.0) for name in (INTERCEPT, *self.names)], -1
        )
        return math.sqrt(
            max(residual_weights @ self.sums @ residual_weights, 0.0) / self.count
        )

    def r2(self, ranker: LinearRanker) -> float | None:
        """Return the ranker's R-squared, or None if the label has zero variance."""
        label_stddev = float(self.deviations[-1])
        return 1 - (self.rmse(ranker) / label_stddev) ** 2 if label_stddev else None

    def _covariances(self) -> np.ndarray:
        return self.sums[1:, 1:] / max(self.count, 1) - np.outer(self.means, self.means)
