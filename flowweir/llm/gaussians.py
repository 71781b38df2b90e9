"""Multivariate Gaussians with means and covariances estimated from Spark aggregates."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def moment_sums(vector_col: str, dimension: int) -> Column:
    """Aggregate an array column to the upper triangle of the summed outer products of ``(1, *vector)``.

    The result holds the sufficient statistics (count, sums and sums of products), which can be merged by addition.
    """
    terms = ["1D", *(f"{vector_col}[{index}]" for index in range(dimension))]
    pairs = zip(*np.triu_indices(dimension + 1))
    return F.expr(
        f"array({', '.join(f'sum({terms[row]} * {terms[column]})' for row, column in pairs)})"
    )


def from_moment_sums(sums: Sequence[float]) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the count, mean and population covariance from the output of ``moment_sums``."""
    size = math.isqrt(2 * len(sums))
    products = np.zeros((size, size))
    products[np.triu_indices(size)] = sums
    products += np.triu(products, 1).T
    count = products[0, 0]
    mean = products[0, 1:] / products[0, 0]
    return count, mean, products[1:, 1:] / count - np.outer(mean, mean)


class Gaussian(NamedTuple):
    """A multivariate Gaussian. ``whitening`` is the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_determinant: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), 2 * float(np.log(np.diag(factor)).sum())
        )

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density at each point, omitting the constant term that depends only on the dimension."""
        squared_distances = np.square((points - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return -(squared_distances + self.log_determinant) / 2


def squared_mahalanobis(
    vector: str, mean: str, whitening: str, dimension: int
) -> Column:
    """Compute the squared Mahalanobis distance from array columns, with ``Gaussian.whitening`` in row-major order."""

    def whiten(row: int) -> str:
        terms = (
            f"{whitening}[{row * dimension + i}] * ({vector}[{i}] - {mean}[{i}])"
            for i in range(row + 1)
        )
        return " + ".join(terms)

    return F.expr(" + ".join(f"pow({whiten(row)}, 2)" for row in range(dimension)))


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Evaluate the chi-square CDF at a positive ``value`` using the incomplete gamma function's series expansion."""
    half_value = value / 2
    shape = degrees_of_freedom / 2
    powers = (shape + term for term in range(int(value) + 100))
    return sum(
        math.exp(power * math.log(half_value) - half_value - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) for a probability by bisection."""
    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if chi_square_cdf(mid, degrees_of_freedom) < probability
            else (low, mid)
        )
    return high
