"""Slow, simple reference implementations used to verify the distributed statistics."""

import math
from statistics import NormalDist

import numpy as np


def student_two_sided_p_value(t: float, dof: float) -> float:
    """Return the two-sided Student's t p-value, integrating the density by tangent substitution."""
    nodes, weights = np.polynomial.legendre.leggauss(400)
    start = math.atan(abs(t) / math.sqrt(dof))
    width = min(math.pi / 2 - start, 12 / math.sqrt(dof))
    area = weights @ np.cos(start + width * (nodes + 1) / 2) ** (dof - 1) * width
    return (
        area
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )


def shapiro_w(values) -> float:
    """Return Shapiro-Wilk W: the squared correlation of sorted values with Royston's weights."""
    n = len(values)
    normal_scores = np.array(
        [NormalDist().inv_cdf((i + 0.625) / (n + 0.25)) for i in range(n)]
    )
    corrections = [
        [-2.706056, 4.434685, -2.07119, -0.147981, 0.221157, 0],
        [-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0],
    ][: 2 if n > 5 else 1]
    weights = normal_scores / np.linalg.norm(normal_scores)
    if n > 3:
        for index, correction in enumerate(corrections):
            weights[index] -= np.polyval(correction, n**-0.5)
            weights[-1 - index] = -weights[index]
        n_tail = len(corrections)
        inner_norm = math.sqrt(1 - 2 * (weights[:n_tail] ** 2).sum())
        weights[n_tail:-n_tail] *= inner_norm / np.linalg.norm(weights[n_tail:-n_tail])
    return np.corrcoef(weights, np.sort(values))[0, 1] ** 2


def fit_least_squares(predictors: np.ndarray, outcome: np.ndarray) -> tuple:
    """Fit OLS and return the coefficients (intercept first), their standard errors and R²."""
    design_matrix = np.column_stack([np.ones(len(outcome)), predictors])
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, outcome)
    variances = (
        np.diag(np.linalg.inv(design_matrix.T @ design_matrix))
        * rss
        / np.subtract(*design_matrix.shape)
    )
    return coefficients, np.sqrt(variances), 1 - rss / (outcome.var() * len(outcome))


def seasonal_ar(history: np.ndarray, horizon: int) -> list[float]:
    """Fit an autoregression with daily seasonality and recursively forecast ``horizon`` steps."""
    y = list(history)

    def difference(t: int) -> float:
        return y[t] - y[t - 1] - y[t - 24] + y[t - 25]

    time_steps = range(49, len(y))
    lag_features = [
        [difference(t - 1), difference(t - 2), difference(t - 24)] for t in time_steps
    ]
    coefficients = np.linalg.lstsq(lag_features, [difference(t) for t in time_steps])[0]
    for t in range(len(y), len(y) + horizon):
        y.append(
            coefficients @ [difference(t - 1), difference(t - 2), difference(t - 24)]
            + y[t - 1]
            + y[t - 24]
            - y[t - 25]
        )
    return y[-horizon:]
