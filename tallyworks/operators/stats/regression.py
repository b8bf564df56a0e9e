"""Ordinary least squares (OLS) regression from moments that Spark aggregates in one pass."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    expr,
    lit,
    pandas_udf,
    posexplode,
    size,
    var_pop,
)

from tallyworks.functions.distributions import student_t_p_value
from tallyworks.functions.numbers import (
    finite_or_null,
    safe_divide,
    has_multiple_values,
)
from tallyworks.operators.cleaning import drop_null_rows
from tallyworks.operators.reshape import labelled_rows

# Predictors are treated as collinear when their correlation matrix has an eigenvalue below this.
COLLINEARITY_LIMIT = 1e-12


def invert_moments(moments: np.ndarray) -> np.ndarray | None:
    """Invert a cross-product matrix, or return None if least squares has no unique solution."""
    scale = np.sqrt(np.diag(moments))
    if not (np.isfinite(moments).all() and (scale > 0).all()):
        return None
    scale_matrix = np.outer(scale, scale)
    if np.linalg.eigvalsh(moments / scale_matrix)[0] < COLLINEARITY_LIMIT:
        return None
    return np.linalg.inv(moments / scale_matrix) / scale_matrix


def least_squares(
    df: DataFrame,
    outcome: str,
    models: Mapping[str, Sequence[str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit an OLS model with an intercept for each named list of predictors.

    All models are fitted on the same complete rows. Returns one row per group, ``model`` and
    ``term`` with ``n``, ``coefficient``, ``std_error``, ``t_statistic``, ``p_value`` and
    ``r_squared``. The estimates are null if the model has no unique solution or no residual
    degrees of freedom, or if the outcome is constant.
    """
    input_cols = list(
        dict.fromkeys(name for terms in models.values() for name in (*terms, outcome))
    )
    numeric_df = df.select(
        *by, *[finite_or_null(name).cast("double").alias(name) for name in input_cols]
    )

    def covariance(x_col: str, y_col: str) -> Column:
        if x_col == y_col:
            return var_pop(x_col) * has_multiple_values(x_col).cast("int")
        return covar_pop(*sorted((x_col, y_col)))

    moments = {}
    for model, predictors in models.items():
        columns = [*predictors, outcome]
        moments[model] = {
            "terms": lit(["intercept", *predictors]),
            "n": count("*"),
            "means": array(*map(avg, columns)),
            "covariances": array(*[covariance(a, b) for a in columns for b in columns]),
        }
    moments_df = (
        drop_null_rows(numeric_df, input_cols)
        .groupBy(*by)
        .agg(labelled_rows("model", moments))
    )

    @pandas_udf("coefficients array<double>, errors array<double>, r_squared double")
    def solve(n: pd.Series, means: pd.Series, covariances: pd.Series) -> pd.DataFrame:
        fits = map(_solve, n, means, covariances)
        return pd.DataFrame(fits, columns=["coefficients", "errors", "r_squared"])

    fitted_df = moments_df.withColumn("fit", solve("n", "means", "covariances"))
    terms_df = fitted_df.select(
        "*", posexplode("terms").alias("position", "term")
    ).select(
        *by,
        "model",
        "term",
        "n",
        expr("fit.coefficients[position] AS coefficient"),
        expr("fit.errors[position] AS std_error"),
        "fit.r_squared",
        (col("n") - size("terms")).alias("dof"),
    )
    t = safe_divide("coefficient", "std_error")
    result_df = terms_df.withColumns(
        {"t_statistic": t, "p_value": student_t_p_value(t, "dof")}
    )
    estimate_cols = ["coefficient", "std_error", "t_statistic", "p_value", "r_squared"]
    return result_df.select(*by, "model", "term", "n", *estimate_cols)


def _solve(n: int, means: np.ndarray, covariances: np.ndarray) -> tuple:
    """Return coefficients, standard errors and R-squared. The outcome must be the last variable."""
    num_terms = len(means)
    if n <= num_terms:
        return None, None, None
    cross_products = covariances.reshape(num_terms, num_terms) * n
    inverse = invert_moments(cross_products[:-1, :-1])
    ss_total = cross_products[-1, -1]
    if inverse is None or ss_total == 0:
        return None, None, None
    slopes = inverse @ cross_products[:-1, -1]
    ss_residual = max(ss_total - slopes @ cross_products[:-1, -1], 0.0)
    unscaled_variances = np.r_[
        1 / n + means[:-1] @ inverse @ means[:-1], np.diag(inverse)
    ]
    return (
        np.r_[means[-1] - slopes @ means[:-1], slopes],
        np.sqrt(unscaled_variances * ss_residual / (n - num_terms)),
        1 - ss_residual / ss_total,
    )
