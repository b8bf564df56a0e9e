"""Probability distribution functions that Spark does not provide.

The normal distribution functions are SQL expressions over a named column, so they run in the JVM
and scale to any number of rows.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    expr,
    greatest,
    lit,
    log,
    pandas_udf,
    sequence,
    when,
)

from tallyworks.functions.columns import ColumnOrName, as_column, quoted

# Numerator and denominator coefficients, in ascending powers, of the three rational approximations
# to the normal quantile in Wichura (1988), algorithm AS 241.
_CENTRAL_COEFFICIENTS = (
    (
        3.3871328727963666080e0,
        1.3314166789178437745e2,
        1.9715909503065514427e3,
        1.3731693765509461125e4,
        4.5921953931549871457e4,
        6.7265770927008700853e4,
        3.3430575583588128105e4,
        2.5090809287301226727e3,
    ),
    (
        1.0,
        4.2313330701600911252e1,
        6.8718700749205790830e2,
        5.3941960214247511077e3,
        2.1213794301586595867e4,
        3.9307895800092710610e4,
        2.8729085735721942674e4,
        5.2264952788528545610e3,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        1.42343711074968357734e0,
        4.63033784615654529590e0,
        5.76949722146069140550e0,
        3.64784832476320460504e0,
        1.27045825245236838258e0,
        2.41780725177450611770e-1,
        2.27238449892691845833e-2,
        7.74545014278341407640e-4,
    ),
    (
        1.0,
        2.05319162663775882187e0,
        1.67638483018380384940e0,
        6.89767334985100004550e-1,
        1.48103976427480074590e-1,
        1.51986665636164571966e-2,
        5.47593808499534494600e-4,
        1.05075007164441684324e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        6.65790464350110377720e0,
        5.46378491116411436990e0,
        1.78482653991729133580e0,
        2.96560571828504891230e-1,
        2.65321895265761230930e-2,
        1.24266094738807843860e-3,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        5.99832206555887937690e-1,
        1.36929880922735805310e-1,
        1.48753612908506148525e-2,
        7.86869131145613259100e-4,
        1.84631831751005468180e-5,
        1.42151175831644588870e-7,
        2.04426310338993978564e-15,
    ),
)


def polynomial_sql(coefficients: Sequence[float], x: str) -> str:
    """Build SQL for a polynomial in the expression ``x``, with coefficients in ascending powers."""
    constant, *higher = coefficients
    return (
        f"({constant!r}D + {x} * {polynomial_sql(higher, x)})"
        if higher
        else f"{constant!r}D"
    )


def _bind_sql_variable(name: str, value_sql: str, body_sql: str) -> str:
    """Bind ``name`` to ``value_sql`` within ``body_sql``, so the value is evaluated only once."""
    return f"transform(array({value_sql}), {name} -> {body_sql})[0]"


def _rational_sql(coefficients: tuple[Sequence[float], Sequence[float]], x: str) -> str:
    numerator, denominator = (
        polynomial_sql(polynomial, "_r") for polynomial in coefficients
    )
    return _bind_sql_variable("_r", x, f"{numerator} / {denominator}")


def normal_quantile(column_name: str) -> Column:
    """Return the standard normal quantile (inverse CDF) of a probability; null outside (0, 1)."""
    p = quoted(column_name)
    q = f"({p} - 0.5D)"
    r = f"sqrt(-ln(least({p}, 1 - {p})))"
    return expr(f"""
        CASE WHEN abs({q}) <= 0.425D
             THEN {q} * {_rational_sql(_CENTRAL_COEFFICIENTS, f"0.180625D - {q} * {q}")}
             WHEN {r} <= 5 THEN signum({q}) * {_rational_sql(_TAIL_COEFFICIENTS, f"{r} - 1.6D")}
             ELSE signum({q}) * {_rational_sql(_FAR_TAIL_COEFFICIENTS, f"{r} - 5")}
        END""")


def normal_tail(column_name: str) -> Column:
    """Return the standard normal upper-tail probability (survival function) of a column.

    Uses the trapezoidal sum for the complementary error function (Matta and Reichel, 1971), which
    is accurate to about 13 digits until the tail underflows. A Taylor series is used near 0.
    """
    z = quoted(column_name)
    nodes = [(k / 2) ** 2 for k in range(1, 13)]
    terms = " + ".join(f"{math.exp(-node)!r}D / ({node}D + _x * _x)" for node in nodes)
    taylor = polynomial_sql((1, -1 / 3, 1 / 10, -1 / 42), "_x * _x")
    half_erfc = f"""
        CASE WHEN _x > 28 THEN 0
             WHEN _x < 0.02D THEN 0.5D - _x / sqrt(pi()) * {taylor}
             ELSE _x * exp(-_x * _x) / (2 * pi()) * (0.5D / (_x * _x) + {terms})
                  - if(_x < 2 * pi(), 1 / expm1(4 * pi() * _x), 0)
        END"""
    upper_tail = _bind_sql_variable("_x", f"abs({z}) / sqrt(2)", half_erfc)
    return expr(f"if({z} < 0, 1, 0) + if({z} < 0, -1, 1) * {upper_tail}")


def student_t_p_value(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value of Student's t. Runs as a pandas UDF, on one row per test."""

    @pandas_udf("double")
    def p_value_udf(t: pd.Series, dof_values: pd.Series) -> pd.Series:
        is_valid = t.notna() & (dof_values > 0)
        odds = (t[is_valid] ** 2 / dof_values[is_valid]).to_numpy()
        p_values = _regularized_incomplete_beta(
            odds, dof_values[is_valid].to_numpy() / 2
        )
        return pd.Series(p_values, index=t.index[is_valid]).reindex(t.index)

    return p_value_udf(
        as_column(statistic).cast("double"), as_column(dof).cast("double")
    )


def _regularized_incomplete_beta(odds: np.ndarray, a: np.ndarray) -> np.ndarray:
    """Evaluate the regularized incomplete beta function I(a, 1/2) at 1 / (1 + odds)."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    # For large a, subtracting two log-gamma values would cause catastrophic cancellation.
    log_ratio = np.where(
        a > 1e4, np.log(a) / 2 - 1 / (8 * a), log_gamma(a + 0.5) - log_gamma(a)
    )
    with np.errstate(divide="ignore"):
        log_x = -np.log1p(odds)
        log_1mx = -np.log1p(1 / odds)
    prefactor = np.exp(log_ratio - math.lgamma(0.5) + a * log_x + log_1mx / 2)
    # The continued fraction converges quickly on one side of the mean; use symmetry for the other.
    direct = odds > 1.5 / (a + 1)
    alpha = np.where(direct, a, 0.5)
    beta = np.where(direct, 0.5, a)
    cdf = (
        prefactor
        / alpha
        / _beta_continued_fraction(
            alpha, beta, np.exp(np.where(direct, log_x, log_1mx))
        )
    )
    return np.where(direct, cdf, 1 - cdf)


def _beta_continued_fraction(
    a: np.ndarray, b: np.ndarray, x: np.ndarray, depth: int = 200
) -> np.ndarray:
    """Evaluate the continued fraction of Abramowitz and Stegun 26.5.8 by backward recurrence."""
    value = np.ones_like(x)
    for m in range(depth, -1, -1):
        value = (
            1 + (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)) / value
        )
        value = 1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / value
    return value


def _log_factorial(n: Column) -> Column:
    factors = sequence(lit(1), greatest(n, lit(1)))
    return aggregate(factors, lit(0.0), lambda acc, factor: acc + log(factor))


def binomial_probability(k: Column, n: int, p: Column) -> Column:
    """Return the binomial PMF for ``k`` successes in ``n`` trials with success probability ``p``."""
    n_choose_k = exp(math.lgamma(n + 1) - _log_factorial(k) - _log_factorial(n - k))
    return n_choose_k * F.pow(p, k) * F.pow(1 - p, n - k)


def poisson_probability(k: Column, mean: Column) -> Column:
    """Return the Poisson PMF for ``k`` events with the given ``mean``."""
    probability = exp(k * log(mean) - mean - _log_factorial(k))
    return when(mean == 0, (k == 0).cast("double")).otherwise(probability)
