"""Seasonal ARIMA (p,1,q)(P,1,Q), fitted from autocovariances.

The squared one-step error of a linear model depends on a series only through its autocovariances,
which are additive across blocks. Spark computes them in one pass, regardless of series length. The
parameters that minimise the error are then estimated from those sums alone, which is Whittle's
approximation to maximum likelihood. The latest residuals, which initialise the forecast, are
weighted sums of the whole history, and a second pass aggregates those across blocks too.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, pandas_udf, sort_array, struct

from tallyworks.operators.joins import join_lookup, join_null_safe
from tallyworks.operators.models.autoregression import (
    differencing_polynomial,
    extend,
    explode_forecasts,
    last_values,
)
from tallyworks.operators.reshape import repartition_by_group
from tallyworks.operators.timeseries.series import Series
from tallyworks.storage import materialize

# For a model to be stable, its lag weights must decay at least this fast per seasonal period.
MAX_DECAY_FACTOR = 0.99
NEGLIGIBLE_WEIGHT = 2e-12


@dataclass(frozen=True)
class ArimaOrder:
    """The non-seasonal and seasonal autoregressive (AR) and moving-average (MA) orders."""

    ar: int = 2
    ma: int = 2
    seasonal_ar: int = 1
    seasonal_ma: int = 1
    period: int = 24

    @property
    def reach(self) -> int:
        """The truncation lag, a power of two, past which stable models have negligible weights."""
        return 2 ** math.ceil(
            math.log2(self.period * math.log(NEGLIGIBLE_WEIGHT, MAX_DECAY_FACTOR))
        )

    def polynomials(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the AR and MA lag polynomials, which are stable for any parameters."""
        split_indices = np.cumsum([self.ar, self.seasonal_ar, self.ma])
        spacings = (1, self.period, 1, self.period)
        factors = [
            factor * MAX_DECAY_FACTOR ** (np.arange(len(factor)) / self.period)
            for factor in map(
                _stable_polynomial, np.split(parameters, split_indices), spacings
            )
        ]
        return np.convolve(*factors[:2]), np.convolve(*factors[2:])


def seasonal_arima_forecast(
    history: DataFrame, series: Series, horizon: int, order: ArimaOrder = ArimaOrder()
) -> DataFrame:
    """Fit each series on its whole history and forecast it. ``history`` is read three times."""
    keys, period = list(series.keys), order.period
    points = history.select(*keys, series.time, series.value, "steps_ahead")
    n_values = order.ar + (order.seasonal_ar + 1) * period + 1
    n_residuals = order.ma + order.seasonal_ma * period + 1

    def sum_lag_products(
        block: pd.DataFrame, diffs: np.ndarray, masked: np.ndarray
    ) -> np.ndarray:
        """Return the block's unnormalised autocovariances at lags 0, 1, ..."""
        n_fft = 2 ** (2 * len(diffs)).bit_length()
        sums = np.fft.irfft(
            np.fft.rfft(masked, n_fft) * np.fft.rfft(diffs, n_fft).conj()
        )
        return sums[: min(len(diffs), order.reach)]

    def sum_residuals(
        block: pd.DataFrame, diffs: np.ndarray, masked: np.ndarray
    ) -> np.ndarray:
        """Return the block's contribution to each of the latest residuals, in time order."""
        polynomials = order.polynomials(block["_parameters"].iloc[0])
        ar_fft, ma_fft = (np.fft.rfft(poly, order.reach) for poly in polynomials)
        weights = np.r_[np.fft.irfft(ar_fft / ma_fft), 0]
        lags = np.arange(1 - n_residuals, 1)[:, None] - block["steps_ahead"].to_numpy()
        return weights[np.clip(lags, -1, order.reach)] @ masked

    @pandas_udf("array<double>")
    def fit(autocovs: pd.Series) -> pd.Series:
        return autocovs.map(lambda autocov: _fit(autocov, order))

    @pandas_udf("array<double>")
    def forecast(
        parameters: pd.Series, residuals: pd.Series, recent: pd.Series
    ) -> pd.Series:
        def forecast_one(
            params: np.ndarray, resid: np.ndarray, values: np.ndarray
        ) -> np.ndarray:
            ar_poly, ma_poly = order.polynomials(params)
            # Past residuals affect the first steps through the MA terms; future residuals are 0.
            shocks = np.convolve(np.r_[resid, np.zeros(horizon)], ma_poly)[len(resid) :]
            integrated_poly = np.convolve(ar_poly, differencing_polynomial(period))
            return extend(values, integrated_poly, shocks[:horizon])

        return pd.Series(map(forecast_one, parameters, residuals, recent))

    autocov_df = _sum_over_blocks(points, series, period, order.reach, sum_lag_products)
    models = materialize(autocov_df.select(*keys, fit("_sums").alias("_parameters")))
    resid_df = _sum_over_blocks(
        join_lookup(points, models, keys), series, period, 0, sum_residuals
    )
    recent = (
        points.where(col("steps_ahead") > -n_values)
        .groupBy(*keys)
        .agg(last_values(series, n_values).alias("_recent"))
    )
    states = join_null_safe(
        join_null_safe(resid_df, recent, keys, "inner"), models, keys, "inner"
    )
    return explode_forecasts(
        states, series, forecast("_parameters", "_sums", "_recent")
    )


def _sum_over_blocks(
    points: DataFrame,
    series: Series,
    period: int,
    lookback: int,
    compute_terms: Callable[[pd.DataFrame, np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Apply ``compute_terms`` to each block and sum element-wise per series into ``_sums``.

    ``compute_terms`` receives a block including its ``lookback`` overlap, the twice-differenced
    values, and a masked copy of those values with the overlap set to zero.
    """
    keys = list(series.keys)
    last_tick = col("_tick") - col("steps_ahead")
    blocks = series.in_blocks(points, lookback + period + 1).where(
        col("_block") * series.block_size <= last_tick
    )

    def aggregate_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("_tick")
        diffs = block[series.value].diff().diff(period).fillna(0).to_numpy()
        terms = compute_terms(block, diffs, diffs * block["_own"].to_numpy())
        key_values = {key: block[key].iloc[0] for key in keys}
        return pd.DataFrame(
            {**key_values, "_place": np.arange(len(terms)), "_term": terms}
        )

    schema = points.selectExpr(*keys, "0 AS _place", "0D AS _term").schema
    grouped = repartition_by_group(blocks, *keys, "_block").groupBy(*keys, "_block")
    term_sums = (
        grouped.applyInPandas(aggregate_block, schema)
        .groupBy(*keys, "_place")
        .sum("_term")
    )
    sorted_terms = sort_array(collect_list(struct("_place", "_term")))["_term"]
    totals = repartition_by_group(term_sums.toDF(*schema.names), *keys)
    return totals.groupBy(*keys).agg(sorted_terms.alias("_sums"))


def _stable_polynomial(parameters: np.ndarray, spacing: int) -> np.ndarray:
    """Build a lag polynomial from partial autocorrelations, bounded to (-1, 1) by ``tanh``."""
    polynomial = np.ones(1)
    for pacf in np.tanh(parameters):
        polynomial = np.r_[polynomial, 0] - pacf * np.r_[0, polynomial[::-1]]
    coefficients = np.zeros(len(parameters) * spacing + 1)
    coefficients[::spacing] = polynomial
    return coefficients


def _fit(autocov: np.ndarray, order: ArimaOrder, max_iter: int = 100) -> np.ndarray:
    """Minimise the squared one-step error in the frequency domain with Levenberg-Marquardt."""
    parameters = np.zeros(order.ar + order.seasonal_ar + order.ma + order.seasonal_ma)
    if not autocov[0] > 0:
        return parameters
    identity = np.eye(len(parameters))
    spectrum = 2 * np.fft.rfft(autocov / autocov[0], 2 * order.reach).real - 1
    spectrum[[0, -1]] /= 2
    active_lags = [np.flatnonzero(poly) for poly in order.polynomials(parameters + 0.5)]
    angles = [
        np.outer(lags, np.linspace(0, np.pi, len(spectrum))) for lags in active_lags
    ]
    bases = [(np.cos(theta), np.sin(theta)) for theta in angles]

    def gain(params: np.ndarray) -> np.ndarray:
        """Return the power gain of the prediction-error filter at each frequency."""
        ar_power, ma_power = (
            (poly[lags] @ cosines) ** 2 + (poly[lags] @ sines) ** 2
            for poly, lags, (cosines, sines) in zip(
                order.polynomials(params), active_lags, bases
            )
        )
        return ar_power / ma_power

    best_gain, damping = gain(parameters), 0.1
    for _ in range(max_iter):
        loss = spectrum @ best_gain
        jacobian = (
            np.array([gain(parameters + 1e-6 * unit) - best_gain for unit in identity])
            / 1e-6
        )
        hessian = (jacobian * (spectrum / best_gain)) @ jacobian.T / loss
        gradient = jacobian @ spectrum / loss
        candidate_params = parameters - np.linalg.solve(
            hessian + damping * identity, gradient
        )
        candidate_gain = gain(candidate_params)
        improvement = 1 - spectrum @ candidate_gain / loss
        if improvement > 0:
            parameters, best_gain = candidate_params, candidate_gain
        if abs(improvement) < 1e-8:
            break
        damping *= 0.3 if improvement > 0 else 5
    return parameters
