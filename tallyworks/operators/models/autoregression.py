"""A seasonal autoregression on twice-differenced series, fitted by least squares."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
    when,
)

from tallyworks.functions.numbers import finite_or_null
from tallyworks.operators.stats.regression import invert_moments
from tallyworks.operators.timeseries.series import Series, drop_block_overlap


def seasonal_ar_forecast(
    history: DataFrame, series: Series, horizon: int, period: int = 24
) -> DataFrame:
    """Forecast each series recursively; a prediction that overflows is null.

    The series is differenced at lag 1 and at ``period``. The result is regressed, without an
    intercept, on its lags 1, 2 and ``period``. Without a unique solution the coefficients are 0,
    and the forecast repeats the last seasonal cycle with drift.
    """
    lags = (1, 2, period)
    lookback = max(lags) + period + 1
    window = series.block_window()
    regressors = [f"_change_{lag}" for lag in lags]
    lagged = drop_block_overlap(
        series.in_blocks(history, before=lookback)
        .withColumn("_change", seasonal_difference(series, period))
        .withColumns(
            {
                name: F.lag("_change", n).over(window)
                for name, n in zip(regressors, lags)
            }
        )
    )

    def sum_products(left_col: str, right_col: str) -> Column:
        has_all_lags = f"_change_{max(lags)} IS NOT NULL"
        return expr(f"sum(if({has_all_lags}, {left_col} * {right_col}, 0))")

    summaries = lagged.groupBy(*series.keys).agg(
        array(
            *[sum_products(a, b) for a in regressors for b in [*regressors, "_change"]]
        ).alias("_products"),
        last_values(series, lookback).alias("_recent"),
    )

    @pandas_udf("array<double>")
    def forecast(cross_products: pd.Series, recent: pd.Series) -> pd.Series:
        def forecast_one(moments: np.ndarray, values: np.ndarray) -> np.ndarray:
            moments = moments.reshape(len(lags), -1)
            inverse = invert_moments(moments[:, :-1])
            polynomial = np.r_[1.0, np.zeros(max(lags))]
            if inverse is not None:
                polynomial[list(lags)] = -inverse @ moments[:, -1]
            return extend(
                values,
                np.convolve(polynomial, differencing_polynomial(period)),
                np.zeros(horizon),
            )

        return pd.Series(map(forecast_one, cross_products, recent))

    return explode_forecasts(summaries, series, forecast("_products", "_recent"))


def seasonal_difference(series: Series, period: int) -> Column:
    """Difference the series at lag 1 and at lag ``period``."""
    lags = {
        n: F.lag(series.value, n).over(series.block_window())
        for n in (1, period, period + 1)
    }
    return col(series.value) - lags[1] - lags[period] + lags[period + 1]


def differencing_polynomial(period: int) -> np.ndarray:
    """Return the lag polynomial of :func:`seasonal_difference`, in ascending lag order."""
    return np.convolve([1.0, -1.0], np.r_[1.0, np.zeros(period - 1), -1.0])


def last_values(series: Series, count: int) -> Column:
    """Aggregate the last ``count`` values of a history into an array, in time order."""
    recent = when(col("steps_ahead") > -count, struct("steps_ahead", series.value))
    return sort_array(collect_list(recent))[series.value]


def extend(
    values: np.ndarray, polynomial: np.ndarray, shocks: np.ndarray
) -> np.ndarray:
    """Forecast one value per shock using the AR recursion defined by the lag polynomial.

    Returns all NaN if there are too few initial values.
    """
    max_lag = len(polynomial) - 1
    if len(values) < max_lag:
        return np.full(len(shocks), np.nan)
    extended = np.r_[values[len(values) - max_lag :], shocks]
    weights = polynomial[:0:-1]
    with np.errstate(over="ignore", invalid="ignore"):
        for step in range(len(shocks)):
            extended[step + max_lag] -= weights @ extended[step : step + max_lag]
    return extended[max_lag:]


def explode_forecasts(
    summaries: DataFrame, series: Series, predictions: Column
) -> DataFrame:
    """Explode each series' array of predictions into one row per forecast step."""
    exploded = summaries.select(
        *series.keys, posexplode(predictions).alias("_step", "predicted")
    )
    return exploded.select(
        *series.keys,
        (col("_step") + 1).alias("steps_ahead"),
        finite_or_null("predicted").alias("predicted"),
    )
