"""Tests for time series operators and forecasters, using blocks much shorter than the series."""

import math
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id
from pytest import approx

from tallyworks.operators.models import arima
from tallyworks.operators.models.arima import ArimaOrder, seasonal_arima_forecast
from tallyworks.operators.models.autoregression import (
    differencing_polynomial,
    extend,
    seasonal_ar_forecast,
)
from tallyworks.operators.models.trend_season import trend_season_forecast
from tallyworks.operators.timeseries import anomalies, features, grid
from tallyworks.operators.timeseries.decompose import seasonal_decompose
from tallyworks.operators.timeseries.loess import loess_decompose
from tallyworks.operators.timeseries.scoring import leaderboard
from tallyworks.operators.timeseries.series import Series
from tests import brute
from tests.support import rows

SERIES = Series(("name",), "at", "v", block_size=100)
# Daylight saving time starts one day later in the session time zone.
START = datetime(2025, 3, 8)


def hour(offset: float) -> datetime:
    return START + timedelta(hours=offset)


def make_daily_sine_wave(length: int) -> np.ndarray:
    return np.sin(np.arange(length) * math.tau / 24)


@pytest.fixture
def hourly(table):
    def build(**series):
        points = [
            (name, hour(n), float(v))
            for name, values in series.items()
            for n, v in enumerate(values)
        ]
        return table(points, "name string, at timestamp_ntz, v double")

    return build


@pytest.fixture
def forecast(hourly):
    """Provide a helper that forecasts future values and returns one pandas DataFrame per series."""

    def run(model, horizon, *args, **series):
        history = features.holdout_split(hourly(**series), SERIES, horizon=0)
        forecasts = model(
            history, replace(SERIES, block_size=700), horizon, *args
        ).toPandas()
        return dict(list(forecasts.sort_values("steps_ahead").groupby("name")))

    return run


def test_repair_deduplicates_interpolates_and_reports_gaps(table):
    readings = [
        ("a", hour(0), 10.0),
        ("a", hour(0), 99.0),
        ("a", hour(1), math.nan),
        ("a", hour(1), 99.0),
        ("a", hour(1.5), 99.0),
        ("a", None, 99.0),
        ("a", hour(2), 0.0),
        ("a", hour(252), 500.0),
        ("a", hour(253), None),
        ("void", hour(0), None),
        (None, hour(5), 1.0),
    ]
    df = table(
        [(n, *row) for n, row in enumerate(readings)],
        "id int, name string, at timestamp_ntz, v double",
    )
    assert rows(grid.repair_series(df, SERIES, "id")) == [
        (None, hour(5), 1, False),
        ("a", hour(0), 10, False),
        ("a", hour(1), 5, True),
        *[("a", hour(n + 2), 2 * n, 0 < n < 250) for n in range(251)],
    ]
    assert rows(grid.find_gaps(df, SERIES, "id")) == [
        ("a", hour(1), hour(1), 1),
        ("a", hour(3), hour(251), 249),
    ]
    assert rows(grid.repair_summary(df, SERIES, "id")) == [
        (None, 1, 0, 0),
        ("a", 3, 2, 250),
        ("void", 0, 0, 0),
    ]


def test_repair_handles_unkeyed_15_minute_series(table):
    readings = [(1, hour(0), 0), (2, hour(0.1), 99), (3, hour(0.75), 6)]
    df = table(readings, "id int, at timestamp_ntz, kwh int")
    repaired = grid.repair_series(df, Series((), "at", "kwh", step_seconds=900), "id")
    assert rows(repaired, "at", "kwh") == [(hour(n / 4), 2 * n) for n in range(4)]


def test_only_anomalies_are_clipped(hourly):
    spiky = [0.0] * 30 + [100.0]
    flagged = anomalies.clip_outliers(
        hourly(spiky=spiky, flat=[0.1] * 7, lone=[5]), SERIES
    )
    changed = rows(flagged.where("is_anomaly OR clipped != v"), "v", "clipped")
    assert changed == [(100, approx(np.mean(spiky) + 3 * np.std(spiky, ddof=1)))]
    actual = rows(flagged.where("z_score IS NULL").select("name").distinct())
    assert actual == [("flat",), ("lone",)]


def test_lags_and_rolling_means_span_multiple_blocks(hourly):
    values = pd.Series(np.random.default_rng(0).normal(size=450))
    lagged = features.with_lags(
        hourly(a=values, short=[1, 2]), SERIES, lags=[168], means=[5, 170]
    )
    actual = lagged.where("name = 'a'").orderBy("at").toPandas()
    np.testing.assert_allclose(actual["lag_168"], values.shift(168))
    for n in (5, 170):
        np.testing.assert_allclose(
            actual[f"roll_{n}"], values.shift(1).rolling(n).mean()
        )


def test_holdout_splits_by_horizon_or_fraction(hourly):
    df = hourly(a=range(10), short=range(3))
    split = features.holdout_split(df, SERIES, horizon=2, min_points=4)
    assert rows(split.where("steps_ahead >= 0"), "v", "is_holdout") == [
        (7, False),
        (8, True),
        (9, True),
    ]
    recent = features.holdout_split(df, SERIES, horizon=1, min_points=4, lookback=2)
    assert rows(recent, "v") == [(7,), (8,), (9,)]
    fraction_split = features.holdout_last_rows(df, ["name"], "at", 0.25, min_rows=4)
    assert rows(fraction_split.where("is_holdout"), "v") == [(7,), (8,), (9,)]


@pytest.mark.parametrize("period", [7, 24])
def test_moving_average_decomposition_recovers_trend_and_seasonality(hourly, period):
    trend = np.arange(400) * 0.5
    seasonal = np.sin(np.arange(400) * math.tau / period)
    components = (
        seasonal_decompose(hourly(a=trend + seasonal), SERIES, [period])
        .orderBy("at")
        .toPandas()
    )
    interior = slice(period // 2, -(period // 2))
    assert components["trend"].isna().sum() == 2 * (period // 2)
    np.testing.assert_allclose(components["trend"][interior], trend[interior])
    np.testing.assert_allclose(components["seasonal"], seasonal, atol=1e-9)
    assert (components["residual"][interior] == 0).all()


def test_loess_decomposition_is_robust_to_outliers_and_block_boundaries(hourly):
    trend = 100 + 10 * np.sin(np.arange(1500) / 200)
    seasonal = 20 * make_daily_sine_wave(1500)
    observed = trend + seasonal + np.random.default_rng(2).normal(scale=0.5, size=1500)
    observed[[300, 301, 900]] += 200
    df = hourly(a=observed, flat=[3.0] * 60, short=range(47))

    def decompose(block_size: int) -> dict:
        components = loess_decompose(
            df, replace(SERIES, block_size=block_size), [24]
        ).toPandas()
        return dict(list(components.sort_values("at").groupby("name")))

    multi_block = decompose(400)
    single_block = decompose(10**6)
    components = multi_block["a"]
    np.testing.assert_allclose(
        components["trend"] + components["seasonal"] + components["residual"], observed
    )
    assert (
        np.abs(components["trend"] - trend).max() < 1
        and np.abs(components["seasonal"] - seasonal).mean() < 0.4
    )
    assert (components["weight"].to_numpy()[[300, 301, 900]] == 0).all()
    assert (
        np.abs(
            components["trend"].to_numpy() - single_block["a"]["trend"].to_numpy()
        ).max()
        < 0.1
    )
    np.testing.assert_allclose(multi_block["flat"]["trend"], 3)
    assert (
        len(multi_block["short"]) == 47 and multi_block["short"]["trend"].isna().all()
    )


def test_loess_is_independent_of_block_size_with_heteroscedastic_noise(hourly):
    noise = np.random.default_rng(3).standard_t(3, size=4000) * np.geomspace(
        0.05, 20, 4000
    )
    df = hourly(a=100 + 20 * make_daily_sine_wave(4000) + noise)
    multi_block, single_block = (
        loess_decompose(df, replace(SERIES, block_size=size), [24])
        .toPandas()
        .sort_values("at")
        for size in (450, 10**6)
    )
    output_cols = ["trend", "seasonal", "residual", "weight"]
    np.testing.assert_allclose(
        multi_block[output_cols], single_block[output_cols], atol=1e-3
    )


def test_long_gap_is_filled_across_multiple_partitions(table):
    readings = [(0, "a", hour(0), 0.0), (1, "a", hour(20_000), 1.0)]
    df = table(readings, "id int, name string, at timestamp_ntz, v double")
    partition_sizes = rows(
        grid.repair_series(df, SERIES, "id").groupBy(spark_partition_id()).count(),
        "count",
    )
    assert sum(size for (size,) in partition_sizes) == 20_001 and max(
        partition_sizes
    ) < (8_000,)


def test_arima_filters_full_history_regardless_of_block_size(hourly):
    # Differencing deterministic seasonality produces an MA process whose filter decays slowly.
    values = (
        50
        + 10 * make_daily_sine_wave(9000)
        + np.random.default_rng(5).normal(size=9000)
    )
    differenced = np.r_[
        np.zeros(25), np.convolve(values, differencing_polynomial(24), "valid")
    ]
    lag_products = np.correlate(differenced, differenced, "full")[
        len(differenced) - 1 :
    ]
    ar_poly, ma_poly = ArimaOrder().polynomials(arima._fit(lag_products, ArimaOrder()))
    ar_residuals = np.convolve(differenced, ar_poly)[: len(differenced)]
    innovations = extend(np.zeros(len(ma_poly)), ma_poly, ar_residuals)
    ma_terms = np.convolve(np.r_[innovations, np.zeros(48)], ma_poly)[
        len(innovations) :
    ][:48]
    expected = extend(
        values, np.convolve(ar_poly, differencing_polynomial(24)), ma_terms
    )
    assert ma_poly[24] < -0.9

    history = features.holdout_split(hourly(a=values), SERIES, horizon=0)
    for size in (1000, 10**6):
        actual = seasonal_arima_forecast(history, replace(SERIES, block_size=size), 48)
        assert [row[-1] for row in rows(actual)] == approx(expected, rel=1e-7)


def test_autoregression_matches_reference_implementation(forecast):
    values = (
        50
        + 10 * make_daily_sine_wave(1600)
        + np.random.default_rng(4).normal(size=1600)
    )
    result = forecast(
        seasonal_ar_forecast, 100, a=values, flat=[7.0] * 99, short=range(9)
    )
    assert result["a"]["predicted"].tolist() == approx(brute.seasonal_ar(values, 100))
    assert (result["flat"]["predicted"] == 7).all() and result["short"][
        "predicted"
    ].isna().all()


def test_arima_approximates_true_model_forecast(forecast):
    length, horizon = 6000, 48
    innovations = np.r_[np.random.default_rng(6).normal(size=length), np.zeros(horizon)]
    differenced = np.zeros(length + horizon)
    values = 30 * make_daily_sine_wave(length + horizon)
    for t in range(25, length + horizon):
        differenced[t] = (
            0.5 * differenced[t - 1] + innovations[t] - 0.8 * innovations[t - 24]
        )
        values[t] = differenced[t] + values[t - 1] + values[t - 24] - values[t - 25]
    history = values[:length]
    optimal_forecast = values[length:]

    result = forecast(
        seasonal_arima_forecast,
        horizon,
        ArimaOrder(),
        a=history,
        flat=[7.0] * 99,
        short=range(9),
    )
    ar_baseline = brute.seasonal_ar(history, horizon)
    mae = np.abs(result["a"]["predicted"] - optimal_forecast).mean()
    assert mae < 0.15 * np.abs(ar_baseline - optimal_forecast).mean()
    assert (result["flat"]["predicted"] == 7).all() and result["short"][
        "predicted"
    ].isna().all()


def test_forecast_recovers_trend_and_seasonality(forecast):
    hours = np.arange(2200)
    signal = np.exp(
        5
        + 1e-4 * hours
        + 0.2 * make_daily_sine_wave(2200)
        + 0.1 * np.cos(hours * math.tau / 168)
    )
    noisy = signal * np.random.default_rng(9).lognormal(sigma=0.03, size=2200)
    history = np.where(hours % 97 == 0, 0, noisy)[:2000]
    result = forecast(
        trend_season_forecast, 200, a=history, dark=[0.0] * 200 + [1.0] * 335
    )
    assert result["a"]["predicted"].tolist() == approx(signal[2000:], rel=0.03)
    in_interval = (result["a"]["lower"] < noisy[2000:]) & (
        noisy[2000:] < result["a"]["upper"]
    )
    assert 0.88 < in_interval.mean() < 1
    assert len(result["dark"]) == 200 and result["dark"]["predicted"].isna().all()


def test_leaderboard_ranks_by_rounded_error_then_name(table):
    forecasts = [
        ("b", 10.0, 11.0),
        ("b", 0.0, 1.0),
        ("a", 10.0, 11.04),
        ("absent", 10.0, None),
    ]
    df = table(
        [(1, 12.0, *row) for row in forecasts],
        "k int, base double, model string, y double, fit double",
    )
    ranked = leaderboard(df, ["k"], "y", "fit", "base")
    assert rows(ranked, "model_rank", "model", "mape_pct") == [
        (1, "a", approx(10.4)),
        (2, "b", 10),
        (3, "absent", None),
    ]
