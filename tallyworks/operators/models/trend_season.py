"""Piecewise trend with multiplicative seasonality, fitted to log values by ridge regression."""

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyworks.operators.timeseries.series import Series


@dataclass(frozen=True)
class Seasonality:
    """A seasonal component with a period of ``length`` points and Fourier order ``harmonics``."""

    length: float
    harmonics: int
    min_history: int


HOURLY_SEASONALITIES = (
    Seasonality(24, harmonics=6, min_history=2 * 24),
    Seasonality(7 * 24, harmonics=6, min_history=14 * 24),
    Seasonality(365.25 * 24, harmonics=10, min_history=730 * 24),
)


@dataclass(frozen=True)
class TrendSeasonModel:
    """The specification of a trend and seasonality model.

    The slope may change at ``changepoints`` spread evenly over the first ``changepoint_range`` of
    the history; ``stiffness`` is the L2 penalty on each change. The forecast trend is damped with a
    time constant of ``trend_fade`` points, as a slope fitted to a few weeks rarely lasts. A series
    with fewer than ``min_values`` positive values is not forecast.
    """

    seasons: tuple[Seasonality, ...] = HOURLY_SEASONALITIES
    changepoints: int = 25
    changepoint_range: float = 0.95
    stiffness: float = 1e-3
    trend_fade: float = 168.0
    min_values: int = 336
    coverage: float = 0.95

    def design(self, steps: np.ndarray, history: int) -> np.ndarray:
        """Build the design matrix: intercept, slope, changepoints, then seasonal Fourier terms."""
        past = np.minimum(steps, 0)
        future = np.maximum(steps, 0)
        damped_steps = past - self.trend_fade * np.expm1(-future / self.trend_fade)
        scaled_time = 1 + damped_steps[:, None] / history
        knots = np.linspace(0, self.changepoint_range, self.changepoints + 1)
        columns = [np.ones_like(scaled_time), np.maximum(scaled_time - knots, 0)]
        for season in self.seasons:
            if history >= season.min_history:
                angles = np.outer(steps, np.arange(1, season.harmonics + 1)) * 2 * np.pi
                columns += [
                    np.sin(angles / season.length),
                    np.cos(angles / season.length),
                ]
        return np.hstack(columns)

    def forecast(
        self, products: np.ndarray, history: int, steps: np.ndarray
    ) -> np.ndarray:
        """Return the predictions and their lower and upper bounds.

        ``products`` is the cross-product matrix of the regressors and the log values.
        """
        count = products[0, 0]
        if count < self.min_values:
            return np.full((3, len(steps)), np.nan)
        gram = products[:-1, :-1]
        moments = products[:-1, -1]
        penalty = np.full(len(gram), 1e-9)
        penalty[2 : 2 + self.changepoints] = self.stiffness
        inverse = np.linalg.inv(gram + count * np.diag(penalty))
        weights = inverse @ moments
        sse = products[-1, -1] - 2 * weights @ moments + weights @ gram @ weights
        future_design = self.design(steps, history)
        leverage = ((future_design @ inverse) * future_design).sum(axis=1)
        std_error = np.sqrt(max(sse, 0) / max(count - len(gram), 1) * (1 + leverage))
        margin = NormalDist().inv_cdf((1 + self.coverage) / 2) * std_error
        return np.exp(
            np.minimum(future_design @ weights + np.outer([0, -1, 1], margin), 700)
        )


def trend_season_forecast(
    history: DataFrame,
    series: Series,
    horizon: int,
    model: TrendSeasonModel = TrendSeasonModel(),
) -> DataFrame:
    """Forecast each series from its positive values, with ``lower`` and ``upper`` bounds.

    Each block of a series is reduced to one cross-product matrix. These are summed per series to
    solve the normal equations.
    """
    keys, value_col = list(series.keys), series.value
    n_points = col("training_points").alias("_history")
    blocks = series.in_blocks(
        history.select(*keys, series.time, value_col, "steps_ahead", n_points)
    )

    def get_group_keys(group: pd.DataFrame) -> dict:
        return {name: group[name].iloc[0] for name in [*keys, "_history"]}

    def compute_cross_products(block: pd.DataFrame) -> pd.DataFrame:
        positive = block[block[value_col] > 0]
        design = model.design(
            positive["steps_ahead"].to_numpy(float), block["_history"].iloc[0]
        )
        matrix = np.column_stack([design, np.log(positive[value_col].to_numpy(float))])
        return pd.DataFrame(
            [{**get_group_keys(block), "_products": (matrix.T @ matrix).ravel()}]
        )

    def fit_and_forecast(partials: pd.DataFrame) -> pd.DataFrame:
        total = np.sum(partials["_products"].tolist(), axis=0)
        size = round(len(total) ** 0.5)
        steps = np.arange(1, horizon + 1)
        forecasts = model.forecast(
            total.reshape(size, size), partials["_history"].iloc[0], steps
        )
        forecast_cols = dict(zip(("predicted", "lower", "upper"), forecasts))
        return pd.DataFrame(
            {**get_group_keys(partials), "steps_ahead": steps, **forecast_cols}
        )

    def build_schema(**types: str) -> StructType:
        extra_cols = [
            lit(None).cast(dtype).alias(name) for name, dtype in types.items()
        ]
        return blocks.select(*keys, "_history", *extra_cols).schema

    schema = build_schema(
        steps_ahead="int", predicted="double", lower="double", upper="double"
    )
    return (
        blocks.groupBy(*keys, "_block")
        .applyInPandas(compute_cross_products, build_schema(_products="array<double>"))
        .groupBy(*keys, "_history")
        .applyInPandas(fit_and_forecast, schema)
        .drop("_history")
    )
