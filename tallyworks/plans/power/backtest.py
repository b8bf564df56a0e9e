"""Backtest load forecasts on each zone's most recent hours, training only on earlier data."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_samp, when

from tallyworks.operators.joins import broadcast_if_small, join_null_safe
from tallyworks.operators.models.arima import seasonal_arima_forecast
from tallyworks.operators.models.autoregression import seasonal_ar_forecast
from tallyworks.operators.models.trees import TreeModel, fit_boosted_regressor
from tallyworks.operators.models.trend_season import trend_season_forecast
from tallyworks.operators.reshape import union_tagged
from tallyworks.operators.timeseries.anomalies import clip_outliers
from tallyworks.operators.timeseries.features import (
    feature_names,
    forecast_features,
    holdout_split,
)
from tallyworks.operators.timeseries.scoring import leaderboard
from tallyworks.plans.power.load import HOUR_KEY, LOAD_SERIES
from tallyworks.storage import materialize

HORIZON_HOURS = 720
# Maximum number of trees; early stopping, validated on training data, usually uses far fewer.
BOOSTED_TREES = 1000


@dataclass(frozen=True)
class Backtest:
    """Holdout forecasts for ``hours``, a gap-free table of hourly load per zone.

    Zones with fewer than twice ``horizon`` hours are excluded. Each forecast has one row per zone
    and holdout hour, with ``actual_mw``, ``predicted_mw`` and the training mean ``baseline_mw``.
    Intermediate tables are computed once and shared by all forecasts.
    """

    hours: DataFrame
    horizon: int = HORIZON_HOURS
    boosted_trees: int = BOOSTED_TREES
    seed: int = 42

    @cached_property
    def series(self) -> DataFrame:
        """The split series, clipped to three standard deviations, fitted on each zone's training set."""
        split = holdout_split(
            self.hours, LOAD_SERIES, self.horizon, min_points=2 * self.horizon
        )
        clipped = clip_outliers(split, LOAD_SERIES, fit_on=~col("is_holdout"))
        metadata_cols = ("steps_ahead", "training_points", "is_holdout", "is_anomaly")
        return materialize(
            clipped.selectExpr(*HOUR_KEY, *metadata_cols, "clipped AS load_mw")
        )

    @property
    def history(self) -> DataFrame:
        """The training set."""
        return self.series.filter(~col("is_holdout"))

    @property
    def features(self) -> DataFrame:
        """Training and holdout rows with calendar, lag and rolling mean features."""
        return forecast_features(self.series, LOAD_SERIES)

    def seasonal_ar(self) -> DataFrame:
        """Forecast recursively with a seasonal autoregressive model."""
        return self._beside_actuals(
            seasonal_ar_forecast(self.history, LOAD_SERIES, self.horizon)
        )

    def seasonal_arima(self) -> DataFrame:
        """Forecast with a seasonal ARIMA (2,1,2)(1,1,1) model with a daily period."""
        return self._beside_actuals(
            seasonal_arima_forecast(self.history, LOAD_SERIES, self.horizon)
        )

    def trend_season(self) -> DataFrame:
        """Forecast with a piecewise trend and multiplicative daily, weekly and yearly seasonality.

        The result includes a 95% prediction interval.
        """
        return self._beside_actuals(
            trend_season_forecast(self.history, LOAD_SERIES, self.horizon)
        )

    def boosted(self) -> DataFrame:
        """Forecast with boosted trees, only one hour ahead because lag features use actuals."""
        scored = self.boosted_model.predict(self.relative_features.filter("is_holdout"))
        return self._beside_actuals(
            scored.selectExpr(
                "zone_id", "steps_ahead", "predicted * scale AS predicted"
            )
        )

    @cached_property
    def boosted_model(self) -> TreeModel:
        """A single ensemble for all zones, trained on load normalized per zone."""
        training = self.relative_features.filter(~col("is_holdout"))
        feature_cols = feature_names(LOAD_SERIES)
        return fit_boosted_regressor(
            training,
            HOUR_KEY,
            "load_mw",
            feature_cols,
            trees=self.boosted_trees,
            seed=self.seed,
        )

    def forecasts(self) -> DataFrame:
        """Union the three candidate forecasts, identified by the ``model`` column."""
        forecasts_by_model = {
            "seasonal_ar": self.seasonal_ar(),
            "trend_season": self.trend_season(),
            "boosted": self.boosted(),
        }
        return union_tagged(forecasts_by_model, "model")

    @cached_property
    def _zones(self) -> DataFrame:
        """Each zone's ``baseline_mw`` and a max-abs ``scale``, which summation order cannot affect."""
        max_abs_load = F.max(F.abs("load_mw"))
        return broadcast_if_small(
            self.history.groupBy("zone_id").agg(
                avg("load_mw").alias("baseline_mw"),
                when(max_abs_load > 0, max_abs_load).otherwise(1.0).alias("scale"),
            )
        )

    @cached_property
    def relative_features(self) -> DataFrame:
        """:attr:`features` with load columns divided by the zone's maximum absolute training load."""
        with_scale = join_null_safe(self.features, self._zones, ["zone_id"], "inner")
        load_cols = [
            name
            for name in with_scale.columns
            if name.startswith(("load_", "lag_", "roll_"))
        ]
        return materialize(
            with_scale.withColumns(
                {name: col(name) / col("scale") for name in load_cols}
            )
        )

    def _beside_actuals(self, forecast: DataFrame) -> DataFrame:
        holdout = self.series.filter("is_holdout").selectExpr(
            *HOUR_KEY, "steps_ahead", "load_mw AS actual_mw"
        )
        actuals = join_null_safe(
            holdout, self._zones.drop("scale"), ["zone_id"], "inner"
        )
        mw_renames = {name: f"{name}_mw" for name in ("predicted", "lower", "upper")}
        joined = actuals.join(forecast, ["zone_id", "steps_ahead"], "left")
        return joined.withColumnsRenamed({**mw_renames, "steps_ahead": "hours_ahead"})


def rank_models(forecasts: DataFrame) -> DataFrame:
    """Compute error metrics and rank the models within each zone."""
    ranked = leaderboard(
        forecasts, ["zone_id"], "actual_mw", "predicted_mw", "baseline_mw"
    )
    return ranked.withColumnRenamed("points", "holdout_hours")


def with_residuals(forecasts: DataFrame) -> DataFrame:
    """Return hourly residuals (actual minus predicted) with their statistics per zone and model."""
    residual = col("actual_mw") - col("predicted_mw")
    # The size of each window partition is bounded by the forecast horizon.
    window = Window.partitionBy("zone_id", "model")
    aggregates = {"mean": avg, "std": stddev_samp, "min": F.min, "max": F.max}
    return forecasts.select(
        "zone_id",
        "model",
        "reading_time",
        "actual_mw",
        "predicted_mw",
        residual.alias("residual_mw"),
        *[
            agg_fn(residual).over(window).alias(f"{name}_mw")
            for name, agg_fn in aggregates.items()
        ],
    )
