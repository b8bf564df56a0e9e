"""Queries over the ``load_hours`` table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyworks.functions.dates import WEEKDAYS, calendar_parts
from tallyworks.operators.ordering import sample_rows
from tallyworks.operators.quantiles import box_stats
from tallyworks.operators.reshape import stack_columns
from tallyworks.operators.stats.fitting import sigma_coverage
from tallyworks.operators.timeseries import anomalies, decompose, grid, profiles
from tallyworks.operators.timeseries.features import feature_names
from tallyworks.operators.timeseries.loess import loess_decompose
from tallyworks.plans.power.backtest import Backtest, with_residuals
from tallyworks.plans.power.load import (
    HOUR_KEY,
    LOAD_SERIES,
    LOAD_HOURS,
    count_repairs,
    hourly_load,
)
from tallyworks.sources.reports import write_report
from tallyworks.sources.tables import read_table
from tallyworks.storage import new_scratch_path

log = logging.getLogger(__name__)

DAY, WEEK = 24, 168
PLOTTED_HOURS = 50_000


def _read_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_hours", LOAD_HOURS.schema)


def _read_repaired_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.repair_series(_read_raw_load(spark, data_dir), LOAD_SERIES, "row_id")


def _read_load_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_repaired_load(spark, data_dir).withColumns(
        calendar_parts(LOAD_SERIES.time)
    )


def _read_flagged_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.clip_outliers(
        hourly_load(_read_raw_load(spark, data_dir)), LOAD_SERIES
    )


def _read_clipped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_flagged_load(spark, data_dir).selectExpr(
        *HOUR_KEY, "clipped AS load_mw"
    )


def _build_backtest(spark: SparkSession, data_dir: str) -> Backtest:
    return Backtest(hourly_load(_read_raw_load(spark, data_dir)))


def _format_decomposition(components: DataFrame, *extra_cols: str) -> DataFrame:
    mw_exprs = [
        f"{name} AS {name}_mw" for name in ("observed", "trend", "seasonal", "residual")
    ]
    return components.selectExpr(
        "zone_id", "period AS period_hours", "reading_time", *mw_exprs, *extra_cols
    )


def load_series_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings and interpolate gaps to give each zone a complete hourly series."""
    log.info(
        "Repairing the load series: %s", count_repairs(_read_raw_load(spark, data_dir))
    )
    return _read_repaired_load(spark, data_dir)


def load_repair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid readings, duplicates and missing hours per zone."""
    return grid.repair_summary(_read_raw_load(spark, data_dir), LOAD_SERIES, "row_id")


def load_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive missing hours in each zone."""
    gaps = grid.find_gaps(_read_raw_load(spark, data_dir), LOAD_SERIES, "row_id")
    return gaps.withColumnRenamed("missing", "missing_hours")


def load_resample_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each zone's load to daily, monthly and yearly means."""
    means = profiles.resample_means(
        _read_repaired_load(spark, data_dir), LOAD_SERIES, ("day", "month", "year")
    )
    return means.withColumnsRenamed({"n": "hour_count", "mean": "mean_mw"})


def load_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean load and quartiles per hour of day, flagging each zone's peak and trough."""
    profile = profiles.seasonal_profile(
        _read_load_with_calendar(spark, data_dir), LOAD_SERIES, "hour_of_day"
    )
    return profile.selectExpr(
        "zone_id",
        "hour_of_day",
        "n AS hour_count",
        "mean AS mean_mw",
        "q1 AS q1_mw",
        "q3 AS q3_mw",
        "is_peak",
        "is_trough",
    )


def load_calendar_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean load by hour of day and weekday, per year and across all years."""
    column_filters = {
        f"{day.lower()}_mw": col("day_of_week") == i for i, day in enumerate(WEEKDAYS)
    }
    column_filters["mean_mw"] = lit(True)
    readings = _read_load_with_calendar(spark, data_dir)
    return profiles.calendar_matrix(
        readings, LOAD_SERIES, "hour_of_day", "calendar_year", column_filters
    )


def load_calendar_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics by day of week and by month over each zone's full load series."""
    readings = _read_load_with_calendar(spark, data_dir)
    unpivot_cols = ("calendar_part", "number")
    stacked = stack_columns(
        readings, ["day_of_week", "month_no"], ["zone_id", "load_mw"], unpivot_cols
    )
    return box_stats(stacked, "load_mw", ["zone_id", *unpivot_cols])


def load_hours_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of the repaired series, small enough to plot."""
    readings = _read_repaired_load(spark, data_dir).drop("interpolated")
    return sample_rows(readings, PLOTTED_HOURS, HOUR_KEY, seed=42)


def load_sigma_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of hours within 1, 2 and 3 standard deviations of each zone's mean."""
    return sigma_coverage(
        hourly_load(_read_raw_load(spark, data_dir)), "load_mw", LOAD_SERIES.keys
    ).selectExpr(
        "zone_id",
        "sigmas",
        "n AS hour_count",
        "within AS within_count",
        "within_pct",
        "normal_pct",
    )


def load_anomaly_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its per-zone z-score and load clipped to three standard deviations."""
    flagged = _read_flagged_load(spark, data_dir)
    report_path = new_scratch_path(spark, "load-anomalies")
    zone_count = write_report(
        anomalies.anomaly_summary(flagged, LOAD_SERIES), report_path, LOAD_SERIES.keys
    )
    log.info("The anomalies of %d zones are summarised in %s.", zone_count, report_path)
    return flagged.selectExpr(
        *HOUR_KEY, "load_mw", "z_score", "is_anomaly", "clipped AS clipped_mw"
    )


def load_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count, percentage, time range and load range of each zone's anomalies."""
    return anomalies.anomaly_summary(_read_flagged_load(spark, data_dir), LOAD_SERIES)


def load_seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and weekly seasonal decompositions of clipped load using moving windows."""
    return _format_decomposition(
        decompose.seasonal_decompose(
            _read_clipped_load(spark, data_dir), LOAD_SERIES, (DAY, WEEK)
        )
    )


def load_robust_loess_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and weekly seasonal decompositions of clipped load using robust LOESS."""
    return _format_decomposition(
        loess_decompose(_read_clipped_load(spark, data_dir), LOAD_SERIES, (DAY, WEEK)),
        "weight",
    )


def load_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and a histogram of the weekly decomposition's residuals."""
    components = decompose.seasonal_decompose(
        _read_clipped_load(spark, data_dir), LOAD_SERIES, [WEEK]
    )
    return decompose.residual_diagnostics(
        components, "residual", LOAD_SERIES.keys
    ).selectExpr(
        "zone_id",
        "bin",
        "count AS bin_count",
        "n AS residual_count",
        "mean AS mean_mw",
        "std AS std_mw",
        "min_value AS min_mw",
        "max_value AS max_mw",
    )


def load_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and holdout rows with calendar, lag and rolling mean features."""
    return _build_backtest(spark, data_dir).features.selectExpr(
        *HOUR_KEY, "is_holdout", "load_mw AS target_mw", *feature_names(LOAD_SERIES)
    )


def load_boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each holdout hour one step ahead with gradient-boosted trees."""
    backtest = _build_backtest(spark, data_dir)
    log.info("Feature importances: %s", backtest.boosted_model.ranked_features())
    return backtest.boosted().drop("hours_ahead")


def load_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the boosted model's features by importance."""
    return _build_backtest(spark, data_dir).boosted_model.importances()


def load_seasonal_ar_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's holdout with a seasonal autoregressive model."""
    forecast = _build_backtest(spark, data_dir).seasonal_ar()
    return forecast.select(*HOUR_KEY, "hours_ahead", "actual_mw", "predicted_mw")


def load_seasonal_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's holdout with a seasonal ARIMA model."""
    forecast = _build_backtest(spark, data_dir).seasonal_arima()
    return forecast.select(
        *HOUR_KEY, "hours_ahead", "actual_mw", "baseline_mw", "predicted_mw"
    )


def load_trend_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's holdout from trend and seasonality, with a 95% prediction interval."""
    return _build_backtest(spark, data_dir).trend_season().drop("hours_ahead")


def load_forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three models' hourly residuals with their mean, standard deviation and range."""
    return with_residuals(_build_backtest(spark, data_dir).forecasts())
