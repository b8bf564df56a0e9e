"""Forecast error metrics and model ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, row_number, sqrt

from tallyworks.functions.columns import alias_columns
from tallyworks.functions.numbers import round_half_even, safe_divide


def forecast_errors(actual: str, predicted: str) -> dict[str, Column]:
    """Return aggregates for ``mae``, ``rmse`` and ``mape_pct``. MAPE excludes zero actuals."""
    error = col(actual) - col(predicted)
    return {
        "mae": avg(F.abs(error)),
        "rmse": sqrt(avg(error * error)),
        "mape_pct": avg(F.abs(safe_divide(error, actual))) * 100,
    }


def leaderboard(
    forecasts_df: DataFrame,
    by: Sequence[str],
    actual: str,
    predicted: str,
    baseline: str,
) -> DataFrame:
    """Score and rank each ``model`` per series, including the ``baseline_mae`` of a naive forecast.

    ``model_rank`` orders by mean absolute error rounded to one decimal place, then by model name.
    Models without predictions rank last.
    """
    scores_df = forecasts_df.groupBy(*by, "model").agg(
        count("*").alias("points"),
        *alias_columns(forecast_errors(actual, predicted)),
        forecast_errors(actual, baseline)["mae"].alias("baseline_mae"),
    )
    window = Window.partitionBy(*by).orderBy(
        round_half_even("mae", 1).asc_nulls_last(), "model"
    )
    return scores_df.withColumn("model_rank", row_number().over(window))
