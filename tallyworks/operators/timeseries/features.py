"""Holdout splits, lags and rolling means for series that have a value at every grid point."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, lag, least, lit

from tallyworks.functions.dates import calendar_parts
from tallyworks.operators.joins import with_group_aggregates
from tallyworks.operators.ordering import row_numbers
from tallyworks.operators.timeseries.series import Series, drop_block_overlap


def holdout_split(
    df: DataFrame,
    series: Series,
    horizon: int,
    min_points: int = 0,
    lookback: int | None = None,
) -> DataFrame:
    """Flag the last ``horizon`` points of each series as the holdout set.

    Adds ``is_holdout``, the series' number of ``training_points``, and ``steps_ahead``, which is 0
    at the last training point, negative before it and positive in the holdout. Series shorter than
    ``min_points`` are dropped. With a horizon of 0, the models forecast beyond the observed data.
    ``lookback`` keeps only that many of the latest training points, for series whose early history
    is unrepresentative.
    """
    tick = series.tick()
    with_stats_df = with_group_aggregates(
        df, series.keys, _last=F.max(tick), _points=count("*")
    )
    steps_ahead = (tick - col("_last") + horizon).cast("int")
    train_size = least(col("_points") - horizon, lit(lookback)).alias("training_points")
    split_df = with_stats_df.filter(col("_points") >= min_points).select(
        *df.columns,
        steps_ahead.alias("steps_ahead"),
        (steps_ahead > 0).alias("is_holdout"),
        train_size,
    )
    return (
        split_df
        if lookback is None
        else split_df.filter(col("steps_ahead") > -lookback)
    )


def holdout_last_rows(
    df: DataFrame,
    by: Sequence[str],
    order_by: str,
    size: int | float,
    min_rows: int = 0,
) -> DataFrame:
    """Flag the last rows of each group as ``is_holdout``. Rows need not be evenly spaced.

    ``size`` is either a row count or a fraction of the group, rounded up to whole rows.
    """
    numbered_df = row_numbers(df, by, [desc(order_by)], "_from_end", size="_rows")
    holdout_count = ceil(col("_rows") * size) if isinstance(size, float) else lit(size)
    return numbered_df.filter(col("_rows") >= min_rows).select(
        *df.columns, (col("_from_end") <= holdout_count).alias("is_holdout")
    )


def with_lags(
    df: DataFrame, series: Series, lags: Sequence[int], means: Sequence[int] = ()
) -> DataFrame:
    """Add ``lag_<n>`` (value n points earlier) and ``roll_<n>`` (mean of the previous n points).

    Both are null until the series has n preceding points.
    """
    blocks_df = series.in_blocks(df, before=max([*lags, *means]))
    if means:
        blocks_df = series.with_moving_sums(
            blocks_df, {f"roll_{n}": range(-n, 0) for n in means}
        )
    lagged_values = {
        f"lag_{n}": lag(series.value, n).over(series.block_window()) for n in lags
    }
    rolling_means = {f"roll_{n}": col(f"roll_{n}") / n for n in means}
    return drop_block_overlap(blocks_df.withColumns(lagged_values | rolling_means))


def forecast_features(
    df: DataFrame, series: Series, periods: Sequence[int] = (24, 168)
) -> DataFrame:
    """Add the columns in :func:`feature_names` and drop leading rows with insufficient history."""
    lagged_df = with_lags(df, series, lags=periods, means=periods)
    return lagged_df.dropna(subset=f"lag_{max(periods)}").withColumns(
        calendar_parts(series.time)
    )


def feature_names(series: Series, periods: Sequence[int] = (24, 168)) -> list[str]:
    """Return the calendar feature names, followed by the lag and rolling mean feature names."""
    window_features = [
        f"{prefix}_{period}" for prefix in ("lag", "roll") for period in periods
    ]
    return [*calendar_parts(series.time), *window_features]
