"""Z-score anomaly detection and outlier clipping for time series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    stddev_samp,
    when,
)

from tallyworks.functions.numbers import (
    clamp,
    percent,
    safe_divide,
    has_multiple_values,
)
from tallyworks.operators.joins import with_group_aggregates
from tallyworks.operators.timeseries.series import Series


def clip_outliers(
    df: DataFrame,
    series: Series,
    z_threshold: float = 3.0,
    fit_on: Column | None = None,
) -> DataFrame:
    """Add ``z_score``, ``is_anomaly``, the ``clipped`` value and ``series_mean`` to each row.

    The mean and sample standard deviation are computed once, over the rows matching ``fit_on``
    (default: all rows). A constant series has null z-scores and no anomalies.
    """
    value = col(series.value)
    fit_value = value if fit_on is None else when(fit_on, value)
    with_stats_df = with_group_aggregates(
        df,
        series.keys,
        series_mean=when(has_multiple_values(fit_value), avg(fit_value)).otherwise(
            F.min(fit_value)
        ),
        _deviation=stddev_samp(fit_value) * has_multiple_values(fit_value).cast("int"),
    )
    mean = col("series_mean")
    max_deviation = col("_deviation") * z_threshold
    z_score = safe_divide(value - mean, "_deviation")
    return with_stats_df.withColumns(
        {
            "z_score": z_score,
            "is_anomaly": coalesce(F.abs(z_score) > z_threshold, lit(False)),
            "clipped": clamp(value, mean - max_deviation, mean + max_deviation),
        }
    ).drop("_deviation")


def anomaly_summary(flagged_df: DataFrame, series: Series) -> DataFrame:
    """Report each series' anomaly count, time range and value range from :func:`clip_outliers`."""
    anomaly_time, anomaly_value = (
        when(col("is_anomaly"), col(c)) for c in (series.time, series.value)
    )
    return flagged_df.groupBy(*series.keys).agg(
        count("*").alias("points"),
        count_if("is_anomaly").alias("anomalies"),
        percent(count_if("is_anomaly"), count("*")).alias("anomaly_pct"),
        F.min(anomaly_time).alias("first_anomaly"),
        F.max(anomaly_time).alias("last_anomaly"),
        F.min(anomaly_value).alias("lowest_anomaly"),
        F.max(anomaly_value).alias("highest_anomaly"),
    )
