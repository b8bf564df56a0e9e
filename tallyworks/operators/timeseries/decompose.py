"""Seasonal decomposition by moving averages and medians, using only window functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    expr,
    lag,
    lead,
    sort_array,
    stddev_samp,
    when,
)

from tallyworks.operators.histograms import bin_number
from tallyworks.operators.joins import with_group_aggregates
from tallyworks.operators.reshape import labelled_rows
from tallyworks.operators.timeseries.series import Series, drop_block_overlap
from tallyworks.storage import materialize

# Residuals below this are set to zero. They are floating-point error from points that are their
# own seasonal median.
ZERO_TOLERANCE = 1e-6


def seasonal_decompose(
    df: DataFrame, series: Series, periods: Sequence[int], cycles: int = 3
) -> DataFrame:
    """Decompose each series so that ``observed = trend + seasonal + residual``.

    Returns one row per point and ``period``. The trend is the centred moving average over one
    period, and is null where the window extends beyond the series. The seasonal component is the
    median detrended value at the same phase, up to ``cycles`` periods away on either side. The
    series must have a value at every grid point.
    """
    overlap = max(periods) * cycles + max(periods) // 2
    window = series.block_window()
    observed = col(series.value)
    blocks_df = series.in_blocks(
        df.select(*series.keys, series.time, series.value), overlap, overlap
    )
    frames = {f"_cycle_{p}": range(-(p // 2), p - p // 2) for p in periods}
    with_trends_df = series.with_moving_sums(blocks_df, frames).withColumns(
        {
            f"_trend_{period}": _centred_mean(observed, period, window)
            for period in periods
        }
    )

    def collect_phase_values(period: int) -> Column:
        detrended = observed - col(f"_trend_{period}")
        offsets = [cycle * period for cycle in range(-cycles, cycles + 1)]
        values = array(*[lag(detrended, offset).over(window) for offset in offsets])
        return sort_array(array_compact(values))

    def build_components(period: int) -> dict[str, Column]:
        trend = col(f"_trend_{period}")
        seasonal = _median_of_sorted(f"_phase_{period}")
        residual = observed - trend - seasonal
        return {
            "observed": observed,
            "trend": trend,
            "seasonal": seasonal,
            "residual": when(F.abs(residual) < ZERO_TOLERANCE, 0.0).otherwise(residual),
        }

    with_phases_df = with_trends_df.withColumns(
        {f"_phase_{p}": collect_phase_values(p) for p in periods}
    )
    return drop_block_overlap(with_phases_df).select(
        *series.keys,
        series.time,
        labelled_rows("period", {p: build_components(p) for p in periods}),
    )


def _centred_mean(value: Column, period: int, window: WindowSpec) -> Column:
    """Return the centred moving average. For an even period, both endpoints get half weight."""
    half_period = period // 2
    endpoint_diff = lead(value, half_period).over(window) - lag(
        value, half_period
    ).over(window)
    # For an even period, the moving sum includes the first endpoint but not the last. The
    # difference is null if either endpoint is missing.
    return (
        col(f"_cycle_{period}") + endpoint_diff * (0.0 if period % 2 else 0.5)
    ) / period


def _median_of_sorted(name: str) -> Column:
    return expr(
        f"(get({name}, (size({name}) - 1) >> 1) + get({name}, size({name}) >> 1)) / 2"
    )


def residual_diagnostics(
    df: DataFrame, residual_col: str, by: Sequence[str] = (), bins: int = 100
) -> DataFrame:
    """Return each group's residual summary statistics and the ``count`` per non-empty ``bin``."""
    residuals_df = materialize(df.select(*by, residual_col).dropna(subset=residual_col))
    summary_aggs = {
        "n": count("*"),
        "mean": avg(residual_col),
        "std": stddev_samp(residual_col),
        "min_value": F.min(residual_col),
        "max_value": F.max(residual_col),
    }
    residual_bin = bin_number(residual_col, "min_value", "max_value", bins).alias("bin")
    return (
        with_group_aggregates(residuals_df, by, **summary_aggs)
        .groupBy(*by, *summary_aggs, residual_bin)
        .count()
    )
