"""Robust seasonal-trend decomposition using LOESS (STL).

Follows Cleveland, Cleveland, McRae and Terpenning (1990): smooth each cycle-subseries, subtract
its low-pass component, smooth the deseasonalized series into a trend, and repeat with outliers
downweighted. Every smoother is local, so the series is partitioned into overlapping blocks that are
fitted independently. All blocks of a series use the same number of passes and the same outlier
scale, estimated from the residuals of an initial non-robust fit. The result therefore does not
depend on the block boundaries.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tallyworks.operators.joins import join_lookup
from tallyworks.operators.reshape import repartition_by_group, union_tagged
from tallyworks.operators.timeseries.series import Series

COMPONENTS = ("trend", "seasonal", "residual", "weight")
# Number of seasonal and trend smoothing passes between updates of the robustness weights.
INNER_PASSES = 2
# Residuals at or above this multiple of the median absolute residual get effectively zero weight.
OUTLIER_SCALE_FACTOR = 6
# Resolution of the log2 histogram that approximates the median absolute residual to about 1%.
BINS_PER_DOUBLING = 64
# Block overlap, in seasonal windows. The non-robust fit uses no points beyond this; in the robust
# fit, a point's influence decays to about 1e-10 at this distance.
PLAIN_OVERLAP, ROBUST_OVERLAP = 2, 3


def loess_decompose(
    df: DataFrame,
    series: Series,
    periods: Sequence[int],
    seasonal_cycles: int = 7,
    robust_passes: int = 15,
) -> DataFrame:
    """Decompose each series with STL so that ``observed = trend + seasonal + residual``.

    Returns one row per point and ``period``. ``seasonal_cycles`` is the span of the seasonal
    smoother, in cycles. ``weight`` ranges from 1 for a typical point to 0 for an outlier that the
    fit ignored. The series must have a value at every grid point. Series shorter than two periods
    get null components.
    """
    points_df = df.select(
        *series.keys, series.time, col(series.value).alias("observed")
    )
    group_cols = [*series.keys, "period"]

    def build_blocks(overlap: int) -> DataFrame:
        margins = {period: overlap * seasonal_cycles * period for period in periods}
        blocks_by_period = {
            period: series.in_blocks(points_df, margin, margin)
            for period, margin in margins.items()
        }
        return union_tagged(blocks_by_period, "period")

    def apply_per_block(
        blocks_df: DataFrame, func: Callable, template_df: DataFrame
    ) -> DataFrame:
        grouped = repartition_by_group(blocks_df, *group_cols, "_block").groupBy(
            *group_cols, "_block"
        )
        return grouped.applyInPandas(func, template_df.schema)

    def fit_block(block: pd.DataFrame, passes: int, scale: float) -> pd.DataFrame:
        block = block.sort_values("_tick")
        observed = block["observed"].to_numpy(float)
        period = int(block["period"].iloc[0])
        components = [np.nan] * len(COMPONENTS)
        if block["_own"].any() and len(block) >= 2 * period:
            components = _decompose(observed, period, seasonal_cycles, passes, scale)
        return block.assign(**dict(zip(COMPONENTS, components))).loc[block["_own"]]

    def bin_residuals(block: pd.DataFrame) -> pd.DataFrame:
        fitted = fit_block(block, 0, np.inf).dropna(subset="residual")
        bin_index = np.ceil(
            BINS_PER_DOUBLING * np.log2(fitted["residual"].abs() + 1e-150)
        )
        binned = fitted.assign(_bin=bin_index, _peak=fitted["observed"].abs())
        magnitudes_by_bin = binned.groupby([*group_cols, "_bin"], dropna=False)["_peak"]
        return magnitudes_by_bin.agg(_count="size", _peak="max").reset_index()

    base_template_df = points_df.withColumn("period", lit(0))
    histogram_template_df = base_template_df.selectExpr(
        *group_cols, "0D AS _bin", "0L AS _count", "0D AS _peak"
    )
    scales_df = _outlier_scales(
        apply_per_block(
            build_blocks(PLAIN_OVERLAP), bin_residuals, histogram_template_df
        ),
        group_cols,
    )
    output_template_df = base_template_df.withColumns(
        {name: lit(None).cast("double") for name in COMPONENTS}
    )
    output_cols = output_template_df.columns
    return apply_per_block(
        join_lookup(build_blocks(ROBUST_OVERLAP), scales_df, group_cols, "left"),
        lambda block: fit_block(block, robust_passes, block["_scale"].iloc[0])[
            output_cols
        ],
        output_template_df,
    )


def _outlier_scales(histogram_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's outlier ``_scale`` from its residual histogram.

    The range of a double limits the number of bins, so the window partitions are bounded in size.
    """
    bins_df = histogram_df.groupBy(*group_cols, "_bin").agg(
        F.sum("_count").alias("n"), F.max("_peak").alias("peak")
    )
    window = Window.partitionBy(*group_cols)
    reaches_median = 2 * F.sum("n").over(window.orderBy("_bin")) >= F.sum("n").over(
        window
    )
    median = F.pow(2, F.min(when(col("past_half"), col("_bin"))) / BINS_PER_DOUBLING)
    # The lower bound keeps rounding errors from counting as outliers in an otherwise perfect fit.
    scale = greatest(OUTLIER_SCALE_FACTOR * median, 1e-9 * F.max("peak"))
    return (
        bins_df.withColumn("past_half", reaches_median)
        .groupBy(*group_cols)
        .agg(scale.alias("_scale"))
    )


def _decompose(
    observed: np.ndarray, period: int, cycles: int, robust_passes: int, scale: float
) -> tuple:
    trend_span = 1.5 * period / (1 - 1.5 / cycles)
    trend = np.zeros_like(observed)
    weight = np.ones_like(observed)
    low_pass_smoother = _build_loess_smoother(weight, period + 1)
    for _ in range(robust_passes + 1):
        seasonal_smoother = _build_loess_smoother(
            _reshape_by_cycle(weight, period), cycles
        )
        trend_smoother = _build_loess_smoother(weight, trend_span)
        for _ in range(INNER_PASSES):
            raw_seasonal = seasonal_smoother(
                _reshape_by_cycle(observed - trend, period)
            ).ravel()
            low_pass = raw_seasonal[: len(observed) + 2 * period]
            for width in (period, period, 3):
                low_pass = np.convolve(low_pass, np.full(width, 1 / width), "valid")
            seasonal = raw_seasonal[
                period : period + len(observed)
            ] - low_pass_smoother(low_pass)
            trend = trend_smoother(observed - seasonal)
        residual = observed - trend - seasonal
        # Keep weights slightly above zero so that a run of outliers can still be fitted.
        weight = np.maximum(
            (1 - np.minimum(np.abs(residual) / scale, 1) ** 2) ** 2, 1e-9
        )
    return trend, seasonal, residual, weight.round(8)


def _reshape_by_cycle(values: np.ndarray, period: int) -> np.ndarray:
    """Reshape to one row per cycle and one column per phase, zero-padded by a cycle at each end."""
    return np.pad(values, (period, period + -len(values) % period)).reshape(-1, period)


def _build_loess_smoother(
    weights: np.ndarray, span: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a local linear smoother along axis 0, with tricube weights over ``span`` points."""
    radius = int(span // 2)
    offsets = np.arange(-radius, radius + 1) / (radius + 1)
    kernel = (1 - np.abs(offsets) ** 3) ** 3

    def apply_kernel(values: np.ndarray, power: int) -> np.ndarray:
        padded = np.pad(np.atleast_2d(values.T), ((0, 0), (radius, radius)))
        sums = np.correlate(padded.ravel(), kernel * offsets**power, "same").reshape(
            padded.shape
        )
        return sums[:, radius:-radius].T.reshape(values.shape)

    weight_sum = apply_kernel(weights, 0)
    offset_mean = apply_kernel(weights, 1) / weight_sum
    offset_var = apply_kernel(weights, 2) / weight_sum - offset_mean**2
    # Where nearly all the weight is on one point, the slope is undefined, so fit a constant.
    slope_factor = np.divide(
        offset_mean, offset_var, out=np.zeros_like(offset_mean), where=offset_var > 1e-3
    )

    def smooth(values: np.ndarray) -> np.ndarray:
        local_mean, cross_moment = (
            apply_kernel(weights * values, power) / weight_sum for power in (0, 1)
        )
        return local_mean - slope_factor * (cross_moment - offset_mean * local_mean)

    return smooth
