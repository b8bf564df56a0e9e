"""Histograms and kernel density estimation."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    expr,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    stddev_samp,
    struct,
    try_element_at,
    when,
)

from tallyworks.functions.columns import quoted
from tallyworks.functions.numbers import (
    finite_or_null,
    safe_divide,
    has_multiple_values,
)
from tallyworks.operators.joins import join_lookup, with_group_aggregates
from tallyworks.operators.quantiles import VALUE_STATS, frequency_table
from tallyworks.operators.reshape import labelled_rows
from tallyworks.storage import materialize

# Beyond this many bandwidths, a Gaussian kernel is below 1e-31 of its peak and can be ignored.
KERNEL_CUTOFF = 12


def bin_number(value: str, low: str, high: str, bins: int) -> Column:
    """Return a value's zero-based equal-width bin index. The last bin includes its upper edge."""
    offset = col(value).cast("double") - col(low)
    position = coalesce(safe_divide(offset * bins, col(high) - col(low)), lit(0))
    return least(floor(position), lit(bins - 1)).cast("int")


def _integer_bin_number(value: str, low: str, high: str, bins: int) -> Column:
    """Compute :func:`bin_number` exactly for longs, which can lose precision as doubles."""
    offset, span = (
        f"(cast({name} AS decimal(20)) - {low})" for name in (quoted(value), high)
    )
    return expr(f"int(least({offset} * {bins} div greatest({span}, 1), {bins - 1}))")


def with_empty_bins(
    counts_df: DataFrame, by: Sequence[str], last_bin: Column, sums: Sequence[str] = ()
) -> DataFrame:
    """Fill in missing bins from 0 to ``last_bin`` and add each group's ``total`` count.

    ``counts_df`` has ``bin`` and ``count`` columns. The ``sums`` columns are preserved and set to 0
    for empty bins. A group has one row per bin, so the collected list is bounded by the bin count.
    """
    entry = struct("bin", struct("count", *sums))
    grouped_df = counts_df.groupBy(*by).agg(
        map_from_entries(collect_list(entry)).alias("_bins"),
        F.sum("count").alias("total"),
    )
    all_bins_df = grouped_df.filter("total > 0").withColumn(
        "bin", explode(sequence(lit(0), last_bin))
    )
    bin_stats = try_element_at("_bins", "bin")
    measures = [
        coalesce(bin_stats[name], lit(0)).alias(name) for name in ("count", *sums)
    ]
    return all_bins_df.select(*by, "bin", *measures, "total")


def histogram(
    df: DataFrame,
    value: str,
    bins: int,
    by: Sequence[str] = (),
    weight: str | None = None,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute an equal-width histogram over each group's range.

    Each bin has ``bin_low``, ``bin_high``, ``count`` and ``density``, and empty bins are included.
    A constant group has only bin 0, with a null density. ``weight`` names a column of frequency
    weights. The ``sums`` columns are summed per bin.
    """
    finite_df = df.filter(finite_or_null(value).isNotNull())
    with_bounds_df = with_group_aggregates(
        finite_df, by, _low=F.min(value), _high=F.max(value)
    )
    group_cols = [*by, "_low", "_high"]
    bin_fn = _integer_bin_number if dict(df.dtypes)[value] == "bigint" else bin_number
    counts_df = with_bounds_df.groupBy(
        *group_cols, bin_fn(value, "_low", "_high", bins).alias("bin")
    ).agg(
        (F.sum(weight) if weight else F.count("*")).alias("count"),
        *[F.sum(name).alias(name) for name in sums],
    )
    low = col("_low").cast("double")
    width = (col("_high") - low) / bins
    last_bin = when(col("_high") > col("_low"), bins - 1).otherwise(0)
    return with_empty_bins(counts_df, group_cols, last_bin, sums).select(
        *by,
        "bin",
        (low + width * col("bin")).alias("bin_low"),
        (low + width * (col("bin") + 1)).alias("bin_high"),
        "count",
        *sums,
        safe_divide("count", width * col("total")).alias("density"),
    )


def histogram_on_edges(
    df: DataFrame, value: str, edges: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute a :func:`histogram` over strictly increasing bin ``edges`` in a single pass.

    The last bin includes both edges. Out-of-range values are excluded from the bins and the
    density, and are reported in ``below_count`` and ``above_count`` on every row of their group.
    """
    intervals = [*pairwise(map(float, edges))]
    if not intervals or not all(low < high for low, high in intervals):
        raise ValueError(f"The edges {edges} do not rise.")
    column = col(value)
    edge_predicates = [column < low for low, _ in intervals] + [column <= edges[-1]]
    counts_df = (
        df.filter(finite_or_null(value).isNotNull())
        .groupBy(*by)
        .agg(
            array(*map(count_if, edge_predicates)).alias("_under"),
            F.count("*").alias("_values"),
        )
    )
    bins = {
        i: {"bin_low": lit(low), "bin_high": lit(high)}
        for i, (low, high) in enumerate(intervals)
    }
    cum_counts = col("_under")
    bin_index = col("bin")
    count = cum_counts[bin_index + 1] - cum_counts[bin_index]
    below = cum_counts[0]
    not_above = cum_counts[len(intervals)]
    return counts_df.select("*", labelled_rows("bin", bins)).select(
        *by,
        "bin",
        "bin_low",
        "bin_high",
        count.alias("count"),
        safe_divide(count, expr("bin_high - bin_low") * (not_above - below)).alias(
            "density"
        ),
        below.alias("below_count"),
        (col("_values") - not_above).alias("above_count"),
    )


def trimmed_histograms(
    df: DataFrame, value: str, percentiles: Sequence[int], bins: int
) -> DataFrame:
    """Compute one histogram per percentile (``cut_pct``) of values strictly below its ``threshold``.

    The input is scanned once; the percentiles and all histograms are derived from its value counts.
    """
    counts_df = frequency_table(df, value)
    thresholds = counts_df.agg(
        *[VALUE_STATS.quantile(pct / 100).alias(f"_limit_{pct}") for pct in percentiles]
    )
    threshold_rows = labelled_rows(
        "cut_pct", {pct: {"threshold": col(f"_limit_{pct}")} for pct in percentiles}
    )
    trimmed_df = (
        join_lookup(counts_df, thresholds, on=[])
        .select("value", "count", threshold_rows)
        .filter("value < threshold")
    )
    return histogram(
        materialize(trimmed_df), "value", bins, ["cut_pct", "threshold"], weight="count"
    )


def kernel_density(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    points: int = 200,
    padding: float = 3.0,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group, using Scott's rule for the bandwidth.

    ``density`` is evaluated at ``points`` evenly spaced ``x`` values, extending ``padding``
    bandwidths beyond the data. Constant groups are omitted. Each distinct value is exploded to the
    grid points within the kernel cutoff, and the contributions are summed before the shuffle.
    """
    finite_df = df.select(
        *by, finite_or_null(value).cast("double").alias("_value")
    ).dropna(subset="_value")
    bandwidth = stddev_samp("_value") * F.pow(F.count("*"), -0.2)
    span = F.max("_value") - F.min("_value") + 2 * padding * bandwidth
    grids_df = finite_df.groupBy(*by).agg(
        F.count("*").alias("_n"),
        when(has_multiple_values("_value"), bandwidth).alias("bandwidth"),
        (F.min("_value") - padding * bandwidth).alias("_start"),
        (span / (points - 1)).alias("_step"),
        F.min("_value").alias("_smallest"),
    )
    counts_df = join_lookup(
        finite_df.groupBy(*by, "_value").count(), grids_df, by
    ).filter("bandwidth > 0")

    centre = "(_value - _start) / _step"
    radius = f"{KERNEL_CUTOFF} * bandwidth / _step"
    # Explode the minimum value to every grid point so that points far from the data still get a row.
    grid_indices = expr(f"""
        if(_value = _smallest,
           sequence(0, {points - 1}),
           sequence(int(greatest(floor({centre} - {radius}), 0)),
                    int(least(ceil({centre} + {radius}), {points - 1}))))""")
    distance = expr("(_start + _step * point_no - _value) / bandwidth")
    kernel_sums_df = (
        counts_df.withColumn("point_no", explode(grid_indices))
        .groupBy(*by, "point_no")
        .agg(
            F.max(expr("_start + _step * point_no")).alias("x"),
            F.max("bandwidth").alias("bandwidth"),
            F.sum(exp(distance * distance / -2) * col("count") / col("_n")).alias(
                "_kernel"
            ),
        )
    )
    density = col("_kernel") / (col("bandwidth") * math.sqrt(2 * math.pi))
    return kernel_sums_df.select(
        *by, "point_no", "x", "bandwidth", density.alias("density")
    )
