"""Fit standard distributions to a column and compare observed and expected proportions."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    raise_error,
    stddev_pop,
    when,
)

from tallyworks.functions.distributions import (
    binomial_probability,
    normal_tail,
    poisson_probability,
)
from tallyworks.functions.numbers import (
    clamp,
    finite_or_null,
    percent,
    safe_divide,
    has_multiple_values,
)
from tallyworks.operators.histograms import with_empty_bins
from tallyworks.operators.joins import join_lookup, with_group_aggregates
from tallyworks.operators.reshape import labelled_rows


def fit_continuous(
    df: DataFrame, value: str, bin_width: float, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a normal, an exponential and a uniform ``family`` per group by maximum likelihood.

    Bins start at 0; the first is unbounded below and the last unbounded above. Each has
    ``bin_low``, ``count``, ``observed_share``, ``expected_share`` and ``expected_cdf`` (evaluated
    at its upper edge). Constant groups are omitted.
    """
    values_df = df.select(
        *by, finite_or_null(value).cast("double").alias("_value")
    ).dropna(subset="_value")
    fits_df = values_df.groupBy(*by).agg(
        avg("_value").alias("_mean"),
        stddev_pop("_value").alias("_deviation"),
        F.min("_value").alias("_min"),
        F.max("_value").alias("_max"),
    )
    bin_expr = clamp(floor(col("_value") / bin_width), 0, bins - 1).cast("int")
    counts_df = values_df.groupBy(*by, bin_expr.alias("bin")).count()
    bins_df = join_lookup(
        with_empty_bins(counts_df, by, lit(bins - 1)), fits_df, by
    ).filter("_min < _max")

    bin_idx = col("bin")
    edges_df = bins_df.withColumns(
        {
            "_low": when(bin_idx > 0, bin_idx * float(bin_width)).otherwise(-math.inf),
            "_high": when(
                bin_idx < bins - 1, (bin_idx + 1) * float(bin_width)
            ).otherwise(math.inf),
        }
    )
    # Compute bin probabilities from the nearer normal tail so that small values keep precision.
    z_df = edges_df.withColumns(
        {
            "_near": expr("if(_low > _mean, _low - _mean, _mean - _high) / _deviation"),
            "_far": expr("if(_low > _mean, _high - _mean, _mean - _low) / _deviation"),
            "_below": expr("(_mean - _high) / _deviation"),
        }
    )
    tails_df = z_df.withColumns(
        {name: normal_tail(name) for name in ("_near", "_far", "_below")}
    )

    def exponential_tail(edge: str) -> str:
        return f"if(_mean > 0, exp(-greatest({edge}, 0) / _mean), NULL)"

    def uniform_cdf(edge: str) -> str:
        return f"((least(greatest({edge}, _min), _max) - _min) / (_max - _min))"

    shares_and_cdfs = {
        "normal": ("_near - _far", "_below"),
        "exponential": (
            f"{exponential_tail('_low')} - {exponential_tail('_high')}",
            f"1 - {exponential_tail('_high')}",
        ),
        "uniform": (
            f"{uniform_cdf('_high')} - {uniform_cdf('_low')}",
            uniform_cdf("_high"),
        ),
    }
    families = {
        family: {"expected_share": expr(share), "expected_cdf": expr(cdf)}
        for family, (share, cdf) in shares_and_cdfs.items()
    }
    return tails_df.select(
        *by,
        (bin_idx.cast("long") * bin_width).alias("bin_low"),
        "count",
        safe_divide("count", "total").alias("observed_share"),
        labelled_rows("family", families),
    )


def fit_counts(
    df: DataFrame, value: str, trials: int, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a binomial and a Poisson ``family`` per group to a column of counts from 0 to ``trials``.

    Returns the row ``count``, ``observed_share``, ``expected_share`` and ``expected_cdf`` for each
    possible value. An out-of-range value fails the job.
    """
    k = col(value)
    range_error = raise_error(f"{value} must lie between 0 and {trials}.")
    validated_value = when(k.between(0, trials), k.cast("int")).otherwise(range_error)
    counts_df = (
        df.dropna(subset=value).groupBy(*by, validated_value.alias("bin")).count()
    )
    observed_df = with_empty_bins(counts_df, by, lit(trials)).select(
        *by,
        explode(lit(["binomial", "poisson"])).alias("family"),
        col("bin").alias(value),
        "count",
        safe_divide("count", "total").alias("observed_share"),
    )
    # A family has one row per possible value, so its window is small.
    window = Window.partitionBy(*by, "family")
    fitted_df = observed_df.withColumn(
        "_mean", F.sum(k * col("count")).over(window) / F.sum("count").over(window)
    )
    mean = col("_mean")
    pmf = when(
        col("family") == "binomial", binomial_probability(k, trials, mean / trials)
    ).otherwise(poisson_probability(k, mean))
    pmf_df = fitted_df.withColumn("expected_share", pmf).drop("_mean")
    return pmf_df.withColumn(
        "expected_cdf", F.sum("expected_share").over(window.orderBy(value))
    )


def sigma_coverage(
    df: DataFrame, value: str, by: Sequence[str] = (), sigmas: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Count the values within ``sigmas`` population standard deviations of the group mean.

    ``within`` is the count, ``within_pct`` is its percent of the group's ``n`` values, and
    ``normal_pct`` is the percent expected under a normal distribution.
    """
    values_df = df.select(*by, finite_or_null(value).alias("_value")).dropna(
        subset="_value"
    )
    stddev = when(has_multiple_values("_value"), stddev_pop("_value")).otherwise(
        math.inf
    )
    with_stats_df = with_group_aggregates(
        values_df, by, _mean=avg("_value"), _deviation=stddev
    )
    counts_df = with_stats_df.groupBy(*by).agg(
        count("*").alias("n"),
        *[
            expr(f"count_if(abs(_value - _mean) <= {k} * _deviation) AS _in_{k}")
            for k in sigmas
        ],
    )
    rows = {
        k: {
            "within": col(f"_in_{k}"),
            "within_pct": percent(f"_in_{k}", "n"),
            "normal_pct": lit(round(100 * math.erf(k / math.sqrt(2)), 6)),
        }
        for k in sigmas
    }
    return counts_df.select(*by, "n", labelled_rows("sigmas", rows))
