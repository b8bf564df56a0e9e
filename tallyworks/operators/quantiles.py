"""Exact order statistics for groups of any size.

Spark's ``percentile`` holds a group's values in the memory of one task. Here values are first
counted, which collapses ties before the shuffle, and the counts are accumulated in value order by
:func:`~tallyworks.operators.ordering.running_totals`. Percentiles, ranks and coverage are then
ordinary aggregates of that frequency table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, expr, lit, sqrt, when

from tallyworks.functions.columns import alias_columns
from tallyworks.functions.numbers import (
    finite_or_null,
    percent,
    safe_divide,
    sum_or_zero,
)
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.ordering import running_totals
from tallyworks.operators.reshape import labelled_rows

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
BOX_STAT_COLUMNS = (*QUARTILES, "whisker_low", "whisker_high", "outliers")


@dataclass(frozen=True)
class SampleStats:
    """Statistics for one sample in a frequency table; ``count`` names its frequency column.

    All methods except :meth:`rank` return aggregate expressions over a group's rows.
    """

    count: str = "count"

    def rank(self) -> Column:
        """Return the 1-based rank of the row's value, using the average rank for ties."""
        return expr(f"{self.count}_through - ({self.count} - 1) / 2")

    def size(self) -> Column:
        """Return the number of values."""
        return sum_or_zero(self.count)

    def total(self) -> Column:
        """Return the sum of the values."""
        return F.sum(f"{self.count}_mass")

    def mean(self) -> Column:
        """Return the mean, with no rounding error if the sample is constant."""
        constant = expr(
            f"max(if({self.count} = nullif({self.count}_total, 0), value, NULL))"
        )
        return coalesce(constant, safe_divide(self.total(), F.sum(self.count)))

    def variance(self, ddof: int) -> Column:
        """Return population (``ddof=0``) or sample (``ddof=1``) variance; exactly 0 if constant."""
        n = self.count
        deviation = f"value - try_divide({n}_mass_total, {n}_total)"
        sum_squares = f"sum(if({n} = {n}_total, 0, {n} * pow({deviation}, 2)))"
        return expr(f"if(sum({n}) > {ddof}, {sum_squares} / (sum({n}) - {ddof}), NULL)")

    def quantile(self, p: float) -> Column:
        """Return the value at 0-based position ``p * (size - 1)``, using linear interpolation."""
        index, remainder, denominator = self._position(p)
        low = f"double(min(if({self.count}_through > {index}, value, NULL)))"
        high = f"double(min(if({self.count}_through > {index} + 1, value, NULL)))"
        return expr(
            f"{low} + coalesce({high} - {low}, 0) * max({remainder}) / {denominator}"
        )

    def count_above(self, p: float) -> Column:
        """Return the number of values strictly above :meth:`quantile`."""
        n, (index, _, _) = self.count, self._position(p)
        return expr(f"sum(if({n}_through - {n} > {index}, {n}, 0))")

    def _position(self, p: float) -> tuple[str, str, int]:
        """Return the quantile position as an exact integer quotient, remainder and denominator."""
        if not 0 <= p <= 1:
            raise ValueError(f"A quantile lies between 0 and 1, not at {p}.")
        numerator, denominator = Fraction(p).limit_denominator(10**6).as_integer_ratio()
        scaled = f"({numerator} * ({self.count}_total - 1))"
        return (
            f"({scaled} div {denominator})",
            f"({scaled} % {denominator})",
            denominator,
        )


VALUE_STATS = SampleStats()


def frequency_table(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    samples: Mapping[SampleStats, Column] | None = None,
    around: float | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per group and distinct finite ``value``, with cumulative counts by value.

    The columns are ``value``, ``count``, ``count_through`` and ``count_total``. To count several
    samples at once, map each to its filter condition in ``samples``. ``extra_aggs`` are additional
    aggregates per distinct value. With ``around``, rows may be pruned and the result is valid for
    that quantile only.
    """
    samples = samples or {VALUE_STATS: lit(True)}
    counts = {
        sample.count: count_if(condition) for sample, condition in samples.items()
    }
    weighted_values = {
        f"{name}_mass": expr(f"double(value) * {name}") for name in counts
    }
    counts_df = (
        df.filter(finite_or_null(value).isNotNull())
        .groupBy(*by, col(value).alias("value"))
        .agg(*alias_columns(counts), *alias_columns(extra_aggs))
        .withColumns(weighted_values)
    )
    return running_totals(counts_df, by, ["value"], [*counts, *weighted_values], around)


def describe(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return ``n``, ``total``, ``mean``, sample ``std``, min/max and named quantiles per group."""
    return describe_frequencies(frequency_table(df, value, by), by, quantiles)


def describe_frequencies(
    freq_df: DataFrame,
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute the :func:`describe` statistics from an existing :func:`frequency_table`."""
    return freq_df.groupBy(*by).agg(
        VALUE_STATS.size().alias("n"),
        VALUE_STATS.total().alias("total"),
        VALUE_STATS.mean().alias("mean"),
        sqrt(VALUE_STATS.variance(ddof=1)).alias("std"),
        F.min("value").alias("min_value"),
        *[VALUE_STATS.quantile(p).alias(name) for name, p in quantiles.items()],
        F.max("value").alias("max_value"),
    )


def box_stats(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    iqr_multiplier: float = 1.5,
    tolerance: float = 1e-9,
    with_mean: bool = False,
) -> DataFrame:
    """Return box plot quartiles, whiskers and the number of ``outliers`` per group.

    Whiskers extend to the most extreme values within ``iqr_multiplier`` interquartile ranges of
    the box. Values within ``tolerance`` of a fence count as inliers to allow for rounding error.
    """
    freq_df = frequency_table(df, value, by)
    box_df = freq_df.groupBy(*by).agg(
        *[VALUE_STATS.quantile(p).alias(q) for q, p in QUARTILES.items()]
    )
    margin = (col("q3") - col("q1")) * iqr_multiplier + tolerance
    is_inlier = col("value").between(col("q1") - margin, col("q3") + margin)
    return (
        join_lookup(freq_df, box_df, by)
        .groupBy(*by, *QUARTILES)
        .agg(
            VALUE_STATS.size().alias("n"),
            *([VALUE_STATS.mean().alias("mean")] if with_mean else []),
            F.min(when(is_inlier, col("value"))).cast("double").alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).cast("double").alias("whisker_high"),
            sum_or_zero(when(~is_inlier, col("count"))).alias("outliers"),
        )
    )


def cumulative_distribution(
    df: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct value's ``count`` and the number and percent of rows at or below it."""
    return frequency_table(df, value, by).select(
        *by,
        col("value").alias(value),
        "count",
        col("count_through").alias("covered"),
        percent("count_through", "count_total").alias("covered_pct"),
    )


def exceedance(
    df: DataFrame, value: str, tails: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return the quantile ``threshold`` and row count ``above`` it per group and named ``tail``."""
    stats_df = (
        frequency_table(df, value, by)
        .groupBy(*by)
        .agg(
            VALUE_STATS.size().alias("n"),
            array(*map(VALUE_STATS.quantile, tails.values())).alias("thresholds"),
            array(*map(VALUE_STATS.count_above, tails.values())).alias("counts"),
        )
    )
    rows = {
        tail: {"threshold": col("thresholds")[index], "above": col("counts")[index]}
        for index, tail in enumerate(tails)
    }
    per_tail_df = stats_df.select(*by, "n", labelled_rows("tail", rows))
    return per_tail_df.withColumn("above_pct", percent("above", "n"))


def exceedance_of_limits(
    df: DataFrame, value: str, limits: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count and percent of values strictly ``above`` each ``threshold``, per group."""
    finite_value = finite_or_null(value)
    counts_df = df.groupBy(*by).agg(
        F.count(finite_value).alias("n"),
        array(*[count_if(finite_value > limit) for limit in limits]).alias("counts"),
    )
    rows = {
        float(limit): {"above": col("counts")[index]}
        for index, limit in enumerate(limits)
    }
    per_limit_df = counts_df.select(*by, "n", labelled_rows("threshold", rows))
    return per_limit_df.withColumn("above_pct", percent("above", "n"))


def trim_by_percentile(
    df: DataFrame, value: str, p: float, by: Sequence[str] = (), inclusive: bool = True
) -> DataFrame:
    """Keep rows below their group's quantile ``p``, and those equal to it if ``inclusive``."""
    freq_df = frequency_table(df, value, by, around=p)
    limits_df = freq_df.groupBy(*by).agg(VALUE_STATS.quantile(p).alias("_limit"))
    finite_value = finite_or_null(value)
    limit = col("_limit")
    is_within_limit = finite_value <= limit if inclusive else finite_value < limit
    return join_lookup(df, limits_df, by).filter(is_within_limit).drop("_limit")
