"""Two-sided significance tests for comparing two samples within each group."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    sqrt,
    var_samp,
    when,
)

from tallyworks.functions.bands import Bands
from tallyworks.functions.columns import alias_columns
from tallyworks.functions.distributions import normal_tail, student_t_p_value
from tallyworks.functions.numbers import (
    finite_or_null,
    safe_divide,
    sum_or_zero,
    has_multiple_values,
)
from tallyworks.operators.quantiles import VALUE_STATS, SampleStats, frequency_table

ALPHA = 0.05

# Conventional labels for the absolute rank-biserial effect size.
EFFECT_SIZE_BANDS = Bands(
    (0, 0.1, 0.3, 0.5, float("inf")), ("negligible", "small", "medium", "large")
)


@dataclass(frozen=True)
class Arms:
    """The two values of ``column`` to compare. Their result columns end in ``_a`` and ``_b``."""

    column: str = "arm"
    a: str = "A"
    b: str = "B"

    def members(self) -> dict[str, Column]:
        """Map each arm's suffix to a predicate that matches its rows."""
        return {"a": col(self.column) == self.a, "b": col(self.column) == self.b}

    def only(self, df: DataFrame) -> DataFrame:
        """Filter to the rows that belong to either arm."""
        return df.filter(col(self.column).isin(self.a, self.b))


def is_significant(p_value_col: str = "p_value", alpha: float = ALPHA) -> Column:
    """Return whether the p-value is below ``alpha``, or false if the p-value is null."""
    return coalesce(col(p_value_col) < alpha, lit(False))


def mann_whitney(
    df: DataFrame, value_col: str, arms: Arms, by: Sequence[str] = ()
) -> DataFrame:
    """Run the Mann-Whitney U test and compute summary statistics for each arm.

    ``u_a`` is the number of pairs in which arm a has the larger value, with ties counting as half,
    and ``u_b`` is its complement. Both are computed from cumulative counts to avoid a cross join.
    ``p_value`` uses the normal approximation with tie and continuity corrections, and is null if an
    arm is empty or all values are tied. The summary statistics are ``n``, ``mean``, ``median``,
    ``std`` (population standard deviation), ``min`` and ``max``.
    """
    samples = {SampleStats(suffix): in_arm for suffix, in_arm in arms.members().items()}
    summary_aggs = {}
    for sample in samples:
        arm_value = when(col(sample.count) > 0, col("value"))
        summary_aggs |= {
            f"n_{sample.count}": sample.size(),
            f"mean_{sample.count}": sample.mean(),
            f"median_{sample.count}": sample.quantile(0.5),
            f"std_{sample.count}": sqrt(sample.variance(ddof=0)),
            f"min_{sample.count}": F.min(arm_value),
            f"max_{sample.count}": F.max(arm_value),
        }
    aggregated_df = (
        frequency_table(arms.only(df), value_col, by, samples)
        .groupBy(*by)
        .agg(
            *alias_columns(summary_aggs),
            expr("sum(a * (b_through - b / 2)) AS _wins"),
            expr("nullif(double(sum(a)) * sum(b), 0) AS _pairs"),
            expr("double(sum(a + b)) AS _n"),
            expr("if(count(*) > 1, sum(pow(a + b, 3) - (a + b)), NULL) AS _ties"),
        )
    )
    variance_sql = "_pairs / 12 * (_n + 1 - try_divide(_ties, _n * (_n - 1)))"
    deviation_sql = "greatest(abs(_wins - _pairs / 2) - 0.5D, 0)"
    stats_df = aggregated_df.withColumns(
        {
            "u_a": expr("if(_pairs > 0, _wins, NULL)"),
            "u_b": expr("_pairs - _wins"),
            "_z": expr(f"try_divide({deviation_sql}, sqrt({variance_sql}))"),
        }
    )
    result_df = stats_df.withColumn("p_value", normal_tail("_z") * 2)
    return result_df.drop("_wins", "_pairs", "_n", "_ties", "_z")


def rank_biserial(u_col: str) -> Column:
    """Return the rank-biserial correlation for a U statistic from :func:`mann_whitney`.

    The result is negative when the corresponding arm tends to have the larger values.
    """
    return 1 - safe_divide(col(u_col) * 2, col("n_a").cast("double") * col("n_b"))


def welch_t(
    df: DataFrame, value_col: str, arms: Arms, by: Sequence[str] = ()
) -> DataFrame:
    """Run Welch's t-test on the difference in means (arm a minus arm b).

    ``t``, ``dof`` and ``p_value`` are null if an arm has fewer than two values or both arms are
    constant.
    """
    moments = {}
    for suffix, in_arm in arms.members().items():
        arm_value = when(in_arm, finite_or_null(value_col))
        variance = var_samp(arm_value) * has_multiple_values(arm_value).cast("int")
        moments |= {
            f"n_{suffix}": count(arm_value),
            f"mean_{suffix}": avg(arm_value),
            f"_error_{suffix}": safe_divide(variance, count(arm_value)),
        }
    dof_denominator_sql = (
        "try_divide(pow(_error_a, 2), n_a - 1) + try_divide(pow(_error_b, 2), n_b - 1)"
    )
    stats_df = (
        arms.only(df)
        .groupBy(*by)
        .agg(*alias_columns(moments))
        .withColumns(
            {
                "t": expr("try_divide(mean_a - mean_b, sqrt(_error_a + _error_b))"),
                "dof": expr(
                    f"try_divide(pow(_error_a + _error_b, 2), {dof_denominator_sql})"
                ),
            }
        )
    )
    return stats_df.withColumn("p_value", student_t_p_value("t", "dof")).drop(
        "_error_a", "_error_b"
    )


def chi_square(
    df: DataFrame, successes: str, trials: str, arms: Arms, by: Sequence[str] = ()
) -> DataFrame:
    """Run Pearson's chi-square test on two success rates, without a continuity correction.

    ``chi_square`` and ``p_value`` are null if the 2x2 contingency table has a zero marginal total
    or a negative cell.
    """
    cells = {}
    for suffix, in_arm in arms.members().items():
        success_count = sum_or_zero(when(in_arm, col(successes))).cast("double")
        cells[f"_hits_{suffix}"] = success_count
        cells[f"_misses_{suffix}"] = (
            sum_or_zero(when(in_arm, col(trials))) - success_count
        )
    statistic = expr("""
        try_divide(
            (_hits_a + _misses_a + _hits_b + _misses_b)
                * pow(_hits_a * _misses_b - _hits_b * _misses_a, 2),
            (_hits_a + _misses_a) * (_hits_b + _misses_b)
                * (_hits_a + _hits_b) * (_misses_a + _misses_b))""")
    return (
        arms.only(df)
        .groupBy(*by)
        .agg(*alias_columns(cells))
        .select(*by, when(least(*cells) >= 0, statistic).alias("chi_square"))
        .withColumn("_z", sqrt("chi_square"))
        .select(*by, "chi_square", (normal_tail("_z") * 2).alias("p_value"))
    )


def wilcoxon(df: DataFrame, diff_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Run the Wilcoxon signed-rank test on paired differences, excluding zeros.

    ``statistic`` is the smaller of the two rank sums over the ``n`` non-zero differences. ``z`` and
    ``p_value`` use the tie-corrected normal approximation without a continuity correction.
    """
    diff = col(diff_col)
    nonzero_df = df.filter(diff != 0).withColumn("_size", F.abs(diff))
    frequencies_df = frequency_table(nonzero_df, "_size", by, rises=count_if(diff > 0))
    num_positive = col("rises")
    num_negative = col("count") - col("rises")
    rank_sums_df = frequencies_df.groupBy(*by).agg(
        VALUE_STATS.size().alias("n"),
        least(
            F.sum(num_positive * VALUE_STATS.rank()),
            F.sum(num_negative * VALUE_STATS.rank()),
        ).alias("statistic"),
        expr("sum(pow(count, 3) - count) AS _ties"),
    )
    variance_sql = "n * (n + 1D) * (2 * n + 1D) / 24 - _ties / 48"
    z = expr(f"try_divide(statistic - n * (n + 1D) / 4, sqrt({variance_sql}))")
    stats_df = rank_sums_df.withColumns({"z": z, "_distance": F.abs(z)})
    return stats_df.withColumn("p_value", normal_tail("_distance") * 2).drop(
        "_ties", "_distance"
    )


def paired_t(df: DataFrame, diff_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Run a paired t-test on ``n`` differences. ``t`` and ``p_value`` are null if all are equal."""
    diff = finite_or_null(diff_col)
    std_error = when(
        has_multiple_values(diff), sqrt(safe_divide(var_samp(diff), count(diff)))
    )
    stats_df = df.groupBy(*by).agg(
        count(diff).alias("n"), safe_divide(avg(diff), std_error).alias("t")
    )
    return stats_df.withColumn("p_value", student_t_p_value("t", col("n") - 1))
