"""Normality checks and selection of a suitable significance test."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    regr_intercept,
    regr_slope,
    var_pop,
    when,
)

from tallyworks.functions.columns import alias_columns
from tallyworks.functions.distributions import (
    normal_quantile,
    normal_tail,
    polynomial_sql,
)
from tallyworks.functions.numbers import finite_or_null, has_multiple_values
from tallyworks.operators.joins import with_group_aggregates
from tallyworks.operators.ordering import row_numbers
from tallyworks.operators.stats.significance import ALPHA, Arms
from tallyworks.storage import materialize

# Polynomial coefficients from Royston (1995), algorithm AS R94, in ascending powers. The first two
# correct the outermost two weights. The others transform W to a z-score, for n <= 11 and n > 11.
_LAST_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056)
_PENULTIMATE_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_N_GAMMA_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.544, -0.39978, 0.025054, -6.714e-4)
_SMALL_N_LOG_STD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)


def _order_statistics(
    df: DataFrame, value: str, by: Sequence[str], id_col: str
) -> DataFrame:
    """Return each finite ``observed`` value with its rank ``point_no`` and sample size ``n``.

    Using ``id_col`` as a tiebreaker lets a long run of ties spread over several tasks.
    """
    values_df = df.select(
        *by, id_col, finite_or_null(value).cast("double").alias("observed")
    )
    finite_df = values_df.dropna(subset="observed")
    return row_numbers(finite_df, by, ["observed", id_col], "point_no", size="n").drop(
        id_col
    )


def shapiro_wilk(
    df: DataFrame, value: str, id_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Shapiro-Wilk ``w`` and ``p_value`` over all ``n`` values of each sample.

    ``id_col`` must be unique within a sample. Both results are null if the sample is constant or
    has fewer than three values. The p-value is only calibrated up to 5,000 values.
    """
    scores_df = (
        _order_statistics(df, value, by, id_col)
        .withColumn("_share", expr("(point_no - 0.375D) / (n + 0.25D)"))
        .withColumn("_score", normal_quantile("_share"))
    )
    # All weights except the outer two pairs are proportional to the normal scores, so a single
    # aggregation computes every term of W.
    sums_df = scores_df.groupBy(*by).agg(
        count("*").alias("n"),
        when(has_multiple_values("observed"), var_pop("observed") * count("*")).alias(
            "_spread"
        ),
        expr("covar_pop(_score, observed) * count(*) AS _cross"),
        expr("sum(_score * _score) AS _norm"),
        expr("max(_score) AS _score1"),
        expr("max(observed) - min(observed) AS _gap1"),
        expr("max(if(n > 5 AND point_no = n - 1, _score, 0)) AS _score2"),
        expr("sum(observed * (int(point_no = n - 1) - int(point_no = 2))) AS _gap2"),
    )
    poly1, poly2 = (
        polynomial_sql(p, "pow(n, -0.5)")
        for p in (_LAST_WEIGHT_COEFFS, _PENULTIMATE_WEIGHT_COEFFS)
    )
    weights_df = sums_df.withColumns(
        {
            "_weight1": expr(f"try_divide(_score1, sqrt(_norm)) + {poly1}"),
            "_weight2": expr(f"if(n > 5, _score2 / sqrt(_norm) + {poly2}, 0)"),
        }
    )
    inner_scale = """sqrt(try_divide(1 - 2 * pow(_weight1, 2) - 2 * pow(_weight2, 2),
                                     _norm - 2 * pow(_score1, 2) - 2 * pow(_score2, 2)))"""
    weighted_sum = f"""if(n = 3, _gap1 / sqrt(2),
                 _weight1 * _gap1 + _weight2 * _gap2
                     + (_cross - _score1 * _gap1 - _score2 * _gap2) * {inner_scale})"""
    w = expr(
        f"if(n >= 3 AND _spread > 0, least(pow({weighted_sum}, 2) / _spread, 1), NULL)"
    )
    return _with_royston_p_value(weights_df.select(*by, "n", w.alias("w")))


def _with_royston_p_value(stats_df: DataFrame) -> DataFrame:
    gamma = polynomial_sql(_SMALL_N_GAMMA_COEFFS, "n")
    small_n_z = f"""(-ln({gamma} - ln(1 - w)) - {polynomial_sql(_SMALL_N_MEAN_COEFFS, "n")})
                / exp({polynomial_sql(_SMALL_N_LOG_STD_COEFFS, "n")})"""
    large_n_z = f"""(ln(1 - w) - {polynomial_sql(_LARGE_N_MEAN_COEFFS, "ln(n)")})
                / exp({polynomial_sql(_LARGE_N_LOG_STD_COEFFS, "ln(n)")})"""
    p_value = (
        when(isnull("w"), None)
        .when(expr("w = 1"), 1.0)
        .when(expr("n = 3"), expr("greatest(6 / pi() * asin(sqrt(w)) - 2, 0)"))
        .otherwise(coalesce(normal_tail("_z"), lit(0.0)))
    )
    scores_df = stats_df.withColumn(
        "_z", expr(f"if(n <= 11, {small_n_z}, {large_n_z})")
    )
    return scores_df.withColumn("p_value", p_value).drop("_z")


def choose_test(
    p_values: Sequence[str], paired: bool = False, alpha: float = ALPHA
) -> Column:
    """Return a t-test name if no normality p-value is null or below ``alpha``, else a rank test."""
    all_normal = reduce(and_, [col(name) >= alpha for name in p_values])
    t_test, rank_test = (
        ("paired_t_test", "wilcoxon") if paired else ("t_test", "mann_whitney")
    )
    return when(all_normal, t_test).otherwise(rank_test)


def arm_normality(
    df: DataFrame, value: str, id_col: str, arms: Arms, by: Sequence[str] = ()
) -> DataFrame:
    """Return per-arm ``n``, ``w``, ``p`` and the ``recommended_test`` for groups with both arms."""
    stats_df = shapiro_wilk(arms.only(df), value, id_col, [*by, arms.column])
    arm_aggs = {
        f"{name}_{suffix}": F.max(when(in_arm, col(column)))
        for suffix, in_arm in arms.members().items()
        for name, column in (("n", "n"), ("w", "w"), ("p", "p_value"))
    }
    pivoted_df = (
        stats_df.groupBy(*by)
        .agg(*alias_columns(arm_aggs))
        .dropna(subset=["n_a", "n_b"])
    )
    recommended = choose_test(["p_a", "p_b"]).alias("recommended_test")
    return pivoted_df.select(*by, "n_a", "n_b", "w_a", "p_a", "w_b", "p_b", recommended)


def qq_points(
    df: DataFrame, value: str, id_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return normal Q-Q plot points at Filliben's plotting positions, with their fitted line.

    ``id_col`` must be unique within a sample.
    """
    plotting_position = expr("""
        CASE WHEN 2 * point_no = n + 1 THEN 0.5D
             WHEN point_no = n THEN pow(0.5D, 1 / n)
             WHEN point_no = 1 THEN -expm1(ln(0.5D) / n)
             ELSE (point_no - 0.3175D) / (n + 0.365D)
        END""")
    points_df = materialize(
        _order_statistics(df, value, by, id_col)
        .withColumn("_share", plotting_position)
        .select(
            *by, "point_no", "observed", normal_quantile("_share").alias("theoretical")
        )
    )
    return with_group_aggregates(
        points_df,
        by,
        slope=regr_slope("observed", "theoretical"),
        intercept=regr_intercept("observed", "theoretical"),
    )
