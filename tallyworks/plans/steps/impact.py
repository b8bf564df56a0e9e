"""Paired significance tests of daily steps before and after registration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if

from tallyworks.functions.numbers import percent, round_half_even
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.stats.normality import choose_test, shapiro_wilk
from tallyworks.operators.stats.significance import is_significant, paired_t, wilcoxon
from tallyworks.storage import materialize


def _run_signed_rank_test(changes: DataFrame) -> DataFrame:
    # Round so that mathematically equal differences tie despite floating-point error.
    return wilcoxon(changes.select(round_half_even("diff", 6).alias("diff")), "diff")


def run_impact_test(changes: DataFrame) -> DataFrame:
    """Return one row with before/after means, the Shapiro-Wilk W and a Wilcoxon signed-rank test."""
    changes = materialize(changes)
    summary = changes.agg(
        count("*").alias("users"),
        avg("mean_before").alias("mean_before"),
        avg("mean_after").alias("mean_after"),
        percent(count_if(col("diff") >= 0), count("*")).alias("growth_users_pct"),
    )
    normality = shapiro_wilk(changes, "diff", "user_id").select(
        col("w").alias("normality_w")
    )
    signed_rank_test = _run_signed_rank_test(changes).withColumnRenamed(
        "n", "ranked_users"
    )
    results = join_lookup(
        join_lookup(summary, normality, on=[]), signed_rank_test, on=[]
    )
    return results.withColumn("significant", is_significant())


def choose_paired_test(changes: DataFrame) -> DataFrame:
    """Return one row with paired t-test and Wilcoxon p-values, recommending a test based on normality."""
    changes = materialize(changes)
    normality = shapiro_wilk(changes, "diff", "user_id").selectExpr(
        "n AS users", "p_value AS normality_p"
    )
    t_test = paired_t(changes, "diff").selectExpr(
        "t AS t_statistic", "p_value AS t_test_p"
    )
    signed_rank_test = _run_signed_rank_test(changes).selectExpr(
        "p_value AS wilcoxon_p"
    )
    results = join_lookup(
        join_lookup(normality, t_test, on=[]), signed_rank_test, on=[]
    )
    return results.withColumn(
        "recommended_test", choose_test(["normality_p"], paired=True)
    )
