"""Analytical queries on the ``step_days`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tallyworks.operators.cleaning import drop_null_rows
from tallyworks.operators.histograms import trimmed_histograms
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.profiling import find_entity_violations
from tallyworks.operators.quantiles import exceedance_of_limits
from tallyworks.operators.stats.fitting import fit_continuous, fit_counts
from tallyworks.operators.stats.significance import (
    Arms,
    mann_whitney,
    rank_biserial,
    welch_t,
)
from tallyworks.plans.steps import impact, panel
from tallyworks.sources.tables import read_table

DAILY_GOALS = (5_000, 7_500, 10_000, 15_000)


def _read_step_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "step_days", panel.STEP_DAYS.schema)


def _read_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_null_rows(_read_step_days(spark, data_dir))


def _read_rows_with_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_step_days(spark, data_dir).filter(isnotnull("platform"))


def step_comparable_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rows of comparable users, labelled as before or after registration."""
    return panel.get_comparable_days(_read_complete_rows(spark, data_dir))


def step_user_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily steps before and after registration for each comparable user."""
    return panel.compute_user_changes(
        panel.get_returning_users(_read_complete_rows(spark, data_dir))
    )


def step_impact_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Wilcoxon signed-rank test on the change in steps after registration."""
    return impact.run_impact_test(step_user_change(spark, data_dir))


def step_paired_test_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired t-test and a Wilcoxon test on the change in steps, and recommend one."""
    return impact.choose_paired_test(step_user_change(spark, data_dir))


def step_lift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean steps before and after registration: overall, per weekday, workdays and weekends."""
    return panel.compute_lift_by_day(_read_complete_rows(spark, data_dir))


def step_change_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by band of percent growth or decline in steps."""
    return panel.count_users_by_change_band(step_user_change(spark, data_dir))


def step_observation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registration's observation window and flag periods without usable data."""
    return panel.compute_observation_windows(_read_complete_rows(spark, data_dir))


def step_panel_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with multiple registration dates or duplicate step dates."""
    violations = find_entity_violations(
        _read_step_days(spark, data_dir), "user_id", "reg_date", "steps_date"
    )
    return violations.withColumnsRenamed(
        {
            "constant_values": "reg_dates",
            "unique_rows": "dated_rows",
            "unique_values": "distinct_days",
            "several_values": "several_registrations",
            "repeats": "repeated_days",
        }
    )


def step_platform_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize users, records and the share of zero-step days per platform."""
    return panel.profile_platforms(_read_step_days(spark, data_dir))


def step_missing_platform_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share, summary statistics and histogram of rows dropped for a null platform."""
    return panel.profile_missing_platform_rows(_read_step_days(spark, data_dir))


def step_goal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of days that exceed common step goals, per platform."""
    return exceedance_of_limits(
        _read_rows_with_platform(spark, data_dir), "steps", DAILY_GOALS, ["platform"]
    )


def steps_trimmed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of daily steps below the 90th, 95th and 99th percentiles."""
    bins = trimmed_histograms(
        _read_rows_with_platform(spark, data_dir), "steps", (90, 95, 99), bins=20
    )
    return bins.selectExpr(
        "cut_pct", "bin", "threshold", "bin_low", "bin_high", "count AS records"
    )


def steps_distribution_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit normal, exponential and uniform distributions to steps on active days, per platform."""
    active_days = _read_rows_with_platform(spark, data_dir).filter("steps > 0")
    return fit_continuous(
        active_days, "steps", bin_width=1000, bins=21, by=["platform"]
    ).selectExpr(
        "platform",
        "family",
        "bin_low",
        "count AS records",
        "observed_share",
        "expected_share",
        "expected_cdf",
    )


def active_days_count_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit binomial and Poisson distributions to users' first-week active day counts."""
    users = panel.count_first_week_active_days(_read_complete_rows(spark, data_dir))
    return fit_counts(users, "active_days", trials=7).withColumnRenamed(
        "count", "users"
    )


def platform_steps_two_sample_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily steps on iOS and Android with a Mann-Whitney U test and Welch's t-test."""
    days = _read_step_days(spark, data_dir)
    platforms = Arms("platform", "ios", "android")
    u_test = mann_whitney(days, "steps", platforms).select(
        col("n_a").alias("n_ios"),
        col("n_b").alias("n_android"),
        col("mean_a").alias("mean_ios"),
        col("mean_b").alias("mean_android"),
        col("u_a").alias("u_statistic"),
        rank_biserial("u_a").alias("effect_size"),
        col("p_value").alias("u_p_value"),
    )
    t_test = welch_t(days, "steps", platforms).selectExpr(
        "t AS t_statistic", "dof AS t_dof", "p_value AS t_p_value"
    )
    return join_lookup(u_test, t_test, on=[])
