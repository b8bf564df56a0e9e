"""Analytical queries on the ``experiment_days`` and ``experiment_orders`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.functions.labels import format_padded_id, format_title
from tallyworks.operators.cleaning import drop_null_rows
from tallyworks.operators.ordering import running_mean
from tallyworks.operators.profiling import events_per_entity, table_profile
from tallyworks.operators.quantiles import exceedance
from tallyworks.operators.validation import find_orphan_keys
from tallyworks.plans.experiments import campaigns, revenue
from tallyworks.plans.experiments.campaigns import ARM_KEY
from tallyworks.sources.tables import read_table

REVENUE_TAIL_QUANTILES = {
    "p90": 0.9,
    "p95": 0.95,
    "p99": 0.99,
    "p99.9": 0.999,
    "p99.99": 0.9999,
}


def _read_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiment_days", campaigns.DAILY_REPORT_SCHEMA)


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiment_orders", revenue.ORDER_SCHEMA)


def _read_daily_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.daily_ratios(_read_daily_reports(spark, data_dir))


def _read_flagged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.flag_contaminated(
        revenue.clean_orders(_read_orders(spark, data_dir))
    )


def campaign_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each daily report column: data type, missing values, zeros and range."""
    return table_profile(_read_daily_reports(spark, data_dir))


def campaign_funnel_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for daily spend and each funnel step, per arm."""
    return campaigns.funnel_box_stats(_read_daily_reports(spark, data_dir))


def engagement_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each engagement label per arm, ranking labels by numeric prefix."""
    return campaigns.count_engagement_labels(_read_daily_reports(spark, data_dir))


def campaign_daily_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily funnel ratios and their running sums per arm."""
    return campaigns.with_running_sums(_read_daily_ratios(spark, data_dir))


def campaign_ratio_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean daily ratios into control and treatment columns, with chart labels."""
    arm_names = {campaigns.ARMS.a: "control", campaigns.ARMS.b: "treatment"}
    samples = campaigns.unpivot_ratios(
        campaigns.ARMS.only(_read_daily_ratios(spark, data_dir))
    )
    means = (
        samples.groupBy("experiment_id", "metric")
        .pivot("arm", list(arm_names))
        .avg("ratio")
    )
    return means.select(
        format_padded_id("experiment_id", "EXP", 4).alias("experiment"),
        format_title("metric").alias("metric"),
        *[col(arm).alias(name) for arm, name in arm_names.items()],
    )


def campaign_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a rank test and compute the effect size for each experiment and funnel ratio."""
    return campaigns.rank_tests(_read_daily_ratios(spark, data_dir))


def campaign_normality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each daily ratio for normality in both arms and recommend a significance test."""
    return campaigns.normality_check(_read_daily_ratios(spark, data_dir))


def campaign_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points and the fitted line for each daily ratio and arm."""
    return campaigns.quantile_plots(_read_daily_ratios(spark, data_dir))


def reported_rates_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled engagement rate per arm from the reported daily percentages."""
    return campaigns.pooled_rates(_read_daily_reports(spark, data_dir))


def experiment_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the impact on each arm of removing visitors who ordered in multiple arms."""
    return revenue.contamination_summary(_read_flagged_orders(spark, data_dir))


def experiment_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative conversion, order value and revenue per visitor by arm."""
    orders = revenue.drop_contaminated(_read_flagged_orders(spark, data_dir))
    return revenue.daily_metrics(
        orders, revenue.daily_visitors(_read_daily_reports(spark, data_dir))
    )


def experiment_arm_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall conversion, order value and revenue per visitor for each arm."""
    return revenue.arm_totals(experiment_daily_metrics(spark, data_dir))


def revenue_normality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check daily order value and revenue per visitor for normality and recommend a test."""
    return revenue.normality_check(experiment_daily_metrics(spark, data_dir))


def experiment_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find experiments with orders but no traffic report, which all comparisons exclude."""
    return find_orphan_keys(
        _read_orders(spark, data_dir),
        _read_daily_reports(spark, data_dir),
        "experiment_id",
    )


def experiment_arm_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run significance tests on conversion, order value and revenue per visitor by experiment."""
    return revenue.compare_arms(experiment_daily_metrics(spark, data_dir))


def order_revenue_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders above each arm's upper revenue percentiles to help choose an outlier cutoff."""
    orders = revenue.drop_contaminated(_read_flagged_orders(spark, data_dir))
    return exceedance(orders, "revenue", REVENUE_TAIL_QUANTILES, ARM_KEY).selectExpr(
        *ARM_KEY,
        "tail",
        "n AS order_count",
        "threshold",
        "above AS orders_above",
        "above_pct",
    )


def order_revenue_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order revenue histograms per arm, before and after cleaning."""
    return revenue.revenue_histograms(_read_orders(spark, data_dir))


def orders_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buyers in each arm by number of orders placed."""
    orders = _read_orders(spark, data_dir).select(
        "transaction_id", *ARM_KEY, "visitor_id"
    )
    distribution = events_per_entity(
        drop_null_rows(orders).distinct(), "visitor_id", ARM_KEY
    )
    return distribution.withColumnsRenamed(
        {"events": "order_count", "entities": "buyers", "mean_events": "mean_orders"}
    )


def order_value_running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean order value per arm, across experiments, to show convergence."""
    orders = revenue.clean_orders(_read_orders(spark, data_dir)).drop(
        *revenue.VISITOR_KEY
    )
    return running_mean(
        orders, "revenue", ["arm"], ["order_date", "transaction_id"]
    ).selectExpr(
        "transaction_id", "arm", "running_count AS order_no", "revenue", "running_mean"
    )
