"""Churn queries on the ``telecom_accounts`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyworks.operators.histograms import histogram, kernel_density
from tallyworks.operators.quantiles import QUARTILES, box_stats, describe
from tallyworks.operators.reshape import stack_columns
from tallyworks.operators.stats.resampling import bootstrap_standard_error
from tallyworks.plans.churn import factors, segments
from tallyworks.plans.churn.accounts import ACCOUNTS, MEASURES, NO, YES, clean_accounts
from tallyworks.sources.tables import literal_table, read_table

# Densities below this threshold are in the far tail of a kernel and are plotted as 0.
MIN_PLOT_DENSITY = 1e-12


def _read_raw_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telecom_accounts", ACCOUNTS.schema)


def _read_clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_accounts(_read_raw_accounts(spark, data_dir))


def _read_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return stack_columns(
        _read_clean_accounts(spark, data_dir),
        MEASURES,
        ["churn"],
        ("feature", "amount"),
    )


def churn_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churned and retained customers for each value of the main attributes."""
    return segments.churn_by_category(_read_clean_accounts(spark, data_dir))


def churned_addon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize add-on usage among churned internet customers."""
    return segments.churned_addon_usage(_read_clean_accounts(spark, data_dir))


def churn_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for each month of tenure."""
    return segments.churn_by_tenure(_read_clean_accounts(spark, data_dir))


def tenure_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size, churn and mean charges for the five tenure cohorts."""
    return segments.tenure_cohorts(_read_clean_accounts(spark, data_dir))


def stratified_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn rates for paperless and paper billing, pooled and per contract type."""
    return segments.billing_churn_by_contract(_read_clean_accounts(spark, data_dir))


def account_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, range and quartiles of tenure and charges."""
    features = literal_table(spark, [(name,) for name in MEASURES], "feature string")
    summary = describe(_read_measures(spark, data_dir), "amount", ["feature"]).drop(
        "total"
    )
    return features.join(summary, "feature", "left").fillna(0, ["n"])


def account_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-bin histograms of tenure and charges."""
    bins = histogram(_read_measures(spark, data_dir), "amount", 15, ["feature"])
    return bins.withColumnRenamed("count", "accounts")


def charge_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly charge box plot statistics by churn and phone lines or internet service."""
    services = ("multiple_lines", "internet_service")
    segment_cols = ("attribute", "category")
    charges = stack_columns(
        _read_clean_accounts(spark, data_dir),
        services,
        ["churn", "monthly_charges"],
        segment_cols,
    )
    return box_stats(charges, "monthly_charges", [*segment_cols, "churn"]).select(
        *segment_cols,
        "churn",
        col("n").alias("accounts"),
        *QUARTILES,
        "whisker_low",
        "whisker_high",
        "outliers",
    )


def churn_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of tenure and charges for churned and retained customers."""
    labeled = _read_measures(spark, data_dir).filter(col("churn").isin(YES, NO))
    density = col("density")
    curves = kernel_density(labeled, "amount", ["feature", "churn"])
    return curves.withColumn(
        "density", when(density < MIN_PLOT_DENSITY, 0.0).otherwise(density)
    )


def charges_bootstrap_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap and theoretical standard errors of mean monthly charges per contract."""
    accounts = _read_raw_accounts(spark, data_dir).dropna(subset="contract")
    return bootstrap_standard_error(
        accounts, "monthly_charges", "customer_id", ["contract"]
    )


def account_coded_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between all account columns, encoded by first appearance."""
    return factors.encoded_correlation(_read_clean_accounts(spark, data_dir)).drop("n")


def account_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with string attributes label-encoded as input for the churn model."""
    return factors.label_encode_accounts(_read_clean_accounts(spark, data_dir))


def churn_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in a random forest churn classifier."""
    return factors.train_churn_forest(
        _read_clean_accounts(spark, data_dir)
    ).importances()
