"""Queries on the ``claims`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.claims import payments
from tallyworks.sources.tables import read_table


def _read_raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claims", payments.CLAIMS.schema)


def _read_clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.clean_claims(_read_raw_claims(spark, data_dir))


def claims_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly paid totals and their median: overall, per category and per payer."""
    return payments.monthly_trend(_read_clean_claims(spark, data_dir))


def claims_sign_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize negative, zero and positive payments per category and per payer."""
    return payments.payment_sign_breakdown(_read_clean_claims(spark, data_dir))


def claims_top_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten payers, categories and specialties by total paid."""
    return payments.top_paid(_read_clean_claims(spark, data_dir))


def claims_amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, median, mean, 95th percentile and max payment per category and per payer."""
    return payments.amount_summary(_read_clean_claims(spark, data_dir))


def claims_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a payment histogram per service category, with wider bins for larger amounts."""
    return payments.amount_histogram(_read_clean_claims(spark, data_dir))


def claims_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of payments per payer and category."""
    return payments.approximate_percentiles(_read_clean_claims(spark, data_dir))


def claims_defect_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the claims and paid amounts affected by data quality defects, per payer."""
    return payments.payer_defects(_read_raw_claims(spark, data_dir))
