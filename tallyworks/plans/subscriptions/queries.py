"""Subscription queries over the ``invoices`` table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.plans.subscriptions import billing, cohorts, invoices
from tallyworks.plans.subscriptions.invoices import (
    INVOICES,
    MONTHLY,
    accepted,
    clean_invoices,
)
from tallyworks.sources.tables import read_table
from tallyworks.storage import materialize

log = logging.getLogger(__name__)


def _read_raw_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoices", INVOICES.schema)


def _read_accepted_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted(invoices_clean(spark, data_dir))


def _read_monthly_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted(
        clean_invoices(
            _read_raw_invoices(spark, data_dir).filter(col("plan_duration") == MONTHLY)
        )
    )


def invoices_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated invoices with parsed amounts and a validation status."""
    return clean_invoices(_read_raw_invoices(spark, data_dir))


def invoice_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List negative prices, discounts, fees and payments for review."""
    return invoices.find_negative_amounts(invoices_clean(spark, data_dir))


def invoice_plan_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plans billed under more than one duration to detect inconsistent spellings."""
    return invoices.find_plan_conflicts(_read_raw_invoices(spark, data_dir))


def monthly_plan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice counts and revenue by month and plan duration."""
    return billing.monthly_plan_mix(_read_accepted_invoices(spark, data_dir))


def price_fee_discount_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the distinct prices, fees and discounts by invoice count."""
    return billing.build_amount_catalog(_read_accepted_invoices(spark, data_dir))


def discount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discount frequency and percentage of list price for each plan duration."""
    return billing.discount_trend(_read_accepted_invoices(spark, data_dir))


def plan_switchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscribers who switched plans, with the direction, and log counts per direction."""
    switchers = materialize(
        billing.find_plan_switchers(_read_accepted_invoices(spark, data_dir))
    )
    log.info(
        "Plan switches by direction: %s", billing.summarize_switches(switchers).take(3)
    )
    return switchers


def plan_switch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriber count and mean invoice count for each switch direction."""
    return billing.summarize_switches(
        billing.find_plan_switchers(_read_accepted_invoices(spark, data_dir))
    )


def missed_fee_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue missed on zero-fee invoices."""
    return billing.missed_fee_revenue(_read_accepted_invoices(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention of monthly subscribers by first invoice month."""
    cohort_table = cohorts.build_cohort_table(_read_monthly_invoices(spark, data_dir))
    return cohort_table.select(
        "cohort_month", "age", "active_users", "cohort_users", "retention"
    )


def cohort_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per monthly subscriber by cohort and age."""
    return cohorts.build_cohort_table(_read_monthly_invoices(spark, data_dir)).drop(
        "active_users", "retention"
    )


def cohort_age_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean retention and cumulative lifetime value of monthly subscribers by cohort age."""
    return cohorts.compute_age_curves(
        cohorts.build_cohort_table(_read_monthly_invoices(spark, data_dir))
    )


def simple_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a monthly subscriber's lifetime value as mean payment times invoices per user."""
    return cohorts.simple_ltv(_read_monthly_invoices(spark, data_dir))
