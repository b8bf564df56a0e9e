"""Subscription jobs that read the invoice export and write CSV reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tallyworks.functions.numbers import sum_or_zero
from tallyworks.plans.subscriptions import billing, cohorts
from tallyworks.plans.subscriptions.invoices import (
    INVOICES,
    MONTHLY,
    accepted,
    clean_invoices,
)
from tallyworks.sources.delimited import CsvOptions
from tallyworks.sources.reports import JobResult, publish, write_report
from tallyworks.storage import materialize_and_measure


def revenue_report(
    spark: SparkSession,
    invoices: str,
    output: str,
    csv_options: CsvOptions | None = None,
) -> JobResult:
    """Write invoice counts and revenue by month and plan duration to OUTPUT/revenue."""
    valid_invoices, dropped_counts = _load_invoices(spark, invoices, csv_options)
    report = billing.monthly_plan_mix(valid_invoices)
    return publish(report, f"{output}/revenue", ["month_start"], **dropped_counts)


def cohort_report(
    spark: SparkSession,
    invoices: str,
    output: str,
    plan_duration: str = MONTHLY,
    csv_options: CsvOptions | None = None,
) -> JobResult:
    """Write retention and lifetime value for one duration to OUTPUT/cohorts and OUTPUT/ages."""
    valid_invoices, dropped_counts = _load_invoices(spark, invoices, csv_options)
    cohort_table = cohorts.build_cohort_table(
        valid_invoices.filter(col("plan_duration") == plan_duration)
    )
    result = publish(
        cohort_table, f"{output}/cohorts", ["cohort_month", "age"], **dropped_counts
    )
    write_report(cohorts.compute_age_curves(result.table), f"{output}/ages", ["age"])
    return result


def _load_invoices(
    spark: SparkSession, path: str, options: CsvOptions | None
) -> tuple[DataFrame, dict]:
    cleaned, dropped_counts = materialize_and_measure(
        clean_invoices(INVOICES.read(spark, path, options)),
        repeated=sum_or_zero(col("copies") - 1),
        incomplete=count_if(col("status") == "incomplete"),
        negative_fee=count_if(col("status") == "negative_fee"),
    )
    return accepted(cleaned), dropped_counts
