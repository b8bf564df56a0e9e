"""Claims job that reads the claims export and writes CSV reports."""

from pyspark.sql import SparkSession

from tallyworks.plans.claims import payments
from tallyworks.sources.delimited import CsvOptions
from tallyworks.sources.reports import JobResult, publish, write_report


def trend_report(
    spark: SparkSession, claims: str, output: str, csv_options: CsvOptions | None = None
) -> JobResult:
    """Write monthly paid totals to OUTPUT/trend, and rows to review to OUTPUT/invalid_months."""
    raw = payments.CLAIMS.read(spark, claims, csv_options)
    invalid_count = write_report(
        raw.filter(~payments.has_valid_month()), f"{output}/invalid_months"
    )
    trend = payments.monthly_trend(payments.clean_claims(raw))
    sort_keys = [*payments.MEMBER_KEY, "month_start"]
    return publish(trend, f"{output}/trend", sort_keys, invalid_months=invalid_count)
