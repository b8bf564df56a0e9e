"""Churn jobs that read the customer export and write CSV reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from tallyworks.operators.cleaning import any_null
from tallyworks.plans.churn.accounts import ACCOUNTS, clean_accounts, cast_accounts
from tallyworks.plans.churn.factors import train_churn_forest
from tallyworks.plans.churn.segments import tenure_cohorts
from tallyworks.sources.delimited import CsvOptions
from tallyworks.sources.reports import JobResult, publish
from tallyworks.storage import measure


def cohort_report(
    spark: SparkSession,
    accounts: str,
    output: str,
    csv_options: CsvOptions | None = None,
) -> JobResult:
    """Write size, churn and mean charges of the tenure cohorts to OUTPUT/tenure_cohorts."""
    cleaned, dropped_counts = _load(spark, accounts, csv_options)
    return publish(
        tenure_cohorts(cleaned),
        f"{output}/tenure_cohorts",
        ["cohort_order"],
        **dropped_counts,
    )


def factor_report(
    spark: SparkSession,
    accounts: str,
    output: str,
    csv_options: CsvOptions | None = None,
) -> JobResult:
    """Write the churn random forest's ranked feature importances to OUTPUT/churn_factors."""
    cleaned, dropped_counts = _load(spark, accounts, csv_options)
    importances = train_churn_forest(cleaned).importances()
    return publish(
        importances, f"{output}/churn_factors", ["importance_rank"], **dropped_counts
    )


def _load(
    spark: SparkSession, path: str, options: CsvOptions | None
) -> tuple[DataFrame, dict]:
    raw = ACCOUNTS.read(spark, path, options)
    dropped_counts = measure(
        cast_accounts(raw), incomplete=count_if(any_null(raw.columns))
    )
    return clean_accounts(raw), dropped_counts
