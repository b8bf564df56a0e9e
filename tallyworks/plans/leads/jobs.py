"""Lead scoring evaluation job that reads a deals export and writes CSV reports."""

from pyspark.sql import SparkSession

from tallyworks.plans.leads.scoring import DEALS, score_funnel, validate_scoring_model
from tallyworks.sources.delimited import CsvOptions
from tallyworks.sources.reports import JobResult, publish, write_report


def score_review(
    spark: SparkSession, deals: str, output: str, csv_options: CsvOptions | None = None
) -> JobResult:
    """Write model validation results to OUTPUT/verdict and funnel metrics to OUTPUT/funnel."""
    deals_df = DEALS.read(spark, deals, csv_options)
    write_report(score_funnel(deals_df), f"{output}/funnel", ["segment", "score"])
    return publish(validate_scoring_model(deals_df), f"{output}/verdict")
