"""Job that reads the daily step export and writes the impact study as a CSV report."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from tallyworks.operators.cleaning import any_null, drop_null_rows
from tallyworks.plans.steps import panel
from tallyworks.plans.steps.impact import run_impact_test
from tallyworks.sources.delimited import CsvOptions
from tallyworks.sources.reports import JobResult, publish
from tallyworks.storage import materialize_and_measure, measure


def impact_study(
    spark: SparkSession, steps: str, output: str, csv_options: CsvOptions | None = None
) -> JobResult:
    """Test whether users walk more after registering, writing OUTPUT/impact."""
    raw = panel.STEP_DAYS.read(spark, steps, csv_options)
    is_incomplete = any_null(raw.columns)
    input_metrics = measure(
        raw,
        incomplete_rows=count_if(is_incomplete),
        users=count_distinct(when(~is_incomplete, col("user_id"))),
    )
    users, user_metrics = materialize_and_measure(
        panel.get_returning_users(drop_null_rows(raw)),
        users_seen_after=count("*"),
        users_seen_before_too=count_if(col("days_before") > 0),
        users_compared=count_if(panel.has_baseline()),
    )
    return publish(
        run_impact_test(panel.compute_user_changes(users)),
        f"{output}/impact",
        **input_metrics,
        **user_metrics,
    )
