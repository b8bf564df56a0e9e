"""Experiment jobs that read CSV exports and write CSV reports.

An export without an ``experiment_id`` column is treated as a single experiment with ID 1.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyworks.functions.dates import parse_date
from tallyworks.operators.profiling import table_profile
from tallyworks.operators.reshape import union_tagged
from tallyworks.plans.experiments import campaigns, revenue
from tallyworks.plans.experiments.campaigns import ARMS
from tallyworks.sources.delimited import CsvExport, CsvOptions
from tallyworks.sources.reports import JobResult, publish, write_report
from tallyworks.storage import materialize

CAMPAIGN_EXPORT = CsvExport(
    """experiment_id bigint, day_text string, spend double, n_impressions bigint, reach bigint,
    n_website_clicks bigint, n_searches bigint, n_view_content bigint, n_add_to_cart bigint,
    n_purchase bigint""",
    separator=";",
    aliases={"date": "day_text"},
    optional=(
        "experiment_id",
        "reach",
        "n_searches",
        "n_view_content",
        "n_add_to_cart",
    ),
)
ORDER_EXPORT = CsvExport(
    revenue.ORDER_SCHEMA,
    aliases={"date": "order_date", "group": "arm"},
    optional=("experiment_id",),
)
VISITOR_EXPORT = CsvExport(
    "experiment_id bigint, arm string, day_text string, visitors bigint",
    aliases={"date": "day_text", "group": "arm"},
    optional=("experiment_id",),
)
VISITOR_DAY_FORMATS = ("d.MM.yyyy", "yyyy-MM-dd")


def campaign_test_report(
    spark: SparkSession,
    control: str,
    treatment: str,
    output: str,
    csv_options: CsvOptions | None = None,
) -> JobResult:
    """Run rank tests on the funnel ratios of the daily control and treatment exports.

    Writes test results to OUTPUT/tests, null and zero counts per column to OUTPUT/columns, and
    days without impressions to OUTPUT/blank_days.
    """
    exports_by_arm = {
        arm: _with_experiment_id(CAMPAIGN_EXPORT.read(spark, path, csv_options))
        for arm, path in ((ARMS.a, control), (ARMS.b, treatment))
    }
    daily_reports = materialize(union_tagged(exports_by_arm, "arm"))
    write_report(table_profile(daily_reports), f"{output}/columns")
    write_report(campaigns.blank_days(daily_reports), f"{output}/blank_days")
    test_results = campaigns.rank_tests(campaigns.daily_ratios(daily_reports))
    return publish(test_results, f"{output}/tests", ["experiment_id", "metric"])


def revenue_test_report(
    spark: SparkSession,
    orders: str,
    visitors: str,
    output: str,
    day_formats: Sequence[str] = VISITOR_DAY_FORMATS,
    csv_options: CsvOptions | None = None,
) -> JobResult:
    """Run significance tests on conversion, order value and revenue per visitor.

    Writes test results to OUTPUT/tests. Buyer counts before and after removing visitors who
    ordered in multiple arms are written to OUTPUT/contamination.
    """
    orders_df = _with_experiment_id(ORDER_EXPORT.read(spark, orders, csv_options))
    visitors_df = _with_experiment_id(VISITOR_EXPORT.read(spark, visitors, csv_options))
    flagged_orders = materialize(
        revenue.flag_contaminated(revenue.clean_orders(orders_df))
    )
    write_report(
        revenue.contamination_summary(flagged_orders), f"{output}/contamination"
    )
    daily_visitors = revenue.daily_visitors(
        visitors_df, parse_date("day_text", day_formats)
    )
    daily_df = revenue.daily_metrics(
        revenue.drop_contaminated(flagged_orders), daily_visitors
    )
    return publish(
        revenue.compare_arms(daily_df), f"{output}/tests", ["experiment_id", "metric"]
    )


def _with_experiment_id(df: DataFrame) -> DataFrame:
    if "experiment_id" in df.columns:
        return df
    return df.withColumn("experiment_id", lit(1).cast("long"))
