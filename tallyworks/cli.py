"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import importlib
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyworks.errors import DataQualityError, InputError
from tallyworks.plans.churn import jobs as churn
from tallyworks.plans.claims import jobs as claims
from tallyworks.plans.experiments import jobs as experiments
from tallyworks.plans.leads import jobs as leads
from tallyworks.plans.marketing import jobs as marketing
from tallyworks.plans.orderbook import jobs as orderbook
from tallyworks.plans.power import jobs as power
from tallyworks.plans.rentals import jobs as rentals
from tallyworks.plans.steps import jobs as steps
from tallyworks.plans.subscriptions import jobs as subscriptions
from tallyworks.plans.warehouse import jobs as warehouse
from tallyworks.plans.weather import jobs as weather
from tallyworks.plans.weather import live
from tallyworks.session import build_session
from tallyworks.sources.reports import JobResult


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> JobResult:
    """Run query NAME, such as churn.churn_by_tenure, and write Parquet to new directory OUTPUT."""
    domain, _, query_name = name.partition(".")
    try:
        query = getattr(
            importlib.import_module(f"tallyworks.plans.{domain}.queries"), query_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise InputError(f"There is no query {name}.") from error
    query(spark, data_dir).write.parquet(output)
    output_df = spark.read.parquet(output)
    return JobResult(output_df, {"rows_written": output_df.count()})


JOBS = {
    "query": run_query,
    "cac-report": marketing.cac_report,
    "ltv-report": marketing.ltv_report,
    "dashboard-kpis": marketing.dashboard_kpis,
    "dashboard-charts": marketing.dashboard_charts,
    "subscription-revenue": subscriptions.revenue_report,
    "subscription-cohorts": subscriptions.cohort_report,
    "churn-cohorts": churn.cohort_report,
    "churn-factors": churn.factor_report,
    "claims-trend": claims.trend_report,
    "book-audit": orderbook.audit_report,
    "book-fault-stream": orderbook.count_faults,
    "campaign-tests": experiments.campaign_test_report,
    "revenue-tests": experiments.revenue_test_report,
    "lead-score-review": leads.score_review,
    "step-study": steps.impact_study,
    "fleet-plan": rentals.fleet_report,
    "load-clean": power.clean_load,
    "forecast-leaderboard": power.forecast_leaderboard,
    "weather-backfill": weather.backfill_load,
    "weather-hourly": weather.hourly_load,
    "weather-merge-backfill": weather.merge_backfill,
    "weather-cities": weather.update_cities,
    "weather-check-loads": weather.check_loads,
    "weather-deduplicate": live.deduplicate,
    "weather-daily-means": live.daily_means,
    "weather-current": live.current_conditions,
    "stage-experiments": warehouse.stage_experiments,
    "flight-marts": warehouse.flight_marts,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="tallyworks", description="Analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.split("\n")[0], description=job.__doc__
        )
        _, *params = inspect.signature(job).parameters.values()
        for param in params:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **_argument_options(param)
            )
    return parser


def _argument_options(param: inspect.Parameter) -> dict:
    if param.annotation is bool:
        return {"action": "store_true"}
    options = {"required": param.default is param.empty, "default": argparse.SUPPRESS}
    if param.name == "csv_options":
        return options | {
            "type": json.loads,
            "help": """as JSON: '{"multiLine": "true"}'""",
        }
    if param.annotation == Sequence[str]:
        return options | {"nargs": "+"}
    return options | {"type": int if param.annotation in (int, int | None) else str}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its metrics as JSON. Return 1 on an input or data quality error."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"tallyworks {name}")
    try:
        result = JOBS[name](spark, **options)
    except (InputError, DataQualityError) as error:
        print(f"{name}: {error}", file=sys.stderr)
        return 1
    print(json.dumps(result.figures, default=str))
    return 0
