"""Jobs that build warehouse tables from raw Parquet sources."""

from pyspark.sql import SparkSession

from tallyworks.operators.validation import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    require_passed,
    run_data_tests,
)
from tallyworks.plans.experiments import campaigns, revenue
from tallyworks.plans.experiments.campaigns import ARMS
from tallyworks.plans.warehouse import flights
from tallyworks.plans.warehouse.layers import write_layer
from tallyworks.sources.reports import JobResult, publish

EXPERIMENT_TESTS = (
    Unique("experiment_orders", "transaction_id"),
    NotNull("experiment_orders", "visitor_id"),
    NotNull("experiment_orders", "order_date"),
    NotNull("experiment_orders", "arm"),
    AcceptedValues("experiment_orders", "arm", (ARMS.a, ARMS.b)),
    Relationship(
        "experiment_orders", "experiment_id", "experiment_days", "experiment_id"
    ),
    NotNull("experiment_days", "experiment_id"),
    NotNull("experiment_days", "report_date"),
    NotNull("experiment_days", "visitors"),
    AcceptedValues("experiment_days", "arm", (ARMS.a, ARMS.b)),
)


def stage_experiments(
    spark: SparkSession, orders: str, days: str, output: str, strict: bool = False
) -> JobResult:
    """Stage the experiment sources under OUTPUT/staging and write test results to OUTPUT/tests.

    Staging keeps every row. All data tests run; with STRICT, the job then fails if any test failed.
    """
    daily_reports = spark.read.schema(campaigns.DAILY_REPORT_SCHEMA).parquet(days)
    source_tables = {
        "experiment_orders": spark.read.schema(revenue.ORDER_SCHEMA).parquet(orders),
        "experiment_days": daily_reports.withColumn(
            "report_date", campaigns.report_date()
        ),
    }
    staging_tables = write_layer(source_tables, f"{output}/staging")
    result = publish(
        run_data_tests(staging_tables, EXPERIMENT_TESTS), f"{output}/tests"
    )
    if strict:
        require_passed(result.table, "The staged experiment tables")
    return result


def flight_marts(
    spark: SparkSession, records: str, airports: str, output: str
) -> JobResult:
    """Build and test the flight tables under OUTPUT from the RECORDS and AIRPORTS Parquet sources.

    Layers are written and tested in order. A failed test stops the job before the next is built.
    """
    raw_flights = spark.read.schema(flights.RAW_FLIGHTS_SCHEMA).parquet(records)
    raw_airports = spark.read.schema(flights.AIRPORTS_SCHEMA).parquet(airports)
    staging_tables = flights.staging(
        flights.validate_flights(raw_flights, raw_airports), raw_airports
    )
    tables = write_layer(staging_tables, f"{output}/staging")
    require_passed(run_data_tests(tables, flights.STAGING_TESTS), "The staging layer")

    tables |= write_layer(
        flights.build_intermediate_layer(tables["stg_flights"]),
        f"{output}/intermediate",
    )
    require_passed(
        run_data_tests(tables, flights.INTERMEDIATE_TESTS), "The intermediate layer"
    )

    tables |= write_layer(
        flights.build_marts(tables["int_departures"]), f"{output}/marts"
    )
    require_passed(run_data_tests(tables, flights.MART_TESTS), "The marts")
    return JobResult(tables["mart_routes"])
