"""Queries that run warehouse jobs on a data directory, writing to a new shared scratch path."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.warehouse.jobs import flight_marts, stage_experiments
from tallyworks.sources.tables import get_table_path
from tallyworks.storage import new_scratch_path


def staging_schema_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the experiment tables and return their data test results."""
    orders_path = get_table_path(data_dir, "experiment_orders")
    days_path = get_table_path(data_dir, "experiment_days")
    return stage_experiments(
        spark, orders_path, days_path, new_scratch_path(spark, "staging")
    ).table


def flight_marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the flight layers, and return the route punctuality mart."""
    records_path, airports_path = (
        get_table_path(data_dir, name) for name in ("flight_records", "airports")
    )
    return flight_marts(
        spark, records_path, airports_path, new_scratch_path(spark, "flights")
    ).table
