"""Load and analysis queries over the ``weather_responses`` table.

Queries that load a table write it to a new scratch directory on shared storage, then read it back
and return the result.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.cleaning import repartition_small_scan
from tallyworks.plans.weather import jobs, live, responses, star
from tallyworks.plans.weather.responses import LIVE, MEASURES
from tallyworks.plans.weather.star import FACT_KEY
from tallyworks.sources.reports import JobResult
from tallyworks.sources.tables import read_table, get_table_glob, get_table_path
from tallyworks.storage import new_scratch_path

TABLE = "weather_responses"
READING_COLUMNS = (*FACT_KEY, *MEASURES, "response_id")


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, TABLE, responses.RESPONSES_SCHEMA)
    )


def _run_streaming_job(
    job: Callable[..., JobResult], spark: SparkSession, data_dir: str
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, job.__name__)
    return job(
        spark,
        get_table_glob(data_dir, TABLE),
        f"{scratch_dir}/target",
        f"{scratch_dir}/progress",
    ).table


def weather_readings_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed hourly readings from both feeds, with a reject reason on invalid rows."""
    return responses.validate_readings(_read_responses(spark, data_dir).distinct())


def weather_backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every city's backfill readings into a new fact table."""
    result = jobs.backfill_load(
        spark, get_table_path(data_dir, TABLE), new_scratch_path(spark, "facts")
    )
    return result.table.select(*READING_COLUMNS)


def weather_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backfill into a fact table of live readings and report each row's outcome."""
    target = new_scratch_path(spark, "facts")
    live_readings_df = responses.get_accepted_readings(
        _read_responses(spark, data_dir), (LIVE,)
    )
    star.open_fact_table(spark, target).upsert(live_readings_df)
    result = jobs.merge_backfill(spark, get_table_path(data_dir, TABLE), target)
    return result.table.select(*READING_COLUMNS, "outcome", "previous_temperature_c")


def weather_city_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new city dimension from the live responses."""
    result = jobs.update_cities(
        spark, get_table_path(data_dir, TABLE), new_scratch_path(spark, "cities")
    )
    return result.table.drop("response_id")


def weather_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperatures by country, by city, and by city and month."""
    responses_df = _read_responses(spark, data_dir)
    facts_df = star.deduplicate_readings(responses.get_accepted_readings(responses_df))
    return star.build_city_rollup(
        facts_df, star.current_cities(responses.extract_city_attributes(responses_df))
    )


def weather_monthly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature box plot statistics per city and month across both feeds."""
    readings_df = responses.get_accepted_readings(_read_responses(spark, data_dir))
    return star.compute_monthly_distribution(star.deduplicate_readings(readings_df))


def weather_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the daily load of each feed and city."""
    return star.validate_daily_loads(_read_responses(spark, data_dir))


def weather_source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Check the freshness of each city's latest reading relative to ``as_of``."""
    return star.check_city_freshness(_read_responses(spark, data_dir), as_of)


def stream_weather_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the table's files and deduplicate live readings by city and hour."""
    return _run_streaming_job(live.deduplicate, spark, data_dir)


def stream_weather_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the table's files and aggregate temperatures by city and day."""
    return _run_streaming_job(live.daily_means, spark, data_dir)


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the table's files and return the latest live reading for each city."""
    return _run_streaming_job(live.current_conditions, spark, data_dir).select(
        *READING_COLUMNS
    )
