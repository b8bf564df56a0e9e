"""Idempotent jobs that load the weather star schema from Parquet files in the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.cleaning import repartition_small_scan
from tallyworks.operators.validation import load_gate, require_passed
from tallyworks.plans.weather import star
from tallyworks.plans.weather.responses import (
    BACKFILL,
    LIVE,
    VALID_TEMPERATURE_RANGE,
    RESPONSES_SCHEMA,
    get_accepted_readings,
    extract_city_attributes,
)
from tallyworks.plans.weather.star import FACT_KEY
from tallyworks.sources.files import require_path
from tallyworks.sources.reports import JobResult, publish
from tallyworks.streaming.landing import process_available_batches, read_landing_stream


def _read_landed_responses(spark: SparkSession, landing: str) -> DataFrame:
    require_path(spark, landing)
    return repartition_small_scan(
        spark.read.schema(RESPONSES_SCHEMA).parquet(landing, recursiveFileLookup=True)
    )


def backfill_load(spark: SparkSession, landing: str, target: str) -> JobResult:
    """Upsert backfill readings into the fact table TARGET without overwriting live readings."""
    fact_table = star.open_fact_table(spark, target)
    written_days = fact_table.upsert(
        get_accepted_readings(_read_landed_responses(spark, landing), (BACKFILL,))
    )
    return JobResult(fact_table.read(), {"days_written": len(written_days)})


def hourly_load(
    spark: SparkSession,
    landing: str,
    target: str,
    progress: str,
    files_per_batch: int | None = None,
) -> JobResult:
    """Upsert new live readings into the fact table TARGET, including all late-arriving data.

    After each batch, the daily partitions it wrote are read back and validated. A failed check
    stops the job before the batch is checkpointed in PROGRESS, so the next run retries it.
    """
    fact_table = star.open_fact_table(spark, target)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        written_days = fact_table.upsert(
            get_accepted_readings(repartition_small_scan(batch_df), (LIVE,))
        )
        # A batch that wrote nothing fails validation only if the table is still empty.
        if written_days or fact_table.read().isEmpty():
            required_columns = [*FACT_KEY, "temperature_c"]
            validation_df = load_gate(
                fact_table.read(written_days), required_columns, VALID_TEMPERATURE_RANGE
            )
            require_passed(validation_df, f"Load {batch_id} of {target}")

    process_available_batches(
        read_landing_stream(spark, landing, RESPONSES_SCHEMA, files_per_batch),
        progress,
        upsert_batch,
    )
    return JobResult(fact_table.read())


def merge_backfill(spark: SparkSession, landing: str, target: str) -> JobResult:
    """Merge a corrected backfill into the fact table TARGET, overwriting even live readings.

    Returns the merged table with each row's ``outcome`` (``inserted``, ``updated`` or ``kept``)
    and, for updated rows, the previous live temperature. Both are derived from stored data, so a
    rerun returns the same result.
    """
    fact_table = star.open_fact_table(spark, target, preferred_feed=BACKFILL)
    written_days = fact_table.upsert(
        get_accepted_readings(_read_landed_responses(spark, landing), (BACKFILL,))
    )
    return JobResult(
        star.with_merge_outcomes(fact_table.read()), {"days_written": len(written_days)}
    )


def update_cities(
    spark: SparkSession, landing: str, target: str, shards: int = star.CITY_SHARDS
) -> JobResult:
    """Upsert city attributes from live responses into the dimension table TARGET.

    The table has SHARDS hash partitions. This number cannot change after the first load.
    """
    city_table = star.open_city_table(spark, target, shards)
    city_table.upsert(extract_city_attributes(_read_landed_responses(spark, landing)))
    return JobResult(city_table.read())


def check_loads(
    spark: SparkSession, landing: str, output: str, strict: bool = False
) -> JobResult:
    """Write check results per feed, city and day to OUTPUT/loads. If STRICT, fail unless all pass."""
    validation_df = star.validate_daily_loads(_read_landed_responses(spark, landing))
    result = publish(validation_df, f"{output}/loads", ["load_date", "feed", "city_id"])
    if strict:
        require_passed(result.table, "A weather load")
    return result
