"""Resumable streaming jobs that incrementally process the live feed's Parquet files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyworks.operators.cleaning import repartition_small_scan, one_row_per_key
from tallyworks.plans.weather.responses import (
    LIVE,
    MEASURES,
    RESPONSES_SCHEMA,
    get_accepted_readings,
)
from tallyworks.plans.weather.star import (
    ARRIVAL_ORDER,
    CITY_SHARDS,
    FACT_KEY,
    FACTS_SCHEMA,
    city_shard_sql,
)
from tallyworks.sources.files import StoredPath
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.reports import JobResult
from tallyworks.streaming.landing import (
    make_idempotent_sink,
    process_available_batches,
    read_committed_batches,
    read_landing_stream,
)
from tallyworks.streaming.stateful import deduplicate_stream, aggregate_tumbling_windows

FIRST_READINGS_SCHEMA = """city_id bigint, observed_at timestamp_ntz, temperature_c double,
    humidity_pct double, wind_ms double, response_id bigint"""
DAILY_MEANS_SCHEMA = """city_id bigint, observed_date date, readings bigint, mean_temp_c double,
    min_temp_c double, max_temp_c double"""

# A reading is on time if fetched within this many hours of its observation. Files arrive in fetch
# order, so a watermark delay one hour longer never drops an on-time reading.
MAX_LATENESS_HOURS = 24
WATERMARK_DELAY = f"{MAX_LATENESS_HOURS + 1} hours"


def deduplicate(
    spark: SparkSession,
    landing: str,
    target: str,
    progress: str,
    files_per_batch: int | None = None,
) -> JobResult:
    """Append the first on-time reading per city and hour to TARGET, dropping later duplicates.

    Readings in files that arrive more than an hour out of order may be dropped by the watermark.
    They are counted in ``dropped_as_late``.
    """
    fetch_delay = col("fetched_at") - col("observed_at")
    responses_df = read_landing_stream(
        spark, landing, RESPONSES_SCHEMA, files_per_batch
    )
    on_time_df = get_accepted_readings(responses_df, (LIVE,)).filter(
        fetch_delay.between(
            expr("INTERVAL 0 HOURS"), expr(f"INTERVAL {MAX_LATENESS_HOURS} HOURS")
        )
    )
    deduplicated_df = deduplicate_stream(
        on_time_df, ["city_id"], "observed_at", ARRIVAL_ORDER, WATERMARK_DELAY
    )
    dropped_count = process_available_batches(
        deduplicated_df.select(*FACT_KEY, *MEASURES, "response_id"),
        progress,
        make_idempotent_sink(target),
        "update",
    )
    return JobResult(
        read_committed_batches(spark, target, FIRST_READINGS_SCHEMA),
        {"dropped_as_late": dropped_count},
    )


def daily_means(
    spark: SparkSession,
    landing: str,
    target: str,
    progress: str,
    files_per_batch: int | None = None,
) -> JobResult:
    """Upsert daily temperature aggregates per city into TARGET/days, including incomplete days.

    One stream appends deduplicated readings to TARGET/readings, and a second aggregates them.
    """
    readings_path = f"{target}/readings"
    dedup_result = deduplicate(
        spark, landing, readings_path, f"{progress}/readings", files_per_batch
    )
    dropped_count = dedup_result.figures["dropped_as_late"]

    key_columns = ["city_id", "observed_date"]
    keep_most_complete = partial(
        one_row_per_key, key=key_columns, order_by=["readings"], last=True
    )
    daily_table = KeyedTable(
        spark,
        f"{target}/days",
        DAILY_MEANS_SCHEMA,
        "trunc(observed_date, 'week')",
        keep_most_complete,
    )
    if StoredPath(spark, readings_path).exists():
        readings_df = read_landing_stream(spark, readings_path, FIRST_READINGS_SCHEMA)
        updates_df = aggregate_tumbling_windows(
            readings_df,
            ["city_id"],
            "observed_at",
            "temperature_c",
            "1 day",
            WATERMARK_DELAY,
        ).selectExpr(
            "city_id",
            "date(window_start) AS observed_date",
            "n AS readings",
            "mean AS mean_temp_c",
            "min_value AS min_temp_c",
            "max_value AS max_temp_c",
        )
        dropped_count += process_available_batches(
            updates_df,
            f"{progress}/days",
            lambda batch_df, _: daily_table.upsert(batch_df),
            "update",
        )
    return JobResult(daily_table.read(), {"dropped_as_late": dropped_count})


def current_conditions(
    spark: SparkSession,
    landing: str,
    target: str,
    progress: str,
    files_per_batch: int | None = None,
    shards: int = CITY_SHARDS,
) -> JobResult:
    """Upsert the latest live reading per city into TARGET, regardless of file arrival order.

    The table has SHARDS hash partitions. This number cannot change after the first load.
    """
    keep_latest = partial(
        one_row_per_key,
        key=["city_id"],
        order_by=["observed_at", *ARRIVAL_ORDER],
        last=True,
    )
    conditions_table = KeyedTable(
        spark, target, FACTS_SCHEMA, city_shard_sql(shards), keep_latest
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        conditions_table.upsert(
            get_accepted_readings(repartition_small_scan(batch_df), (LIVE,))
        )

    process_available_batches(
        read_landing_stream(spark, landing, RESPONSES_SCHEMA, files_per_batch),
        progress,
        upsert_batch,
    )
    return JobResult(conditions_table.read())
