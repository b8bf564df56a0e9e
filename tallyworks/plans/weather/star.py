"""Merge rules, storage layout and reports for the weather fact table and city dimension."""

import math
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    grouping,
    isnull,
    max_by,
    struct,
    when,
)

from tallyworks.functions.columns import ColumnOrName
from tallyworks.functions.dates import period_start
from tallyworks.functions.numbers import safe_divide
from tallyworks.operators.cleaning import one_row_per_key
from tallyworks.operators.quantiles import BOX_STAT_COLUMNS, box_stats
from tallyworks.operators.reshape import union_all
from tallyworks.operators.validation import load_gate, source_freshness
from tallyworks.plans.weather.responses import LIVE, get_accepted_readings
from tallyworks.sources.keyed_table import KeyedTable

FACT_KEY = ("city_id", "observed_at")
ARRIVAL_ORDER = ("fetched_at", "response_id", "reading_no")
FACTS_SCHEMA = """city_id bigint, observed_at timestamp_ntz, temperature_c double, humidity_pct double,
    wind_ms double, feed string, response_id bigint, fetched_at timestamp_ntz, reading_no int"""
CITIES_SCHEMA = """city_id bigint, city_name string, country string, latitude double, longitude double,
    population bigint, first_seen timestamp_ntz, updated_at timestamp_ntz, response_id bigint"""

# Each stored fact also retains its latest live reading, even after a backfill overwrites the row.
STORED_FACTS_SCHEMA = f"""{FACTS_SCHEMA}, last_live struct<fetched_at: timestamp_ntz, response_id: bigint,
    reading_no: int, temperature_c: double>"""
# Partition facts by day. Out-of-range years get one partition each to bound the partition count.
FACT_PARTITION_EXPR = "if(year(observed_at) BETWEEN 1940 AND 2099, date(observed_at), trunc(observed_at, 'year'))"
# Default shard count for tables with one row per city. It can be overridden at table creation.
CITY_SHARDS = 32
VALID_RANGES = {"humidity_pct": (0, 100), "wind_ms": (0, math.inf)}


def deduplicate_readings(readings: DataFrame, preferred_feed: str = LIVE) -> DataFrame:
    """Keep one reading per city and timestamp, ranked by preferred feed, then by latest arrival."""
    return one_row_per_key(
        readings, FACT_KEY, _build_precedence_order(preferred_feed), last=True
    )


def _build_precedence_order(preferred_feed: str) -> list[ColumnOrName]:
    return [col("feed") == preferred_feed, *ARRIVAL_ORDER]


def _merge_facts(facts: DataFrame, preferred_feed: str) -> DataFrame:
    live_reading = when(col("feed") == LIVE, struct(*ARRIVAL_ORDER, "temperature_c"))
    preferred_row = max_by(
        struct(*facts.columns), struct(*_build_precedence_order(preferred_feed))
    )
    merged_row = preferred_row.withField(
        "last_live", F.max(greatest("last_live", live_reading))
    )
    return facts.groupBy(*FACT_KEY).agg(merged_row.alias("fact")).select("fact.*")


def with_merge_outcomes(facts: DataFrame) -> DataFrame:
    """Add the backfill merge outcome and any overwritten live temperature to the stored facts."""
    is_backfill = col("feed") != LIVE
    outcome = when(~is_backfill, "kept").when(isnull("last_live"), "inserted")
    return facts.withColumns(
        {
            "outcome": outcome.otherwise("updated"),
            "previous_temperature_c": when(is_backfill, col("last_live.temperature_c")),
        }
    )


def current_cities(descriptions: DataFrame) -> DataFrame:
    """Return the latest attributes for each city, preserving its earliest ``first_seen``."""
    latest_row = max_by(
        struct(*descriptions.columns), struct("updated_at", "response_id")
    )
    cities_df = descriptions.groupBy("city_id").agg(
        latest_row.withField("first_seen", F.min("first_seen")).alias("city")
    )
    return cities_df.select("city.*")


def open_fact_table(
    spark: SparkSession, path: str, preferred_feed: str = LIVE
) -> KeyedTable:
    """Open the fact table, which is partitioned by day so hourly loads rewrite little data."""
    merge = partial(_merge_facts, preferred_feed=preferred_feed)
    return KeyedTable(
        spark,
        path,
        STORED_FACTS_SCHEMA,
        FACT_PARTITION_EXPR,
        merge,
        derived=("last_live",),
    )


def city_shard_sql(shards: int) -> str:
    """Return the SQL expression that hashes ``city_id`` to a shard."""
    return f"pmod(xxhash64(city_id), {shards})"


def open_city_table(
    spark: SparkSession, path: str, shards: int = CITY_SHARDS
) -> KeyedTable:
    """Open the city dimension table. An upsert rewrites only the affected shards."""
    return KeyedTable(
        spark, path, CITIES_SCHEMA, city_shard_sql(shards), current_cities
    )


def compute_monthly_distribution(facts: DataFrame) -> DataFrame:
    """Compute temperature box plot statistics per city and calendar month."""
    group_columns = ["city_id", "month_start"]
    with_month_df = facts.withColumn(
        "month_start", period_start("observed_at", "month")
    )
    stats_df = box_stats(with_month_df, "temperature_c", group_columns)
    return stats_df.select(
        *group_columns, col("n").alias("readings"), *BOX_STAT_COLUMNS
    )


def build_city_rollup(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Roll up temperatures by country, city and city-month, with the level in ``scope``.

    Facts are pre-aggregated by city and month to keep the dimension join small.
    """
    temperature = col("temperature_c")
    month = period_start("observed_at", "month").alias("month_start")
    monthly_df = facts.groupBy("city_id", month).agg(
        count("*").alias("n"),
        F.sum(temperature).alias("total"),
        F.min(temperature).alias("low"),
        F.max(temperature).alias("high"),
    )
    enriched_df = monthly_df.join(
        cities.select("city_id", "country", "city_name", "population"), "city_id"
    )
    group_columns = ["country", "city_id", "month_start", "city_name", "population"]
    grouping_sets = [
        group_columns,
        [name for name in group_columns if name != "month_start"],
        ["country"],
    ]
    scope = (
        when(grouping("city_id") == 1, "country")
        .when(grouping("month_start") == 1, "city")
        .otherwise("city_month")
    )
    rollup_df = (
        enriched_df.withColumn("city", col("city_id"))
        .groupingSets(grouping_sets, *group_columns)
        .agg(
            scope.alias("scope"),
            count_distinct("city").alias("cities"),
            F.sum("n").alias("readings"),
            safe_divide(F.sum("total"), F.sum("n")).alias("mean_temp_c"),
            F.min("low").alias("min_temp_c"),
            F.max("high").alias("max_temp_c"),
        )
    )
    return rollup_df.select("scope", *rollup_df.drop("scope").columns)


def validate_daily_loads(
    responses: DataFrame, required_columns: Sequence[str] = ("humidity_pct",)
) -> DataFrame:
    """Validate the load for each feed, city and day, including loads with no valid readings.

    Pass the result to :func:`~tallyworks.operators.validation.require_passed` to fail a run.
    """
    load_key = ["feed", "city_id", "load_date"]
    load_date = col("fetched_at").cast("date")
    attempted_loads_df = (
        responses.withColumn("load_date", load_date)
        .groupBy(*load_key)
        .agg(count_distinct("response_id").alias("responses"))
    )
    readings_df = get_accepted_readings(responses).withColumn("load_date", load_date)
    deduplicated_df = one_row_per_key(
        readings_df, [*load_key, "observed_at"], ARRIVAL_ORDER, last=True
    )
    return load_gate(
        deduplicated_df, required_columns, VALID_RANGES, load_key, attempted_loads_df
    )


def check_city_freshness(
    responses: DataFrame,
    as_of: datetime,
    warn_after_hours: float = 6,
    error_after_hours: float = 24,
) -> DataFrame:
    """Check the age of each city's latest valid reading. Failed responses do not count as fresh."""
    timestamps_df = union_all(
        [
            get_accepted_readings(responses).select(*FACT_KEY),
            responses.select("city_id"),
        ]
    )
    freshness_df = source_freshness(
        timestamps_df,
        "observed_at",
        as_of,
        warn_after_hours,
        error_after_hours,
        ["city_id"],
    )
    return freshness_df.withColumnRenamed("newest", "newest_reading")
