"""Staging, intermediate and mart layers for flight punctuality, built from raw flight records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    when,
)

from tallyworks.functions.dates import epoch_seconds, parse_timestamp
from tallyworks.functions.numbers import percent
from tallyworks.functions.text import normalize_text
from tallyworks.operators.cleaning import (
    any_null,
    one_row_per_key,
    with_pushdown_barrier,
)
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.validation import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    first_failed_rule,
)

RAW_FLIGHTS_SCHEMA = """row_id bigint, flight_id bigint, origin_id bigint, destination_id bigint,
    status string, scheduled_departure string, actual_departure string"""
AIRPORTS_SCHEMA = "airport_id bigint, airport_name string"

ROUTE_ENDPOINTS = ("origin", "destination")
STATUSES = ("scheduled", "departed", "arrived", "cancelled")
ON_TIME_MINUTES = 15

STAGING_TESTS = (
    Unique("stg_airports", "airport_id"),
    Unique("stg_flights", "flight_id"),
    NotNull("stg_flights", "flight_id"),
    NotNull("stg_flights", "scheduled_departure"),
    AcceptedValues("stg_flights", "status", STATUSES),
    *[
        Relationship("stg_flights", f"{endpoint}_id", "stg_airports", "airport_id")
        for endpoint in ROUTE_ENDPOINTS
    ],
)
INTERMEDIATE_TESTS = (
    NotNull("int_departures", "route"),
    Relationship("int_departures", "flight_id", "stg_flights", "flight_id"),
)
MART_TESTS = (
    Unique("mart_routes", "route"),
    NotNull("mart_airport_days", "flight_date"),
    Relationship("mart_routes", "origin_id", "mart_airport_days", "airport_id"),
)


def validate_flights(raw: DataFrame, airports: DataFrame) -> DataFrame:
    """Parse flight records, join airport names, and set ``reject_reason`` on invalid rows."""
    flights = with_pushdown_barrier(
        raw.withColumns(
            {
                "status": normalize_text("status", "lower"),
                "scheduled_departure": parse_timestamp(
                    "scheduled_departure", padded=True
                ),
                "actual_departure": parse_timestamp("actual_departure", padded=True),
            }
        )
    )
    for endpoint in ROUTE_ENDPOINTS:
        airport_lookup = airports.selectExpr(
            f"airport_id AS {endpoint}_id",
            f"airport_name AS {endpoint}",
            f"true AS known_{endpoint}",
        )
        flights = join_lookup(flights, airport_lookup, [f"{endpoint}_id"], "left")
    match_flag_cols = [f"known_{endpoint}" for endpoint in ROUTE_ENDPOINTS]
    reject_reason = first_failed_rule(
        {
            "incomplete": any_null(
                [name for name in raw.columns if name != "actual_departure"]
            ),
            "unknown_status": ~col("status").isin(*STATUSES),
            "unknown_airport": any_null(match_flag_cols),
        }
    )
    return flights.withColumn("reject_reason", reject_reason).drop(*match_flag_cols)


def staging(validated: DataFrame, airports: DataFrame) -> dict[str, DataFrame]:
    """Build staging tables: airports, the latest valid record per flight, and rejected records."""
    valid_flights = validated.filter(isnull("reject_reason")).drop("reject_reason")
    return {
        "stg_airports": airports,
        "stg_flights": one_row_per_key(
            valid_flights, ["flight_id"], ["row_id"], last=True
        ),
        "stg_rejected_flights": validated.filter(isnotnull("reject_reason")),
    }


def build_intermediate_layer(flights: DataFrame) -> dict[str, DataFrame]:
    """Add the route, flight date and departure delay to staged flights.

    The delay is null unless the flight has departed and has an actual departure time.
    """
    delay_seconds = epoch_seconds("actual_departure") - epoch_seconds(
        "scheduled_departure"
    )
    departures = flights.withColumns(
        {
            "route": concat_ws("-", "origin_id", "destination_id"),
            "flight_date": col("scheduled_departure").cast("date"),
            "delay_minutes": when(
                col("status").isin("departed", "arrived"), delay_seconds / 60
            ),
        }
    )
    return {"int_departures": departures}


def build_marts(departures: DataFrame) -> dict[str, DataFrame]:
    """Aggregate punctuality metrics by route, and by origin airport and day."""
    by_route = departures.groupBy(
        "route", "origin_id", "destination_id", *ROUTE_ENDPOINTS
    )
    by_airport_day = departures.groupBy(
        col("origin_id").alias("airport_id"),
        col("origin").alias("airport"),
        "flight_date",
    )
    return {
        "mart_routes": by_route.agg(*_build_punctuality_aggregates()),
        "mart_airport_days": by_airport_day.agg(*_build_punctuality_aggregates()),
    }


def _build_punctuality_aggregates() -> list[Column]:
    delay = col("delay_minutes")
    return [
        count("*").alias("flights"),
        count_if(col("status") == "cancelled").alias("cancelled"),
        count(delay).alias("departed"),
        percent(count_if(delay <= ON_TIME_MINUTES), count(delay)).alias("on_time_pct"),
        avg(delay).alias("mean_delay_minutes"),
        F.max(delay).alias("max_delay_minutes"),
    ]
