"""Parse raw JSON responses into typed readings and city attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, get, isnull, lit, posexplode

from tallyworks.functions.dates import (
    ISO_MINUTE_PATTERN,
    from_epoch_seconds,
    parse_timestamp,
)
from tallyworks.functions.json_values import (
    json_array,
    parse_json_documents,
    json_integer,
    json_number,
    json_text,
)
from tallyworks.operators.cleaning import with_pushdown_barrier
from tallyworks.operators.reshape import union_all
from tallyworks.operators.validation import first_failed_rule, out_of_range

RESPONSES_SCHEMA = """response_id bigint, city_id bigint, feed string, fetched_at timestamp_ntz,
    payload string"""
LIVE, BACKFILL = "live", "backfill"
VALID_TEMPERATURE_RANGE = {"temperature_c": (-60, 60)}

# JSON paths for each measure: (value in a live payload, array in a backfill payload).
MEASURE_PATHS = {
    "temperature_c": ("$.main.temp", "$.hourly.temperature"),
    "humidity_pct": ("$.main.humidity", "$.hourly.humidity"),
    "wind_ms": ("$.wind.speed", "$.hourly.wind_speed"),
}
MEASURES = tuple(MEASURE_PATHS)


def _parse_payloads(responses: DataFrame, feed: str) -> DataFrame:
    feed_df = responses.filter(col("feed") == feed)
    return feed_df.withColumn(
        "document", explode(parse_json_documents("payload"))
    ).drop("payload")


def _parse_live_readings(responses: DataFrame) -> DataFrame:
    return _parse_payloads(responses, LIVE).withColumns(
        {
            "reading_no": lit(0),
            "observed_at": from_epoch_seconds(json_integer("document", "$.dt")),
            **{
                name: json_number("document", path)
                for name, (path, _) in MEASURE_PATHS.items()
            },
        }
    )


def _parse_backfill_readings(responses: DataFrame) -> DataFrame:
    arrays_df = _parse_payloads(responses, BACKFILL).withColumns(
        {
            "time": json_array("document", "$.hourly.time"),
            **{
                name: json_array("document", path)
                for name, (_, path) in MEASURE_PATHS.items()
            },
        }
    )
    hourly_df = arrays_df.select("*", posexplode("time").alias("reading_no", "hour"))
    return hourly_df.withColumns(
        {
            "observed_at": parse_timestamp(
                col("hour").try_cast("string"), ISO_MINUTE_PATTERN
            ),
            **{name: json_number(get(name, "reading_no")) for name in MEASURES},
        }
    )


def validate_readings(
    responses: DataFrame, feeds: Sequence[str] = (LIVE, BACKFILL)
) -> DataFrame:
    """Return one row per hourly reading in ``feeds``, with a ``reject_reason`` on invalid rows.

    Malformed or truncated JSON payloads produce no rows. Values that are missing or have the
    wrong JSON type become null.
    """
    parsers = {LIVE: _parse_live_readings, BACKFILL: _parse_backfill_readings}
    columns = [
        "response_id",
        "reading_no",
        "city_id",
        "feed",
        "fetched_at",
        "observed_at",
        *MEASURES,
    ]
    readings_df = with_pushdown_barrier(
        union_all(parsers[feed](responses).select(*columns) for feed in feeds)
    )
    reject_reason = first_failed_rule(
        {
            "no_time": isnull("observed_at"),
            "no_temperature": isnull("temperature_c"),
            "out_of_range": out_of_range(VALID_TEMPERATURE_RANGE),
        }
    )
    return readings_df.withColumn("reject_reason", reject_reason)


def get_accepted_readings(
    responses: DataFrame, feeds: Sequence[str] = (LIVE, BACKFILL)
) -> DataFrame:
    """Return the readings that pass validation. Duplicates are not removed."""
    readings_df = validate_readings(responses, feeds)
    return readings_df.filter(isnull("reject_reason")).drop("reject_reason")


def extract_city_attributes(responses: DataFrame) -> DataFrame:
    """Extract the city dimension columns from each live response that has a city name."""
    attributes_df = _parse_payloads(responses, LIVE).select(
        "city_id",
        json_text("document", "$.city.name").alias("city_name"),
        json_text("document", "$.city.country").alias("country"),
        json_number("document", "$.city.lat").alias("latitude"),
        json_number("document", "$.city.lon").alias("longitude"),
        json_integer("document", "$.city.population").alias("population"),
        col("fetched_at").alias("first_seen"),
        col("fetched_at").alias("updated_at"),
        "response_id",
    )
    return attributes_df.dropna(subset="city_name")
