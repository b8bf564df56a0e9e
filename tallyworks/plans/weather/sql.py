"""The weather queries in DuckDB SQL."""

from tallyworks.plans.sql_fragments import box_stats_sql

_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_READING_COLUMNS = "city_id, observed_at, temperature_c, humidity_pct, wind_ms"
_NEWEST_FIRST = "fetched_at DESC, response_id DESC, reading_no DESC"


def _number(value: str) -> str:
    return f"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN ({value})::DOUBLE END"""


def _json_integer(value: str) -> str:
    return f"CASE WHEN {_number(value)} % 1 = 0 THEN try_cast({_number(value)} AS BIGINT) END"


def _json_string(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN ({value}) ->> '$' END"


_DOCUMENTS = """
WITH documents AS MATERIALIZED (
    SELECT DISTINCT response_id, city_id, feed, fetched_at,
           CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM weather_responses
)"""

WEATHER_READINGS_VALIDATE = f"""{_DOCUMENTS}, hours AS (
    SELECT *, unnest(range(len(doc -> '$.hourly.time[*]')))::INT AS reading_no,
           unnest(doc -> '$.hourly.time[*]') AS written,
           unnest(doc -> '$.hourly.temperature[*]') AS temperature,
           unnest(doc -> '$.hourly.humidity[*]') AS humidity,
           unnest(doc -> '$.hourly.wind_speed[*]') AS wind
    FROM documents WHERE feed = 'backfill'
), readings AS (
    SELECT response_id, 0 AS reading_no, city_id, feed, fetched_at,
           make_timestamp({_json_integer("doc -> '$.dt'")} * 1000000) AS observed_at,
           {_number("doc -> '$.main.temp'")} AS temperature_c,
           {_number("doc -> '$.main.humidity'")} AS humidity_pct,
           {_number("doc -> '$.wind.speed'")} AS wind_ms
    FROM documents WHERE feed = 'live' AND json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT response_id, reading_no, city_id, feed, fetched_at,
           CASE WHEN regexp_full_match({_json_string("written")}, '{_MINUTE_PATTERN}')
                THEN try_strptime({_json_string("written")}, '%Y-%m-%dT%H:%M') END,
           {_number("temperature")}, {_number("humidity")}, {_number("wind")}
    FROM hours WHERE reading_no IS NOT NULL
)
SELECT *, CASE WHEN observed_at IS NULL THEN 'no_time'
               WHEN temperature_c IS NULL THEN 'no_temperature'
               WHEN abs(temperature_c) > 60 THEN 'out_of_range' END AS reject_reason
FROM readings"""

_ACCEPTED = f"""
WITH accepted AS MATERIALIZED (FROM ({WEATHER_READINGS_VALIDATE}) WHERE reject_reason IS NULL)"""


def _first(source: str, order_by: str, key: str = "city_id, observed_at") -> str:
    return f"FROM {source} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


_LIVE = "accepted WHERE feed = 'live'"
_BACKFILL = "accepted WHERE feed = 'backfill'"

WEATHER_BACKFILL_LOAD = f"""{_ACCEPTED}
SELECT {_READING_COLUMNS}, response_id {_first(_BACKFILL, _NEWEST_FIRST)}"""

WEATHER_FACTS = f"""{_ACCEPTED}
SELECT {_READING_COLUMNS}, feed, response_id {_first("accepted", f"feed DESC, {_NEWEST_FIRST}")}"""

WEATHER_BACKFILL_MERGE = f"""{_ACCEPTED}, both_feeds AS (
    SELECT *, max(temperature_c) FILTER (feed = 'live')
                  OVER (PARTITION BY city_id, observed_at) AS stored
    FROM ({_first("accepted", _NEWEST_FIRST, "feed, city_id, observed_at")})
)
SELECT {_READING_COLUMNS}, response_id,
       CASE WHEN feed = 'live' THEN 'kept' WHEN stored IS NULL THEN 'inserted' ELSE 'updated' END
           AS outcome,
       if(feed = 'live', NULL, stored) AS previous_temperature_c
{_first("both_feeds", "feed")}"""

WEATHER_CITY_DIMENSION = f"""{_DOCUMENTS}
SELECT city_id, {_json_string("doc -> '$.city.name'")} AS city_name,
       {_json_string("doc -> '$.city.country'")} AS country, {_number("doc -> '$.city.lat'")} AS latitude,
       {_number("doc -> '$.city.lon'")} AS longitude,
       {_json_integer("doc -> '$.city.population'")} AS population,
       min(fetched_at) OVER (PARTITION BY city_id) AS first_seen, fetched_at AS updated_at
FROM documents WHERE feed = 'live' AND city_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY fetched_at DESC, response_id DESC) = 1"""

_TEMPERATURE_AGGREGATES = """count(DISTINCT city_id) AS cities, count(*) AS readings,
    avg(temperature_c) AS mean_temp_c, min(temperature_c) AS min_temp_c,
    max(temperature_c) AS max_temp_c FROM named GROUP BY ALL"""

WEATHER_CITY_ROLLUP = f"""
WITH named AS MATERIALIZED (FROM ({WEATHER_FACTS}) JOIN ({WEATHER_CITY_DIMENSION}) USING (city_id))
SELECT 'city_month' AS scope, country, city_id,
       date_trunc('month', observed_at)::DATE AS month_start, city_name, population, {_TEMPERATURE_AGGREGATES}
UNION ALL SELECT 'city', country, city_id, NULL, city_name, population, {_TEMPERATURE_AGGREGATES}
UNION ALL SELECT 'country', country, NULL, NULL, NULL, NULL, {_TEMPERATURE_AGGREGATES}"""

WEATHER_LOAD_GATE = f"""{_ACCEPTED}, loaded AS (
    SELECT *, fetched_at::DATE AS load_date
    {_first("accepted", _NEWEST_FIRST, "feed, city_id, fetched_at::DATE, observed_at")}
)
SELECT feed, city_id, load_date, responses, count(observed_at) AS loaded_rows,
       loaded_rows - count(humidity_pct) AS null_rows,
       count(*) FILTER (humidity_pct NOT BETWEEN 0 AND 100 OR wind_ms < 0) AS out_of_bounds_rows,
       loaded_rows > 0 AND null_rows + out_of_bounds_rows = 0 AS passed
FROM (SELECT feed, city_id, fetched_at::DATE AS load_date, count(DISTINCT response_id) AS responses
      FROM weather_responses GROUP BY ALL)
LEFT JOIN loaded USING (feed, city_id, load_date) GROUP BY feed, city_id, load_date, responses"""

WEATHER_SOURCE_FRESHNESS = f"""{_ACCEPTED}
SELECT city_id, max(observed_at) AS newest_reading,
       epoch(TIMESTAMP '2026-01-01' - newest_reading) / 3600 AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 24 THEN 'error' WHEN age_hours > 6 THEN 'warn'
            ELSE 'pass' END AS status
FROM (SELECT DISTINCT city_id FROM weather_responses) LEFT JOIN accepted USING (city_id)
GROUP BY city_id"""

_ON_TIME_FILTER = (
    f"{_LIVE} AND fetched_at BETWEEN observed_at AND observed_at + INTERVAL 24 HOURS"
)

FIRST_TIMELY_READINGS = f"""{_ACCEPTED}
SELECT {_READING_COLUMNS}, response_id {_first(_ON_TIME_FILTER, "fetched_at, response_id")}"""

DAILY_TEMPERATURES = f"""
SELECT city_id, observed_at::DATE AS observed_date, count(*) AS readings,
       avg(temperature_c) AS mean_temp_c, min(temperature_c) AS min_temp_c,
       max(temperature_c) AS max_temp_c
FROM ({FIRST_TIMELY_READINGS}) GROUP BY ALL"""

CURRENT_CONDITIONS = f"""{_ACCEPTED}
SELECT {_READING_COLUMNS}, response_id {_first(_LIVE, f"observed_at DESC, {_NEWEST_FIRST}", "city_id")}"""

WEATHER_MONTHLY_DISTRIBUTION = box_stats_sql(
    f"""SELECT city_id, date_trunc('month', observed_at)::DATE AS month_start,
               temperature_c AS value
        FROM ({WEATHER_FACTS})""",
    "city_id, month_start",
    "count(*) AS readings",
)
