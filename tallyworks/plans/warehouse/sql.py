"""DuckDB SQL for the warehouse queries."""

from tallyworks.plans.experiments.sql import REPORT_DATE
from tallyworks.plans.sql_fragments import trim_to_null

_ORDERS = "experiment_orders"
_DAYS = "experiment_days"

# Each entry is (table, column, test kind, predicate matching one row per failure).
_TESTS = (
    (
        _ORDERS,
        "transaction_id",
        "unique",
        "occurrence = 2 AND transaction_id IS NOT NULL",
    ),
    (_ORDERS, "visitor_id", "not_null", "visitor_id IS NULL"),
    (_ORDERS, "order_date", "not_null", "order_date IS NULL"),
    (_ORDERS, "arm", "not_null", "arm IS NULL"),
    (_ORDERS, "arm", "accepted_values", "arm NOT IN ('A', 'B')"),
    (_ORDERS, "experiment_id", "relationship", "experiment_id NOT IN (FROM known)"),
    (_DAYS, "experiment_id", "not_null", "experiment_id IS NULL"),
    (_DAYS, "report_date", "not_null", "report_date IS NULL"),
    (_DAYS, "visitors", "not_null", "visitors IS NULL"),
    (_DAYS, "arm", "accepted_values", "arm NOT IN ('A', 'B')"),
)
_TEST_RESULTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS test_kind,
               count(*) AS checked_rows, count(*) FILTER ({failure_predicate}) AS failures
        FROM staged_{table}"""
    for table, column, kind, failure_predicate in _TESTS
)

STAGING_SCHEMA_TESTS = f"""
WITH staged_{_ORDERS} AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id) AS occurrence FROM {_ORDERS}
), staged_{_DAYS} AS (SELECT *, {REPORT_DATE} AS report_date FROM {_DAYS}),
known AS (SELECT experiment_id FROM {_DAYS} WHERE experiment_id IS NOT NULL)
SELECT *, failures = 0 AS passed FROM ({_TEST_RESULTS})"""


def _time(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?"
    matches_pattern = f"regexp_full_match({trim_to_null(column)}, '{pattern}')"
    return f"CASE WHEN {matches_pattern} THEN try_cast({trim_to_null(column)} AS TIMESTAMP) END"


ROUTE_PUNCTUALITY = f"""
WITH typed AS (
    SELECT row_id, flight_id, origin_id, destination_id, lower({trim_to_null("status")}) AS status,
           {_time("scheduled_departure")} AS scheduled, {_time("actual_departure")} AS actual
    FROM flight_records
), flights AS (
    SELECT typed.*, a.airport_name AS origin, b.airport_name AS destination,
           if(status IN ('departed', 'arrived'), epoch(actual - scheduled) / 60, NULL) AS delay
    FROM typed JOIN airports a ON a.airport_id = origin_id
               JOIN airports b ON b.airport_id = destination_id
    WHERE flight_id IS NOT NULL AND scheduled IS NOT NULL
      AND status IN ('scheduled', 'departed', 'arrived', 'cancelled')
    QUALIFY row_id = max(row_id) OVER (PARTITION BY flight_id)
)
SELECT origin_id || '-' || destination_id AS route, origin_id, destination_id, origin, destination,
       count(*) AS flights, count(*) FILTER (status = 'cancelled') AS cancelled,
       count(delay) AS departed, 100 * avg((delay <= 15)::INT) AS on_time_pct,
       avg(delay) AS mean_delay_minutes, max(delay) AS max_delay_minutes
FROM flights GROUP BY ALL"""
